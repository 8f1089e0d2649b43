"""Audit the feeds' location lists for invalid, duplicate, shared and exclusive entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import lookup_status
from skygauge.operators.lookup import COORDINATE_COLUMNS
from skygauge.sources.tables import read_tables


def audit_location_lists(feed_locations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per feed, breaking ``n_slots`` down into mutually exclusive categories.

    A slot may be missing from the gazetteer, have invalid coordinates, or duplicate a coordinate in
    the same list. Otherwise its coordinate is either shared with another feed or exclusive, meaning
    that coverage depends on this feed alone.
    """
    status = col("status")
    is_ok = col("status") == "ok"
    slot_counts = (
        null_safe_join(
            feed_locations, lookup_status(locations), ["location_id"], "left"
        )
        .groupBy("feed_id", "status", *COORDINATE_COLUMNS)
        .agg(count("*").alias("n"))
    )
    feed_counts = (
        slot_counts.filter(is_ok)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(count("*").alias("n_feeds"))
    )

    def count_slots(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        null_safe_join(slot_counts, feed_counts, COORDINATE_COLUMNS, "left")
        .groupBy("feed_id")
        .agg(
            F.sum("n").alias("n_slots"),
            count_slots(status.isNull()).alias("n_unknown"),
            count_slots(status == "bad_coordinates").alias("n_bad_coordinates"),
            (count_slots(is_ok) - count_if(is_ok)).alias("n_repeats"),
            count_if(col("n_feeds") > 1).alias("n_shared"),
            count_if(col("n_feeds") == 1).alias("n_exclusive"),
        )
    )


def feed_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate, shared and exclusive entries in each feed's list."""
    return audit_location_lists(
        *read_tables(spark, data_dir, "feed_locations", "locations")
    )
