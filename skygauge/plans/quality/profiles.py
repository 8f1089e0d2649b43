"""Coverage and data quality profiles of the observation archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnan,
    isnull,
    lag,
    lit,
    when,
)

from skygauge.functions.measures import HUMIDITY, TEMPERATURE, WIND_SPEED, Range
from skygauge.functions.times import HOUR, is_valid_epoch, local_date, local_time
from skygauge.operators.groups import group_by
from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import with_province
from skygauge.operators.observations import (
    count_distinct_hours_of_day,
    filter_valid_timestamps,
)
from skygauge.schemas import OBSERVATION_COLUMNS, PLACE_KEY
from skygauge.sources.tables import read_table


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))


def _fault_count_aggregates(
    prefix: str, column_name: str, valid_range: Range
) -> list[Column]:
    is_missing = isnull(column_name) | isnan(column_name)
    return [
        _count_where(is_missing).alias(f"{prefix}_missing"),
        _count_where(~is_missing & ~valid_range.holds(column_name)).alias(
            f"{prefix}_impossible"
        ),
    ]


def compute_quality_profile(observations: DataFrame) -> DataFrame:
    """Count faults per province and local date. Rows without a valid timestamp get a null date."""
    epoch_s = col("epoch_s")
    day = local_date(when(is_valid_epoch(epoch_s), epoch_s)).alias("local_date")
    return (
        group_by(observations, OBSERVATION_COLUMNS, count("*").alias("n"))
        .groupBy("province", day)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(col("n") - 1).alias("n_repeats"),
            _count_where(isnull("city") | (col("city") == "")).alias("n_no_city"),
            *_fault_count_aggregates("temp", "temperature", TEMPERATURE),
            *_fault_count_aggregates("humidity", "humidity", HUMIDITY),
            *_fault_count_aggregates("wind", "wind_speed", WIND_SPEED),
        )
    )


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], n_hours: Column
) -> DataFrame:
    """Merge time intervals by ``keys``, tracking the longest gap within or between them."""
    gap_s = col("first_s") - lag("last_s").over(
        Window.partitionBy(*keys).orderBy("first_s")
    )
    return (
        intervals.withColumn("longest_gap_s", greatest("longest_gap_s", gap_s))
        .groupBy(*keys)
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.max("longest_gap_s").alias("longest_gap_s"),
            F.sum("n_obs").alias("n_obs"),
            n_hours.alias("n_hours"),
        )
    )


def compute_reporting_history(observations: DataFrame) -> DataFrame:
    """Compute each place's first and last timestamp, longest gap, and row and hour counts.

    Distinct seconds are sorted within each day and then the days are sorted, so no sort handles
    more than 86,400 rows, however many a place has.
    """
    second = floor("epoch_s")
    per_second = (
        filter_valid_timestamps(observations)
        .groupBy(*PLACE_KEY, "local_date", "hour_of_day", second.alias("first_s"))
        .agg(count("*").alias("n_obs"))
        .withColumns(
            {"last_s": col("first_s"), "longest_gap_s": lit(None).cast("bigint")}
        )
    )
    per_day = _merge_intervals(
        per_second, [*PLACE_KEY, "local_date"], count_distinct_hours_of_day(lit(True))
    )
    return _merge_intervals(per_day, PLACE_KEY, F.sum("n_hours"))


def compute_coverage(
    locations: DataFrame, observations: DataFrame, silent_after_s: int
) -> DataFrame:
    """Return the reporting status and coverage of each place in the gazetteer or the archive."""
    count_columns = ["n_locations", "n_obs", "n_hours"]
    location_counts = (
        with_province(locations)
        .groupBy(*PLACE_KEY)
        .agg(count("*").alias("n_locations"))
    )
    places = null_safe_join(
        compute_reporting_history(observations), location_counts, PLACE_KEY, "full"
    ).fillna(0, count_columns)
    latest_epoch_s = (
        filter_valid_timestamps(observations).select(floor(F.max("epoch_s"))).scalar()
    )
    status = (
        when(col("n_obs") == 0, "unobserved")
        .when(col("n_locations") == 0, "unlisted")
        .when(latest_epoch_s - col("last_s") > silent_after_s, "silent")
        .otherwise("reporting")
    )
    last_seen = local_time(col("last_s")).alias("last_seen")
    return places.select(
        *PLACE_KEY, status.alias("status"), *count_columns, last_seen, "longest_gap_s"
    )


def observation_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing names and missing or out-of-range measures per province and day."""
    return compute_quality_profile(read_table(spark, data_dir, "observations"))


def place_coverage(
    spark: SparkSession, data_dir: str, silent_after_s: int = 2 * HOUR
) -> DataFrame:
    """Classify places as reporting, no longer reporting, never observed or not in the gazetteer."""
    locations = read_table(spark, data_dir, "locations")
    return compute_coverage(
        locations, read_table(spark, data_dir, "observations"), silent_after_s
    )
