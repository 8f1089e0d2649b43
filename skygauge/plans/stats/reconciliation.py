"""Reconcile stored averages with the archive and audit the batches that wrote them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    max_by,
    when,
    zeroifnull,
)

from skygauge.functions.measures import FINITE
from skygauge.operators.sequences import with_adjacent_rows
from skygauge.operators.windows import Windowing, with_window_bounds
from skygauge.schemas import PLACE_KEY, WINDOW_KEY
from skygauge.sources.tables import read_table, read_tables

TOLERANCE = 1e-6


def reconcile(
    stats: DataFrame, observations: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Count the windows in each source and their mismatches, per local date and place.

    Stored revisions and raw observations are unioned, so a single shuffle selects the latest
    revision, averages the archive and matches the two.
    """
    windows = (
        stats.unionByName(
            with_window_bounds(observations, windowing), allowMissingColumns=True
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            (count("batch_id") > 0).alias("is_stored"),
            (count("epoch_s") > 0).alias("is_archived"),
            max_by("avg_temp", "batch_id").alias("stored"),
            avg("temperature").alias("archived"),
        )
    )

    in_both = col("is_stored") & col("is_archived")
    abs_diff = F.abs(FINITE.keep("stored") - FINITE.keep("archived"))
    is_mismatch = in_both & coalesce(
        abs_diff > TOLERANCE, ~col("stored").eqNullSafe(col("archived"))
    )
    return windows.groupBy(
        col("window_start").cast("date").alias("local_date"), *PLACE_KEY
    ).agg(
        count_if(in_both).alias("n_both"),
        count_if(~col("is_archived")).alias("n_stored_only"),
        count_if(~col("is_stored")).alias("n_archive_only"),
        count_if(is_mismatch).alias("n_differing"),
        F.max(when(is_mismatch, abs_diff)).alias("max_gap"),
    )


def audit_batches(stats: DataFrame, block_size: int = 65_536) -> DataFrame:
    """Summarise each stored batch: windows written, duplicate rows and batch IDs missing before it.

    A missing ID means that the batch was empty or that its write was lost.
    """
    batches = (
        stats.groupBy("batch_id", *WINDOW_KEY)
        .count()
        .groupBy("batch_id")
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            count("*").alias("n_revisions"),
            F.sum(col("count") - 1).alias("n_repeats"),
        )
    )
    batch_id = col("batch_id")
    n_missing = zeroifnull(batch_id - 1 - col("previous.batch_id")).alias(
        "n_absent_before"
    )
    with_previous = with_adjacent_rows(
        batches, [], ["batch_id"], floor(batch_id / block_size)
    )
    return with_previous.select(*batches.columns, n_missing)


def reconcile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored averages with the archive to find missing or stale windows."""
    return reconcile(*read_tables(spark, data_dir, "weather_stats", "observations"))


def stored_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect replayed or missing consumer batches using only the statistics table."""
    return audit_batches(read_table(spark, data_dir, "weather_stats"))
