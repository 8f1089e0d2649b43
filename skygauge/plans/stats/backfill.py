"""Backfill window averages from the archive, where no watermark drops late observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, max_by, when

from skygauge.functions.times import event_time, is_valid_epoch
from skygauge.operators.groups import SORT_AGGREGATE_CONF, group_by
from skygauge.operators.windows import (
    Windowing,
    compute_window_averages,
    with_window_bounds,
    get_latest_revisions,
)
from skygauge.schemas import STATS_COLUMNS, WINDOW_KEY, WINDOW_STATS_SCHEMA
from skygauge.session import session_settings
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Partitioning, read_table
from skygauge.workspace import new_scratch_path


def collect_window_dates(df: DataFrame) -> list[str]:
    """Collect the distinct local dates of ``window_start``, reading only that column."""
    return Partitioning.by_day("window_start").touched_by(df)


def compute_archive_windows(
    observations: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compute the consumer's window averages in batch, adding ``local_date`` and ``n_obs``."""
    epoch_s = col("epoch_s")
    valid_observations = observations.filter(is_valid_epoch(epoch_s)).withColumn(
        "event_time", event_time(epoch_s)
    )
    windows = compute_window_averages(valid_observations, windowing, n_obs=count("*"))
    local_date = col("window_start").cast("date").alias("local_date")
    return windows.select(*STATS_COLUMNS, local_date, "n_obs")


def backfill_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of backfilled averages, partitioned by local date."""
    schema = f"{WINDOW_STATS_SCHEMA}, local_date date, n_obs bigint"
    return SnapshotTable(spark, path, schema, Partitioning.by_day("local_date"))


def window_averages_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute window averages for the whole archive and write them partitioned by local date.

    Only the date partitions covered by the archive are overwritten.
    """
    table = backfill_table(
        spark, f"{out_dir or new_scratch_path(spark, 'backfill')}/window_averages"
    )
    observations = read_table(spark, data_dir, "observations")
    table.replace(
        compute_archive_windows(observations),
        collect_window_dates(with_window_bounds(observations)),
    )
    return table.read()


def repaired_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the repaired statistics table, with one row per window and place.

    ``action`` records the outcome of the last merge that affected the row. Writes do not
    repartition, so the input should already be partitioned by ``date``.
    """
    schema = f"{WINDOW_STATS_SCHEMA}, action string"
    return SnapshotTable(
        spark, path, schema, Partitioning.by_day("window_start", is_dealt=True)
    )


def _repair_windows(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Union stored windows with raw observations to aggregate and match them in one shuffle."""
    is_raw = col("is_raw")
    is_stored = count("action") > 0
    is_archived = bool_or(is_raw)
    # Reuse the average columns for raw measures to keep the shuffled rows narrow.
    raw = observations.select(
        lit(True).alias("is_raw"),
        lit(None).cast("string").alias("action"),
        "window_end",
        *WINDOW_KEY,
        col("temperature").alias("avg_temp"),
        col("wind_speed").alias("avg_wind_speed"),
    )

    def resolve_average(name: str) -> Column:
        archive_avg = avg(when(is_raw, col(name)))
        return when(is_archived, archive_avg).otherwise(F.max(name)).alias(name)

    def has_action(action: str) -> Column:
        return bool_or(col("action") == action)

    action = (
        when(~is_stored, "inserted")
        .when(is_archived | has_action("updated"), "updated")
        .when(has_action("inserted"), "inserted")
        .otherwise("kept")
    )
    return group_by(
        raw.unionByName(stored.withColumn("is_raw", lit(False))),
        WINDOW_KEY,
        max_by("window_end", is_raw).alias("window_end"),
        resolve_average("avg_temp"),
        resolve_average("avg_wind_speed"),
        action.alias("action"),
        date=col("window_start").cast("date"),
    )


def merge_archive(
    table: SnapshotTable, observations: DataFrame, windowing: Windowing = Windowing()
) -> None:
    """Upsert the window averages of ``observations`` into ``table``.

    Only the affected date partitions are rewritten. The merge is idempotent and safe to interrupt.
    """
    with session_settings(observations.sparkSession, SORT_AGGREGATE_CONF):
        table.merge(with_window_bounds(observations, windowing), _repair_windows)


def merge_backfill_into_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the statistics from the archive: update stale windows and insert missing ones."""
    table = repaired_table(
        spark, f"{out_dir or new_scratch_path(spark, 'repair')}/repaired_stats"
    )
    if not table.exists():
        stats = read_table(spark, data_dir, "weather_stats")
        latest_stats = get_latest_revisions(stats, table.partitioning.value).withColumn(
            "action", lit("kept")
        )
        with session_settings(spark, SORT_AGGREGATE_CONF):
            table.replace(latest_stats, collect_window_dates(stats))
    merge_archive(table, read_table(spark, data_dir, "observations"))
    return table.read()
