"""Compaction and downsampling to limit the size of the append-only statistics table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from skygauge.functions.measures import FINITE
from skygauge.functions.times import HOUR, floor_ntz, ntz_literal
from skygauge.operators.windows import get_latest_revisions
from skygauge.plans.stats.backfill import collect_window_dates
from skygauge.schemas import PLACE_KEY, WINDOW_STATS_SCHEMA
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Partitioning, read_table
from skygauge.workspace import new_scratch_path

COMPACTED_SCHEMA = (
    f"{WINDOW_STATS_SCHEMA}, batch_id bigint, n_revisions bigint, n_stored bigint"
)
TIERED_SCHEMA = (
    "period_start timestamp_ntz, city string, province string, resolution string, "
    "n_windows bigint, avg_temp double, avg_wind_speed double"
)


def compact(stats: DataFrame) -> DataFrame:
    """Return the latest revision per window and place, with its revision and stored row counts."""
    return get_latest_revisions(
        stats, n_revisions=count_distinct("batch_id"), n_stored=count("*")
    )


def compact_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the append-only statistics without superseded revisions and replayed batches.

    The previous snapshot stays readable until the new one is committed.
    """
    path = f"{out_dir or new_scratch_path(spark, 'compaction')}/compacted_stats"
    table = SnapshotTable(
        spark, path, COMPACTED_SCHEMA, Partitioning.by_day("window_start")
    )
    stats = read_table(spark, data_dir, "weather_stats")
    table.replace(compact(stats), {*table.partitions(), *collect_window_dates(stats)})
    return table.read()


def tiered_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the tiered table: 'hour' resolution for old periods and 'window' for recent ones."""
    return SnapshotTable(
        spark, path, TIERED_SCHEMA, Partitioning.by_day("period_start")
    )


def to_full_resolution_tier(stats: DataFrame) -> DataFrame:
    """Convert the latest revision of each window to a full-resolution row of the tiered table."""
    latest_stats = get_latest_revisions(stats).withColumnRenamed(
        "window_start", "period_start"
    )
    return latest_stats.withColumns({"resolution": lit("window"), "n_windows": lit(1)})


def downsample(table: SnapshotTable, cutoff: datetime) -> None:
    """Downsample windows before ``cutoff``, a local time on the hour, to hourly averages.

    The hourly rows are written first and then atomically replace their windows. Partitions with
    no eligible windows are not rewritten, so a rerun is a no-op.
    """
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"the cut-off must be a full hour, not {cutoff}")
    is_eligible = (col("resolution") == "window") & (
        col("period_start") < ntz_literal(cutoff)
    )
    candidate_days = [day for day in table.partitions() if day <= str(cutoff.date())]
    affected_days = table.partitioning.touched_by(
        table.read(candidate_days).filter(is_eligible)
    )
    if not affected_days:
        return
    stats = table.read(affected_days)
    hourly_stats = (
        stats.filter(is_eligible)
        .groupBy(floor_ntz(col("period_start"), HOUR).alias("period_start"), *PLACE_KEY)
        .agg(
            lit("hour").alias("resolution"),
            count("*").alias("n_windows"),
            *[
                avg(FINITE.keep(name)).alias(name)
                for name in ("avg_temp", "avg_wind_speed")
            ],
        )
    )
    table.replace(hourly_stats.unionByName(stats.filter(~is_eligible)), affected_days)


def downsample_old_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2024, 2, 25, 12),
) -> DataFrame:
    """Downsample a copy of the statistics to hourly rows before ``cutoff``, keeping later windows."""
    table = tiered_table(
        spark, f"{out_dir or new_scratch_path(spark, 'retention')}/tiered_stats"
    )
    if not table.exists():
        stats = read_table(spark, data_dir, "weather_stats")
        table.replace(to_full_resolution_tier(stats), collect_window_dates(stats))
    downsample(table, cutoff)
    return table.read()
