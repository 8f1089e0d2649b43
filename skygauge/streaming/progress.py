"""Per-delivery progress metrics for the consumer.

Spark's built-in metrics are unsuitable: they count late rows after partial aggregation, and they
double-count rows that are recomputed after an executor is lost. Only the batch id and watermark are
taken from the running query. The counts are computed from its input and output rows.
"""

from datetime import UTC, datetime, timedelta
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skygauge.functions.times import MINUTE, floor_ntz, ntz_literal
from skygauge.operators.messages import decode
from skygauge.operators.windows import Windowing
from skygauge.schemas import WINDOW_KEY
from skygauge.sources.tables import ParquetTable, Partitioning
from skygauge.sources.topics import DELIVERY_INTERVAL_S, read_recorded_topic
from skygauge.streaming.consumer import REVISION_SCHEMA, append_to, start_consumer
from skygauge.streaming.replay import replay
from skygauge.workspace import new_scratch_path

PROGRESS_SCHEMA = (
    "delivery_start timestamp_ntz, n_messages bigint, n_skipped bigint, "
    "n_late bigint, n_written bigint, n_open bigint"
)

_PERIOD_S = 10 * MINUTE


def periodic_revision_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a revision table with short time partitions, so only the latest few hold open windows."""
    return ParquetTable(
        spark, path, REVISION_SCHEMA, Partitioning.by_period("window_start", _PERIOD_S)
    )


def compute_revision_counts(
    revisions: ParquetTable,
    batch_id: int,
    watermark_before: datetime,
    watermark_after: datetime,
    window_config: Windowing,
) -> DataFrame:
    """Count the revisions written by a batch and the windows still open after it.

    Windows already closed at ``watermark_before`` affect neither count, so older partitions are pruned.
    """
    watermark_before, watermark_after = (
        ts.astimezone(ZoneInfo(window_config.zone))
        for ts in (watermark_before, watermark_after)
    )
    min_period = (
        watermark_before.replace(tzinfo=UTC).timestamp() - window_config.length_s
    ) // _PERIOD_S
    recent_df = revisions.read(
        period for period in revisions.partitions() if int(period) >= min_period
    )
    is_written = col("batch_id") == batch_id
    is_open = col("window_end") > ntz_literal(watermark_after.replace(tzinfo=None))
    return recent_df.filter(is_written | is_open).agg(
        count_if(is_written).alias("n_written"),
        count_distinct(when(is_open, struct(*WINDOW_KEY))).alias("n_open"),
    )


def compute_delivery_counts(
    delivery_df: DataFrame,
    consumer: StreamingQuery,
    revisions: ParquetTable,
    window_config: Windowing = Windowing(),
) -> DataFrame:
    """Return one row of counts for the delivery that ``consumer`` has just processed."""
    last_progress = [
        progress for progress in consumer.recentProgress if progress.numInputRows
    ][-1]
    event_times = {
        name: datetime.fromisoformat(text)
        for name, text in last_progress.eventTime.items()
    }
    watermark_before = event_times["watermark"]
    watermark_after = max(
        watermark_before,
        event_times.get("max", watermark_before)
        - timedelta(seconds=window_config.delay_s),
    )

    window_end_s = window_config.end_of(unix_seconds("event_time"))
    input_counts_df = decode(delivery_df, fields=()).agg(
        F.min("appended_at").alias("first_appended_at"),
        count("*").alias("n_messages"),
        count_if(isnull("event_time")).alias("n_skipped"),
        count_if(window_end_s <= watermark_before.timestamp()).alias("n_late"),
    )
    revision_counts_df = compute_revision_counts(
        revisions,
        last_progress.batchId,
        watermark_before,
        watermark_after,
        window_config,
    )
    return input_counts_df.withColumn(
        "stored", revision_counts_df.select(struct("*")).scalar()
    ).select(*input_counts_df.columns, "stored.*")


def delivery_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_s: int = DELIVERY_INTERVAL_S,
) -> DataFrame:
    """Replay the topic, logging counts of input, skipped, late and written rows and open windows per delivery."""
    out_dir = out_dir or new_scratch_path(spark, "consumer")
    revisions = periodic_revision_table(spark, f"{out_dir}/weather_stats")
    partitioning = Partitioning.by_day("delivery_start")
    progress_table = ParquetTable(
        spark, f"{out_dir}/progress", PROGRESS_SCHEMA, partitioning
    )

    def record_progress(delivery_df: DataFrame, consumer: StreamingQuery) -> None:
        counts_df = compute_delivery_counts(delivery_df, consumer, revisions)
        delivery_start = floor_ntz(col("first_appended_at"), delivery_s)
        progress_table.append(counts_df.withColumn("delivery_start", delivery_start))

    records_df = read_recorded_topic(spark, data_dir)
    replay(
        records_df,
        partial(start_consumer, sink=append_to(revisions)),
        out_dir,
        delivery_s,
        record_progress,
    )
    return progress_table.read()
