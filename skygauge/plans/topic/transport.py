"""Topic delivery metrics: offset gaps and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from skygauge.functions.times import MINUTE, floor_ntz, ntz_to_millis
from skygauge.operators.messages import decode_valid_messages
from skygauge.operators.ranks import nearest_rank, find_values_at_ranks
from skygauge.operators.sequences import with_adjacent_rows
from skygauge.schemas import TOPIC_POSITION
from skygauge.sources.tables import read_table
from skygauge.sources.topics import read_recorded_topic
from skygauge.workspace import stage

PERCENTILES = (50, 95, 99)
LAG_THRESHOLD_MS = 30_000


def find_offset_gaps(records: DataFrame, block_size: int = 65_536) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records in a partition."""
    offset = col("msg_offset")
    previous_offset = col("previous.msg_offset")
    records_after_gaps = with_adjacent_rows(
        records.select(*TOPIC_POSITION, "appended_at"),
        keys=["partition_id"],
        order=["msg_offset"],
        block=floor(offset / block_size),
        wanted=previous_offset + 1 < offset,
    )
    return records_after_gaps.select(
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - previous_offset).alias("n_missing"),
        col("previous.appended_at").alias("before_at"),
        col("appended_at").alias("after_at"),
    )


def compute_lag_by_minute(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from event time to topic arrival, per arrival minute."""
    arrival_time_ms = ntz_to_millis(col("appended_at"))
    event_time_ms = floor(col("epoch_s") * 1000 + 0.5)
    minute = floor_ntz(col("appended_at"), MINUTE).alias("minute_start")
    messages = decode_valid_messages(records, fields=())
    lag_counts = messages.groupBy(
        minute, (arrival_time_ms - event_time_ms).alias("lag_ms")
    )
    lag_counts = stage(lag_counts.agg(count("*").alias("n")), "lags")

    lag, n = col("lag_ms"), col("n")
    ranks = {
        f"p{percentile}_ms": nearest_rank(percentile) for percentile in PERCENTILES
    }
    percentiles = find_values_at_ranks(
        lag_counts, ["minute_start"], "lag_ms", floor(lag / 10_000), ranks
    )
    totals = lag_counts.groupBy("minute_start").agg(
        F.sum(n).alias("n_messages"),
        F.sum(when(lag < 0, n).otherwise(0)).alias("n_ahead"),
        F.sum(when(lag > LAG_THRESHOLD_MS, n).otherwise(0)).alias("n_over_30s"),
        F.max(lag).alias("max_ms"),
    )
    return totals.join(percentiles, "minute_start").select(
        "minute_start", "n_messages", "n_ahead", "n_over_30s", *ranks, "max_ms"
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets missing from the topic, which a consumer silently skips."""
    return find_offset_gaps(read_table(spark, data_dir, "weather_messages"))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute ingestion lag, measured from event time to arrival on the topic."""
    return compute_lag_by_minute(read_recorded_topic(spark, data_dir))
