"""Measure data loss from the consumer's watermark. Spark does not report which messages it drops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    unix_seconds,
)

from skygauge.functions.times import ntz_period_number, local_time, to_wall_clock
from skygauge.operators.joins import null_safe_join
from skygauge.operators.messages import decode_valid_messages
from skygauge.operators.sequences import compute_preceding_max
from skygauge.operators.windows import Windowing, compute_window_averages
from skygauge.schemas import PLACE_KEY, TOPIC_POSITION
from skygauge.sources.topics import DELIVERY_INTERVAL_S, read_recorded_topic
from skygauge.workspace import stage

CANDIDATE_DELAYS_S = (0, 15, 30, 60, 120, 300, 600, 1800)


def _with_max_prior_event_time(
    records: DataFrame, delivery_s: int, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode valid messages and add ``horizon``, the maximum event time of earlier micro-batches."""
    micro_batch = ntz_period_number(col("appended_at"), delivery_s).alias("delivery")
    messages = decode_valid_messages(records).select(
        *extra_columns, *PLACE_KEY, "event_time", micro_batch
    )
    # The messages are used twice, and staging these few columns is much cheaper than parsing again.
    messages = stage(messages, "stamps")
    max_prior_times = compute_preceding_max(messages, "delivery", "event_time").toDF(
        "delivery", "horizon"
    )
    # Stage the lookup so Spark knows its size before deciding whether to shuffle the messages.
    return null_safe_join(
        messages, stage(max_prior_times, "horizons"), ["delivery"], "left"
    )


def _watermark_ms(windowing: Windowing) -> Column:
    return unix_millis("horizon") - windowing.delay_s * 1000


def _is_late(windowing: Windowing) -> Column:
    """Check whether a message's window ends at or before the watermark in effect on arrival."""
    return windowing.end_of(unix_seconds("event_time")) * 1000 <= _watermark_ms(
        windowing
    )


def find_late_messages(
    records: DataFrame,
    delivery_s: int = DELIVERY_INTERVAL_S,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Return the late messages dropped by a consumer that triggers every ``delivery_s`` seconds."""
    window_end_s = windowing.end_of(unix_seconds("event_time"))
    watermark = timestamp_millis(_watermark_ms(windowing))
    return (
        _with_max_prior_event_time(records, delivery_s, TOPIC_POSITION)
        .filter(_is_late(windowing))
        .select(
            *TOPIC_POSITION,
            *PLACE_KEY,
            to_wall_clock(col("event_time"), windowing.zone).alias("event_time"),
            local_time(window_end_s, windowing.zone).alias("window_end"),
            to_wall_clock(watermark, windowing.zone).alias("watermark"),
        )
    )


def compute_corrected_windows(
    records: DataFrame,
    delivery_s: int = DELIVERY_INTERVAL_S,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Recompute averages from all messages for each window and place that has late messages."""
    messages = _with_max_prior_event_time(
        records, delivery_s, ["temperature", "wind_speed"]
    )
    messages = messages.withColumn(
        "window_end_s", windowing.end_of(unix_seconds("event_time"))
    )
    join_keys = ["window_end_s", *PLACE_KEY]
    late_windows = stage(
        messages.filter(_is_late(windowing)).select(*join_keys).distinct(),
        "late-windows",
    )
    counts = {"n_messages": count("*"), "n_late": count_if(_is_late(windowing))}
    return compute_window_averages(
        null_safe_join(messages, late_windows, join_keys, "left_semi"),
        windowing,
        **counts,
    )


def compute_losses_by_delay(
    records: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Compute the data loss for each watermark delay in one pass, assuming a one-second trigger.

    A message's lateness is the maximum prior event time minus its window end. The message is
    dropped under any delay less than or equal to its lateness.
    """
    lateness_s = unix_seconds("horizon") - col("window_end_s")
    window_counts = (
        _with_max_prior_event_time(records, delivery_s=1)
        .withColumn("window_end_s", windowing.end_of(unix_seconds("event_time")))
        .groupBy("window_end_s", *PLACE_KEY)
        .agg(
            count("*").alias("n"),
            array(*[count_if(lateness_s >= delay) for delay in delays_s]).alias(
                "n_late"
            ),
        )
    )
    delay_metrics = [
        struct(
            lit(delay).alias("delay_s"),
            coalesce(F.sum("n"), lit(0)).alias("n_messages"),
            coalesce(F.sum(col("n_late")[index]), lit(0)).alias("n_late"),
            count_if(col("n_late")[index] > 0).alias("n_groups_hit"),
            count_if(col("n_late")[index] == col("n")).alias("n_groups_lost"),
        )
        for index, delay in enumerate(delays_s)
    ]
    return window_counts.agg(array(*delay_metrics).alias("reports")).select(
        inline("reports")
    )


def late_messages(
    spark: SparkSession, data_dir: str, delivery_s: int = DELIVERY_INTERVAL_S
) -> DataFrame:
    """List the messages silently dropped by the watermark, so they can be backfilled."""
    return find_late_messages(read_recorded_topic(spark, data_dir), delivery_s)


def late_window_corrections(
    spark: SparkSession, data_dir: str, delivery_s: int = DELIVERY_INTERVAL_S
) -> DataFrame:
    """Recompute only the averages that are incorrect or missing because of late messages.

    Upserting these rows into the consumer's table gives the same result as having no watermark.
    """
    return compute_corrected_windows(read_recorded_topic(spark, data_dir), delivery_s)


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and windows that each candidate watermark delay would have dropped."""
    return compute_losses_by_delay(read_recorded_topic(spark, data_dir))
