"""Sessionize each place's messages into time spans separated by inactivity gaps.

Spans can be merged with earlier or later ones in any order, with the same result as processing all
messages in one batch. A stream can therefore store spans instead of individual messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, unix_micros, unix_seconds

from skygauge.functions.times import period_number
from skygauge.schemas import PLACE_KEY


def _span_aggregates(max_cols: Sequence[str]) -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_messages").alias("n_messages"),
        *[F.max(name).alias(name) for name in max_cols],
    ]


def aggregate_slot_spans(
    messages: DataFrame, gap_s: int, max_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate messages into one span per place and time slot of ``gap_s`` seconds.

    No gap within a slot can exceed ``gap_s``, so no sort is needed. Even the busiest place is
    reduced to one row per slot. Columns in ``max_cols`` keep their maximum value.
    """
    event_time = col("event_time")
    return (
        messages.withColumns(
            {"started_at": event_time, "ended_at": event_time, "n_messages": lit(1)}
        )
        .groupBy(
            *PLACE_KEY, period_number(unix_seconds(event_time), gap_s).alias("slot")
        )
        .agg(*_span_aggregates(max_cols))
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, gap_s: int, max_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each place's spans that are at most ``gap_s`` seconds apart, and add ``next_start``."""
    place_window = Window.partitionBy(*PLACE_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        place_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("started_at") - unix_micros(max_previous_end) > gap_s * 1_000_000
    )
    return (
        spans.withColumn("is_apart", exceeds_gap)
        .withColumn("span", count_if("is_apart").over(place_window))
        .groupBy(*PLACE_KEY, "span")
        .agg(*_span_aggregates(max_cols))
        .withColumn("next_start", lead("started_at").over(place_window))
        .drop("span")
    )
