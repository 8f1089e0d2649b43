"""Detect spikes and flatlines: temperatures that are in range but anomalous in their time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from skygauge.functions.times import HOUR, local_time
from skygauge.operators.groups import group_by
from skygauge.operators.observations import filter_valid_temperatures
from skygauge.operators.sequences import (
    assign_series_blocks,
    find_runs,
    with_adjacent_rows,
)
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table

FROZEN_POINTS, FROZEN_SPAN_S = 3, 2 * HOUR
SPIKE_JUMP, SPIKE_WITHIN_S = 8.0, 2 * HOUR

_ORDER = ("epoch_s", "temperature")


def _deduplicate_points(observations: DataFrame, n_tasks: int | None) -> DataFrame:
    """Return each place's distinct (time, temperature) pairs, so duplicates cannot affect results.

    A single shuffle both deduplicates the points and co-locates each block of a series.
    """
    valid_rows = filter_valid_temperatures(observations)
    if n_tasks:
        return valid_rows.select(*PLACE_KEY, *_ORDER, "block").repartition(
            n_tasks, *PLACE_KEY, "block"
        )
    with_blocks = assign_series_blocks(
        valid_rows.select(*PLACE_KEY, *_ORDER), PLACE_KEY, col("epoch_s")
    )
    points = group_by(
        with_blocks, with_blocks.columns, count("*"), together=[*PLACE_KEY, "block"]
    )
    return points.select(*with_blocks.columns)


def detect_flatlines(
    observations: DataFrame,
    min_points: int = FROZEN_POINTS,
    min_span_s: int = FROZEN_SPAN_S,
    n_tasks: int | None = None,
) -> DataFrame:
    """Find constant-temperature runs of at least ``min_points`` points and ``min_span_s`` seconds.

    See ``detect_spikes`` for ``n_tasks``.
    """
    first_s = col("first.epoch_s").alias("first_s")
    last_s = col("last.epoch_s").alias("last_s")
    is_flatline = (col("n_rows") >= min_points) & (last_s - first_s >= min_span_s)
    points = _deduplicate_points(observations, n_tasks)
    flatlines = find_runs(
        points, PLACE_KEY, _ORDER, col("block"), "temperature", wanted=is_flatline
    )
    return flatlines.select(
        *PLACE_KEY, first_s, last_s, "temperature", col("n_rows").alias("n_points")
    )


def detect_spikes(
    observations: DataFrame,
    jump: float = SPIKE_JUMP,
    within_s: int = SPIKE_WITHIN_S,
    n_tasks: int | None = None,
) -> DataFrame:
    """Find points more than ``jump`` degrees above, or below, both adjacent points.

    Both adjacent points must be at most ``within_s`` seconds away.

    Pass ``n_tasks`` only for deduplicated observations that already have the ``block`` column from
    ``assign_series_blocks``. They are then repartitioned into ``n_tasks`` partitions without
    repeating the load estimation and aggregation.
    """
    neighbours = (col("previous"), col("next"))
    deltas = [col("temperature") - neighbour["temperature"] for neighbour in neighbours]
    in_window = [
        F.abs(col("epoch_s") - neighbour["epoch_s"]) <= within_s
        for neighbour in neighbours
    ]
    magnitude = greatest(least(*deltas), -greatest(*deltas))
    # Rounding excludes jumps exactly at the threshold. It is slow, so it is evaluated last.
    is_spike = (
        in_window[0]
        & in_window[1]
        & (magnitude > jump)
        & (F.round(magnitude, 6) > jump)
    )
    return with_adjacent_rows(
        _deduplicate_points(observations, n_tasks),
        PLACE_KEY,
        _ORDER,
        col("block"),
        is_spike,
    )


def frozen_temperatures(
    spark: SparkSession,
    data_dir: str,
    min_points: int = FROZEN_POINTS,
    min_span_s: int = FROZEN_SPAN_S,
) -> DataFrame:
    """Find places that report the same temperature for hours (stale data with new timestamps)."""
    return detect_flatlines(
        read_table(spark, data_dir, "observations"), min_points, min_span_s
    ).select(
        *PLACE_KEY,
        local_time(col("first_s")).alias("started_at"),
        local_time(col("last_s")).alias("ended_at"),
        "temperature",
        "n_points",
    )


def temperature_spikes(
    spark: SparkSession,
    data_dir: str,
    jump: float = SPIKE_JUMP,
    within_s: int = SPIKE_WITHIN_S,
) -> DataFrame:
    """Flag temperatures that deviate sharply from both adjacent points and distort averages."""
    return detect_spikes(
        read_table(spark, data_dir, "observations"), jump, within_s
    ).select(
        *PLACE_KEY,
        local_time(col("epoch_s")).alias("event_time"),
        "temperature",
        col("previous.temperature").alias("previous_temp"),
        col("next.temperature").alias("next_temp"),
    )
