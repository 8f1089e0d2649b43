"""The core aggregation: mean temperature and wind speed per place and event-time window."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, timestamp_seconds

from skygauge.functions.times import (
    LOCAL_ZONE,
    is_valid_epoch,
    period_number,
    to_wall_clock,
)
from skygauge.operators.groups import group_by
from skygauge.schemas import PLACE_KEY, WINDOW_KEY


@dataclass(frozen=True)
class Windowing:
    """Window length, watermark delay, and the time zone in which window bounds are stored.

    All places share one watermark, so a single clock that runs a day ahead closes a day of windows.
    If ``max_ahead_s`` is set, consumers skip messages timestamped more than that many seconds after
    arrival. Dead letters computed with the same setting include them with the reason 'ahead'.
    """

    length_s: int = 15
    delay_s: int = 30
    zone: str = LOCAL_ZONE
    max_ahead_s: int | None = None

    def end_of(self, epoch_s: Column) -> Column:
        """Return the end of the window containing ``epoch_s``, in epoch seconds."""
        return (period_number(epoch_s, self.length_s) + 1) * self.length_s


def with_window_bounds(
    observations: DataFrame, window_config: Windowing = Windowing()
) -> DataFrame:
    """Keep observations with a valid ``epoch_s`` and add their window bounds in local time."""
    epoch_s = col("epoch_s")
    end_s = window_config.end_of(epoch_s)
    start_s = end_s - window_config.length_s
    return observations.filter(is_valid_epoch(epoch_s)).withColumns(
        {
            "window_start": to_wall_clock(
                timestamp_seconds(start_s), window_config.zone
            ),
            "window_end": to_wall_clock(timestamp_seconds(end_s), window_config.zone),
        }
    )


def compute_window_averages(
    observations: DataFrame,
    window_config: Windowing = Windowing(),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute unweighted means per place over tumbling, epoch-aligned ``event_time`` windows.

    In streaming mode, the watermark bounds state and drops messages for closed windows; in batch
    mode, no data is late. Partial aggregation before the single shuffle prevents skew, even for a
    place polled by every feed. ``extra_aggs`` maps output column names to additional aggregates.
    """
    if observations.isStreaming:
        observations = observations.withWatermark(
            "event_time", f"{window_config.delay_s} seconds"
        )
    window = F.window("event_time", f"{window_config.length_s} seconds")
    aggs = {
        "avg_temp": avg("temperature"),
        "avg_wind_speed": avg("wind_speed"),
        **extra_aggs,
    }
    return (
        observations.groupBy(window, *PLACE_KEY)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .select(
            to_wall_clock(col("window.start"), window_config.zone).alias(
                "window_start"
            ),
            to_wall_clock(col("window.end"), window_config.zone).alias("window_end"),
            *PLACE_KEY,
            *aggs,
        )
    )


def get_latest_revisions(
    stats: DataFrame, date: Column | None = None, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate an append-only table by window and place, keeping the highest ``batch_id``.

    ``date`` partitions the result for a date-partitioned table, as in ``group_by``.
    """
    value_cols = [name for name in stats.columns if name not in WINDOW_KEY]
    return group_by(
        stats,
        WINDOW_KEY,
        *[max_by(name, "batch_id").alias(name) for name in value_cols],
        *[expr.alias(name) for name, expr in extra_aggs.items()],
        date=date,
    ).select(*stats.columns, *extra_aggs)
