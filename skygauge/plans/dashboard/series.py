"""Time-series panels: downsampled and smoothed versions of each place's stored averages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_add,
    try_divide,
    when,
    zeroifnull,
)

from skygauge.functions.measures import FINITE, TEMPERATURE, WIND_SPEED
from skygauge.functions.times import HOUR, MINUTE, floor_ntz, ntz_period_number
from skygauge.operators.windows import get_latest_revisions
from skygauge.schemas import PLACE_KEY, WINDOW_KEY
from skygauge.sources.tables import read_table


def downsample_m4(windows: DataFrame, bucket_s: int) -> DataFrame:
    """Return the first, last, minimum and maximum finite temperature per place and bucket.

    These four points render the same line chart as the full series, including its peaks.
    """
    start = col("window_start")
    temperature = col("avg_temp")
    return (
        windows.filter(FINITE.holds("avg_temp"))
        .groupBy(*PLACE_KEY, floor_ntz(start, bucket_s).alias("bucket_start"))
        .agg(
            count("*").alias("n_windows"),
            min_by(temperature, start).alias("first_temp"),
            max_by(temperature, start).alias("last_temp"),
            F.min(temperature).alias("min_temp"),
            F.min(struct(temperature, start))["window_start"].alias("min_at"),
            F.max(temperature).alias("max_temp"),
            F.min(struct(-temperature, start))["window_start"].alias("max_at"),
        )
    )


def compute_rolling_stats(windows: DataFrame, frame_s: int) -> DataFrame:
    """Compute the rolling mean temperature and peak wind over the trailing ``frame_s`` seconds.

    Time is partitioned into blocks of the frame's length, so each frame is a suffix of one block
    plus a prefix of the next. Each row gets a copy shifted one frame later (``is_echo``), making
    both parts running aggregates within one block: original rows up to the current timestamp, and
    shifted rows after it. Each window partition sorts at most two blocks of a place's data, and
    the cost per row is independent of the frame length.
    """
    is_shifted = col("is_echo")
    shift_s = when(is_shifted, frame_s).otherwise(0)
    expanded = windows.withColumn("is_echo", explode(lit([False, True]))).select(
        *PLACE_KEY,
        "is_echo",
        timestamp_add("SECOND", shift_s, "window_start").alias("window_start"),
        TEMPERATURE.keep("avg_temp").alias("temperature"),
        WIND_SPEED.keep("avg_wind_speed").alias("wind_speed"),
    )
    block_window = Window.partitionBy(*PLACE_KEY, "block")
    frame_bounds = (Window.unboundedPreceding, Window.currentRow)
    prefix_window = block_window.orderBy("window_start").rowsBetween(*frame_bounds)
    suffix_window = block_window.orderBy(desc("window_start"), "is_echo").rowsBetween(
        *frame_bounds
    )

    def partial_aggs(agg_func, name: str) -> tuple[Column, Column]:
        return (
            agg_func(when(~is_shifted, col(name))).over(prefix_window),
            agg_func(when(is_shifted, col(name))).over(suffix_window),
        )

    temp_sum = sum(map(zeroifnull, partial_aggs(F.sum, "temperature")))
    return (
        expanded.withColumn("block", ntz_period_number(col("window_start"), frame_s))
        .select(
            *WINDOW_KEY,
            "is_echo",
            sum(partial_aggs(count, "window_start")).alias("n_windows"),
            try_divide(temp_sum, sum(partial_aggs(count, "temperature"))).alias(
                "moving_temp"
            ),
            greatest(*partial_aggs(F.max, "wind_speed")).alias("peak_wind_speed"),
        )
        .filter(~is_shifted)
        .drop("is_echo")
    )


def chart_series(
    spark: SparkSession, data_dir: str, bucket_s: int = 30 * MINUTE
) -> DataFrame:
    """Downsample each place's temperatures to four points per bucket, for zoomed-out charts."""
    return downsample_m4(
        get_latest_revisions(read_table(spark, data_dir, "weather_stats")), bucket_s
    )


def moving_averages(
    spark: SparkSession, data_dir: str, frame_s: int = HOUR
) -> DataFrame:
    """Compute each place's rolling mean temperature and peak wind, by default over one hour."""
    return compute_rolling_stats(
        get_latest_revisions(read_table(spark, data_dir, "weather_stats")), frame_s
    )
