"""Incrementally updated aggregates of the topic for the dashboard."""

from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide

from skygauge.functions.measures import TEMPERATURE, WIND_SPEED
from skygauge.functions.times import HOUR, MINUTE, floor_ntz, to_wall_clock
from skygauge.operators.joins import null_safe_join
from skygauge.operators.observations import filter_valid_timestamps
from skygauge.operators.windows import compute_window_averages
from skygauge.schemas import MEASURES, PLACE_KEY, TOPIC_POSITION, WINDOW_KEY
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Partitioning, read_table
from skygauge.sources.topics import stream_recorded_topic
from skygauge.streaming.view import FoldedView, add_up
from skygauge.workspace import cached


class SlidingAverages(FoldedView):
    """Averages per place over sliding windows of ``length_s`` seconds, starting every ``slide_s``."""

    SUMS = ("n_messages", "temp_sum", "n_temps", "wind_sum", "n_winds")
    SCHEMA = (
        "window_start timestamp_ntz, window_end timestamp_ntz, city string, province string, "
        "n_messages bigint, temp_sum double, n_temps bigint, wind_sum double, n_winds bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        length_s: int = 5 * MINUTE,
        slide_s: int = MINUTE,
    ):
        super().__init__(spark, out_dir)
        self.length_s, self.slide_s = length_s, slide_s
        partitioning = Partitioning.by_period("window_start", 10 * MINUTE)
        path = f"{self.out_dir}/sliding_sums"
        merge_fn = add_up([*WINDOW_KEY, "window_end"], self.SUMS)
        self.table = SnapshotTable(spark, path, self.SCHEMA, partitioning, merge_fn)

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        # Pre-aggregate messages into panes, so only pane totals are replicated across windows.
        pane_start = F.window(
            "event_time", f"{gcd(self.length_s, self.slide_s)} seconds"
        )["start"]
        panes_df = messages_df.groupBy(pane_start.alias("pane_start"), *PLACE_KEY).agg(
            count("*").alias("n_messages"),
            F.sum("temperature").alias("temp_sum"),
            count("temperature").alias("n_temps"),
            F.sum("wind_speed").alias("wind_sum"),
            count("wind_speed").alias("n_winds"),
        )
        window = F.window(
            "pane_start", f"{self.length_s} seconds", f"{self.slide_s} seconds"
        )
        return panes_df.withColumn("window", window).select(
            to_wall_clock(col("window.start")).alias("window_start"),
            to_wall_clock(col("window.end")).alias("window_end"),
            *PLACE_KEY,
            *self.SUMS,
        )

    def fold(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.add(changes_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "window_start",
            "window_end",
            *PLACE_KEY,
            try_divide("temp_sum", "n_temps").alias("avg_temp"),
            try_divide("wind_sum", "n_winds").alias("avg_wind_speed"),
            "n_messages",
        )


class CurrentConditions(FoldedView):
    """Latest message per place by event time, with ties broken by latest arrival on the topic."""

    SCHEMA = (
        "city string, province string, n_messages bigint, newest struct<"
        "event_time timestamp, appended_at timestamp_ntz, partition_id bigint, msg_offset bigint, "
        "temperature double, humidity int, wind_speed double>"
    )

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, buckets: int = 8
    ):
        super().__init__(spark, out_dir)
        partitioning = Partitioning.by_hash(PLACE_KEY, buckets)
        path = f"{self.out_dir}/conditions"
        merge_fn = add_up(PLACE_KEY, ["n_messages"], highs=["newest"])
        self.table = SnapshotTable(spark, path, self.SCHEMA, partitioning, merge_fn)

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        message_struct = struct("event_time", "appended_at", *TOPIC_POSITION, *MEASURES)
        grouped = messages_df.groupBy(*PLACE_KEY)
        return grouped.agg(
            count("*").alias("n_messages"), F.max(message_struct).alias("newest")
        )

    def fold(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.add(changes_df, batch_id)

    def read(self) -> DataFrame:
        event_time = to_wall_clock(col("newest.event_time")).alias("event_time")
        measure_columns = [f"newest.{name}" for name in MEASURES]
        return self.table.read().select(
            *PLACE_KEY, event_time, *measure_columns, "n_messages"
        )


class ProvinceMinuteStats(FoldedView):
    """Temperature statistics per province and minute, weighting each place's 15-second windows equally.

    A late message changes a window's average, and the resulting minimum or maximum cannot be
    recomputed from the province's row alone. The window sums are therefore stored in a separate table.
    """

    WINDOWS = "window_start timestamp_ntz, city string, province string, temp_sum double, n_temps bigint"
    SCHEMA = (
        "province string, minute_start timestamp_ntz, n_windows bigint, "
        "avg_temp double, min_temp double, max_temp double"
    )

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.windows = SnapshotTable(
            spark,
            f"{self.out_dir}/window_sums",
            self.WINDOWS,
            Partitioning.by_period("window_start", MINUTE),
            add_up(WINDOW_KEY, ["temp_sum", "n_temps"]),
        )
        partitioning = Partitioning.by_period("minute_start", HOUR)
        self.table = SnapshotTable(
            spark, f"{self.out_dir}/minutes", self.SCHEMA, partitioning
        )

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        aggregations = {"temp_sum": F.sum("temperature"), "n_temps": count("*")}
        valid_df = messages_df.filter(TEMPERATURE.holds("temperature"))
        return compute_window_averages(valid_df, **aggregations).select(
            *WINDOW_KEY, *aggregations
        )

    def fold(self, changes_df: DataFrame, batch_id: int) -> None:
        self.windows.add(changes_df, batch_id)
        keys = ["province", "minute_start"]
        minute_column = {"minute_start": floor_ntz(col("window_start"), MINUTE)}
        window_sums_df = self.windows.read(
            self.windows.partitioning.touched_by(changes_df)
        )
        changed_keys_df = changes_df.withColumns(minute_column).select(*keys).distinct()
        window_avg = col("temp_sum") / col("n_temps")
        minute_stats_df = (
            window_sums_df.withColumns(minute_column)
            .groupBy(*keys)
            .agg(
                count("*").alias("n_windows"),
                avg(window_avg).alias("avg_temp"),
                F.min(window_avg).alias("min_temp"),
                F.max(window_avg).alias("max_temp"),
            )
        )
        with cached(
            null_safe_join(minute_stats_df, changed_keys_df, keys, "left_semi")
        ) as updates_df:
            self.table.upsert(updates_df, keys)

    def read(self) -> DataFrame:
        return self.table.read()


class DailySummary(FoldedView):
    """Daily minimum, maximum and average temperature and maximum wind speed per place."""

    KEYS = ("local_date", *PLACE_KEY)
    SCHEMA = (
        "local_date date, city string, province string, n_obs bigint, min_temp double, "
        "max_temp double, temp_sum double, n_temps bigint, max_wind_speed double"
    )

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        partitioning = Partitioning.by_day("local_date")
        sum_columns = ["n_obs", "temp_sum", "n_temps"]
        merge_fn = add_up(
            self.KEYS,
            sum_columns,
            lows=["min_temp"],
            highs=["max_temp", "max_wind_speed"],
        )
        self.table = SnapshotTable(
            spark, f"{self.out_dir}/daily_sums", self.SCHEMA, partitioning, merge_fn
        )

    def load_archive(self, observations_df: DataFrame) -> None:
        """Bootstrap the summary from archived observations, unless the table already exists."""
        if not self.table.exists():
            self.table.replace(self.summarise(observations_df))

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        temperature = TEMPERATURE.keep("temperature")
        return (
            filter_valid_timestamps(messages_df)
            .groupBy(*self.KEYS)
            .agg(
                count("*").alias("n_obs"),
                F.min(temperature).alias("min_temp"),
                F.max(temperature).alias("max_temp"),
                F.sum(temperature).alias("temp_sum"),
                count(temperature).alias("n_temps"),
                F.max(WIND_SPEED.keep("wind_speed")).alias("max_wind_speed"),
            )
        )

    def fold(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.add(changes_df, batch_id)

    def read(self) -> DataFrame:
        avg_temp = try_divide("temp_sum", "n_temps").alias("avg_temp")
        metric_columns = ("n_obs", "min_temp", "max_temp", avg_temp, "max_wind_speed")
        return self.table.read().select(*self.KEYS, *metric_columns)


def sliding_averages_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain five-minute averages per place, sliding every minute (smoother than 15-second windows)."""
    return SlidingAverages(spark, out_dir).catch_up(
        stream_recorded_topic(spark, data_dir)
    )


def current_conditions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest observation per place. Late or replayed messages never overwrite newer ones."""
    return CurrentConditions(spark, out_dir).catch_up(
        stream_recorded_topic(spark, data_dir)
    )


def province_minutes_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute province temperatures without overweighting frequently polled places."""
    return ProvinceMinuteStats(spark, out_dir).catch_up(
        stream_recorded_topic(spark, data_dir)
    )


def incremental_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap daily statistics per place from the archive once, then update them from the topic."""
    summary = DailySummary(spark, out_dir)
    summary.load_archive(read_table(spark, data_dir, "observations"))
    return summary.catch_up(stream_recorded_topic(spark, data_dir))
