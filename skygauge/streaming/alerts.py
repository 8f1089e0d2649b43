"""Streaming alerts for strong wind, reporting gaps and temperature anomalies."""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    stddev_samp,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from skygauge.functions.measures import FINITE, WIND_SPEED
from skygauge.functions.times import DAY, period_number, to_wall_clock
from skygauge.operators.joins import null_safe_join
from skygauge.operators.messages import decode_valid_messages
from skygauge.operators.observations import (
    filter_valid_timestamps,
    filter_valid_temperatures,
)
from skygauge.operators.spans import merge_spans, aggregate_slot_spans
from skygauge.schemas import PLACE_KEY, column_names
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Partitioning, read_table
from skygauge.sources.topics import stream_recorded_topic
from skygauge.streaming.view import AppendedView, FoldedView

# Session gap: four missed polls end a wind episode or start a reporting gap.
GAP_S = 120
STRONG_WIND_THRESHOLD = 29

MIN_BASELINE_SAMPLES = 10
MAX_Z_SCORE = 3.0

_SPAN_SCHEMA = "city string, province string, started_at timestamp, ended_at timestamp, n_messages bigint"


class _SpanView(FoldedView):
    """A table of time spans per place, partitioned by start date.

    Each batch appends its spans without reading existing data, however late its events are.
    Adjacent spans are merged on read, and the merge is persisted when their partition is compacted.
    """

    PEAKS: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, out_dir: str | None, gap_s: int, name: str):
        super().__init__(spark, out_dir)
        self.gap_s = gap_s
        partitioning = Partitioning(
            "day", period_number(unix_seconds("started_at"), DAY)
        )
        schema = ", ".join([_SPAN_SCHEMA, *(f"{peak} double" for peak in self.PEAKS)])
        self.table = SnapshotTable(
            spark, f"{self.out_dir}/{name}", schema, partitioning, self.joined
        )

    def joined(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, self.gap_s, self.PEAKS)

    def fold(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.add(updates_df, batch_id)


class WindEpisodes(_SpanView):
    """Episodes of wind speed at or above ``min_speed``. A late message can merge two episodes."""

    PEAKS = ("peak_wind_speed",)

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        gap_s: int = GAP_S,
        min_speed: float = STRONG_WIND_THRESHOLD,
    ):
        super().__init__(spark, out_dir, gap_s, "wind_alerts")
        self.strong = WIND_SPEED._replace(low=min_speed)

    def summarise(self, messages: DataFrame) -> DataFrame:
        strong_wind_df = messages.filter(self.strong.holds("wind_speed"))
        strong_wind_df = strong_wind_df.withColumnRenamed(
            "wind_speed", "peak_wind_speed"
        )
        return aggregate_slot_spans(strong_wind_df, self.gap_s, self.PEAKS)

    def read(self) -> DataFrame:
        bounds = [
            to_wall_clock(col(name)).alias(name) for name in ("started_at", "ended_at")
        ]
        return self.joined(self.table.read()).select(
            *PLACE_KEY, *bounds, "n_messages", *self.PEAKS
        )


class ReportingGaps(_SpanView):
    """Gaps longer than ``gap_s`` in a place's messages.

    Open gaps are measured against the latest event time across all places, so a gap is detected
    and grows without further messages from the affected place. Late messages shorten or remove it.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, gap_s: int = GAP_S
    ):
        super().__init__(spark, out_dir, gap_s, "silences")

    def summarise(self, messages: DataFrame) -> DataFrame:
        truncated_time = timestamp_seconds(unix_seconds("event_time"))
        return aggregate_slot_spans(
            messages.withColumn("event_time", truncated_time), self.gap_s
        )

    def read(self) -> DataFrame:
        spans = self.table.read()
        gap_end = coalesce("next_start", spans.select(F.max("ended_at")).scalar())
        silence_s = (unix_seconds(gap_end) - unix_seconds("ended_at")).alias(
            "silence_s"
        )
        silent_from = to_wall_clock(col("ended_at")).alias("silent_from")
        resumed_at = to_wall_clock(col("next_start")).alias("resumed_at")
        gaps_df = self.joined(spans).select(
            *PLACE_KEY, silent_from, resumed_at, silence_s
        )
        return gaps_df.filter(col("silence_s") > self.gap_s)


def compute_hourly_normals(observations: DataFrame) -> DataFrame:
    """Compute the temperature mean and standard deviation per place and hour of day.

    Groups with too few samples or zero variance are excluded.
    """
    is_usable = (count("*") >= MIN_BASELINE_SAMPLES) & (
        F.min("temperature") < F.max("temperature")
    )
    return (
        filter_valid_temperatures(observations)
        .groupBy(*PLACE_KEY, "hour_of_day")
        .agg(
            avg("temperature").alias("normal_temp"),
            stddev_samp("temperature").alias("sd_temp"),
            is_usable.alias("is_usable"),
        )
        .filter("is_usable")
        .drop("is_usable")
    )


class ZScoreOutliers(AppendedView):
    """Messages whose absolute temperature z-score for their place and hour exceeds ``max_z``."""

    TABLE = "alerts"
    SCHEMA = (
        "partition_id bigint, msg_offset bigint, city string, province string, "
        "event_time timestamp_ntz, temperature double, normal_temp double, sd_temp double, "
        "z_score double"
    )
    NORMALS = "city string, province string, hour_of_day int, normal_temp double, sd_temp double"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        max_z: float = MAX_Z_SCORE,
    ):
        super().__init__(spark, out_dir)
        self.max_z = max_z
        path = f"{self.out_dir}/normals"
        self.normals = SnapshotTable(
            spark, path, self.NORMALS, Partitioning.undivided()
        )

    def load_archive(self, observations: DataFrame) -> None:
        """Compute and store the normals. Existing ones are kept so that alerts stay comparable."""
        if not self.normals.exists():
            self.normals.replace(compute_hourly_normals(observations))

    def rows(self, records: DataFrame) -> DataFrame:
        if not self.normals.exists():
            raise ValueError(
                f"there are no normals in {self.out_dir} yet: load an archive first"
            )
        messages = filter_valid_timestamps(
            decode_valid_messages(records, (*PLACE_KEY, "temperature"))
        )
        valid_df = messages.filter(FINITE.holds("temperature"))
        z_score = try_divide(col("temperature") - col("normal_temp"), "sd_temp")
        return (
            null_safe_join(valid_df, self.normals.read(), [*PLACE_KEY, "hour_of_day"])
            .withColumns(
                {"z_score": z_score, "event_time": to_wall_clock(col("event_time"))}
            )
            .filter(F.abs("z_score") > self.max_z)
            .select(*column_names(self.SCHEMA))
        )


def wind_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per episode of strong wind at a place, rather than one per message."""
    return WindEpisodes(spark, out_dir).catch_up(stream_recorded_topic(spark, data_dir))


def silent_places_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a place misses several polls, and record when it resumes reporting."""
    return ReportingGaps(spark, out_dir).catch_up(
        stream_recorded_topic(spark, data_dir)
    )


def departures_from_normal_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_z: float = MAX_Z_SCORE,
) -> DataFrame:
    """Emit an alert per temperature outlier, using the historical normal for its place and hour."""
    alerts = ZScoreOutliers(spark, out_dir, max_z)
    alerts.load_archive(read_table(spark, data_dir, "observations"))
    return alerts.catch_up(stream_recorded_topic(spark, data_dir))
