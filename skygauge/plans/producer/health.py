"""How the feeds are doing. A lost or skipped poll is never made up, so each is a hole in time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    median,
    regexp_replace,
    regr_slope,
    when,
)

from skygauge.functions.times import MINUTE, ntz_to_micros, ntz_to_millis
from skygauge.operators.joins import null_safe_join
from skygauge.operators.sequences import (
    assign_balanced_blocks,
    with_row_number,
    find_runs,
    with_adjacent_rows,
)
from skygauge.operators.windows import Windowing
from skygauge.plans.producer.publishing import read_classified_polls
from skygauge.sources.tables import read_table, read_tables
from skygauge.workspace import stage

_FEED_KEY = ["feed_id"]
_POLL_ORDER = ["polled_at", "poll_id"]

_STATUS_CODE_PATTERN = (
    r"(?:^|(?:status|code|error|http(?:/[0-9.]+)?)\W{1,3})[1-5][0-9]{2}\b"
)
_ID_OR_NUMBER_PATTERN = r"[0-9a-f]{8}[0-9a-f-]*|[0-9]+(?:\.[0-9]+)?"


def _assign_poll_blocks(polls: DataFrame) -> DataFrame:
    return assign_balanced_blocks(polls, ntz_to_micros(col("polled_at")))


def find_outages(judged: DataFrame) -> DataFrame:
    """One row per run of a feed's polls that were not complete. A pause does not end a run."""
    polls = judged.select(
        *_FEED_KEY,
        *_POLL_ORDER,
        (col("status") != "complete").alias("is_lost"),
        (col("status") == "failed").cast("int").alias("n_errors"),
    )
    block, is_lost = col("block"), col("is_lost")
    lost = find_runs(
        _assign_poll_blocks(polls),
        _FEED_KEY,
        _POLL_ORDER,
        block,
        "is_lost",
        ["n_errors"],
        is_lost,
    )
    return lost.select(
        *_FEED_KEY,
        col("first.poll_id").alias("first_poll_id"),
        col("first.polled_at").alias("started_at"),
        col("n_rows").alias("n_polls"),
        "n_errors",
        col("following.polled_at").alias("recovered_at"),
    )


def compute_poll_cadence(polls: DataFrame, pause_s: int) -> DataFrame:
    """Per feed, the time between its polls. An interval of more than ``pause_s`` is a pause."""
    calls = _assign_poll_blocks(polls.select(*_FEED_KEY, *_POLL_ORDER))
    linked = with_adjacent_rows(calls, _FEED_KEY, _POLL_ORDER, col("block"))
    interval_ms = ntz_to_millis(col("polled_at")) - ntz_to_millis(
        col("previous.polled_at")
    )
    interval_s = col("interval_s")
    return (
        linked.withColumn("interval_s", interval_ms / 1000)
        .groupBy(*_FEED_KEY)
        .agg(
            count("*").alias("n_polls"),
            F.max("polled_at").alias("last_polled_at"),
            avg(when(interval_s <= pause_s, interval_s)).alias("usual_interval_s"),
            F.max(interval_s).alias("longest_interval_s"),
            count_if(interval_s > pause_s).alias("n_pauses"),
        )
    )


def estimate_clock_offsets(
    polls: DataFrame, delay_s: int, n_peers: int = 64
) -> DataFrame:
    """Per feed, how far its clock is from the usual one, and how far behind the leading one.

    Poll ids rise as the calls come in, so the stamps of ``n_peers`` successive polls should lie on
    one line. The watermark follows the leading clock, and drops the messages of any feed that
    trails that by ``delay_s``. Of two clocks so far apart, the one at fault is 'ahead' or 'behind'.
    A feed that loses messages though its own clock is right is 'overtaken'. A feed that never
    polled among others is 'unknown'.
    """
    stamp = col("stamp_us")
    number = col("number") % n_peers
    peers = Window.partitionBy(floor(col("number") / n_peers))
    has_peers = F.min("feed_id").over(peers) < F.max("feed_id").over(peers)
    feeds = stage(
        with_row_number(polls, "poll_id")
        .withColumn("stamp_us", ntz_to_micros(col("polled_at")))
        .withColumn("stamp_us", stamp - F.min(stamp).over(peers))
        .withColumn("stamp_us", stamp - regr_slope(stamp, number).over(peers) * number)
        .withColumn("offset_us", when(has_peers, stamp - median(stamp).over(peers)))
        .groupBy(*_FEED_KEY)
        .agg(count("*").alias("n_polls"), (avg("offset_us") / 1e6).alias("offset_s")),
        "clocks",
    )
    offset_s = col("offset_s")
    behind_s = feeds.select(F.max(offset_s)).scalar() - offset_s
    ahead_s = offset_s - feeds.select(F.min(offset_s)).scalar()
    status = (
        when(offset_s.isNull(), "unknown")
        .when((ahead_s >= delay_s) & (offset_s >= delay_s / 2), "ahead")
        .when((behind_s >= delay_s) & (offset_s <= -delay_s / 2), "behind")
        .when(behind_s >= delay_s, "overtaken")
        .otherwise("ok")
    )
    return feeds.select("*", behind_s.alias("behind_leader_s"), status.alias("status"))


def error_kind(text: Column) -> Column:
    """An error text with its status code, but without other numbers, ids and quoted web pages."""
    without_pages = regexp_replace(text, r"(?is)<(!doctype|html).*", "<page>")
    masked = regexp_replace(
        without_pages, f"(?i)({_STATUS_CODE_PATTERN})|{_ID_OR_NUMBER_PATTERN}", "$1#"
    )
    return regexp_replace(masked, "([0-9])#", "$1")


def summarise_errors(polls: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per kind of error, of a whole 'poll' or of one 'reading', with its extent."""

    def errors_per_poll(rows: DataFrame, scope: str) -> DataFrame:
        kind = error_kind(col("error_text")).alias("error_kind")
        counts = rows.dropna(subset="error_text").groupBy("poll_id", kind).count()
        return counts.withColumn("scope", lit(scope))

    errors = errors_per_poll(polls, "poll").unionByName(
        errors_per_poll(readings, "reading")
    )
    return (
        null_safe_join(errors, polls, ["poll_id"], "left")
        .groupBy("scope", "error_kind")
        .agg(
            F.sum("count").alias("n_errors"),
            count_distinct("feed_id").alias("n_feeds"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's stretches of failed or incomplete polls, and when it recovered."""
    return find_outages(read_classified_polls(spark, data_dir))


def feed_cadence(
    spark: SparkSession, data_dir: str, pause_s: int = MINUTE
) -> DataFrame:
    """Measure how regularly each feed polls. A stopped feed leaves no failed poll to be found."""
    return compute_poll_cadence(read_table(spark, data_dir, "polls"), pause_s)


def feed_clock_offsets(
    spark: SparkSession, data_dir: str, delay_s: int = Windowing.delay_s
) -> DataFrame:
    """Find the feeds whose clocks are so far off that the consumer's watermark drops messages."""
    return estimate_clock_offsets(read_table(spark, data_dir, "polls"), delay_s)


def provider_error_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the provider's errors by kind, to tell rate limits from timeouts and outages."""
    return summarise_errors(*read_tables(spark, data_dir, "polls", "readings"))
