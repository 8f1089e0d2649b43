"""Validate raw provider readings and convert them to publishable observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, isnull, lit, when

from skygauge.functions.measures import round_measure, whole_percent
from skygauge.functions.times import ntz_to_seconds
from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import with_province
from skygauge.schemas import MEASURES, PLACE_KEY


def classify_polls(
    polls: DataFrame, readings: DataFrame, feed_locations: DataFrame
) -> DataFrame:
    """Return one row per poll with ``n_expected``, ``n_received`` and a ``status``.

    Readings are matched to locations by position, so any count mismatch invalidates the whole poll.
    Only 'complete' polls are published; the other statuses are 'failed', 'empty' and 'mismatch'.
    """
    expected_counts = feed_locations.groupBy("feed_id").agg(
        count("*").alias("n_expected")
    )
    received_counts = readings.groupBy("poll_id").agg(count("*").alias("n_received"))
    status = (
        when(col("has_failed"), "failed")
        .when(col("n_received") == 0, "empty")
        .when(col("n_received") != col("n_expected"), "mismatch")
        .otherwise("complete")
    )
    flagged_polls = polls.withColumn("has_failed", col("error_text").isNotNull()).drop(
        "error_text"
    )
    return (
        null_safe_join(flagged_polls, expected_counts, ["feed_id"], "left")
        .join(received_counts, "poll_id", "left")
        .fillna(0, ["n_expected", "n_received"])
        .select(
            "poll_id",
            "feed_id",
            "polled_at",
            status.alias("status"),
            "n_expected",
            "n_received",
        )
    )


def reading_rejection_reason(is_listed: Column) -> Column:
    """Return the rejection reason for a reading from a complete poll, or null if it is valid.

    Implausible values are published as the provider reported them; downstream analyses filter them.
    """
    has_missing_measure = greatest(*[isnull(name) for name in MEASURES])
    return (
        when(col("error_text").isNotNull(), "provider_error")
        .when(~is_listed, "unknown_location")
        .when(has_missing_measure, "missing_measure")
        .when(whole_percent(col("humidity")).isNull(), "bad_humidity")
    )


def enrich_readings(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each reading's place names and its row-level rejection reason (``fault``), if any."""
    place_lookup = with_province(locations).select(
        "location_id", *PLACE_KEY, lit(True).alias("is_listed")
    )
    rejection_reason = reading_rejection_reason(col("is_listed").isNotNull()).alias(
        "fault"
    )
    enriched = null_safe_join(readings, place_lookup, ["location_id"], "left")
    return enriched.select(*readings.columns, *PLACE_KEY, rejection_reason)


def validate_readings(
    readings: DataFrame, classified_polls: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return every reading with its place, ``polled_at`` and rejection ``reason``, if any."""
    reason = (
        when(col("status").isNull(), "unknown_poll")
        .when(col("status") != "complete", "incomplete_poll")
        .otherwise(col("fault"))
    )
    joined = null_safe_join(
        readings,
        classified_polls.select("poll_id", "polled_at", "status"),
        ["poll_id"],
        "left",
    )
    return enrich_readings(joined, locations).select(
        "poll_id",
        "location_id",
        *PLACE_KEY,
        *MEASURES,
        "polled_at",
        reason.alias("reason"),
    )


def get_accepted_observations(validated_readings: DataFrame) -> DataFrame:
    """Convert readings with a null ``reason`` to rounded observations timestamped at poll time."""
    return validated_readings.filter(col("reason").isNull()).select(
        *PLACE_KEY,
        round_measure(col("temperature")).alias("temperature"),
        whole_percent(col("humidity")).alias("humidity"),
        round_measure(col("wind_speed")).alias("wind_speed"),
        ntz_to_seconds(col("polled_at")).alias("epoch_s"),
    )
