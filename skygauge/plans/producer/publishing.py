"""Batch producer that publishes recorded provider readings as messages on a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from skygauge.operators.messages import decode, encode
from skygauge.operators.readings import (
    get_accepted_observations,
    classify_polls,
    enrich_readings,
    validate_readings,
)
from skygauge.schemas import MEASURES, PLACE_KEY
from skygauge.sources.tables import read_tables
from skygauge.sources.topics import FolderTopic, Topic
from skygauge.workspace import new_scratch_path, scratch_folder, materialise


def read_classified_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polls in ``data_dir`` and assign each a status."""
    return classify_polls(
        *read_tables(spark, data_dir, "polls", "readings", "feed_locations")
    )


def _read_validated_readings(
    spark: SparkSession, data_dir: str, classified_polls: DataFrame
) -> DataFrame:
    readings, locations = read_tables(spark, data_dir, "readings", "locations")
    return validate_readings(readings, classified_polls, locations)


def get_rejected_readings(validated_readings: DataFrame) -> DataFrame:
    """Return the rejected readings with their raw values and rejection ``reason``."""
    rejected = validated_readings.filter(col("reason").isNotNull())
    return rejected.select("poll_id", "location_id", *MEASURES, "reason")


def compute_poll_outcomes(
    classified_polls: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count rejected and sent readings per complete poll. Both counts are zero for other polls."""
    is_complete = col("status") == "complete"
    n_rejected = zeroifnull("count")
    return classified_polls.join(
        rejected.groupBy("poll_id").count(), "poll_id", "left"
    ).select(
        *classified_polls.drop("polled_at").columns,
        when(is_complete, n_rejected).otherwise(0).alias("n_rejected"),
        when(is_complete, col("n_received") - n_rejected).otherwise(0).alias("n_sent"),
    )


def publish_recorded_polls(
    spark: SparkSession, data_dir: str, topic: Topic, out_dir: str
) -> None:
    """Publish the valid readings of all complete polls and quarantine the rest.

    Writes the ``rejected_readings`` and ``poll_outcomes`` tables to ``out_dir``. The quarantine
    table is written first, so a rerun into the same directory fails before publishing duplicates.
    """
    with scratch_folder(spark, "publishing") as scratch_dir:
        classified_polls = materialise(
            read_classified_polls(spark, data_dir), f"{scratch_dir}/polls"
        )
        validated_readings = materialise(
            _read_validated_readings(spark, data_dir, classified_polls),
            f"{scratch_dir}/readings",
        )
        rejected = materialise(
            get_rejected_readings(validated_readings), f"{out_dir}/rejected_readings"
        )
        topic.publish(encode(get_accepted_observations(validated_readings)))
        materialise(
            compute_poll_outcomes(classified_polls, rejected),
            f"{out_dir}/poll_outcomes",
        )


def read_published_observations(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read and decode the observations on ``topic``. Producer timestamps are in whole seconds."""
    epoch_s = col("epoch_s").cast("bigint").alias("epoch_s")
    return decode(topic.read(spark)).select(*PLACE_KEY, *MEASURES, epoch_s)


def publish_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish recorded provider readings to a topic as JSON messages and return what was sent."""
    out_dir = out_dir or new_scratch_path(spark, "producer")
    topic = FolderTopic(f"{out_dir}/topic")
    publish_recorded_polls(spark, data_dir, topic, out_dir)
    return read_published_observations(spark, topic)


def rejected_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected reading with its reason, so data loss can be queried."""
    out_dir = out_dir or new_scratch_path(spark, "quarantine")
    validated_readings = _read_validated_readings(
        spark, data_dir, read_classified_polls(spark, data_dir)
    )
    return materialise(
        get_rejected_readings(validated_readings), f"{out_dir}/rejected_readings"
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's status and its counts of expected, received, rejected and sent readings."""
    enriched_readings = enrich_readings(
        *read_tables(spark, data_dir, "readings", "locations")
    )
    return compute_poll_outcomes(
        read_classified_polls(spark, data_dir), enriched_readings.dropna(subset="fault")
    )
