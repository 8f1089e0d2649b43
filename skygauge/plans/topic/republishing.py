"""Replay the archive into a topic to bootstrap a new deployment or let a consumer reprocess it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from skygauge.functions.times import is_valid_epoch
from skygauge.operators.messages import decode, encode
from skygauge.schemas import OBSERVATION_COLUMNS
from skygauge.sources.tables import read_table
from skygauge.sources.topics import FolderTopic, Topic
from skygauge.workspace import new_scratch_path, materialise

log = logging.getLogger(__name__)


def republish(observations: DataFrame, topic: Topic) -> None:
    """Publish the observations that have a valid timestamp.

    An invalid timestamp could advance the watermark past every open window.
    """
    topic.publish(encode(observations.filter(is_valid_epoch(col("epoch_s")))))


def summarise_republish(observations: DataFrame) -> DataFrame:
    """Return one row with the number of observations that ``republish`` sends and skips."""
    n_sent = count_if(is_valid_epoch(col("epoch_s")))
    return observations.agg(
        n_sent.alias("n_sent"), (count("*") - n_sent).alias("n_left_out")
    )


def republish_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the archive into a topic and return each payload with its decoded fields."""
    out_dir = out_dir or new_scratch_path(spark, "republished")
    topic = FolderTopic(f"{out_dir}/topic")
    archive = read_table(spark, data_dir, "observations")
    republish(archive, topic)
    report = materialise(
        summarise_republish(archive),
        f"{out_dir}/reports/segment={topic.segments(spark)[-1]}",
    )
    log.info("sent %d observations and left out %d", *report.first())
    payload = col("msg_value").cast("string").alias("message_text")
    return decode(topic.read(spark)).select("topic", payload, *OBSERVATION_COLUMNS)
