"""Run the producer and consumer together. They communicate only through the topic."""

from pyspark.sql import DataFrame, SparkSession

from skygauge.operators.windows import Windowing
from skygauge.plans.producer.publishing import publish_recorded_polls
from skygauge.schemas import STATS_COLUMNS
from skygauge.sources.topics import FolderTopic
from skygauge.streaming.consumer import consume_backlog, start_consumer
from skygauge.streaming.polling import POLL_INTERVAL_S, Poller
from skygauge.streaming.runtime import Sink, running
from skygauge.workspace import new_scratch_path


def serve(
    poller: Poller,
    sink: Sink,
    checkpoint: str,
    window_config: Windowing = Windowing(),
    interval_s: float = POLL_INTERVAL_S,
    n_polls: int | None = None,
) -> None:
    """Run the live pipeline: ``poller`` publishes to its topic while a consumer writes to ``sink``.

    The consumer resolves its starting offsets before the first poll, so that poll is not missed.
    If either job fails, or the caller is interrupted, both are stopped.
    """
    records_df = poller.topic.stream(
        poller.locations.sparkSession, checkpoint, "latest"
    )
    with running(
        start_consumer(records_df, checkpoint, sink, window_config)
    ) as consumer:
        consumer.processAllAvailable()
        poller.run(interval_s, n_polls, alongside=consumer)
        consumer.processAllAvailable()


def readings_to_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish recorded provider responses to a topic, consume it and return the window averages."""
    out_dir = out_dir or new_scratch_path(spark, "system")
    topic = FolderTopic(f"{out_dir}/topic")
    publish_recorded_polls(spark, data_dir, topic, f"{out_dir}/producer")
    return consume_backlog(spark, topic, f"{out_dir}/consumer").select(*STATS_COLUMNS)
