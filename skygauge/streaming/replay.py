"""Replay a recorded topic into a running query, batched by original arrival time.

A topic read as a single batch has no late messages. Replaying it as separate deliveries shows how
the watermark affects real traffic.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skygauge.functions.times import ntz_period_number
from skygauge.sources.topics import DELIVERY_INTERVAL_S, FolderTopic
from skygauge.streaming.runtime import checkpoint_path, running


def deliver(
    records_df: DataFrame, topic: FolderTopic, delivery_s: int
) -> Iterator[DataFrame]:
    """Publish ``records_df`` to ``topic`` one ``appended_at`` period at a time, yielding each delivery.

    Records are partitioned in a single pass without a shuffle. Periods already on the topic are
    skipped, so an interrupted replay can be resumed.
    """
    spark = records_df.sparkSession
    period = ntz_period_number(col("appended_at"), delivery_s)
    if delivered_periods := topic.segments(spark):
        records_df = records_df.filter(period > delivered_periods[-1])
    staging_path = topic.draft_path(spark)
    records_df.withColumn("period", period).write.partitionBy("period").parquet(
        str(staging_path)
    )
    for period_number in sorted(map(int, staging_path.suffixes("period="))):
        segment_path = topic.add_segment(
            spark, staging_path / f"period={period_number}", period_number
        )
        yield spark.read.schema(records_df.schema).parquet(str(segment_path))


def replay(
    records_df: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    out_dir: str,
    delivery_s: int = DELIVERY_INTERVAL_S,
    after_each: Callable[
        [DataFrame, StreamingQuery], None
    ] = lambda delivery_df, query: None,
) -> None:
    """Run ``start_query(stream_df, checkpoint)`` and feed it ``records_df``, one full delivery at a time."""
    topic = FolderTopic(f"{out_dir}/topic")
    checkpoint = checkpoint_path(out_dir)
    stream_df = topic.stream(records_df.sparkSession, checkpoint, "earliest")
    with running(start_query(stream_df, checkpoint)) as query:
        query.processAllAvailable()
        for delivery_df in deliver(records_df, topic, delivery_s):
            query.processAllAvailable()
            after_each(delivery_df, query)
