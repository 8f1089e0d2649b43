import json
import os

from pyspark.sql.functions import lit, timestamp_seconds

from skygauge.operators.messages import encode
from skygauge.sources.topics import (
    FolderTopic,
    KafkaTopic,
    to_topic_records,
    stream_recorded_topic,
)
from skygauge.streaming.consumer import consume_backlog, window_averages_stream
from skygauge.streaming.replay import deliver
from skygauge.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    await_termination,
    start_foreach_batch,
)
from tests.comparison import assert_rows_equal
from tests.fake_kafka import FakeKafka
from tests.rows import START_S, frame, message, make_observation, utc_timestamp


def test_published_messages_have_null_keys_and_unique_partition_offsets(spark, out_dir):
    topic = FolderTopic(out_dir)
    assert topic.read(spark).isEmpty()
    for _ in range(2):
        topic.publish(frame(spark, "msg_value binary", [(b"{}",)] * 20))
    records = topic.read(spark)
    assert records.dtypes == frame(spark, "weather_messages", []).dtypes
    assert records.select("partition_id", "msg_offset").distinct().count() == 40
    assert_rows_equal(
        records.select("topic", "msg_key").distinct(), [("weather_data", None)]
    )


def test_replay_is_ordered_and_resumable(spark, out_dir):
    arrivals = (1900, 0, 599.999, 600)
    records = frame(
        spark, "weather_messages", [message(0, arrived=arrival) for arrival in arrivals]
    )
    topic = FolderTopic(out_dir)
    assert next(deliver(records, topic, 600)).count() == topic.read(spark).count() == 2
    remaining_arrivals = [
        batch.first().appended_at for batch in deliver(records, topic, 600)
    ]
    assert remaining_arrivals == [utc_timestamp(600), utc_timestamp(1900)]
    assert topic.read(spark).count() == 4


def test_recorded_topic_can_be_a_folder_of_parquet_files(spark, tmp_path):
    records = frame(spark, "weather_messages", [message(0, 10.0), message(1, 30.0)])
    records.repartition(2).write.parquet(str(tmp_path / "weather_messages.parquet"))
    assert_rows_equal(
        window_averages_stream(spark, str(tmp_path)).select("avg_temp"), [(20.0,)]
    )


def test_large_recording_streams_in_micro_batches_regardless_of_file_age(
    spark, tmp_path, out_dir
):
    table_path = tmp_path / "weather_messages.parquet"
    recording = frame(spark, "weather_messages", map(message, range(9)))
    recording.coalesce(1).write.option("maxRecordsPerFile", 3).parquet(str(table_path))
    os.utime(next(table_path.glob("*.parquet")), (START_S, START_S))
    batch_sizes = []
    records = stream_recorded_topic(spark, str(tmp_path), bytes_per_core=1)
    await_termination(
        start_foreach_batch(
            records,
            lambda batch, _: batch_sizes.append(batch.count()),
            out_dir,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 9)


def test_observations_reach_the_consumer_through_the_kafka_connector(
    spark, tmp_path, out_dir
):
    spark.dataSource.register(FakeKafka)
    options = {"folder": str(tmp_path)}
    topic = KafkaTopic(
        "broker.invalid:9092", options=options, connector=FakeKafka.name()
    )
    topic.publish(
        encode(
            frame(
                spark, "observations", [make_observation(0, 10.0), make_observation(1)]
            )
        )
    )

    assert_rows_equal(
        topic.read(spark).select("topic", "msg_key"), [("weather_data", None)] * 2
    )
    assert_rows_equal(
        consume_backlog(spark, topic, out_dir).select("avg_temp"), [(15.0,)]
    )
    connector_options = json.loads((tmp_path / "options.json").read_text())
    assert connector_options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert connector_options["startingoffsets"] == "earliest"


def test_converts_kafka_rows_to_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_df = frame(spark, schema, [(None, b"{}", "weather_data", 3, 2**33)])
    records = to_topic_records(
        kafka_df.withColumn("timestamp", timestamp_seconds(lit(START_S)))
    )
    assert records.dtypes == frame(spark, "weather_messages", []).dtypes
    assert_rows_equal(
        records, [(2**33, 3, "weather_data", None, b"{}", utc_timestamp(0))]
    )


def test_kafka_fail_on_data_loss_defaults_to_false_and_can_be_overridden():
    options = KafkaTopic("broker.invalid:9092").read_options("latest")
    assert options["subscribe"] == "weather_data"
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    strict_topic = KafkaTopic("broker.invalid:9092", options={"failOnDataLoss": "true"})
    assert strict_topic.read_options("earliest")["failOnDataLoss"] == "true"
