import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skygauge.definitions import load_job_sql
from skygauge.operators.windows import Windowing, get_latest_revisions
from skygauge.plans.topic.lateness import late_window_corrections
from skygauge.schemas import WINDOW_KEY, WINDOW_STATS_SCHEMA
from skygauge.session import session_settings
from skygauge.sources.database import Database, DatabaseTable, KeyedDatabaseTable
from skygauge.sources.topics import FolderTopic, read_recorded_topic
from skygauge.streaming.consumer import (
    append_to,
    closed_windows_stream,
    consume_backlog,
    keyed_table,
    revision_table,
    start_consumer,
    upsert_into,
    window_averages_stream,
)
from skygauge.streaming.replay import replay
from skygauge.streaming.runtime import AVAILABLE_NOW_TRIGGER, await_termination
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import (
    START_S,
    frame,
    local_timestamp,
    message,
    record,
    utc_timestamp,
    write_tables,
)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def send(spark, topic):
    return lambda *records: topic.restore(frame(spark, "weather_messages", records))


@pytest.fixture
def consume(spark, topic, tmp_path):
    def run_consumer(sink, window_config=Windowing()):
        checkpoint = str(tmp_path / "checkpoint")
        records = topic.stream(spark, checkpoint, "earliest")
        await_termination(
            start_consumer(
                records, checkpoint, sink, window_config, AVAILABLE_NOW_TRIGGER
            )
        )

    return run_consumer


def expire_segment(topic, segment):
    shutil.rmtree(f"{topic.path}/segment={segment}")


def select_avg_temps(stats):
    return stats.select("window_start", "avg_temp")


def test_emits_revisions_and_drops_late_messages_per_micro_batch(spark, out_dir):
    batches = [
        [(0, 10.0), (14.999, 20.0), (15, 30.0)],
        [(5, 60.0), (105, 40.0)],
        # The watermark is now 75. Windows ending at or before it are closed.
        [(6, 99.0), (74.999, 99.0), (75, 50.0)],
        [(119.5, 20.0)],
        # The watermark has passed this event time, but not the end of its window.
        [(76, 70.0)],
    ]
    records = [
        message(*m, arrived=600 * n) for n, batch in enumerate(batches) for m in batch
    ]
    table = revision_table(spark, f"{out_dir}/stats")
    start_query = partial(start_consumer, sink=append_to(table))
    state_sizes = []

    def record_state_size(delivery, query):
        state_sizes.append(query.lastProgress.stateOperators[0].numRowsTotal)

    replay(
        frame(spark, "weather_messages", records),
        start_query,
        out_dir,
        after_each=record_state_size,
    )

    expected = [(0, 0, 15), (0, 15, 30), (1, 0, 30), (1, 105, 40)]
    expected += [(2, 75, 50), (3, 105, 30), (4, 75, 60)]
    assert_rows_equal(
        table.read().select("batch_id", "window_start", "avg_temp"),
        [
            (batch_id, local_timestamp(start_s), float(mean))
            for batch_id, start_s, mean in expected
        ],
    )
    assert state_sizes == [2, 3, 2, 2, 2]


def test_restart_restores_offsets_window_state_and_watermark(
    spark, topic, send, out_dir
):
    send(message(0, 10.0), message(100, 20.0))
    consume_backlog(spark, topic, out_dir)
    send(message(1, 99.0), message(101, 40.0))
    stats = consume_backlog(spark, topic, out_dir)
    assert_rows_equal(stats.select("avg_temp", "n_messages"), [(10.0, 1), (30.0, 2)])
    assert sorted(consume_backlog(spark, topic, out_dir).inputFiles()) == sorted(
        stats.inputFiles()
    )


def test_latest_starting_offset_applies_only_to_first_run(spark, topic, send, out_dir):
    send(message(0, 99.0))
    assert consume_backlog(spark, topic, out_dir, "latest").isEmpty()
    send(message(1, 10.0))
    consume_backlog(spark, topic, out_dir, "latest")
    send(message(2, 99.0))
    send(message(3, 20.0))
    for segment in topic.segments(spark)[:-1]:
        expire_segment(topic, segment)
    assert_rows_equal(
        select_avg_temps(consume_backlog(spark, topic, out_dir, "latest")),
        [(local_timestamp(0), 15.0)],
    )


def test_consumes_new_messages_after_all_segments_expire(spark, topic, out_dir):
    for temperature in (10.0, 30.0):
        topic.publish(frame(spark, "weather_messages", [message(0, temperature)]))
        stats = consume_backlog(spark, topic, out_dir, "latest")
        expire_segment(topic, *topic.segments(spark))
    assert_rows_equal(select_avg_temps(stats), [(local_timestamp(0), 30.0)])


def test_millisecond_timestamp_does_not_close_windows(spark, topic, send, out_dir):
    send(message(0, 10.0), message(0, epoch_s=START_S * 1000))
    consume_backlog(spark, topic, out_dir)
    send(message(1, 30.0))
    assert_rows_equal(
        select_avg_temps(consume_backlog(spark, topic, out_dir)),
        [(local_timestamp(0), 20.0)],
    )


@pytest.mark.parametrize(("max_ahead_s", "means"), [(None, [10.0, 99.0]), (60, [20.0])])
def test_max_ahead_filters_future_dated_messages(
    spark, send, consume, out_dir, max_ahead_s, means
):
    table = revision_table(spark, out_dir)
    for batch in (
        [message(60, 10.0), message(86_400, 99.0)],
        [message(61, 30.0, arrived=61)],
    ):
        send(*batch)
        consume(append_to(table), Windowing(max_ahead_s=max_ahead_s))
    assert_rows_equal(get_latest_revisions(table.read()).select("avg_temp"), zip(means))


def test_empty_batch_is_not_written(spark, send, consume, out_dir):
    send(record("made-up junk"))
    consume(append_to(revision_table(spark, out_dir)))
    assert not Path(out_dir).exists()


def test_small_batch_writes_single_file(spark, send, consume, out_dir):
    table = revision_table(spark, out_dir)
    send(*[message(0, city=f"Town {n}") for n in range(50)])
    consume(append_to(table))
    assert (table.read().count(), len(table.read().inputFiles())) == (50, 1)


def test_writes_averages_to_database_in_configured_time_zone(
    spark, send, consume, out_dir
):
    table = DatabaseTable(
        spark, Database.embedded(spark, out_dir), "weather_stats", WINDOW_STATS_SCHEMA
    )
    send(message(0, 10.0), message(59, 20.0, wind_speed=None))
    consume(append_to(table), Windowing(length_s=60, zone="Europe/Berlin"))
    assert_rows_equal(
        table.read(),
        [(utc_timestamp(3600), utc_timestamp(3660), "Alder", "North", 15.0, 4.0)],
    )


def test_job_uses_jdbc_url_from_session_config(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data", weather_messages=[message(0, 10.0), message(1)]
    )
    database = Database.embedded(spark, str(tmp_path / "database"))
    with session_settings(spark, {"spark.skygauge.jdbc.url": database.url}):
        for _ in range(2):
            stats = window_averages_stream(spark, data_dir, out_dir, table="averages")
    assert_rows_equal(select_avg_temps(stats), [(local_timestamp(0), 15.0)])
    assert spark.read.jdbc(database.url, "averages").count() == 1


def test_database_table_rejects_writes_from_another_checkpoint(spark, tmp_path):
    first_dir, second_dir = (
        write_tables(tmp_path / str(n), weather_messages=[message(15 * n, 10.0 * n)])
        for n in (1, 2)
    )
    database = Database.embedded(spark, str(tmp_path / "database"))
    with session_settings(spark, {"spark.skygauge.jdbc.url": database.url}):
        assert_rows_equal(
            select_avg_temps(window_averages_stream(spark, first_dir)),
            [(local_timestamp(15), 10.0)],
        )
        assert_rows_equal(
            select_avg_temps(window_averages_stream(spark, second_dir)),
            [(local_timestamp(30), 20.0)],
        )
        window_averages_stream(spark, first_dir, table="averages")
        with pytest.raises(ValueError, match="another checkpoint"):
            window_averages_stream(spark, second_dir, table="averages")


def test_corrections_backfill_late_data_dropped_by_watermark(
    spark, awkward_data, out_dir
):
    table = keyed_table(spark, f"{out_dir}/stats")
    start_query = partial(start_consumer, sink=upsert_into(table))
    replay(read_recorded_topic(spark, awkward_data), start_query, out_dir)
    corrections = late_window_corrections(spark, awkward_data)
    assert not corrections.isEmpty()
    table.upsert(corrections, WINDOW_KEY)
    assert_matches_sql(table.read(), load_job_sql(window_averages_stream), awkward_data)


@pytest.mark.parametrize("store", ["appended", "keyed", "keyed database"])
def test_retried_writes_cause_no_data_loss_or_duplicates(
    spark, send, consume, out_dir, store
):
    if store == "appended":
        table = revision_table(spark, out_dir)
    elif store == "keyed":
        table = keyed_table(spark, out_dir)
    else:
        table = KeyedDatabaseTable(
            spark, Database.embedded(spark, out_dir), "stats", WINDOW_STATS_SCHEMA
        )
    sink = append_to(table) if store == "appended" else upsert_into(table)

    def fail(batch, batch_id):
        raise OSError("the table is away")

    def write_then_fail(batch, batch_id):
        sink(batch, batch_id)
        fail(batch, batch_id)

    send(message(0, 10.0, city=None))
    consume(sink)
    send(message(1, 30.0, city=None), message(15, 5.0))
    for failing_sink in (fail, write_then_fail):
        with pytest.raises(StreamingQueryException, match="the table is away"):
            consume(failing_sink)
    consume(sink)

    stats = get_latest_revisions(table.read()) if store == "appended" else table.read()
    assert_rows_equal(
        select_avg_temps(stats),
        [(local_timestamp(0), 20.0), (local_timestamp(15), 5.0)],
    )


def test_open_windows_stay_in_checkpointed_state_until_closed(spark, tmp_path, out_dir):
    records = [message(0, 10.0), message(45, 20.0)]
    data_dir = write_tables(tmp_path / "earlier", weather_messages=records)
    assert_rows_equal(
        select_avg_temps(closed_windows_stream(spark, data_dir, out_dir)),
        [(local_timestamp(0), 10.0)],
    )

    records += [message(46, 40.0, arrived=600), message(90, arrived=600)]
    data_dir = write_tables(tmp_path / "later", weather_messages=records)
    closed_windows = closed_windows_stream(spark, data_dir, out_dir)
    assert_rows_equal(
        select_avg_temps(closed_windows),
        [(local_timestamp(0), 10.0), (local_timestamp(45), 30.0)],
    )


def test_streams_leave_session_config_unchanged(spark, topic, out_dir):
    original_conf = spark.conf.getAll
    consume_backlog(spark, topic, out_dir)
    assert spark.conf.getAll == original_conf
