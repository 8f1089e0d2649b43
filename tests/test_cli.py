"""CLI tests, run in the test Spark session with stubbed provider responses."""

import json
import signal
import threading
import time

import pytest

from skygauge.catalog import JOBS, VIEWS
from skygauge.cli import build_parser, main
from skygauge.schemas import WINDOW_STATS_SCHEMA
from skygauge.sources.database import Database, DatabaseTable
from skygauge.sources.provider import VARIABLES
from skygauge.sources.topics import FolderTopic
from tests.comparison import assert_rows_equal
from tests.rows import (
    frame,
    local_timestamp,
    location,
    message,
    make_observation,
    record,
    make_stats_row,
    utc_timestamp,
    write_tables,
)


@pytest.fixture
def skygauge(spark):
    handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    yield lambda command: main(command.split())
    for signum, handler in handlers.items():
        signal.signal(signum, handler)


@pytest.fixture
def saved(spark, skygauge, tmp_path):
    def run_and_read_result(command):
        skygauge(f"{command} --save {tmp_path}/result")
        return spark.read.parquet(f"{tmp_path}/result")

    return run_and_read_result


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def provider_url(tmp_path):
    """Return a file URL to a stub response for one coordinate. The request goes in the URL fragment."""
    path = tmp_path / "answer.json"
    path.write_text(
        json.dumps({"current": dict(zip(VARIABLES, (28.125, 79.9, 3.375)))})
    )
    return f"{path.as_uri()}#"


@pytest.mark.parametrize("job", JOBS)
def test_job_help_includes_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args(["run", job.__name__, "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_job_accepts_parameters_as_cli_options(saved, tmp_path):
    rows = [
        make_stats_row(0, 10.0),
        make_stats_row(15, 20.0),
        make_stats_row(3600, 7.0),
    ]
    data_dir = write_tables(tmp_path / "data", weather_stats=rows)
    result = saved(
        f"run downsample_old_stats {data_dir} --cutoff {local_timestamp(3600).isoformat()}"
    )
    assert_rows_equal(
        result.select("resolution", "avg_temp"), [("hour", 15.0), ("window", 7.0)]
    )


def test_reads_options_from_config_file(tmp_path):
    config_file = tmp_path / "consumer.conf"
    config_file.write_text(
        "# Made up\n--kafka broker.invalid:9092\n--table-dir 'my table'\n"
    )
    args = build_parser().parse_args(
        ["consume", f"@{config_file}", "--checkpoint", "here"]
    )
    assert (args.kafka, args.table_dir, args.start) == (
        "broker.invalid:9092",
        "my table",
        "latest",
    )


def test_serve_polls_provider_and_writes_to_database(
    spark, skygauge, topic, provider_url, tmp_path
):
    (tmp_path / "list.json").write_text(json.dumps([location(1)]))
    database = Database.embedded(spark, str(tmp_path / "database"))
    skygauge(
        f"serve --locations {tmp_path}/list.json --provider-url {provider_url} --polls 1 "
        f"--poller-dir {tmp_path}/poller --topic-dir {topic.path} "
        f"--jdbc-url {database.url} --checkpoint {tmp_path}/checkpoint"
    )
    stats = DatabaseTable(spark, database, "weather_stats", WINDOW_STATS_SCHEMA).read()
    assert_rows_equal(
        stats.drop("window_start", "window_end"), [("Town 1", "North", 28.12, 3.38)]
    )


def test_poll_exits_with_error_message_on_empty_location_list(
    skygauge, topic, tmp_path
):
    (tmp_path / "list.json").write_text("[]")
    with pytest.raises(SystemExit, match="the location list is empty"):
        skygauge(
            f"poll --locations {tmp_path}/list.json --provider-url https://provider.invalid "
            f"--poller-dir {tmp_path}/poller --topic-dir {topic.path}"
        )


def test_lookup_returns_result_for_every_feed(saved, provider_url, tmp_path):
    feed_locations = [(feed_id, 0, 1) for feed_id in (1, 2)]
    data_dir = write_tables(
        tmp_path / "data", locations=[location(1)], feed_locations=feed_locations
    )
    result = saved(f"lookup {data_dir} --provider-url {provider_url}")
    assert_rows_equal(
        result.select("feed_id", "temperature"), [(1, 28.125), (2, 28.125)]
    )


def test_read_returns_rows_upserted_by_consumer(spark, skygauge, saved, topic, out_dir):
    for seconds, temperature in [(0, 10.0), (59, 20.0)]:
        topic.restore(frame(spark, "weather_messages", [message(seconds, temperature)]))
        skygauge(
            f"consume --topic-dir {topic.path} --table-dir {out_dir}/stats --upsert --zone UTC "
            f"--checkpoint {out_dir}/checkpoint --window-s 60 --start earliest --catch-up"
        )
    assert_rows_equal(
        saved(f"read {out_dir}/stats"),
        [(utc_timestamp(0), utc_timestamp(60), "Alder", "North", 15.0, 4.0)],
    )


def test_sigterm_stops_idle_consumer(spark, skygauge, topic, out_dir):
    def terminate_once_started():
        while not spark.streams.active:
            time.sleep(0.1)
        time.sleep(2)
        signal.pthread_kill(threading.main_thread().ident, signal.SIGTERM)

    threading.Thread(target=terminate_once_started, daemon=True).start()
    with pytest.raises(SystemExit, match="130"):
        skygauge(
            f"consume --topic-dir {topic.path} --table-dir {out_dir}/stats "
            f"--checkpoint {out_dir}/checkpoint"
        )
    assert not spark.streams.active


@pytest.mark.parametrize("view", VIEWS)
def test_view_supports_follow_and_show_commands(
    spark, skygauge, saved, topic, tmp_path, view
):
    records = [message(0, 45.0, wind_speed=50.0), message(500), record("made-up junk")]
    topic.restore(frame(spark, "weather_messages", records))
    options = f"--topic-dir {topic.path} --out-dir {tmp_path}/view --catch-up"
    if hasattr(VIEWS[view], "load_archive"):
        archive = [make_observation(n, 20.0 + n % 2) for n in range(10)]
        options += f" --archive {write_tables(tmp_path / 'data', observations=archive)}"
    skygauge(f"follow {view} {options}")
    assert not saved(f"show {view} --out-dir {tmp_path}/view").isEmpty()


def test_batch_job_reads_streaming_archive_output(
    spark, skygauge, saved, topic, out_dir
):
    topic.restore(
        frame(spark, "weather_messages", [message(0, 36.0), message(86_400, 38.0)])
    )
    skygauge(f"follow archive --topic-dir {topic.path} --out-dir {out_dir} --catch-up")
    assert_rows_equal(
        saved(f"run heat_spells {out_dir}").select("n_days", "peak_temp"), [(2, 38.0)]
    )


def test_future_dated_messages_are_dead_lettered(
    spark, skygauge, saved, topic, out_dir
):
    topic.restore(
        frame(spark, "weather_messages", [message(60), message(61), record("junk")])
    )
    command = (
        f"consume --topic-dir {topic.path} --table-dir {out_dir}/stats --max-ahead-s 60 "
        f"--checkpoint {out_dir}/checkpoint --start earliest --catch-up"
    )
    with pytest.raises(SystemExit, match="--dead-letter-dir"):
        skygauge(command)
    skygauge(f"{command} --dead-letter-dir {out_dir}/dead")
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/stats").select("n_messages"), [(1,)]
    )
    dead_letters = saved(f"show dead-letters --out-dir {out_dir}/dead")
    assert_rows_equal(dead_letters.select("reason"), [("ahead",), ("unreadable",)])


def test_export_filters_by_since_date(saved, tmp_path):
    stats = [make_stats_row(17 * 3600 - 15, 1.0), make_stats_row(17 * 3600, 2.0)]
    data_dir = write_tables(tmp_path / "data", weather_stats=stats)
    exported = saved(f"run stats_to_database {data_dir} --since 2024-01-02")
    assert_rows_equal(exported.select("avg_temp"), [(2.0,)])
