"""Tests for location lists, lookups and polling, using fake providers and URLs."""

import json
from collections import Counter
from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, StreamingQueryException

from skygauge.definitions import load_job_sql
from skygauge.operators.lookup import RequestLimits, fetch_current_conditions
from skygauge.plans.producer import publishing
from skygauge.plans.producer.health import estimate_clock_offsets
from skygauge.plans.producer.shared_lookup import fetch_feed_conditions
from skygauge.sources.location_lists import LocationListError
from skygauge.sources.provider import VARIABLES, HttpProvider, Request
from skygauge.sources.tables import read_table
from skygauge.sources.topics import FolderTopic
from skygauge.streaming.consumer import append_to, revision_table
from skygauge.streaming.polling import Poller, load_pollable_locations
from skygauge.streaming.service import serve
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import NAN, START_S, frame, local_timestamp, location, utc_timestamp

CITY_ENTRIES = [
    {"city": "Alder", "admin_name": "North", "lat": "28.125", "lng": "105.25"},
    {"city": "Bến Mây", "admin_name": None, "lat": " 10.25 ", "lng": 106.5},
    {"city": "Cedar", "admin_name": "North", "lat": "n/a", "lng": "105.0"},
]


@pytest.fixture
def make_poller(spark, tmp_path, out_dir):
    def create_poller(provider):
        path = tmp_path / "locations.json"
        path.write_text(
            json.dumps(CITY_ENTRIES, indent=2, ensure_ascii=False), encoding="utf-8"
        )
        locations = load_pollable_locations(spark, str(path), out_dir)
        topic = FolderTopic(str(tmp_path / "topic"))
        limits = RequestLimits(size=1, concurrency=2, retry_after_s=0)
        return Poller(
            locations,
            provider,
            topic,
            out_dir,
            limits,
            lambda n: START_S + 30 * n + 0.9,
        )

    return create_poller


def test_every_reading_is_published_or_rejected(spark, awkward_data, out_dir):
    published = publishing.publish_observations(spark, awkward_data, out_dir)
    for report in (publishing.rejected_readings, publishing.poll_outcomes):
        stored = spark.read.parquet(f"{out_dir}/{report.__name__}")
        assert_matches_sql(stored, load_job_sql(report), awkward_data)
    n_rejected = spark.read.parquet(f"{out_dir}/rejected_readings").count()
    assert (
        published.count() + n_rejected
        == read_table(spark, awkward_data, "readings").count()
    )

    with pytest.raises(AnalysisException, match="already exists"):
        publishing.publish_observations(spark, awkward_data, out_dir)
    assert FolderTopic(f"{out_dir}/topic").read(spark).count() == published.count()


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (["[]"], "is empty"),
        ([json.dumps(CITY_ENTRIES[2:])], "no location has usable coordinates"),
        ([json.dumps(CITY_ENTRIES[0])], "not a JSON array"),
        ([json.dumps(CITY_ENTRIES), json.dumps(CITY_ENTRIES)[:-1]], "not a JSON array"),
        ([json.dumps(CITY_ENTRIES), ""], "not a JSON array"),
    ],
)
def test_invalid_location_list_raises(spark, tmp_path, out_dir, texts, complaint):
    folder = tmp_path / "lists"
    folder.mkdir()
    for index, text in enumerate(texts):
        (folder / f"{index}.json").write_text(text)
    with pytest.raises(LocationListError, match=complaint):
        load_pollable_locations(spark, str(folder), out_dir)


def test_detects_clock_skew_relative_to_other_feeds(spark):
    offsets_s = {3: -90, 11: 45, 12: 10}
    polls = [
        (n, n % 21, utc_timestamp(n / 10 + offsets_s.get(n % 21, 0)))
        for n in range(2048)
    ]
    result = estimate_clock_offsets(frame(spark, "polls", polls), delay_s=30)
    for feed in result.collect():
        assert feed.offset_s == pytest.approx(offsets_s.get(feed.feed_id, 0), abs=1)
    skewed_feeds = result.filter("status != 'overtaken'").select("feed_id", "status")
    assert_rows_equal(skewed_feeds, [(3, "behind"), (11, "ahead")])


def test_each_coordinate_is_requested_once_in_bounded_batches(spark, tmp_path):
    def provider(request):
        Path(tmp_path, uuid4().hex).write_text(json.dumps(list(request.lats)))
        return [(lat, 50, 1) for lat in request.lats]

    locations = [location(n, lat=n % 25) for n in range(50)]
    locations += [location(50, "n/a"), location(51, 80)]
    feed_locations = [(feed, n, n) for feed in (1, 2) for n in [*range(51), 99]]
    conditions = fetch_feed_conditions(
        frame(spark, "feed_locations", feed_locations),
        frame(spark, "locations", locations),
        provider,
        RequestLimits(size=4, concurrency=3),
    )

    statuses = {50: ("bad_coordinates", None), 99: ("unknown_location", None)}
    expected = [
        (*row, *statuses.get(row[2], ("ok", float(row[2] % 25))))
        for row in feed_locations
    ]
    for _ in range(2):
        assert_rows_equal(conditions.drop("humidity", "wind_speed"), expected)
    requests = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert max(map(len, requests)) == 4
    assert Counter(lat for lats in requests for lat in lats) == dict.fromkeys(
        range(25), 1
    )


def test_invalid_response_fails_request_but_invalid_entry_fails_only_its_row(
    spark, out_dir
):
    responses = {0: [(1, 2, None)], 1: [], 2: [(1, 2, 3)] * 2}
    responses |= {3: [None], 4: [("x", 2, 3)], 5: [(1, 2)]}
    coordinates = frame(
        spark, "lat double, lng double", [(float(n), 0.0) for n in range(7)]
    )
    conditions = fetch_current_conditions(
        coordinates,
        lambda request: responses[request.lats[0]],
        out_dir,
        limits=RequestLimits(1, 2),
    )
    outcomes = conditions.selectExpr(
        "int(lat)", "temperature", "error_text IS NULL", "is_answered"
    )
    failed_requests = [(n, None, False, False) for n in (1, 2, 6)]
    malformed_entries = [(n, None, False, True) for n in (3, 4, 5)]
    assert_rows_equal(
        outcomes, [(0, 1.0, True, True), *failed_requests, *malformed_entries]
    )


@pytest.mark.parametrize(("attempts", "is_answered"), [(2, False), (3, True)])
def test_request_is_retried_up_to_max_attempts(spark, out_dir, attempts, is_answered):
    calls = []

    def succeed_on_third_attempt(request):
        calls.append(request)
        return [(1, 2, 3)] if len(calls) == 3 else []

    coordinates = frame(spark, "lat double, lng double", [(1.0, 2.0)])
    limits = RequestLimits(attempts=attempts, retry_after_s=0)
    conditions = fetch_current_conditions(
        coordinates, succeed_on_third_attempt, out_dir, limits=limits
    )
    assert_rows_equal(conditions.select("is_answered"), [(is_answered,)])


def test_lookup_task_count_respects_concurrency_limit(spark, out_dir):
    def echo_partition_id(request):
        return [(TaskContext.get().partitionId(), 0, 0)] * len(request.lats)

    coordinates = spark.range(0, 60, numPartitions=12).selectExpr(
        "double(id) lat", "0d lng"
    )
    conditions = fetch_current_conditions(
        coordinates, echo_partition_id, out_dir, limits=RequestLimits(concurrency=3)
    )
    assert_rows_equal(
        conditions.groupBy("temperature").count(), [(0.0, 20), (1.0, 20), (2.0, 20)]
    )


def test_http_provider_batches_coordinates_into_one_request():
    queries = []

    def fake_get(url, timeout_s):
        queries.append(parse_qs(urlsplit(url).query))
        payload = {"current": dict(zip(reversed(VARIABLES), (3.5, 80, 21.0)))}
        return json.dumps(
            [payload, {"error": True}] if "," in queries[-1]["latitude"][0] else payload
        )

    provider = HttpProvider("https://provider.invalid/forecast?plan=free", get=fake_get)
    assert provider(Request(0, [1.5, -2.0], [100.0, 101.0])) == [[21.0, 80, 3.5], None]
    assert provider(Request(0, [1.5], [100.0])) == [[21.0, 80, 3.5]]
    assert queries[0] == {
        "plan": ["free"],
        "latitude": ["1.5,-2.0"],
        "longitude": ["100.0,101.0"],
        "current": [",".join(VARIABLES)],
    }


def test_polling_continues_after_failed_poll(spark, make_poller, out_dir):
    def provider(request):
        is_south = request.lats[0] < 20
        if request.poll_id == 1 and is_south:
            raise TimeoutError
        return [
            (request.lats[0], NAN if request.poll_id == 2 and is_south else 79.9, 3.375)
        ]

    poller = make_poller(provider)
    poller.run(interval_s=0, n_polls=3)

    assert_rows_equal(
        publishing.read_published_observations(spark, poller.topic),
        [
            ("Alder", "North", 28.12, 79, 3.38, START_S),
            ("Bến Mây", None, 10.25, 79, 3.38, START_S),
            ("Alder", "North", 28.12, 79, 3.38, START_S + 60),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/lost_polls"),
        [(1, utc_timestamp(30), "TimeoutError()")],
    )
    readings = spark.read.parquet(f"{out_dir}/rejected_readings")
    assert_rows_equal(readings.select("city", "reason"), [("Bến Mây", "bad_humidity")])
    locations = spark.read.parquet(f"{out_dir}/rejected_locations")
    assert_rows_equal(
        locations.select("city", "lat", "reject_reason"), [("Cedar", "n/a", "bad_lat")]
    )


def test_polling_continues_after_failed_publish(spark, make_poller, out_dir):
    call_counter, sleep_durations = count(1), []

    class FlakyTopic(FolderTopic):
        def publish(self, messages):
            if next(call_counter) == 2:
                raise OSError("away")
            super().publish(messages)

    poller = make_poller(lambda request: [(request.poll_id, 50, 1)])
    duplicated_locations = poller.locations.union(poller.locations)
    topic = FlakyTopic(poller.topic.path)
    poller = replace(
        poller,
        locations=duplicated_locations,
        topic=topic,
        sleep=sleep_durations.append,
    )
    poller.run(n_polls=5)

    published_counts = (
        publishing.read_published_observations(spark, topic)
        .groupBy("temperature")
        .count()
    )
    assert_rows_equal(published_counts, [(0.0, 4), (2.0, 4), (3.0, 4), (4.0, 4)])
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/lost_polls"),
        [(1, utc_timestamp(30), "OSError('away')")],
    )
    expected = [(1, "publish_failed", 0), *[(n, "published", 4) for n in (0, 2, 3, 4)]]
    assert_rows_equal(poller.read_log().select("poll_id", "status", "n_sent"), expected)
    assert sleep_durations[:5] == [0, 30, 60, 30, 30]


def test_poller_fails_fast_when_topic_is_unreachable_at_startup(make_poller, tmp_path):
    poller = make_poller(lambda request: [(20, 50, 1)])
    unreachable_topic = FolderTopic(str(tmp_path / "locations.json" / "topic"))
    with pytest.raises(Exception, match="locations.json"):
        replace(poller, topic=unreachable_topic).run(interval_s=0, n_polls=1)
    assert not Path(poller.out_dir, "poll_log").exists()


def test_interrupt_stops_poller_without_waiting_for_poll_interval(spark, make_poller):
    poller = make_poller(lambda request: [(20, 50, 1)])

    def interrupt_after_one_poll(timeout):
        if Path(poller.out_dir, "poll_log", "_SUCCESS").exists():
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        poller.run(
            3600, alongside=SimpleNamespace(awaitTermination=interrupt_after_one_poll)
        )
    assert poller.read_log().count() == 1 and not spark.streams.active


def test_task_skips_remaining_requests_after_poll_fails(spark, out_dir):
    coordinates = spark.range(0, 9, numPartitions=1).selectExpr(
        "double(id) lat", "0d lng"
    )
    limits = RequestLimits(size=2, retry_after_s=0)
    assert (
        fetch_current_conditions(
            coordinates, lambda request: [], out_dir, 0, limits, give_up=True
        ).count()
        == 2
    )


def test_service_stores_every_poll_including_the_first(spark, make_poller, tmp_path):
    poller = make_poller(lambda request: [(20 + request.poll_id, 50, 1)])
    table = revision_table(spark, str(tmp_path / "stats"))
    serve(poller, append_to(table), str(tmp_path / "consumer"), interval_s=0, n_polls=2)
    expected = [
        (local_timestamp(30 * n), city, 20.0 + n)
        for n in (0, 1)
        for city in ("Alder", "Bến Mây")
    ]
    assert_rows_equal(table.read().select("window_start", "city", "avg_temp"), expected)
    assert not spark.streams.active


def test_consumer_failure_stops_the_service(spark, make_poller, tmp_path):
    def failing_sink(batch, batch_id):
        raise OSError("the table is away")

    poller = make_poller(lambda request: [(20, 50, 1)])
    with pytest.raises(StreamingQueryException, match="the table is away"):
        serve(poller, failing_sink, str(tmp_path / "consumer"), interval_s=1)
    assert not spark.streams.active
