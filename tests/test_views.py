"""Streaming views produce the same results regardless of batching, restarts and replays."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from skygauge.operators.messages import decode_valid_messages
from skygauge.operators.windows import compute_window_averages
from skygauge.sources.tables import read_table
from skygauge.sources.topics import FolderTopic
from skygauge.streaming import alerts, summaries
from skygauge.streaming.consumer import keyed_table, upsert_into
from skygauge.streaming.traffic import HeavyHitters, dominant_places_stream
from tests.comparison import assert_rows_equal, collect_rows
from tests.rows import frame, local_timestamp, message, make_observation


def apply_batch(view, batch_df, batch_id):
    view.fold(view.summarise(decode_valid_messages(batch_df)), batch_id)


@pytest.mark.parametrize("kind", [HeavyHitters])
def test_empty_batch_writes_no_partitions(spark, out_dir, kind):
    view = kind(spark, out_dir)
    apply_batch(view, frame(spark, "weather_messages", []), 0)
    assert view.table.partitions() == []


@pytest.mark.parametrize("kind", [keyed_table])
def test_batch_writes_only_changed_rows_regardless_of_event_time(spark, out_dir, kind):
    def make_gust_message(seconds, city_id):
        return message(
            seconds,
            wind_speed=40.0,
            city=f"Town {city_id}",
            province=f"Land {city_id % 20}",
        )

    backlog = [
        make_gust_message(130 * poll, city_id)
        for poll in range(8)
        for city_id in range(200)
    ]
    row_counts = []
    for batch_id, batch in enumerate(
        [
            backlog,
            [
                make_gust_message(-(10**8), 1),
                make_gust_message(1, 2),
                make_gust_message(911, 3),
            ],
        ]
    ):
        batch_df = frame(spark, "weather_messages", batch)
        target = kind(spark, out_dir)
        if kind is keyed_table:
            upsert_into(target)(
                compute_window_averages(decode_valid_messages(batch_df)), batch_id
            )
        else:
            apply_batch(target, batch_df, batch_id)
        row_counts.append(
            sum(pq.read_metadata(f).num_rows for f in Path(out_dir).rglob("*.parquet"))
        )
    rows_per_message = {
        summaries.SlidingAverages: 5,
        summaries.ProvinceMinuteStats: 2,
    }.get(kind, 1)
    assert (
        row_counts[0] >= 200 and row_counts[1] - row_counts[0] == 3 * rows_per_message
    )


def test_late_message_merges_two_wind_episodes_from_earlier_day(spark, out_dir):
    view = alerts.WindEpisodes(spark, out_dir)
    for batch_id, event_times in enumerate([(-120, 120, 240.001), (200_000,), (0,)]):
        gusts = [
            message(seconds, wind_speed=30.0 + batch_id) for seconds in event_times
        ]
        apply_batch(view, frame(spark, "weather_messages", gusts), batch_id)
    expected_episodes = [
        (-120, 120, 3, 32.0),
        (240.001, 240.001, 1, 30.0),
        (200_000, 200_000, 1, 31.0),
    ]
    assert_rows_equal(
        view.read().drop("city", "province"),
        [
            (local_timestamp(start), local_timestamp(end), *metrics)
            for start, end, *metrics in expected_episodes
        ],
    )


def test_reporting_gap_opens_extends_closes_and_is_removed_by_late_data(spark, out_dir):
    view = alerts.ReportingGaps(spark, out_dir)
    steps = [
        ([message(0), message(120, city="Birch")], []),
        ([message(121, city="Birch")], [(local_timestamp(0), None, 121)]),
        ([message(200, city="Birch")], [(local_timestamp(0), None, 200)]),
        ([message(190.9)], [(local_timestamp(0), local_timestamp(190), 190)]),
        ([message(100)], []),
    ]
    for batch_id, (records, expected_gaps) in enumerate(steps):
        apply_batch(view, frame(spark, "weather_messages", records), batch_id)
        assert_rows_equal(view.read().drop("city", "province"), expected_gaps)


def assert_heavy_hitters(actual_rows, exact_counts, min_share, epsilon):
    total = sum(exact_counts.values())
    estimates = {(city, province): n for city, province, n, _ in actual_rows}
    assert {row[-1] for row in actual_rows} <= {total}
    assert {
        place for place, n in exact_counts.items() if n >= min_share * total
    } <= set(estimates)
    for place, estimate in estimates.items():
        assert exact_counts[place] >= (min_share - epsilon) * total
        assert abs(estimate - exact_counts[place]) <= epsilon * total


def test_heavy_hitters_stay_within_error_bounds_on_recorded_topic(spark, any_data):
    messages_df = decode_valid_messages(read_table(spark, any_data, "weather_messages"))
    exact_counts = Counter(collect_rows(messages_df.select("city", "province")))
    assert_heavy_hitters(
        collect_rows(dominant_places_stream(spark, any_data)),
        exact_counts,
        0.005,
        0.001,
    )


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(spark, out_dir):
    view = HeavyHitters(spark, out_dir, min_share=0.1, n_counters=20)
    rng, exact_counts = Random(7), Counter()
    for batch_id in range(4):
        cities = [f"Town {rng.randint(0, 40) + 30 * batch_id}" for _ in range(170)]
        cities += [None] * 25 + ["Latecomer"] * 95 * (batch_id == 3)
        exact_counts.update((city, "North") for city in cities)
        batch_df = frame(
            spark, "weather_messages", [message(0, city=city) for city in cities]
        )
        for _ in range(2):
            apply_batch(view, batch_df, batch_id)
        assert view.table.read().count() <= 21
        assert_heavy_hitters(collect_rows(view.read()), exact_counts, 0.1, 0.05)


def test_zscore_outliers_use_baseline_from_first_run(spark, tmp_path, out_dir):
    topic = FolderTopic(str(tmp_path / "topic"))
    view = alerts.ZScoreOutliers(spark, out_dir)
    with pytest.raises(ValueError, match="no normals"):
        view.catch_up(topic.stream(spark, view.checkpoint, "earliest"))

    for baseline_temp in (20.0, 40.0):
        archive = [make_observation(n, baseline_temp + n % 2) for n in range(10)]
        view.load_archive(frame(spark, "observations", archive))
        topic.restore(
            frame(spark, "weather_messages", [message(0, 21.0), message(1, 41.0)])
        )
        outliers_df = view.catch_up(topic.stream(spark, view.checkpoint, "earliest"))
    assert_rows_equal(
        outliers_df.select("temperature", "normal_temp"), [(41.0, 20.5)] * 2
    )
