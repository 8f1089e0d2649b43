"""Boundary and tie-breaking tests for jobs, with all expected values computed by hand."""

import json

import pytest

from skygauge.plans.dashboard.series import moving_averages
from skygauge.plans.gazetteer.editions import location_list_changes
from skygauge.plans.gazetteer.lists import feed_list_audit
from skygauge.plans.producer.health import (
    feed_cadence,
    feed_clock_offsets,
    provider_error_kinds,
)
from skygauge.plans.quality.curation import curate_observations
from skygauge.plans.quality.profiles import place_coverage
from skygauge.plans.stats.reconciliation import stored_batch_audit
from skygauge.plans.topic.lateness import watermark_delay_losses
from skygauge.plans.topic.transport import ingest_lag_profile
from skygauge.streaming.progress import delivery_progress
from tests.comparison import assert_rows_equal
from tests.rows import (
    NAN,
    START_S,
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
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_errors_are_grouped_by_status_ignoring_duration_and_id(run):
    errors_by_kind = {
        "status 429": ["status 429"],
        "status 503 after # ms": ["status 503 after 250 ms", "status 503 after 9.5 ms"],
        "HTTP/1.1 504: <page>": [
            "HTTP/1.1 504: <html>a",
            "HTTP/1.1 504: <!DOCTYPE html>\n7",
        ],
        "request # timed out after # s": [
            "request 3fa85f64-5717-4562 timed out after 300 s",
            "request 17 timed out after 10 s",
        ],
    }
    polls = [
        (n, 1, utc_timestamp(n), error)
        for n, error in enumerate(sum(errors_by_kind.values(), [None]))
    ]
    actual = run(provider_error_kinds, polls=polls).select("error_kind", "n_errors")
    assert_rows_equal(
        actual, [(kind, len(errors)) for kind, errors in errors_by_kind.items()]
    )


@pytest.mark.parametrize("id_step", [1, 1000])
def test_flags_both_clocks_when_only_combined_offset_exceeds_threshold(run, id_step):
    offsets_s = {2: 25, 5: -25}
    polls = [
        (n * id_step, n % 7, utc_timestamp(4 * n + offsets_s.get(n % 7, 0)))
        for n in range(448)
    ]
    actual = run(feed_clock_offsets, polls=polls)
    expected = [
        (2, 0, "ahead"),
        (5, 50, "behind"),
        *[(n, 25, "ok") for n in (0, 1, 3, 4, 6)],
    ]
    assert_rows_equal(
        actual.selectExpr("feed_id", "int(round(behind_leader_s))", "status"), expected
    )


def test_clock_offset_is_unknown_for_single_feed(run):
    actual = run(
        feed_clock_offsets, polls=[(n, 9, utc_timestamp(30 * n)) for n in range(65)]
    )
    assert_rows_equal(actual, [(9, 65, None, None, "unknown")])


def test_only_gaps_over_one_minute_count_as_pauses(run):
    polls = [
        (9 - n, 1, utc_timestamp(seconds))
        for n, seconds in enumerate([0, 60, 60, 120.001])
    ]
    expected = [
        (1, 4, utc_timestamp(120.001), 30.0, 60.001, 1),
        (2, 1, utc_timestamp(5), None, None, 0),
    ]
    assert_rows_equal(
        run(feed_cadence, polls=[*polls, (0, 2, utc_timestamp(5))]), expected
    )


def test_batch_audit_reports_replayed_and_missing_batches(run):
    stats = [make_stats_row(0, batch_id=4, city=None)] * 3 + [
        make_stats_row(30, batch_id=4)
    ]
    stats += [make_stats_row(0, batch_id=5), make_stats_row(15, batch_id=70_000)]
    expected = [(4, 0, 30, 2, 2, 0), (5, 0, 0, 1, 0, 0), (70_000, 15, 15, 1, 0, 69_994)]
    actual = run(stored_batch_audit, weather_stats=stats)
    assert_rows_equal(
        actual,
        [
            (n, local_timestamp(first_s), local_timestamp(last_s), *rest)
            for n, first_s, last_s, *rest in expected
        ],
    )


def test_feed_list_audit_counts_each_slot_once(run):
    locations = [
        location(1, 90),
        location(2, " 90.0 "),
        location(3, 90.01),
        location(4, 10),
    ]
    feed_locations = [
        (1, slot, location_id) for slot, location_id in enumerate([1, 2, 3, 3, 4, 99])
    ] + [(2, 0, 2)]
    actual = run(feed_list_audit, locations=locations, feed_locations=feed_locations)
    assert_rows_equal(actual, [(1, 6, 1, 2, 1, 1, 1), (2, 1, 0, 0, 0, 1, 0)])


def test_window_closes_exactly_thirty_seconds_after_its_end(run):
    records = [
        message(0),
        message(15, city=None),
        message(45, arrived=599.999),
        record(None),
    ]
    records += [
        message(14.999, arrived=600),
        message(15, arrived=600),
        message(16, arrived=600),
    ]
    records += [record("made-up junk", arrived=1800), message(60, arrived=2400)]
    expected = [(0, 4, 1, 0, 3, 2), (600, 3, 0, 1, 1, 3)]
    expected += [(1800, 1, 1, 0, 0, 3), (2400, 1, 0, 0, 1, 2)]
    actual = run(delivery_progress, weather_messages=records)
    assert_rows_equal(
        actual, [(utc_timestamp(start), *counts) for start, *counts in expected]
    )


def test_watermark_uses_only_messages_from_earlier_arrival_seconds(run):
    records = [message(75), message(0, arrived=0.999), record("made-up junk")]
    records += [
        message(14.9, arrived=1),
        message(15, arrived=1),
        message(60, arrived=1, city=None),
    ]
    expected = [(0, 5, 3, 3, 2), (15, 5, 2, 2, 1), (30, 5, 2, 2, 1), (60, 5, 1, 1, 0)]
    expected += [(delay_s, 5, 0, 0, 0) for delay_s in (120, 300, 600, 1800)]
    assert_rows_equal(run(watermark_delay_losses, weather_messages=records), expected)


def test_lag_percentiles_use_nearest_rank_method(run):
    lags_s = [-0.001, -0.0004, *range(1, 17), 30.0004, 30.001]
    records = [message(59 - lag_s, arrived=59) for lag_s in lags_s] + [
        message(58, arrived=60)
    ]
    expected = [
        (utc_timestamp(0), 20, 1, 1, 8000, 30_000, 30_001, 30_001),
        (utc_timestamp(60), 1, 0, 0, *[2000] * 4),
    ]
    assert_rows_equal(run(ingest_lag_profile, weather_messages=records), expected)


def test_place_is_silent_after_more_than_two_hours_without_data(run):
    times_by_city = {"Town 1": [3599.9, 3600, 10_800], "Town 2": [3600.2, 3600.7]}
    times_by_city |= {"Town 3": [3599.9], None: [0]}
    observations = [
        make_observation(s, None, city=city)
        for city, times_s in times_by_city.items()
        for s in times_s
    ]
    locations = [*map(location, range(1, 5)), location(5, city="Town 1")]
    actual = run(place_coverage, observations=observations, locations=locations)
    expected = [
        ("Town 1", "reporting", 2, 3, 3, local_timestamp(10_800), 7200),
        ("Town 2", "reporting", 1, 2, 1, local_timestamp(3600), None),
        ("Town 3", "silent", 1, 1, 1, local_timestamp(3599), None),
        ("Town 4", "unobserved", 1, 0, 0, None, None),
        (None, "unlisted", 0, 1, 1, local_timestamp(0), None),
    ]
    assert_rows_equal(actual.drop("province"), expected)


def test_moving_average_excludes_window_exactly_one_hour_earlier(run):
    stats = [
        make_stats_row(0, 1.0),
        make_stats_row(0, 60.0, batch_id=1, avg_wind_speed=400.0),
    ] * 2
    stats += [
        make_stats_row(3585, -90.0),
        make_stats_row(3600, 60.01, avg_wind_speed=400.01),
    ]
    stats += [make_stats_row(7185, NAN, avg_wind_speed=None)]
    expected = [(0, 1, 60.0, 400.0), (3585, 2, -15.0, 400.0)]
    expected += [(3600, 2, -90.0, 4.0), (7185, 2, None, None)]
    actual = run(moving_averages, weather_stats=stats).drop("city", "province")
    assert_rows_equal(
        actual, [(local_timestamp(start), *metrics) for start, *metrics in expected]
    )


def test_location_files_are_compared_in_issue_time_then_id_order(run):
    def make_location_file(file_id, issued_s, *entries):
        text = json.dumps([{"city": city, "lat": lat} for city, lat in entries])
        return {
            "file_id": file_id,
            "feed_id": 1,
            "issued_at": utc_timestamp(issued_s),
            "file_text": text,
        }

    files = [
        make_location_file(9, 0, ("A", "1.50"), ("B", "n/a"), (None, "3")),
        make_location_file(1, 5),
        make_location_file(2, 5, ("B", "NaN"), ("A", 1.5), ("A", "7"), ("C", "1")),
        make_location_file(3, 5, ("A", " 1.5 "), ("B", "2"), ("C", "1")),
    ]
    actual = run(location_list_changes, location_files=files).drop(
        "feed_id", "province"
    )
    assert_rows_equal(
        actual, [(2, 9, None, "removed"), (2, 9, "C", "added"), (3, 2, "B", "moved")]
    )


def test_curation_normalises_names_deduplicates_and_flags_temperatures(
    spark, tmp_path, out_dir
):
    rows = [
        make_observation(0, value, city="Bến")
        for value in (19.0, 20.0, 21.0, 22.0, 22.0, -999.0)
    ]
    later_readings = [(1, NAN), (2, 20.0), (7200, 20.0), (7201, 28.01)]
    later_readings += [(14_401, 20.0), (14_402, 28.0), (14_403, 20.0)]
    rows += [
        make_observation(*reading, city=" ben" if n % 2 else "BEN")
        for n, reading in enumerate(later_readings)
    ]
    data_dir = write_tables(
        tmp_path / "data", observations=[*rows, make_observation(0, epoch_s=None)]
    )
    curated_df = curate_observations(spark, data_dir, out_dir)
    expected = [(0, 20.0, 6, "frozen"), (1, None, 1, "missing"), (2, 20.0, 1, "frozen")]
    expected += [(7200, 20.0, 1, "frozen"), (7201, 28.01, 1, "spike")]
    expected += [(seconds, value, 1, "ok") for seconds, value in later_readings[-3:]]
    assert_rows_equal(
        curated_df.select("city", "epoch_s", "temperature", "n_rows", "temp_flag"),
        [("Bến", float(START_S + seconds), *rest) for seconds, *rest in expected],
    )
    assert spark.read.parquet(f"{out_dir}/untimed_observations").count() == 1
