"""Tests for the scan and shuffle cost of archive curation and its correctness under data skew."""

import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from skygauge.operators.groups import ROWS_PER_TASK_SETTING
from skygauge.plans.quality.curation import curate_observations
from skygauge.session import build_session, session_settings
from tests.comparison import assert_job_matches, assert_rows_equal
from tests.rows import NAN, START_S, make_observation, write_tables
from tests.test_groups import ROWS_PER_TASK, write_skewed_tables


def _read_task_metrics(data_dir, events):
    settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": events.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "16k",
    }
    with build_session("local[2]", settings) as spark:
        curate_observations(spark, data_dir)
    log_lines = next(events.glob("local-*")).read_text().splitlines()
    return [
        event["Task Metrics"]
        for event in map(json.loads, log_lines)
        if "Task Metrics" in event
    ]


def _count_shuffled_rows(data_dir, events):
    task_metrics = _read_task_metrics(data_dir, events)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def test_archive_is_shuffled_only_for_deduplication_spikes_runs_and_dates(tmp_path):
    rows = [
        make_observation(n, 20 + n % 7 / 10, city=f"Town {n % 20}")
        for n in range(10_000)
    ]
    rows += [make_observation(0, value, city="TOWN 0") for value in (19.0, 21.0, 22.0)]
    data_dir = write_tables(tmp_path / "data", observations=rows)
    # Use a subprocess because event logging can only be enabled on a new Spark session.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(
            _count_shuffled_rows, data_dir, tmp_path
        ).result() < 4.2 * len(rows)


def test_series_sizes_are_computed_once_and_both_checks_share_a_shuffle(tmp_path):
    rows = [
        make_observation(n, 20 + n % 7 / 10, city=f"Town {n % 20}")
        for n in range(10_000)
    ]
    data_dir = write_tables(tmp_path / "data", observations=rows)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        task_metrics = pool.submit(_read_task_metrics, data_dir, tmp_path).result()
    n_read = sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
    n_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert n_read < 9.2 * len(rows)
    assert n_shuffled < 3.2 * len(rows)


def test_quality_flags_handle_null_keys_duplicates_and_empty_rows(spark, tmp_path):
    null_keys = {"city": None, "province": None}
    series = enumerate([0.0, -0.0, 0.0, 20.0, 1.0])
    rows = [make_observation(3600 * n, value, **null_keys) for n, value in series] * 2
    rows += [
        make_observation(1800, NAN, humidity=None, wind_speed=None, **null_keys)
    ] * 3
    rows += [make_observation(0, value, city="") for value in (22.0, None, 21.0)]
    curated = curate_observations(
        spark, write_tables(tmp_path, observations=[*rows, {}])
    )
    actual = curated.select(
        "city", curated.epoch_s - START_S, "temperature", "n_rows", "temp_flag"
    )
    expected = [
        *[(None, 3600.0 * n, 0.0, 2, "frozen") for n in range(3)],
        (None, 1800.0, None, 3, "missing"),
        (None, 10_800.0, 20.0, 2, "spike"),
        (None, 14_400.0, 1.0, 2, "ok"),
        ("", 0.0, 21.0, 3, "ok"),
    ]
    assert_rows_equal(actual, expected)


def test_data_skew_does_not_change_curated_rows(spark, tmp_path):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        assert_job_matches(spark, curate_observations, write_skewed_tables(tmp_path))
