"""Rows per task stay constant as a table grows, and results are independent of task size."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col, count, when

from skygauge.operators.groups import ROWS_PER_TASK_SETTING, group_by
from skygauge.operators.sequences import assign_series_blocks
from skygauge.plans.quality.faults import frozen_temperatures, temperature_spikes
from skygauge.plans.quality.profiles import observation_quality_profile
from skygauge.plans.stats.backfill import merge_backfill_into_stats
from skygauge.plans.stats.retention import compact_stats
from skygauge.session import session_settings
from skygauge.sources.snapshots import SnapshotTable
from tests.comparison import assert_job_matches, assert_rows_equal
from tests.rows import NAN, make_observation, make_stats_row, write_tables

pytestmark = pytest.mark.usefixtures("small_tasks")

ROWS_PER_TASK = 250


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        yield


@pytest.fixture(params=[100, 200])
def n_tasks(request):
    return request.param


@pytest.fixture
def even_data(tmp_path, n_tasks):
    points = [
        (15 * (n // 500), f"Town {n % 500}") for n in range(n_tasks * ROWS_PER_TASK)
    ]
    return write_tables(
        tmp_path,
        observations=[make_observation(seconds, city=city) for seconds, city in points],
        weather_stats=[make_stats_row(seconds, city=city) for seconds, city in points],
    )


def write_skewed_tables(data_dir):
    """Write tables with skewed series lengths and hot timestamps exceeding ``ROWS_PER_TASK``."""
    rng = Random(4)
    rows = [
        make_observation(
            900 * n, 35.0 if rng.random() < 0.05 else 20.0 + n // 17 % 3, city=city
        )
        for city, length in [
            ("Alder", 900),
            ("ALDER ", 30),
            (None, 300),
            ("Birch", 40),
            ("", 3),
        ]
        for n in range(length)
    ]
    rows += [
        make_observation(4500, 0.0 if n % 2 else -0.0, wind_speed=NAN)
        for n in range(700)
    ]
    rows += [
        make_observation(9000, rng.randint(0, 300) / 10, city=None) for _ in range(400)
    ]
    stats = [make_stats_row(4500, float(n), batch_id=n, city=None) for n in range(500)]
    stats += [make_stats_row(450 * n) for n in range(300)]
    return write_tables(data_dir, observations=rows + [{}] * 400, weather_stats=stats)


def get_plan_stages(df, capsys):
    """Return the plan before the first shuffle, its partition count and the next stage's plan."""
    df.explain()
    *_, post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange")
    return (
        pre_shuffle,
        int(re.search(r", (\d+)\), [A-Z_]+, \[plan_id", pre_shuffle)[1]),
        post_shuffle,
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_partially_aggregated_before_shuffle(spark, capsys, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    counts = group_by(spark.range(3000).select(key.alias("key")), ["key"], count("*"))
    assert "partial_count" in get_plan_stages(counts, capsys)[0]
    assert_rows_equal(
        counts, [(hot_key, 1000), *[(n, 1) for n in range(3000) if n % 3]]
    )


def test_duplicate_count_tasks_scale_with_input_size(spark, even_data, n_tasks, capsys):
    pre_shuffle, n_partitions, _ = get_plan_stages(
        observation_quality_profile(spark, even_data), capsys
    )
    assert n_partitions == n_tasks and "Aggregate" not in pre_shuffle


def test_quality_profile_is_correct_on_skewed_data(spark, tmp_path):
    assert_job_matches(
        spark, observation_quality_profile, write_skewed_tables(tmp_path)
    )


@pytest.mark.parametrize("job", [frozen_temperatures, temperature_spikes])
def test_series_sort_tasks_scale_with_input_size(
    spark, even_data, n_tasks, capsys, job
):
    pre_shuffle, n_partitions, post_shuffle = get_plan_stages(
        job(spark, even_data), capsys
    )
    assert (
        n_partitions == n_tasks
        and "Aggregate" not in pre_shuffle
        and "Window" in post_shuffle
    )


def test_only_long_series_are_split_into_blocks(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = assign_series_blocks(
        spark.range(9000).withColumn("key", key), ["key"], col("id")
    )
    block_counts = df.groupBy("key", "block").count().collect()
    assert max(n_rows for _, _, n_rows in block_counts) < ROWS_PER_TASK
    assert sorted(key for key, _, _ in block_counts if key >= 0) == list(range(500))


@pytest.mark.parametrize("job", [frozen_temperatures, temperature_spikes])
def test_fault_detection_is_correct_on_skewed_data(spark, tmp_path, job):
    assert_job_matches(spark, job, write_skewed_tables(tmp_path))


def test_window_merge_tasks_scale_with_input_size(
    spark, even_data, n_tasks, capsys, monkeypatch
):
    recorded_writes = []
    original_replace = SnapshotTable.replace

    def replace_spy(table, df, partitions):
        pre_shuffle, n_partitions, _ = get_plan_stages(df, capsys)
        recorded_writes.append((n_partitions, "Aggregate" in pre_shuffle))
        original_replace(table, df, partitions)

    monkeypatch.setattr(SnapshotTable, "replace", replace_spy)
    merge_backfill_into_stats(spark, even_data)
    assert recorded_writes == [(n_tasks, False), (2 * n_tasks, False)]


@pytest.mark.parametrize("job", [merge_backfill_into_stats, compact_stats])
def test_window_stats_are_correct_on_skewed_data(spark, tmp_path, job):
    assert_job_matches(spark, job, write_skewed_tables(tmp_path))
