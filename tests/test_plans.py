"""Physical plan properties that the jobs need in order to scale on a large cluster."""

import re
from datetime import UTC
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from skygauge.operators.joins import null_safe_join
from skygauge.operators.messages import decode_valid_messages
from skygauge.operators.sequences import assign_balanced_blocks
from skygauge.operators.windows import Windowing, compute_window_averages
from skygauge.plans.climate import heat, sketches, temperatures, wind
from skygauge.plans.dashboard import overviews, series
from skygauge.plans.models.daily_cycle import daily_cycle_fit
from skygauge.plans.quality import faults, profiles
from skygauge.plans.stats.backfill import compute_archive_windows
from skygauge.plans.stats.reconciliation import reconcile_stats
from skygauge.plans.topic.decoding import decode_messages
from skygauge.plans.topic.lateness import late_messages
from skygauge.plans.topic.transport import topic_offset_gaps
from skygauge.session import session_settings
from skygauge.sources.tables import read_table
from skygauge.streaming.consumer import REVISION_SCHEMA
from skygauge.streaming.progress import periodic_revision_table, compute_revision_counts
from skygauge.streaming.runtime import (
    STATE_PARTITIONS_SETTING,
    get_state_partition_count,
)
from skygauge.workspace import get_shared_root
from tests.rows import frame, make_stats_row, utc_timestamp

MAX_SHUFFLES = {
    heat.feels_like_daily: 1,
    heat.heat_spells: 2,
    sketches.approx_temperature_quantiles: 1,
    temperatures.hourly_series_filled: 2,
    wind.wind_force_histogram: 3,
    overviews.daily_top_places: 3,
    overviews.province_rollup: 3,
    series.chart_series: 2,
    series.moving_averages: 2,
    daily_cycle_fit: 2,
    faults.frozen_temperatures: 3,
    faults.temperature_spikes: 3,
    profiles.observation_quality_profile: 2,
    reconcile_stats: 2,
    topic_offset_gaps: 2,
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_window_averages_parse_once_and_preaggregate_before_single_shuffle(
    spark, small_data, plan_of
):
    records = read_table(spark, small_data, "weather_messages")
    plan = plan_of(compute_window_averages(decode_valid_messages(records)))
    plain_name_plan = re.sub(r"CASE WHEN RLIKE\(.*? ELSE ", "", plan)
    assert plain_name_plan.count("from_json") == plan.count("Exchange") == 1
    assert "partial_avg" in plan.partition("Exchange")[2]
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_decoding_needs_no_shuffle(spark, small_data, plan_of):
    assert "Exchange" not in plan_of(decode_messages(spark, small_data))


def test_local_mode_defaults_do_not_apply_on_a_cluster(spark, monkeypatch):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_state_partition_count(spark) == 3
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert get_state_partition_count(spark) == spark.sparkContext.defaultParallelism
        monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
        assert get_state_partition_count(spark) >= 200
    with session_settings(spark, {STATE_PARTITIONS_SETTING: "24"}):
        assert get_state_partition_count(spark) == 24

    fake_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    unconfigured_session = SimpleNamespace(conf={}, sparkContext=fake_context)
    assert get_shared_root(unconfigured_session)
    fake_context.master = spark.sparkContext.master
    with pytest.raises(ValueError, match="all executors share"):
        get_shared_root(unconfigured_session)


def test_late_messages_uses_broadcast_join_without_shuffle(spark, sample_data, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        plan = plan_of(late_messages(spark, sample_data))
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_progress_reads_only_recent_revisions_via_predicate_pushdown(
    spark, out_dir, plan_of
):
    revisions = periodic_revision_table(spark, out_dir)
    revisions.append(
        frame(
            spark,
            REVISION_SCHEMA,
            [make_stats_row(600 * n, batch_id=n) for n in range(6)],
        )
    )
    before, after = (
        utc_timestamp(seconds).replace(tzinfo=UTC) for seconds in (2430, 2970)
    )
    counts = compute_revision_counts(revisions, 5, before, after, Windowing())
    assert "Or(EqualTo(batch_id,5),GreaterThan(window_end," in plan_of(
        counts, "formatted"
    )
    assert (len(counts.inputFiles()), *counts.first()) == (2, 1, 1)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(
        compute_archive_windows(read_table(spark, small_data, "observations")),
        "formatted",
    )
    assert "GreaterThanOrEqual(epoch_s" in plan and "humidity" not in plan
    plan = plan_of(heat.heat_spells(spark, small_data), "formatted")
    assert "GreaterThanOrEqual(temperature,35.0)" in plan and "wind_speed" not in plan


@pytest.mark.parametrize("job", MAX_SHUFFLES)
def test_jobs_stay_distributed_and_jvm_only_within_shuffle_limit(
    spark, small_data, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert plan.count("Exchange") <= MAX_SHUFFLES[job]
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas", plan
    )


def test_top_n_ranking_uses_partial_window_group_limit(spark, small_data, plan_of):
    plan = plan_of(overviews.daily_top_places(spark, small_data))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("hot_key", [7, None])
def test_null_safe_join_uses_aqe_skew_join_for_hot_key(spark, plan_of, hot_key):
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1000)
    df = spark.range(0, 90_000, numPartitions=8).select(
        join_key.alias("key"), xxhash64("id")
    )
    with session_settings(spark, skew_join_settings):
        joined = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
        assert all(row["count"] for row in joined.collect())
    assert "skew=true" in plan_of(joined)


def test_balanced_blocks_split_a_burst_into_ordered_ranges(spark):
    event_time = when(col("id") % 3 == 0, 5000 + col("id") / 1e6).otherwise(col("id"))
    df = assign_balanced_blocks(
        spark.range(30_000).select(event_time.alias("moment")), col("moment")
    )
    blocks = df.groupBy("block").agg(F.min("moment"), F.max("moment"), count("*"))
    _, starts, ends, sizes = zip(*sorted(blocks.collect()))
    assert max(sizes) < 3000
    assert all(end < next_start for end, next_start in zip(ends, starts[1:]))
