"""Table maintenance jobs are idempotent and modify only the data they target."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skygauge.operators.groups import estimate_task_count
from skygauge.plans.gazetteer.updates import quarantine_table, upsert_locations
from skygauge.plans.gazetteer.validation import validate_locations
from skygauge.plans.stats.backfill import (
    merge_backfill_into_stats,
    window_averages_backfill,
)
from skygauge.plans.stats.retention import compact_stats, downsample_old_stats
from tests.comparison import assert_rows_equal, collect_rows
from tests.costs import measure_job_cost
from tests.rows import (
    NAN,
    local_timestamp,
    location,
    make_observation,
    make_stats_row,
    utc_timestamp,
    write_tables,
)

DAY = 86_400


def test_backfill_overwrites_only_dates_in_its_input(spark, tmp_path, out_dir):
    initial_rows = [
        make_observation(0, 10.0),
        make_observation(DAY, 11.0),
        make_observation(DAY + 15, 12.0),
    ]
    window_averages_backfill(
        spark, write_tables(tmp_path / "first", observations=initial_rows), out_dir
    )
    update_dir = write_tables(
        tmp_path / "second", observations=[make_observation(DAY + 30, 13.0)]
    )
    table = window_averages_backfill(spark, update_dir, out_dir)
    expected = [(date(2024, 1, 1), 10.0), (date(2024, 1, 2), 13.0)]
    assert_rows_equal(table.select("local_date", "avg_temp"), expected)


def test_backfill_merge_is_idempotent(spark, awkward_data, out_dir):
    first_run = collect_rows(
        merge_backfill_into_stats(spark, awkward_data, out_dir).drop("action")
    )
    assert_rows_equal(
        merge_backfill_into_stats(spark, awkward_data, out_dir).drop("action"),
        first_run,
    )


def test_merged_windows_are_written_without_extra_shuffle(tmp_path):
    points = [(DAY * (n % 3) + 15 * n, f"Town {n % 50}") for n in range(3000)]
    data_dir = write_tables(
        tmp_path / "data",
        observations=[make_observation(seconds, city=city) for seconds, city in points],
        weather_stats=[make_stats_row(seconds, city=city) for seconds, city in points],
    )
    assert measure_job_cost(
        merge_backfill_into_stats, data_dir, tmp_path
    ).n_shuffled < 3.2 * len(points)


def test_merge_splits_skewed_date_and_limits_small_files(spark, tmp_path):
    rows = [
        make_observation(DAY * day + 15 * n) for day in range(20) for n in range(50)
    ]
    rows += [make_observation(DAY * 7, city=f"Town {n}") for n in range(3000)]
    table = merge_backfill_into_stats(spark, write_tables(tmp_path, observations=rows))
    rows_per_file = [pq.read_metadata(path).num_rows for path in table.inputFiles()]
    n_tasks = estimate_task_count(spark, len(rows))
    assert sum(rows_per_file) == len(rows) and len(rows_per_file) < 20 + n_tasks
    assert max(rows_per_file) < 1.5 * len(rows) / n_tasks


def test_merge_handles_null_names_duplicates_and_empty_rows(spark, tmp_path):
    stats = [
        make_stats_row(0, 10.0, 1, city=None),
        make_stats_row(15, 11.0),
        make_stats_row(30, 12.0, 1),
    ] * 2
    stats += [make_stats_row(30, NAN, 2)]
    rows = [make_observation(1, value, city=None) for value in (20.0, 20.0, 23.0, None)]
    rows += [make_observation(16, None), make_observation(DAY, NAN, city=""), {}]
    data_dir = write_tables(tmp_path, observations=rows, weather_stats=stats)
    table = merge_backfill_into_stats(spark, data_dir)
    expected = [
        (local_timestamp(15), None, 21.0, "updated"),
        (local_timestamp(30), "Alder", None, "updated"),
        (local_timestamp(45), "Alder", NAN, "kept"),
        (local_timestamp(DAY + 15), "", NAN, "inserted"),
    ]
    assert_rows_equal(
        table.select("window_end", "city", "avg_temp", "action"), expected
    )


def test_failed_compaction_preserves_previous_table(spark, tmp_path, out_dir):
    rows = [
        make_stats_row(0, 10.0, 1),
        make_stats_row(0, None, 2),
        make_stats_row(0, None, 2),
    ]
    previous_df = compact_stats(
        spark, write_tables(tmp_path / "sound", weather_stats=rows), out_dir
    )
    corrupt_dir = write_tables(tmp_path / "damaged")
    Path(corrupt_dir, "weather_stats.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        compact_stats(spark, corrupt_dir, out_dir)
    assert_rows_equal(
        previous_df.select("avg_temp", "n_revisions", "n_stored"), [(None, 2, 3)]
    )


def test_downsampling_is_idempotent_and_cutoff_can_advance(spark, tmp_path, out_dir):
    rows = [
        make_stats_row(0, 10.0),
        make_stats_row(15, 20.0),
        make_stats_row(30, NAN),
        make_stats_row(3600, 7.0),
    ]
    data_dir = write_tables(tmp_path / "data", weather_stats=rows)

    def downsample(cutoff):
        table = downsample_old_stats(spark, data_dir, out_dir, cutoff)
        return table.select("resolution", "n_windows", "avg_temp")

    first_run = downsample(local_timestamp(3600))
    assert_rows_equal(first_run, [("hour", 3, 15.0), ("window", 1, 7.0)])
    assert downsample(local_timestamp(3600)).inputFiles() == first_run.inputFiles()
    assert_rows_equal(
        downsample(local_timestamp(7200)), [("hour", 3, 15.0), ("hour", 1, 7.0)]
    )
    with pytest.raises(ValueError, match="full hour"):
        downsample(local_timestamp(7215))


def test_location_upsert_is_idempotent(spark, awkward_data, out_dir):
    first_run = collect_rows(
        upsert_locations(spark, awkward_data, out_dir).drop("action")
    )
    second_run = upsert_locations(spark, awkward_data, out_dir)
    assert_rows_equal(second_run, [(*row, "unchanged") for row in first_run])


def test_invalid_files_and_entries_are_quarantined(spark, tmp_path, out_dir):
    entries = [location(1), location(2, city=None), location(3, lng="999")]
    files = [
        (1, 1, utc_timestamp(0), json.dumps(entries)),
        (2, 1, utc_timestamp(1), "[{"),
    ]
    upsert_locations(
        spark, write_tables(tmp_path / "data", location_files=files), out_dir
    )
    quarantined_df = quarantine_table(spark, f"{out_dir}/set_aside").read()
    expected = [(1, 1, "no_name"), (1, 2, "bad_lng"), (2, -1, "unreadable")]
    assert_rows_equal(quarantined_df.select("file_id", "slot", "reason"), expected)


def test_rejected_locations_preserve_raw_values(spark, tmp_path, out_dir):
    locations = [location(1, " 21.5 "), location(2, "15,5")]
    validate_locations(
        spark, write_tables(tmp_path / "data", locations=locations), out_dir
    )
    for status, lat in [("accepted", 21.5), ("rejected", "15,5")]:
        assert_rows_equal(
            spark.read.parquet(f"{out_dir}/{status}_locations").select("lat"), [(lat,)]
        )
