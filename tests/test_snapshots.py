from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from skygauge.sources.snapshots import (
    SnapshotTable,
    read_snapshot,
    list_unreferenced_folders,
)
from skygauge.sources.tables import Partitioning
from tests.comparison import assert_rows_equal
from tests.rows import frame

SCHEMA = "shelf bigint, name string, n bigint"
KEYS = ["shelf", "name"]


@pytest.fixture
def open_table(spark, out_dir):
    def make_table(**options):
        partitioning = Partitioning("part", col("shelf"))
        return SnapshotTable(spark, out_dir, SCHEMA, partitioning, **options)

    return make_table


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_new_table_is_empty(open_table):
    table = open_table()
    assert not table.exists()
    assert table.read().columns == ["shelf", "name", "n"]
    assert table.read().isEmpty()


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, open_table
):
    table = open_table()
    table.upsert(frame(spark, SCHEMA, [(1, None, 1), (1, "", 2), (2, "a", 3)]), KEYS)
    unaffected_files = table.read(["2"]).inputFiles()
    table.upsert(frame(spark, SCHEMA, [(1, None, 9), (3, "b", 4)]), KEYS)
    assert_rows_equal(
        open_table().read(), [(1, None, 9), (1, "", 2), (2, "a", 3), (3, "b", 4)]
    )
    assert table.read(["2"]).inputFiles() == unaffected_files


def test_replace_can_empty_a_partition(spark, open_table):
    table = open_table()
    table.replace(frame(spark, SCHEMA, [(1, "a", 1), (2, "b", 2), (3, "c", 3)]))
    table.replace(frame(spark, SCHEMA, [(1, "d", 4)]), ["2"])
    assert_rows_equal(table.read(), [(1, "d", 4), (3, "c", 3)])


def test_read_snapshot_requires_only_the_table_path(spark, open_table, out_dir):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, out_dir)
    for n in (1, 2):
        open_table().upsert(frame(spark, SCHEMA, [(1, "a", n), (n, "b", n)]), KEYS)
    assert_rows_equal(
        read_snapshot(spark, out_dir), [(1, "a", 2), (1, "b", 1), (2, "b", 2)]
    )


@pytest.mark.parametrize("n_shelves", [2, 40])
def test_small_partition_is_written_as_one_file(spark, open_table, out_dir, n_shelves):
    ids = spark.range(0, 400, numPartitions=4)
    df = ids.selectExpr(f"id % {n_shelves} AS shelf", "'a' AS name", "id AS n")
    open_table().replace(df, [str(partition) for partition in range(n_shelves)])
    assert len(list_parquet_files(out_dir)) == n_shelves
    assert open_table().read().count() == 400


def test_failed_write_leaves_table_unchanged(spark, open_table):
    table = open_table()
    df = frame(spark, SCHEMA, [(1, "a", 1), (2, "b", 2)])
    table.replace(df)
    failing_expr = when(col("shelf") == 2, raise_error("disk full")).otherwise(0)
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("n", failing_expr))
    assert_rows_equal(table.read(), [(1, "a", 1), (2, "b", 2)])


def test_partition_is_compacted_when_max_additions_is_exceeded(spark, open_table):
    table = open_table(max_additions=2)
    file_counts = []
    for n in range(5):
        table.upsert(frame(spark, SCHEMA, [(1, "a", n), (1, str(n), None)]), KEYS)
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 3, 1, 2]
    assert_rows_equal(
        table.read(), [(1, "a", 4), *[(1, str(n), None) for n in range(5)]]
    )


def test_empty_upsert_writes_nothing(spark, open_table, out_dir):
    open_table().upsert(frame(spark, SCHEMA, []), KEYS)
    assert not Path(out_dir).exists()


def test_cleanup_removes_only_superseded_files_from_current_run(
    spark, open_table, out_dir
):
    open_table().replace(frame(spark, SCHEMA, [(1, "earlier run", 0)]))
    previous_run_files = list_parquet_files(out_dir)
    table = open_table(keep_versions=1)
    table.replace(frame(spark, SCHEMA, [(2, "never replaced", 0)]))
    for n in range(5):
        table.replace(frame(spark, SCHEMA, [(1, "a", n)]))
    assert previous_run_files < list_parquet_files(out_dir)
    assert len(list_parquet_files(out_dir) - previous_run_files) == 3
    assert_rows_equal(table.read(), [(1, "a", 4), (2, "never replaced", 0)])


def test_lists_unreferenced_folders_from_previous_runs(spark, open_table, out_dir):
    for rows in ([(1, "replaced", 0)], [(1, "a", 1), (2, "b", 1)], [(1, "a", 2)]):
        open_table().replace(frame(spark, SCHEMA, rows))
    (unreferenced_folder,) = list_unreferenced_folders(spark, out_dir)
    assert_rows_equal(
        spark.read.parquet(unreferenced_folder).select("name"), [("replaced",)]
    )
