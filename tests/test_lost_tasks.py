"""Retries after a partial failure write every row exactly once."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct

from skygauge.operators.lookup import RequestLimits, fetch_current_conditions
from skygauge.session import session_settings
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import ParquetTable, Partitioning
from skygauge.sources.topics import FolderTopic
from skygauge.workspace import (
    SHARED_FOLDER_SETTING,
    scratch_folder,
    get_shared_root,
    stage,
    materialise,
)
from tests.comparison import assert_rows_equal

N_ROWS = 30_000


@pytest.fixture
def numbers_at_second_attempt(spark):
    """Return a DataFrame whose tasks fail on their first attempt after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return spark.range(0, N_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_topic_publish_is_exactly_once_on_task_retry(
    spark, numbers_at_second_attempt, out_dir
):
    topic = FolderTopic(out_dir)
    topic.publish(
        numbers_at_second_attempt.selectExpr("binary(string(id)) AS msg_value")
    )
    counts = topic.read(spark).agg(
        count("*"),
        count_distinct("msg_value"),
        count_distinct("partition_id", "msg_offset"),
    )
    assert_rows_equal(counts, [(N_ROWS,) * 3])


def test_table_replace_is_exactly_once_on_task_retry(
    spark, numbers_at_second_attempt, out_dir
):
    table = SnapshotTable(spark, out_dir, "id bigint", Partitioning.undivided())
    table.replace(numbers_at_second_attempt, ["0"])
    assert_rows_equal(table.read(), [(n,) for n in range(N_ROWS)])


def test_append_ignores_uncommitted_files_from_failed_write(spark, out_dir):
    spark.range(5).write.parquet(
        f"{out_dir}/_temporary/0/task_202401010000_0001_m_000000/part=0"
    )
    table = ParquetTable(spark, out_dir, "id bigint", Partitioning.undivided())
    assert table.read().isEmpty()
    table.append(spark.range(5))
    assert_rows_equal(table.read(), [(n,) for n in range(5)])


def test_lookup_recovers_from_worker_crash(spark, out_dir):
    def crashing_provider(request):
        if TaskContext.get().attemptNumber() == 0 and request.lats[0] >= 20:
            os._exit(1)
        return [(lat, 50, 1) for lat in request.lats]

    coordinates = spark.range(0, 30, numPartitions=1).selectExpr(
        "double(id) lat", "0d lng"
    )
    responses = fetch_current_conditions(
        coordinates, crashing_provider, out_dir, limits=RequestLimits(size=10)
    )
    assert_rows_equal(responses.select("temperature"), [(float(n),) for n in range(30)])


def test_intermediate_tables_are_written_to_shared_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            staged_df = stage(spark.range(3), "kept")
            with scratch_folder(spark, "passing") as scratch_dir:
                materialise(spark.range(3), scratch_dir)
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())
    assert staged_df.count() == 3
    assert not Path(scratch_dir).exists()


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
