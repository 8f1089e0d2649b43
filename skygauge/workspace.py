"""Directories for results and intermediate tables, on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from skygauge.session import is_local_mode
from skygauge.sources.files import OwnPath, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_temp_root() -> str:
    return tempfile.mkdtemp(prefix="skygauge-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared folder. Only local mode falls back to a temporary directory."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return (root or _get_temp_root()).rstrip("/")


def _new_unique_path(spark: SparkSession, label: str) -> OwnPath:
    return SharedPath(spark, f"{get_shared_root(spark)}/skygauge").fresh(f"{label}-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared folder."""
    return str(_new_unique_path(spark, label))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables, and delete it on exit."""
    path = _new_unique_path(spark, label)
    try:
        yield str(path)
    finally:
        path.remove()


def materialise(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Raises if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` on shared storage, which truncates lineage and survives executor loss."""
    return materialise(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
