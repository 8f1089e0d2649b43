"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from skygauge.definitions import load_job_sql
from skygauge.schemas import TABLE_SCHEMAS
from skygauge.sources.tables import table_path

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table present in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return conn


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
    nulls = [value is None for value in row]
    return (
        nulls,
        non_floats,
        [(math.isnan(v), 0 if math.isnan(v) else v) for v in floats],
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. NaN equals NaN."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    count_message = f"{len(actual_rows)} rows found, {len(expected_rows)} expected"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}; {count_message}"
    assert len(actual_rows) == len(expected_rows), count_message


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``sql`` on ``data_dir``."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        spark_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(actual, expected.fetchall())


def assert_job_matches(spark: SparkSession, job: Callable, *data_dirs: str) -> None:
    """Assert that a job matches its reference SQL on each dataset.

    Datasets are checked concurrently because small jobs spend most of their time waiting.
    """

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor(len(data_dirs)) as pool:
        list(pool.map(check_dataset, data_dirs))
