"""Corpus input tables and DataFrame helpers shared by the operators."""

import os
import pickle
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    make_valid_utf8,
    xxhash64,
)

from skygauge import workspace
from skygauge.session import session_settings
from skygauge.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_scratch: ContextVar[ExitStack] = ContextVar("scratch")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """Return a file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file on the driver, checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_bytes()


class BroadcastModel:
    """A model broadcast with its class definitions, so executors do not need the package installed.

    Each Python worker deserializes it once and reuses it, including any cached state, across tasks.
    """

    def __init__(self, spark: SparkSession, value: Any):
        buffers = []
        pickled = cloudpickle.dumps(value, buffer_callback=buffers.append)
        self._broadcast = spark.sparkContext.broadcast(
            {"shell": pickled, "buffers": buffers}
        )

    @property
    def value(self) -> Any:
        payload = self._broadcast.value
        if "value" not in payload:
            payload["value"] = pickle.loads(
                payload["shell"], buffers=payload["buffers"]
            )
        return payload["value"]


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table, clean up the shuffle files, and return the table."""
    with session_settings(rows.sparkSession, _WRITE_CONF):
        return workspace.materialise(rows, path)


@contextmanager
def scratch_stages() -> Iterator[None]:
    """Delete the tables staged in this block or function on exit, unless marked ``lasting``."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch.reset, _scratch.set(cleanup_stack))
        yield


def stage(rows: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Materialize ``rows`` to shared storage so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    cleanup_stack = _scratch.get(None)
    if lasting or cleanup_stack is None:
        return materialize(rows, workspace.new_scratch_path(spark, label))
    return materialize(
        rows, cleanup_stack.enter_context(workspace.scratch_folder(spark, label))
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit("")))


def row_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, xxhash64("text").alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of that name."""
    struct_col = unique_column_name(rows, "_fields")
    struct_df = rows.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_by_row_key(
    rows: DataFrame, values_df: DataFrame, output_col: str, key: Column | None = None
) -> DataFrame:
    """Left join the (row key, value) pairs in ``values_df``, adding the value as ``output_col``."""
    left_key = unique_column_name(rows, "_our_key")
    right_key = unique_column_name(rows, "_their_key")
    keyed_df = rows.withColumn(left_key, row_key() if key is None else key)
    joined_df = keyed_df.join(
        values_df.toDF(right_key, output_col), col(left_key) == col(right_key), "left"
    )
    return joined_df.drop(left_key, right_key)


def look_up(docs: DataFrame, lookup_keys: Column, lookup_df: DataFrame) -> DataFrame:
    """Join ``lookup_keys`` to a key-value table and collect the distinct values per row key."""
    keys_df = docs.select(row_key().alias("row"), explode(lookup_keys).alias("key"))
    matches_df = keys_df.join(lookup_df.toDF("key", "value"), "key")
    # The join spreads a document's matches across partitions, so map-side aggregation would not help.
    grouped = matches_df.select("row", "value").repartition("row").groupBy("row")
    return stage(
        grouped.agg(collect_set("value").alias("values")), "entries", lasting=True
    )


def log2_bin(count: Column) -> Column:
    """Return the log2 bin of a count: 1 for 1, 2 for 2-3, 3 for 4-7, and so on."""
    return length(F.bin(count))


def cumulative_bin_totals(counts_df: DataFrame, weight: Column) -> np.ndarray:
    """Return, at index k, the total ``weight`` of rows whose count ``n`` is in log2 bin k or above.

    Used to select the most frequent rows that fit a budget without sorting.
    """
    totals = np.zeros(65, np.int64)
    for bin_index, total in (
        counts_df.groupBy(log2_bin(col("n"))).agg(F.sum(weight)).collect()
    ):
        totals[: bin_index + 1] += total
    return totals


def lowest_bin_within_budget(
    totals: np.ndarray, budget: float, at_least: int = 1
) -> int:
    """Return the lowest bin, starting from ``at_least``, whose cumulative total fits the budget."""
    return max(at_least, int(np.argmax(totals <= budget)))
