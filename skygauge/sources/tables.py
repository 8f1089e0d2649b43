"""Readers for the input tables in a data directory, and append-only Parquet output tables."""

import secrets
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from skygauge.functions.times import ntz_period_number
from skygauge.schemas import TABLE_SCHEMAS, column_names
from skygauge.sources.files import SharedPath


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns, regardless of partition layout."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*column_names(TABLE_SCHEMAS[name]))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not folders:
        columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
        return spark.range(0).select(*columns).filter(lit(False))
    return spark.read.schema(schema).parquet(*folders)


class Partitioning(NamedTuple):
    """A partition spec for Hive-style ``<name>=<value>`` directories.

    The value is a non-null date or integer. The name must not be a column in the table schema.
    ``is_dealt`` means each task already holds few partition values, so writes skip the shuffle.
    """

    name: str
    value: Column
    is_dealt: bool = False

    @classmethod
    def by_day(cls, column: str, is_dealt: bool = False) -> "Partitioning":
        return cls("day", col(column).cast("date"), is_dealt)

    @classmethod
    def by_period(cls, column: str, period_s: int) -> "Partitioning":
        return cls("period", ntz_period_number(col(column), period_s))

    @classmethod
    def by_hash(cls, columns: Sequence[str], n_buckets: int) -> "Partitioning":
        return cls("bucket", pmod(xxhash64(*columns), lit(n_buckets)))

    @classmethod
    def undivided(cls) -> "Partitioning":
        return cls("part", lit(0))

    def touched_by(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, one short string per partition."""
        return [str(value) for (value,) in df.select(self.value).distinct().collect()]

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer, rebalancing to even out file sizes unless ``is_dealt``."""
        keyed_df = df.withColumn(self.name, self.value)
        clustered_df = (
            keyed_df if self.is_dealt else keyed_df.hint("rebalance", self.name)
        )
        return clustered_df.write.partitionBy(self.name)


class Appendable(Protocol):
    """An append-only table with no key. Columns outside its declared schema are ignored."""

    def append(self, df: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


class Upsertable(Protocol):
    """A table that supports upserts, matching keys with null-safe equality."""

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None: ...

    def read(self) -> DataFrame: ...


class ParquetTable:
    """An append-only table stored as a plain partitioned Parquet directory."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.partitioning = partitioning

    def append(self, df: DataFrame) -> None:
        # Use a random attempt ID. Appends share the same ID by default, so each one would also
        # commit any pending files left by a crashed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        writer = self.partitioning.writer(df.to(self._schema)).options(
            **attempt_options
        )
        writer.mode("append").parquet(str(self._root))

    def partitions(self) -> list[str]:
        return self._root.suffixes(f"{self.partitioning.name}=")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        selected = self.partitions() if partitions is None else sorted(partitions)
        folders = (
            self._root / f"{self.partitioning.name}={value}" for value in selected
        )
        return read_folders(
            self._spark, self._schema, [str(f) for f in folders if f.exists()]
        )
