"""Read and write SQL database tables over JDBC. Errors are raised, never swallowed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, sha2, struct, to_json
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from skygauge.functions.measures import FINITE
from skygauge.session import is_local_mode
from skygauge.sources.tables import read_folders

SETTINGS_PREFIX = "spark.skygauge.jdbc."

# PostgreSQL only accepts strings for a timestamp column when they are sent as untyped parameters.
_POSTGRES_OPTIONS = {"driver": "org.postgresql.Driver", "stringtype": "unspecified"}
_TRANSFER_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database, including its concurrent connection limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.skygauge.jdbc.*``, or None if no URL is set.

        All settings except ``url`` and ``maxConnections`` are passed as connection properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        max_connections = int(settings.pop("maxConnections", cls.max_connections))
        return cls(url, settings, max_connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> "Database":
        """Return an embedded Derby database in ``db_dir``, visible only to the process that opens it."""
        if not is_local_mode(spark):
            raise ValueError(
                f"executors cannot share an embedded database: set {SETTINGS_PREFIX}url"
            )
        # Suppress Derby's log file in the working directory, since errors are raised anyway.
        null_log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.java.lang.System.getProperties().putIfAbsent(*null_log_property)
        # Without "directory:", Derby interprets the slashes in file:///path as a server address.
        path = db_dir.removeprefix("file:")
        return cls(f"jdbc:derby:directory:{path};create=true", max_connections=4)

    @property
    def is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        return {
            "url": self.url,
            "numPartitions": str(self.max_connections),
            **_TRANSFER_OPTIONS,
            **(_POSTGRES_OPTIONS if self.is_postgres else {}),
            **self.properties,
        }

    def storable(self, column: StructField) -> Column:
        """Convert a column for this database so that unsupported values cannot block a stream.

        Wall-clock timestamps are sent as strings because JDBC would shift them by the system time
        zone. Only PostgreSQL supports NaN and infinity, but it rejects the NUL character.
        """
        if column.dataType == TimestampNTZType():
            return col(column.name).cast("string")
        if column.dataType == DoubleType() and not self.is_postgres:
            return FINITE.keep(column.name)
        if column.dataType == StringType() and self.is_postgres:
            return replace(column.name, lit("\0"), lit("\N{REPLACEMENT CHARACTER}"))
        return col(column.name)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _cast_to_varchar(expression: str) -> str:
    return f"CAST({expression} AS VARCHAR(32))"


class _StoredTable:
    """Base class for JDBC tables that are created on first use."""

    def __init__(self, spark: SparkSession, database: Database, name: str, schema: str):
        self._spark = spark
        self._database = database
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._clocks = [
            f.name for f in self._schema if f.dataType == TimestampNTZType()
        ]
        self._ready = False

    def read(self) -> DataFrame:
        """Read all rows, partitioning the JDBC read on the first ``timestamp_ntz`` column, if any."""
        self._prepare()
        quoted_names = {name: f'"{name}"' for name in self._schema.names}
        select_exprs = [
            (
                f"{_cast_to_varchar(column)} AS {column}"
                if name in self._clocks
                else column
            )
            for name, column in quoted_names.items()
        ]
        partition_options = {}
        if self._clocks:
            select_exprs.append(f'{quoted_names[self._clocks[0]]} AS "split_at"')
            partition_options = self._split_options(quoted_names[self._clocks[0]])
        df = self._query(", ".join(select_exprs), **partition_options)
        return df.select(
            *[col(f.name).cast(f.dataType).alias(f.name) for f in self._schema]
        )

    def _split_options(self, time_column: str) -> dict[str, str]:
        bounds = f"{_cast_to_varchar(f'MIN({time_column})')} AS low, {_cast_to_varchar(f'MAX({time_column})')} AS high"
        low, high = self._query(bounds).first()
        return (
            {"partitionColumn": "split_at", "lowerBound": low, "upperBound": high}
            if low
            else {}
        )

    def _query(self, columns: str, **options: str) -> DataFrame:
        reader = self._spark.read.format("jdbc").options(
            **self._database.options(), **options
        )
        return reader.load(dbtable=f"(SELECT {columns} FROM {self._name}) fetched")

    def _prepare(self) -> None:
        if not self._ready:
            self._create(self._name)
            self._ready = True

    def _create(self, name: str) -> None:
        self._save(read_folders(self._spark, self._schema, []), name, "ignore")

    def _save(self, df: DataFrame, name: str, mode: str, **options: str) -> None:
        writer = df.write.format("jdbc").options(**self._database.options(), **options)
        writer.save(mode=mode, dbtable=name)

    def _outgoing(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[self._database.storable(f).alias(f.name) for f in self._schema]
        )


class DatabaseTable(_StoredTable):
    """An append-only database table with no primary key."""

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Each task is one transaction, so a retried job may write duplicates."""
        self._prepare()
        self._save(self._outgoing(df), self._name, "append")


class KeyedDatabaseTable(_StoredTable):
    """A database table with one row per key.

    SQL equality is not null-safe and unbounded strings cannot be indexed, so rows are matched on
    a hash of their key columns, stored in the additional column ``row_key``.
    """

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Load ``df`` into a staging table, then upsert it into the target in a single transaction.

        If an executor is lost after a task commits, the retry loads the same rows again. Staged
        rows are therefore deduplicated, keeping the first one inserted for each key.
        """
        self._prepare()
        key_hash = sha2(to_json(struct(*keys), {"ignoreNullFields": "false"}), 256)
        keyed_df = self._outgoing(df).withColumn("row_key", key_hash)
        columns = ", ".join(f'"{name}"' for name in keyed_df.columns)
        staging = f"{self._name}_{uuid4().hex[:12]}"
        execute = partial(self._database.execute, self._spark)
        self._create_keyless(staging)
        try:
            execute(
                f'ALTER TABLE {staging} ADD COLUMN "arrival" BIGINT GENERATED ALWAYS AS IDENTITY',
                f'ALTER TABLE {staging} ADD PRIMARY KEY ("row_key", "arrival")',
            )
            self._save(keyed_df, staging, "append")
            execute(
                f'DELETE FROM {self._name} WHERE "row_key" IN (SELECT "row_key" FROM {staging})',
                f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {staging} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {staging} earlier "
                'WHERE earlier."row_key" = s."row_key" AND earlier."arrival" < s."arrival")',
            )
        finally:
            execute(f"DROP TABLE {staging}")

    def _create_keyless(self, name: str) -> None:
        empty_df = read_folders(self._spark, self._schema, []).withColumn(
            "row_key", lit("")
        )
        self._save(
            empty_df, name, "errorifexists", createTableColumnTypes="row_key CHAR(64)"
        )

    def _create(self, name: str) -> None:
        try:
            self._create_keyless(name)
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            return
        self._database.execute(
            self._spark, f'ALTER TABLE {name} ADD PRIMARY KEY ("row_key")'
        )
