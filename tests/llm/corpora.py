"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from importlib.resources import files
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import length, lit, timestamp_seconds

from skygauge.llm.tables import TABLES
from skygauge.sources.tables import table_path
from tests.comparison import assert_rows_equal

SYLLABLES = {
    "aa": "ka ke ki ko ma me mi mo ta te ti to la le li lo".split(),
    "bb": "brus drun strum grud blunt frust drub snug".split(),
    "cc": "да ну во ри ск ой пре зна".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0",
    "é ü 字 😀  ",
    "%%% 123 ###",
    "a" * 3000,
]


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = Random(f"{seed}{language}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output and internal names, and one whose name needs quoting."""
    default_names = [
        "row",
        "key",
        "shard",
        "words",
        "_fields",
        "_row",
        "_our_key",
        "odd.name",
    ]
    extra_columns = {name: lit("mine") for name in [*names, *default_names]}
    return df.withColumns(extra_columns | {"fetched_at": timestamp_seconds(lit(0))})


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def write_documents(
    spark: SparkSession, data_dir: object, rows: Iterable[Sequence]
) -> str:
    """Write ``(doc_id, text)`` rows as the documents table and return the data directory."""
    metadata = {"lang": lit("aa"), "source": lit(None).cast("string")}
    docs = make_corpus(spark, rows).withColumns(
        metadata | {"n_chars": length("text").cast("bigint")}
    )
    docs.coalesce(1).write.parquet(table_path(str(data_dir), "documents"))
    return str(data_dir)


def assert_query_matches(
    spark: SparkSession, query, sql_file: str, data_dir: str
) -> None:
    """Assert that the query matches the reference SQL, ignoring any extra trailing columns."""
    documents = spark.read.schema(TABLES["documents"]).parquet(
        table_path(data_dir, "documents")
    )
    sql = (files("skygauge.llm") / sql_file).read_text()
    with duckdb.connect() as conn:
        expected = conn.register("documents", documents.toArrow()).sql(sql)
        actual = query(spark, data_dir)
        assert actual.columns[: len(expected.columns)] == expected.columns
        assert_rows_equal(actual.select(expected.columns), expected.fetchall())
