"""Tests that each pipeline stage removes only the content it targets."""

from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import nullif

import corpus_pipeline
from skygauge.llm.pieces import decode_pieces, load_piece_model
from skygauge.llm.tables import (
    PIECE_MODEL_FILE,
    TABLES,
    read_table,
    stage,
    tokenizer_path,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_corpus,
    generate_text,
    with_conflicting_columns,
    write_documents,
)

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = make_corpus(spark, [(1, ITEM)]).toDF("item_id", "text")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_removes_injected_defects_and_keeps_clean_documents(spark, data_dir):
    clean = {n: generate_text(n, 100) for n in range(40)} | {
        40: f"{PASSAGE}\n{generate_text(40, 20_000)}"
    }
    defective = {
        50: None,
        51: "404 - 500",
        52: clean[3].upper(),
        53: f"{clean[4]} kame",
        54: f"{generate_text(54, 30)}\n{PASSAGE} {generate_text(55, 30)}",
        55: PASSAGE,
        56: f"{generate_text(56, 90)} {ITEM}",
    }
    write_documents(
        spark, data_dir, [*(clean | defective).items(), (7, clean[7]), (None, "tilo")]
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    decoded = decode_pieces(encoded, load_piece_model(tokenizer_path(PIECE_MODEL_FILE)))
    expected = clean | {
        54: f"{generate_text(54, 30)}\n{generate_text(55, 30)}",
        None: "tilo",
    }
    assert_rows_equal(
        decoded.filter("round_trips").select("doc_id", "text"), expected.items()
    )


def generate_gibberish(seed, alphabet=ascii_lowercase):
    """Generate synthetic text with 200 words of random letters."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(200)
    )


@pytest.mark.parametrize(
    "junk",
    [
        [(generate_gibberish(0, "абвгдежзиклмнопрстуфхцчшэюя"), "aa")],
        [(generate_gibberish(n), "aa") for n in range(100)],
        [(generate_gibberish(0), "aa")] * 500,
        [(generate_gibberish(n), "zz") for n in range(3)],
    ],
    ids=["unknown script", "many texts", "many copies", "stray label"],
)
def test_removes_labelled_gibberish_and_keeps_short_clean_documents(
    spark, data_dir, junk
):
    clean = [
        (generate_text(n, 100 if n < 150 else 1 + n % 3), "aa") for n in range(210)
    ]
    rows = [
        (n, text, lang, "s", len(text)) for n, (text, lang) in enumerate(clean + junk)
    ]
    docs = spark.createDataFrame(rows, TABLES["documents"]).coalesce(2)
    filtered = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert_rows_equal(filtered.select("doc_id"), [(n,) for n in range(len(clean))])


@pytest.mark.parametrize(
    ("name", "n_kept"), list(zip(dict(corpus_pipeline.STAGES), [3, 4, 5, 5, 5]))
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, data_dir, name, n_kept):
    rows = [(1, None), (2, ""), (None, "kame"), (3, "tilo"), (3, "tilo")]
    docs = read_table(spark, write_documents(spark, data_dir, rows), "documents")
    docs = docs.withColumns(
        {column: nullif(column, column) for column in ("lang", "n_chars")}
    )
    input_df = with_conflicting_columns(
        docs, "rejected", "kept", "n_removed", "contaminated", "ids"
    )
    result = stage(dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir), name)
    assert result.count() == n_kept
    assert name == "sentencepiece" or result.dtypes == docs.dtypes


def test_passage_deduplication_updates_text_length(spark, data_dir):
    rows = [(1, PASSAGE, "aa", "s", 1), (2, f"é {PASSAGE}", "aa", "s", 1)]
    docs = spark.createDataFrame(rows, TABLES["documents"])
    deduplicated = corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    assert_rows_equal(deduplicated, [rows[0], (2, "é ", "aa", "s", 2)])


def test_empty_corpus_returns_no_rows(spark, data_dir):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, data_dir, [])).collect() == []
    )
