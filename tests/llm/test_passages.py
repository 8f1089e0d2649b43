"""Tests for passage deduplication against a brute-force lookup of all sliding windows."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skygauge.llm import passages
from skygauge.llm.passages import remove_repeated_passages
from skygauge.llm.queries import repeated_passages
from skygauge.llm.words import Words
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_query_matches,
    collect_by_id,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    write_documents,
)


def compute_retained_words(rows, width):
    seen, retained = set(), {}
    for doc_id, text in sorted(rows):
        words = text.split()
        windows = list(zip(*(words[n:] for n in range(width))))
        removed = {
            pos + n
            for pos, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        retained[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        seen.update(windows)
    return retained


@pytest.mark.parametrize(
    "width, piecemeal", [(1, False), (6, False), (13, False), (7, True)]
)
def test_overlapping_duplicates_match_brute_force(
    spark, monkeypatch, request, width, piecemeal
):
    if piecemeal:
        request.getfixturevalue("piecemeal_buckets")
    monkeypatch.setattr(passages, "AUTOMATON_BYTES", 2000)
    rng = Random(width)
    tokens = generate_text(0, 400).split()
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 80))) for _ in range(150)]
    texts += [
        " ".join(tokens[slice(*sorted(rng.sample(range(400), 2)))] * 2)
        for _ in range(80)
    ]
    texts += [
        f"{generate_text(n, 9)} {generate_text('hot', 30)}" for n in range(120)
    ] + ["a " * 5000, "a " * 20]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    cleaned = collect_by_id(remove_repeated_passages(make_corpus(spark, rows), width))
    assert {
        doc_id: row.text.split() for doc_id, row in cleaned.items()
    } == compute_retained_words(rows, width)


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    long_text = generate_text(1, 6000)
    whitespace_variant = (
        "\x0b "
        + long_text.replace(" ", "\r\n", 50).replace(" ", "\xa0", 3)
        + "\x1c\x0c"
    )
    edge_case_dir = write_documents(
        spark,
        tmp_path,
        enumerate(
            [*EDGE_CASE_TEXTS * 2, long_text, whitespace_variant, long_text.upper()]
        ),
    )
    for data_dir in (small_data, edge_case_dir):
        assert_query_matches(
            spark, repeated_passages, "repeated_passages.sql", data_dir
        )


def test_preserves_whitespace_and_deduplicates_only_against_lower_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c x y z"), (3, None)]
    rows += [(2, " x y\tz a  b\nc end\n"), (2, "x y z a b c"), (4, "p q r p q r")]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "n_words", "cleaned", "_cleaned"
    )
    cleaned = remove_repeated_passages(docs, window_words=3)
    assert cleaned.columns == [*docs.columns, "n_removed", "removed_spans"]
    spans = [{"start": 3, "end": 6}]
    expected = [
        (*rows[0], 3, []),
        (*rows[1], 3, []),
        (*rows[2], 6, []),
        (*rows[3], 0, []),
    ]
    expected += [
        (2, " x y\tz end\n", 7, spans),
        (2, "x y z ", 6, spans),
        (*rows[6], 6, []),
    ]
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_words", "removed_spans"), expected
    )


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: (words.ends - words.starts).view(np.uint64)
    )
    docs = make_corpus(spark, [(1, "a bb ccc"), (2, "x yy zzz"), (3, "a bb ccc")])
    cleaned = remove_repeated_passages(docs, window_words=3)
    assert_rows_equal(cleaned.select("doc_id", "n_removed"), [(1, 0), (2, 0), (3, 3)])


def test_passage_in_every_document_does_not_skew_buckets():
    batches = [
        pa.record_batch({"doc_id": range(start, start + 20), "text": ["a b c"] * 20})
        for start in range(0, 2000, 20)
    ]
    buckets = np.concatenate(
        [passages._partition_windows(batch, 3, 100)[1] for batch in batches]
    )
    assert np.bincount(buckets).max() < len(buckets) / 8


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
