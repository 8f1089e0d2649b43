"""Tests for Bloom filter n-gram scoring against a dictionary-based reference model."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skygauge.llm.arrays import mix64
from skygauge.llm.bloom import build_filter
from skygauge.llm.ngram_scores import learn_ngrams, score_documents
from skygauge.llm.queries import language_model_scores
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


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = (None, *text.split(), None)
    ends = range(2, len(tokens) + 1)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)] for end in ends
    ]


def compute_reference_scores(train_texts, texts, order):
    counts = Counter(
        gram for text in train_texts for grams in ngrams(text, order) for gram in grams
    )
    unigram_counts = [n for gram, n in counts.items() if len(gram) == 1]

    def quantise_count(gram):
        return counts[gram] and (3 * 2 ** (counts[gram].bit_length() - 1) - 1) / 2

    def compute_probability(grams):
        p = (quantise_count(grams[0]) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for gram in grams[1:]:
            if context_count := quantise_count(gram[:-1]):
                weight = 0.7 * context_count / (context_count + 20)
                p = weight * quantise_count(gram) / context_count + (1 - weight) * p
        return p

    return [
        sum(math.log10(compute_probability(grams)) for grams in ngrams(text, order))
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates(spark):
    keys = mix64(np.arange(300_000))
    counts = np.random.default_rng(0).zipf(2.0, 200_000)
    counts_df = spark.createDataFrame(
        pa.table({"key": keys[:200_000].view(np.int64), "n": counts})
    )
    bloom = build_filter(counts_df, max_bytes=2**20)
    expected = np.append(np.frexp(counts)[1], [0] * 100_000)
    errors = bloom.octaves(keys, np.full(len(keys), 63)) - expected
    assert bloom.lowest == 1 and errors.min() == 0 and np.mean(errors > 0) < 0.025


@pytest.mark.usefixtures("piecemeal_buckets")
@pytest.mark.parametrize("order, filter_bytes", [(3, 2**20), (2, 400)])
def test_scores_are_independent_of_filter_size(spark, order, filter_bytes):
    train_texts = [generate_text(n % 20, 100) for n in range(30)] + [""]
    reversed_text = " ".join(train_texts[0].split()[::-1])
    texts = [
        train_texts[0],
        reversed_text,
        generate_text(0, 100, "bb"),
        "",
        generate_text(99, 20_000),
    ]
    model = learn_ngrams(
        make_corpus(spark, enumerate(train_texts)),
        order,
        filter_bytes,
        common_tokens=20,
    )
    scored = collect_by_id(score_documents(make_corpus(spark, enumerate(texts)), model))
    assert (model.summary.value.filter.lowest > 1) == (filter_bytes == 400)
    expected = compute_reference_scores(train_texts, texts, order)
    assert [scored[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        expected, rel=1e-4
    )
    assert scored[0].perplexity < scored[1].perplexity < scored[2].perplexity


def test_exact_counts_match_reference_sql(spark, small_data, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 3, "X É é x", generate_text(0, 500)]
    edge_case_dir = write_documents(spark, tmp_path, enumerate(texts, -3))
    for data_dir in (small_data, edge_case_dir):
        assert_query_matches(
            spark, language_model_scores, "add_one_scores.sql", data_dir
        )


def test_scores_rows_with_null_or_duplicate_ids_independently(spark):
    rows = [(None, "a"), (1, "b b"), (1, "b b"), (1, "c z")]
    docs = with_conflicting_columns(make_corpus(spark, rows), "score", "_counts")
    scored = score_documents(
        docs, learn_ngrams(make_corpus(spark, [(None, "a b b c")]))
    )
    expected = [
        (None, 2, 2, "mine"),
        (1, 3, 3, "mine"),
        (1, 3, 3, "mine"),
        (1, 3, 2, "mine"),
    ]
    assert_rows_equal(
        scored.select("doc_id", "n_tokens", "n_known", "_counts"), expected
    )


def test_empty_model_scores_zero(spark):
    model = learn_ngrams(make_corpus(spark, []))
    assert score_documents(make_corpus(spark, []), model).collect() == []
    scored = score_documents(make_corpus(spark, [(1, "a b")]), model)
    assert_rows_equal(scored, [(1, "a b", 3, 0, 0, 0.0, 0.0, 1.0)])
