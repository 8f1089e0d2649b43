"""Document scoring with an n-gram model that is broadcast as a log-frequency Bloom filter.

Texts are tokenised by lower-casing A-Z, splitting on ASCII whitespace and appending an end token.
Each n-gram is identified by its 64-bit hash, its *key*. Every n-gram in the training texts is
counted and used: counts that do not fit in the broadcast are joined to the documents that need them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from skygauge.llm import arrays, tables
from skygauge.llm.bloom import LogFrequencyFilter, build_filter
from skygauge.llm.buckets import bucket_count, shuffle_and_reduce, estimate_text_bytes
from skygauge.llm.tables import BroadcastModel
from skygauge.llm.words import LOWER_CASE, Words

_END_TOKEN = np.uint64(1)
_COUNT_DTYPE = np.dtype([("key", "u8"), ("n", "i8"), ("is_token", "?")])
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_MAX_LOG2_BIN = 63
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Interpolation parameters.

    A context seen c times has weight ``trust * c / (c + prior)``; shorter contexts get the rest.
    """

    trust: float = 0.7
    prior: float = 20.0


@dataclass(frozen=True)
class _ModelSummary:
    """The broadcast part of a model. ``common`` holds the exact counts of frequent tokens."""

    order: int
    filter: LogFrequencyFilter
    common: pd.Series
    n_texts: int
    n_tokens: int
    n_types: int

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_types + 1)


@dataclass(frozen=True)
class NgramModel:
    """A broadcast summary and the remaining counts (``rest``), whose keys are too rare to skew a join."""

    summary: BroadcastModel
    rest: DataFrame


class _Tokens:
    def __init__(self, texts: pa.Array):
        words = Words(texts, LOWER_CASE)
        self.keys = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)
        self.counts = words.counts + 1
        self.rows, self._positions = arrays.ragged_indices(self.counts)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        return np.where(self._positions > 0, np.roll(values, 1), fill_value)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end indices and keys for each n. Texts are left-padded with one end token."""
        keys = self.keys
        for n in range(1, order + 1):
            if n > 1:
                keys = arrays.combine_hashes(self.previous(keys, _END_TOKEN), self.keys)
            ends = np.flatnonzero(self._positions >= n - 2)
            yield ends, keys[ends]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values)


def _partition_counts(
    run: pa.RecordBatch, order: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    counts_by_order = []
    for _, keys in _Tokens(run["text"]).ngrams(order):
        unique_keys, n = np.unique(keys, return_counts=True)
        counts = np.empty(len(n), _COUNT_DTYPE)
        counts["key"], counts["n"], counts["is_token"] = (
            unique_keys,
            n,
            not counts_by_order,
        )
        counts_by_order.append(counts)
    counts = np.concatenate(counts_by_order)
    return counts, arrays.hash_to_bucket(counts["key"], n_buckets)


def _reduce_counts(
    counts: np.ndarray, is_last: bool
) -> tuple[pa.RecordBatch, np.ndarray]:
    counts = counts.take(np.argsort(counts["key"].copy()))
    group_starts = np.flatnonzero(arrays.group_start_mask(counts["key"]))
    totals = counts.take(group_starts)
    totals["n"] = np.add.reduceat(counts["n"], group_starts)
    output = totals if is_last else totals[:0]
    columns = [
        output["key"].astype(np.int64),
        output["n"].copy(),
        output["is_token"].copy(),
    ]
    return pa.record_batch(columns, _COUNT_DTYPE.names), totals


def learn_ngrams(
    docs: DataFrame,
    order: int = 2,
    filter_bytes: int = 128 * 2**20,
    common_tokens: int = 2**20,
) -> NgramModel:
    """Count all n-grams up to ``order`` in every ``text``, including duplicate rows.

    ``filter_bytes`` and ``common_tokens`` limit the broadcast size, not which n-grams are counted.
    """
    spark = docs.sparkSession
    n_buckets = bucket_count(
        spark, order * estimate_text_bytes(docs), _TEXT_BYTES_PER_BUCKET
    )
    partition_fn = partial(_partition_counts, order=order, n_buckets=n_buckets)
    schema = "key bigint, n bigint, is_token boolean"
    aggregated = shuffle_and_reduce(
        docs.select("text"), _COUNT_DTYPE, partition_fn, _reduce_counts, schema
    )
    counts = tables.stage(aggregated, "ngrams")

    n, unigrams = col("n"), counts.where("is_token")
    n_types = tables.cumulative_bin_totals(unigrams, lit(1))
    is_common = n >= 2 ** (
        tables.lowest_bin_within_budget(n_types, common_tokens, at_least=2) - 1
    )
    common_counts = unigrams.where(is_common).select("key", "n").toArrow()
    n_tokens, n_texts = unigrams.agg(
        F.sum(n), F.sum(when(col("key") == int(_END_TOKEN), n))
    ).first()
    bloom = build_filter(counts, filter_bytes)
    totals = n_texts or 0, n_tokens or 0, int(n_types[0])
    summary = _ModelSummary(
        order, bloom, _index_counts_by_key(*common_counts.columns), *totals
    )
    rare_counts = counts.where(
        (n < 2 ** (bloom.lowest - 1)) | (col("is_token") & ~is_common)
    )
    return NgramModel(
        BroadcastModel(spark, summary), rare_counts.select("key", struct("key", "n"))
    )


def _index_counts_by_key(keys: pa.Array, counts: pa.Array) -> pd.Series:
    series = pd.Series(counts.to_numpy(), keys.to_numpy().view(np.uint64))
    return series[~series.index.duplicated()]


def _look_up_counts(keys: np.ndarray, counts: pd.Series) -> np.ndarray:
    return np.append(counts.to_numpy(), 0)[counts.index.get_indexer(keys)]


def _find_unresolved_keys(texts: pa.Array, summary: BroadcastModel) -> pa.ListArray:
    """Return the keys in each text whose counts are missing from the broadcast summary."""
    tokens = _Tokens(texts)
    model_summary = summary.value
    rare_indices = np.flatnonzero(
        _look_up_counts(tokens.keys, model_summary.common) == 0
    )
    unresolved = [(tokens.rows[rare_indices], tokens.keys[rare_indices])]
    if model_summary.filter.lowest > 1:
        for ends, keys in tokens.ngrams(model_summary.order):
            is_missing = ~model_summary.filter.probe(keys, model_summary.filter.lowest)
            unresolved.append((tokens.rows[ends[is_missing]], keys[is_missing]))
    rows, keys = map(np.concatenate, zip(*unresolved))
    offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return arrays.to_lists(
        keys[np.argsort(rows, kind="stable")].view(np.int64), offsets
    )


def _probabilities(
    tokens: _Tokens,
    model_summary: _ModelSummary,
    rare_counts: pd.Series,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return each token's probability, interpolated from the shortest context to the longest."""
    bin_midpoints = np.append(0, (3 * 2.0 ** np.arange(_MAX_LOG2_BIN) - 1) / 2)
    bounds = np.full(len(tokens.keys), model_summary.n_tokens.bit_length(), np.uint8)
    context_bins = None
    for ends, keys in tokens.ngrams(model_summary.order):
        key_indices, unique_keys = pd.factorize(keys)
        max_bins = np.empty(len(unique_keys), np.uint8)
        max_bins[key_indices] = bounds[ends]
        key_bins = model_summary.filter.octaves(unique_keys, max_bins)
        key_bins[key_bins == 0] = np.frexp(
            _look_up_counts(unique_keys[key_bins == 0], rare_counts)
        )[1]
        ngram_bins = np.zeros_like(bounds)
        ngram_bins[ends] = np.minimum(key_bins, max_bins)[key_indices]

        if context_bins is None:
            probabilities = model_summary.add_one(
                np.minimum(bin_midpoints[ngram_bins], model_summary.n_tokens)
            )
        else:
            context_counts = bin_midpoints[context_bins]
            residuals = bin_midpoints[ngram_bins] - context_counts * probabilities
            probabilities += (
                smoothing.trust * residuals / (context_counts + smoothing.prior)
            )
        # An n-gram is no more frequent than its prefix or suffix, ruling out most false positives.
        start_bin = model_summary.n_texts.bit_length() if context_bins is None else 0
        context_bins = tokens.previous(ngram_bins, np.uint8(start_bin))
        bounds = np.minimum(ngram_bins, context_bins)
    return probabilities


def _score_texts(
    texts: pa.Array,
    entries: pa.ListArray,
    summary: BroadcastModel,
    smoothing: Smoothing,
) -> pa.StructArray:
    tokens = _Tokens(texts)
    model_summary = summary.value
    rare_counts = _index_counts_by_key(*entries.flatten().flatten())
    counts = _look_up_counts(tokens.keys, model_summary.common)
    counts[counts == 0] = _look_up_counts(tokens.keys[counts == 0], rare_counts)
    return arrays.to_struct(
        n_tokens=tokens.counts,
        n_known=tokens.sums(counts > 0).astype(np.int64),
        train_tokens=np.full(len(texts), model_summary.n_tokens),
        base_score=tokens.sums(np.log10(model_summary.add_one(counts))),
        score=tokens.sums(
            np.log10(_probabilities(tokens, model_summary, rare_counts, smoothing))
        ),
    )


def score_documents(
    docs: DataFrame, model: NgramModel, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Add ``score``, the model's log10 probability of the full ``text``, and its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``, a baseline log10 probability computed from exact unigram counts with add-one
    smoothing.

    A null or empty text consists of just the end token. A model trained on no texts scores every
    text as 0. Rows with null ids are scored normally. See the package docstring for how duplicate
    rows, empty tables and extra columns are handled.
    """
    unresolved_keys = arrays.chunked_udf(
        partial(_find_unresolved_keys, summary=model.summary), "array<bigint>"
    )("text")
    counts_col = tables.unique_column_name(docs, "_counts")
    joined = tables.join_by_row_key(
        docs, tables.look_up(docs, unresolved_keys, model.rest), counts_col
    )
    score_udf = arrays.chunked_udf(
        partial(_score_texts, summary=model.summary, smoothing=smoothing),
        _SCORES_SCHEMA,
    )
    scored = tables.with_fields(joined, score_udf("text", counts_col)).drop(counts_col)
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
