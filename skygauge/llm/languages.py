"""Language identification with one Kneser-Ney character model per language.

Text is lower-cased, and each run of non-letters is collapsed to one space. Each n-gram (``gram``)
packs four 16-bit symbols into one integer, with the predicted symbol in the high bits.

Each text is hashed into one of ten folds and scored using counts from the other nine. This prevents
leakage from the text or its duplicates, even when they are in the training data.

Models too large to broadcast stay in tables. In that case, only the probabilities of the most
frequent n-grams are broadcast, and the rest are looked up with a join.
"""

import unicodedata
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log2,
    md5,
    pmod,
    posexplode,
    rint,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from skygauge.llm import arrays
from skygauge.llm.arrays import Batches
from skygauge.llm.tables import (
    BroadcastModel,
    join_by_row_key,
    lowest_bin_within_budget,
    log2_bin,
    scratch_stages,
    unique_column_name,
    stage,
    cumulative_bin_totals,
    sanitized_text,
    with_fields,
)
from skygauge.operators.joins import null_safe_join

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_ORDER = 4
_DISCOUNT = 0.75
_SPACE = ord(" ")
_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 10
_STEPS_PER_BIT = 32


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code = ord(character.lower()[0])
    # Map code points beyond 16 bits into the surrogate range, which never occurs in valid text.
    return code if code < 2**16 else 0xD800 + code % 0x800


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram for each letter and word end, along with per-text offsets."""
    texts = arrays.pad_texts(texts, " " * (_ORDER - 1), " ")
    codes = np.frombuffer(
        str(arrays.from_binary(texts)[0], "utf-8").encode("utf-32-le"), "<i4"
    )
    symbol_table = np.bincount(codes).astype(bool).astype("<u2")
    seen_codes = np.flatnonzero(symbol_table)
    symbol_table[seen_codes] = [_encode_symbol(chr(code)) for code in seen_codes]
    symbols = symbol_table.take(codes)

    is_letter = symbols != _SPACE
    is_target = is_letter | np.roll(is_letter, 1)
    starts = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1]
    keep_mask = is_target.copy()
    keep_mask[starts[:, None] + np.arange(_ORDER - 1)] = True
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(len(symbols) - _ORDER + 1, "<u8", symbols, strides=(2,))
    lengths = np.add.reduceat(is_target, starts, dtype=np.int32)
    return ngrams[is_target[keep_mask][_ORDER - 1 :]], arrays.lengths_to_offsets(
        lengths
    )


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (2 ** (16 * (order - 1)) - 1)


class _SortedArrayMap:
    """A read-only map backed by a sorted array of hashed keys and one row of values per fold."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = arrays.mix64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values.take(order, axis=1)

    def get(self, keys: np.ndarray, fold: int, default: float) -> np.ndarray:
        hashes = arrays.mix64(keys)
        idx = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(self._hashes[idx] == hashes, self._values[fold][idx], default)


class CharacterModel:
    """A character n-gram model with interpolated Kneser-Ney smoothing.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
    ``counts`` may have one row per fold. A count of 0 means the n-gram is unseen in that row.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders = []
        counts = np.atleast_2d(counts)
        for order in range(_ORDER, 0, -1):
            contexts, context_idx = np.unique(
                _contexts(ngrams, order), return_inverse=True
            )
            suffixes, suffix_idx = np.unique(ngrams >> 16, return_inverse=True)
            discounted, backoff, continuation_counts = (
                np.ones((len(counts), len(keys)), np.float32)
                for keys in (ngrams, contexts, suffixes)
            )
            for fold, n in enumerate(counts):
                totals = np.bincount(context_idx, n)
                n_types = np.bincount(context_idx, n > 0)
                discounted[fold] = (
                    np.maximum(n - _DISCOUNT, 0) / np.maximum(totals, 1)[context_idx]
                )
                np.divide(
                    _DISCOUNT * n_types, totals, out=backoff[fold], where=totals > 0
                )
                continuation_counts[fold] = np.bincount(suffix_idx, n > 0)
            self._orders.insert(
                0,
                (
                    _SortedArrayMap(ngrams, discounted),
                    _SortedArrayMap(contexts, backoff),
                ),
            )
            ngrams, counts = suffixes, continuation_counts

    def probabilities(
        self, ngrams: np.ndarray, fold: int = 0, order: int = _ORDER
    ) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        if order == 0:
            return np.full(len(ngrams), 2.0**-16)
        discounted, backoff = self._orders[order - 1]
        suffix_idx, suffixes = pd.factorize(ngrams >> 16)
        lower = self.probabilities(suffixes, fold, order - 1)[suffix_idx]
        return (
            discounted.get(ngrams, fold, 0)
            + backoff.get(_contexts(ngrams, order), fold, 1) * lower
        )


class _PartialModel:
    """Precomputed probabilities for a subset of n-grams. Others default to 1 and add no bits."""

    def __init__(self, ngrams: np.ndarray, probabilities: np.ndarray):
        self._probabilities = _SortedArrayMap(ngrams, probabilities)

    def probabilities(self, ngrams: np.ndarray, fold: int) -> np.ndarray:
        return self._probabilities.get(ngrams, fold, 1).astype(np.float64)

    def lacks(self, ngrams: np.ndarray) -> np.ndarray:
        ngram_idx, unique_ngrams = pd.factorize(ngrams)
        return (self._probabilities.get(unique_ngrams, 0, -1) < 0)[ngram_idx]


_Model = CharacterModel | _PartialModel


@dataclass(frozen=True)
class RejectionThresholds:
    """Per-language rejection thresholds in bits per symbol, based on the medians in ``usual``."""

    usual: dict[str, float]
    margin: float
    standard_errors: float

    def of(
        self, languages: list[str], lang_idx: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        fallback = max(self.usual.values(), default=np.inf)
        baseline = np.array([self.usual.get(name, fallback) for name in languages])[
            lang_idx
        ]
        # Per-symbol bits have a standard deviation close to their mean, so the relative standard
        # error is about 1 / sqrt(length).
        sampling_margin = self.standard_errors / np.sqrt(np.maximum(lengths, 1))
        return baseline * (1 + np.maximum(self.margin, sampling_margin))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their rejection thresholds.

    If ``models`` are partial, ``tables`` holds the full counts for each n-gram order, lowest first.
    """

    models: dict[str, _Model]
    tables: list[DataFrame]
    limits: RejectionThresholds


def _cross_entropies(
    texts: pa.Array, folds: np.ndarray, joined: pa.ListArray, models: list[_Model]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per symbol for each model and text, and each text's symbol count.

    ``joined`` holds the total bits of the non-broadcast n-grams for each text and model.
    """
    totals = np.zeros((len(models), len(texts)))
    lengths = np.zeros(len(texts), np.int64)
    joined_bits, joined_offsets = arrays.from_lists(joined)
    totals[:, np.diff(joined_offsets) > 0] = joined_bits.reshape(-1, len(models)).T
    for fold in np.unique(folds):
        rows = np.flatnonzero(folds == fold)
        ngrams, offsets = _extract_ngrams(texts.take(rows))
        ngram_idx, unique_ngrams = pd.factorize(ngrams)
        lengths[rows] = np.diff(offsets)
        non_empty = np.flatnonzero(lengths[rows])
        for total, model in zip(totals, models):
            bits = -np.log2(model.probabilities(unique_ngrams, fold))
            total[rows[non_empty]] += np.add.reduceat(
                bits.take(ngram_idx), offsets[non_empty]
            )
    return totals / np.maximum(lengths, 1), lengths


def _assign_fold() -> Column:
    return pmod(xxhash64(sanitized_text()), lit(_FOLDS)).cast("int").alias("fold")


def _iter_chunks_by_key(batches: Batches, *keys: str) -> Batches:
    """Group each batch by ``keys`` and yield each group in chunks."""
    for batch in batches:
        for rows in batch.select(keys).to_pandas().groupby(list(keys)).indices.values():
            group = batch.take(rows)
            yield from (
                group[chunk_slice]
                for chunk_slice in arrays.chunk_slices([group["text"]])
            )


def _count_batch_ngrams(batches: Batches) -> Batches:
    for chunk in _iter_chunks_by_key(batches, "lang", "fold"):
        ngrams, counts = np.unique(
            _extract_ngrams(chunk["text"])[0], return_counts=True
        )
        labels = {
            name: pa.repeat(chunk[name][0], len(counts)) for name in ("lang", "fold")
        }
        yield pa.record_batch(labels | {"gram": ngrams.view(np.int64), "n": counts})


def _aggregate_ngram_counts(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, both in total (``n``) and excluding each fold (``outside``)."""
    counts = labelled.mapInArrow(
        _count_batch_ngrams, "lang string, fold int, gram bigint, n bigint"
    )
    out_of_fold = [
        F.sum(when(col("fold") != k, col("n")).otherwise(0)) for k in range(_FOLDS)
    ]
    totals = F.sum("n").alias("n"), array(*out_of_fold).alias("outside")
    return counts.groupBy("lang", "gram").agg(*totals)


def _collect_models_by_language(df: DataFrame, kind: type[_Model]) -> dict[str, _Model]:
    """Collect (language, n-gram, per-fold values) rows and build one model per language."""
    table = df.toDF("lang", "gram", "values").toArrow()
    models = {}
    for language in table["lang"].unique().to_pylist():
        lang_rows = table.filter(pc.equal(table["lang"], language))
        values = pc.list_flatten(lang_rows["values"]).to_numpy().reshape(-1, _FOLDS).T
        models[language] = kind(lang_rows["gram"].to_numpy().view(np.uint64), values)
    return models


def _ngram_suffix() -> Column:
    return shiftrightunsigned("gram", 16)


def _collect_ordered(value: Column, order_by: str) -> Column:
    """Collect a group's values into an array sorted by the ``order_by`` column."""
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]


def _build_count_tables(counts: DataFrame) -> list[DataFrame]:
    """Build a table of counts by language and fold for each n-gram order, lowest first."""
    by_fold = counts.select("lang", "gram", posexplode("outside").alias("fold", "n"))
    tables = [stage(by_fold.where("n > 0"), "gram-counts", lasting=True)]
    while len(tables) < _ORDER:
        by_suffix = tables[0].groupBy("lang", _ngram_suffix().alias("gram"), "fold")
        tables.insert(
            0, stage(by_suffix.agg(count("*").alias("n")), "gram-counts", lasting=True)
        )
    return tables


def _probabilities(
    ngrams: DataFrame, languages: list[str], tables: list[DataFrame]
) -> DataFrame:
    """Compute the ``CharacterModel`` probability ``p`` of each (fold, n-gram) in each language."""
    ngrams = ngrams.select("fold", "gram").distinct()
    lookup_keys = ngrams.withColumn("lang", explode(lit(languages)))
    if not tables:
        return lookup_keys.withColumn("p", lit(2.0**-16))
    *lower_tables, counts = tables
    context = col("gram").bitwiseAND(2 ** (16 * len(lower_tables)) - 1).alias("context")
    totals = counts.groupBy("lang", "fold", context).agg(
        F.sum("n").alias("total"), count("*").alias("kinds")
    )
    lower = _probabilities(
        ngrams.withColumn("gram", _ngram_suffix()), languages, lower_tables
    )
    lower = lower.withColumnsRenamed({"gram": "suffix", "p": "lower"})
    enriched = lookup_keys.select("*", context, _ngram_suffix().alias("suffix"))
    for key, table in {"gram": counts, "context": totals, "suffix": lower}.items():
        enriched = null_safe_join(enriched, table, ["lang", "fold", key], "left")
    mass = zeroifnull(col("n") - _DISCOUNT) + _DISCOUNT * col("kinds") * col("lower")
    p = coalesce(mass / col("total"), "lower")
    return stage(enriched.select("fold", "gram", "lang", p.alias("p")), "probabilities")


def _fit_models(
    counts: DataFrame, max_grams: int
) -> tuple[dict[str, _Model], list[DataFrame]]:
    """Build full models if they fit in ``max_grams``, otherwise partial models and count tables."""
    sizes = dict(counts.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} labels are too many to be languages")
    if sum(sizes.values()) <= max_grams:
        return (
            _collect_models_by_language(
                counts.select("lang", "gram", "outside"), CharacterModel
            ),
            [],
        )

    tables = _build_count_tables(counts)
    totals = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    min_bin = lowest_bin_within_budget(
        cumulative_bin_totals(totals, lit(len(sizes))), max_grams
    )
    frequent = totals.where(log2_bin(col("n")) >= min_bin).select("gram")
    # The sentinel n-gram 0 never occurs in text. It ensures every language gets a partial model
    # even if no other n-gram fits the budget.
    ngrams = frequent.union(counts.sparkSession.range(1))
    lookup_keys = ngrams.withColumn("fold", explode(lit(list(range(_FOLDS)))))
    by_ngram = _probabilities(lookup_keys, sorted(sizes), tables).groupBy(
        "lang", "gram"
    )
    return (
        _collect_models_by_language(
            by_ngram.agg(_collect_ordered(col("p").cast("float"), "fold")),
            _PartialModel,
        ),
        tables,
    )


def _find_missing_ngrams(batches: Batches, excerpt: BroadcastModel) -> Batches:
    for chunk in arrays.iter_chunks(batches):
        ngrams, offsets = _extract_ngrams(chunk["text"])
        pdf = pd.DataFrame(
            {
                "row": arrays.offsets_to_row_indices(offsets),
                "gram": ngrams.view(np.int64),
            }
        )
        counts = (
            pdf[excerpt.value.lacks(ngrams)]
            .value_counts(sort=False)
            .reset_index(name="n")
        )
        text_keys = {
            name: chunk[name].take(counts["row"].to_numpy())
            for name in ("digest", "fold")
        }
        yield pa.record_batch(
            text_keys | {name: counts[name].to_numpy() for name in ("gram", "n")}
        )


def _with_joined_bits(
    docs: DataFrame, output_col: str, models: dict[str, _Model], tables: list[DataFrame]
) -> DataFrame:
    """Add per-language bit totals for each text's non-broadcast n-grams, or null if it has none."""
    if not tables:
        return docs.withColumn(output_col, lit(None).cast("array<double>"))
    # All partial models contain the same n-grams, so checking one is enough.
    find_missing = partial(
        _find_missing_ngrams,
        excerpt=BroadcastModel(docs.sparkSession, models[min(models)]),
    )
    texts = docs.select(sanitized_text().alias("text")).distinct()
    keyed = texts.select(_text_digest().alias("digest"), _assign_fold(), "text")
    missing = stage(
        keyed.mapInArrow(
            find_missing, "digest binary, fold int, gram bigint, n bigint"
        ),
        "rare",
    )
    scored = null_safe_join(
        missing, _probabilities(missing, sorted(models), tables), ["fold", "gram"]
    )
    # Round to multiples of a power of two so that sums are exact and row order cannot affect ties.
    bits = col("n") * rint(-log2("p") * 2**24) / 2**24
    totals = scored.groupBy("digest", "lang").agg(F.sum(bits).alias("bits"))
    by_text = totals.groupBy("digest").agg(
        _collect_ordered(col("bits"), "lang").alias("bits")
    )
    return join_by_row_key(
        docs, stage(by_text, "rare-bits", lasting=True), output_col, _text_digest()
    )


def _own_language_entropies(batches: Batches, models: BroadcastModel) -> Batches:
    for chunk in _iter_chunks_by_key(batches, "lang"):
        model = models.value[chunk["lang"][0].as_py()]
        (bits,), _ = _cross_entropies(
            chunk["text"], chunk["fold"].to_numpy(), chunk["joined"], [model]
        )
        yield chunk.select(["lang", "digest"]).append_column("bits", pa.array(bits))


def _calibrate(
    labelled: DataFrame, models: dict[str, _Model], tables: list[DataFrame]
) -> dict[str, float]:
    """Compute the median bits per symbol over each language's distinct texts."""
    score_fn = partial(
        _own_language_entropies, models=BroadcastModel(labelled.sparkSession, models)
    )
    lang_pos = array_position(lit(sorted(models)).cast("array<string>"), col("lang"))
    texts = _with_joined_bits(labelled, "joined", models, tables).withColumns(
        {"digest": _text_digest(), "joined": F.slice("joined", lang_pos.cast("int"), 1)}
    )
    entropies = texts.mapInArrow(score_fn, "lang string, digest binary, bits double")
    deduped = entropies.groupBy("lang", "digest").agg(F.min("bits").alias("bits"))
    entropy_bin = (ceil(col("bits") * _STEPS_PER_BIT) / _STEPS_PER_BIT).alias("bits")
    histogram = deduped.groupBy("lang", entropy_bin).count().toArrow().to_pandas()
    medians, reliable_medians = {}, {}
    for language, bins in histogram.groupby("lang"):
        median = np.quantile(
            bins["bits"], 0.5, weights=bins["count"], method="inverted_cdf"
        )
        medians[language] = float(median)
        # A model trained on few texts has high cross-entropy on any input, so a threshold based on
        # its median would accept everything.
        if bins["count"].sum() >= _MIN_CALIBRATION_TEXTS:
            reliable_medians[language] = medians[language]
    return reliable_medians or medians


def _text_digest() -> Column:
    return unhex(md5(sanitized_text()))


def _has_letter() -> Column:
    return coalesce("text", lit("")).rlike(r"\p{L}")


@scratch_stages()
def learn_languages(
    docs: DataFrame,
    false_rejections: float = 0.001,
    margin: float = 0.75,
    max_grams: int = 2**21,
) -> LanguageModels:
    """Train on every ``text`` that has a letter and a non-null ``lang``, including duplicates.

    Each text is scored out of fold to estimate cross-entropy on unseen text in its language. The
    rejection threshold is ``1 + margin`` times the median over the language's distinct texts, which
    is robust as long as most of them are valid. Very short texts get a wider margin, keeping their
    false rejection rate near ``false_rejections``. A label with fewer than ten distinct texts falls
    back to the most permissive threshold among the larger labels, if there are any.

    ``max_grams`` limits only the broadcast size; the models always use every n-gram.
    """
    labelled = docs.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), _assign_fold(), sanitized_text().alias("text")
    )
    models, tables = _fit_models(
        stage(_aggregate_ngram_counts(labelled), "grams"), max_grams
    )
    standard_errors = NormalDist().inv_cdf(
        min(1 - false_rejections, np.nextafter(1, 0))
    )
    thresholds = RejectionThresholds(
        _calibrate(labelled, models, tables), margin, standard_errors
    )
    return LanguageModels(models, tables, thresholds)


def _predict_languages(
    texts: pa.Array,
    folds: pa.Array,
    joined: pa.ListArray,
    has_letter: pa.Array,
    learnt: BroadcastModel,
) -> pa.StructArray:
    models, thresholds = learnt.value
    has_letter = has_letter.to_numpy(zero_copy_only=False)
    languages = sorted(models) or [UNDETERMINED]
    entropies, lengths = np.zeros((1, len(texts))), 0
    if models:
        ordered_models = [models[name] for name in languages]
        entropies, lengths = _cross_entropies(
            texts, folds.to_numpy(), joined, ordered_models
        )
    best_idx = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    threshold = thresholds.of(languages, best_idx, lengths)
    is_scored = has_letter & bool(models)
    return arrays.to_struct(
        lang_pred=pc.if_else(
            is_scored, pa.array(languages).take(best_idx), UNDETERMINED
        ),
        score=is_scored / np.exp2((min_entropy - entropies) * lengths).sum(axis=0),
        cross_entropy=pa.array(min_entropy, mask=~is_scored),
        rejected=~has_letter | (min_entropy > threshold),
    )


@scratch_stages()
def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each document's language from its full ``text``, the only column read.

    ``lang_pred`` is the language with the lowest cross-entropy, with ties broken by name.
    ``cross_entropy`` is its bits per symbol, and ``score`` its probability among the trained
    languages. ``rejected`` is true if even this best fit exceeds its calibrated threshold, as with
    an unknown language or gibberish. Scoring is out of fold, so training texts get no advantage.

    A text that is null or has no letters is ``und``, scores 0 and is rejected. If no models were
    trained, all other texts are also ``und`` but are not rejected. See the package docs for
    duplicate rows, empty tables and extra columns.
    """
    predict_udf = arrays.chunked_udf(
        partial(
            _predict_languages,
            learnt=BroadcastModel(docs.sparkSession, (models.models, models.limits)),
        ),
        "lang_pred string, score double, cross_entropy double, rejected boolean",
    )
    temp_col = unique_column_name(docs, "_joined")
    texts = _with_joined_bits(docs, temp_col, models.models, models.tables)
    return with_fields(
        texts, predict_udf(sanitized_text(), _assign_fold(), temp_col, _has_letter())
    ).drop(temp_col)
