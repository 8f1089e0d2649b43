"""Multi-label toxicity classification with a chain of linear classifiers.

Each category's model uses word features and the predicted probabilities of earlier categories.
During training these are out-of-fold predictions, with the document held out of both fitting and
feature selection. This prevents leakage that would make later models over-rely on them.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from skygauge.llm import arrays
from skygauge.llm.linear import SparseFeatures, LinearModel
from skygauge.llm.tables import (
    BroadcastModel,
    scratch_stages,
    unique_column_name,
    stage,
)
from skygauge.llm.words import LOWER_CASE_NO_PUNCTUATION, Words

ClassifierChain = dict[str, LinearModel]

_FEATURE_BITS = 20
_STEM_BYTES = (0, 4, 6)
_MIN_POSITIVES = 3
_MIN_DEVIATIONS = 4.0


def _extract_word_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> SparseFeatures:
    """Hash words and stems into features, weighted by roughly sqrt(count per 100 words)."""
    words = Words(texts, LOWER_CASE_NO_PUNCTUATION)
    cells = []
    for stem_bytes in _STEM_BYTES:
        features = arrays.hash_to_bucket(
            words.hashes(stem_bytes) * (2 * stem_bytes + 1), 2**_FEATURE_BITS
        )
        keep = (
            slice(None) if wanted is None else np.isin(features, wanted, kind="table")
        )
        cells.append(words.rows[keep] << _FEATURE_BITS | features[keep])
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    rows, features = np.divmod(cells, 2**_FEATURE_BITS)
    return SparseFeatures(
        len(texts), rows, features, np.sqrt(100 * counts / (words.counts[rows] + 100))
    )


def _with_prediction(
    evidence: SparseFeatures, link: int, probabilities: np.ndarray
) -> SparseFeatures:
    """Add a category's probability and its complement as features, so it can raise or lower scores."""
    feature = 2**_FEATURE_BITS + 2 * link
    with_probability = evidence.with_feature(feature, probabilities)
    return with_probability.with_feature(feature + 1, 1 - probabilities)


def _features_column(wanted: np.ndarray | None = None) -> Column:
    def extract_features(texts: pa.Array) -> pa.StructArray:
        n_rows, rows, features, values = _extract_word_features(texts, wanted)
        offsets = np.searchsorted(rows, np.arange(n_rows + 1))
        features, values = (
            arrays.to_lists(column, offsets) for column in (features, values)
        )
        return arrays.to_struct(features=features, values=values)

    return arrays.chunked_udf(
        extract_features, "features array<bigint>, values array<double>"
    )("text")


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    n_folds: int,
) -> DataFrame:
    """Sample up to ``max_rows`` ids by hash; return distinct texts with ``labels`` and a ``fold``."""
    category_indices = range(len(categories))
    max_labels = array(
        *(F.max(col("labels")[index]) for index in category_indices)
    ).alias("labels")
    binary_labels = array(
        *((col(name).cast("double") > 0).cast("double") for name in categories)
    )
    matched = labels.select("doc_id", binary_labels.alias("labels")).join(
        docs, "doc_id", "left_semi"
    )
    sampled = (
        matched.groupBy("doc_id")
        .agg(max_labels)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").dropna().join(broadcast(sampled), "doc_id")
    fold = pmod(xxhash64("text"), lit(n_folds))
    return stage(
        texts.groupBy("text").agg(max_labels).withColumn("fold", fold), "examples"
    )


def _count_examples(n_categories: int, n_folds: int) -> Column:
    """Count examples by category, label and fold."""
    cells = np.ndindex(n_categories, 2, n_folds)
    counts = [
        count_if((col("labels")[category_index] == label) & (col("fold") == fold))
        for category_index, label, fold in cells
    ]
    return array(*counts).cast("array<int>").alias("tallies")


def _select_features(
    examples: DataFrame, n_categories: int, n_folds: int, limit: int
) -> dict[tuple[int, int], np.ndarray]:
    """Select the features most over-represented in positives, per category and held-out fold.

    Features are ranked by z-score. Fold index ``n_folds`` means that no fold is held out.
    """
    exploded = examples.withColumn("feature", explode(_features_column()["features"]))
    positives = count_if(array_max("labels") > 0).alias("positives")
    feature_stats = exploded.groupBy("feature").agg(
        _count_examples(n_categories, n_folds), positives
    )
    feature_stats = (
        feature_stats.filter(col("positives") >= _MIN_POSITIVES)
        .toArrow()
        .sort_by("feature")
    )
    feature_counts = arrays.from_lists(feature_stats["tallies"])[0].reshape(
        -1, n_categories, 2, n_folds
    )
    totals = np.reshape(
        examples.agg(_count_examples(n_categories, n_folds)).first()[0],
        feature_counts.shape[1:],
    )

    selected = {}
    for category_index, held_out_fold in np.ndindex(n_categories, n_folds + 1):
        is_train_fold = np.arange(n_folds) != held_out_fold
        n_neg, n_pos = (feature_counts[:, category_index] @ is_train_fold).T
        total_neg, total_pos = totals[category_index] @ is_train_fold
        base_rate = (total_pos + 1) / (total_pos + total_neg + 2)
        n = n_pos + n_neg
        z_scores = (n_pos - base_rate * n) / np.sqrt(
            (n + 2) * base_rate * (1 - base_rate)
        )
        z_scores[n_pos < _MIN_POSITIVES] = 0
        top_indices = np.argsort(-z_scores, kind="stable")[:limit]
        top_indices = np.sort(top_indices[z_scores[top_indices] >= _MIN_DEVIATIONS])
        selected[category_index, held_out_fold] = feature_stats["feature"].to_numpy()[
            top_indices
        ]
    return selected


@scratch_stages()
def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 30_000,
    max_features: int = 2048,
    n_folds: int = 3,
) -> ClassifierChain:
    """Train a classifier chain on ``categories`` (0/1 or boolean columns of ``labels``), in order.

    Training uses at most ``max_rows`` labelled documents and ``max_features`` features per model.
    A null label excludes a document from that category only; a null id or text excludes it from
    all. Duplicate texts count once, as positive if any copy is positive. Without usable training
    data, the chain flags nothing.
    """
    examples = _sample_training_examples(docs, labels, categories, max_rows, n_folds)
    selected = _select_features(examples, len(categories), n_folds, max_features)
    word_features = _features_column(
        np.unique(np.concatenate(list(selected.values())))
    ).alias("words")
    sample = examples.select(
        "labels", "fold", word_features, xxhash64("text").alias("lot")
    )
    sample = sample.orderBy("lot").limit(max_rows).toArrow().flatten()
    features, offsets = arrays.from_lists(sample["words.features"])
    values, _ = arrays.from_lists(sample["words.values"])
    feature_matrix = SparseFeatures(
        len(sample), arrays.offsets_to_row_indices(offsets), features, values
    )
    folds = sample["fold"].to_numpy()
    flat_labels = arrays.from_lists(sample["labels"])[0]

    chain = {}
    for index, category in enumerate(categories):
        chain_features, targets = (
            2**_FEATURE_BITS + np.arange(2 * index),
            flat_labels[index :: len(categories)],
        )
        *fold_models, chain[category] = (
            LinearModel.fit(
                feature_matrix,
                np.append(selected[index, fold], chain_features),
                np.where(folds == fold, np.nan, targets),
            )
            for fold in range(n_folds + 1)
        )
        out_of_fold = np.choose(
            folds, [model.predict(feature_matrix) for model in fold_models]
        )
        feature_matrix = _with_prediction(feature_matrix, index, out_of_fold)
    return chain


def _predict(texts: pa.Array, chain: BroadcastModel) -> pa.ListArray:
    models, probabilities = chain.value.values(), []
    feature_matrix = _extract_word_features(
        texts, np.concatenate([model.features for model in models])
    )
    for index, model in enumerate(models):
        probabilities.append(model.predict(feature_matrix))
        feature_matrix = _with_prediction(feature_matrix, index, probabilities[-1])
    offsets = np.arange(len(texts) + 1) * len(models)
    return arrays.to_lists(np.column_stack(probabilities).ravel(), offsets)


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>`` flag and a ``<category>_score`` probability for each category.

    The flag is true when the probability exceeds ``threshold``. Only ``text`` is read, without
    truncation. A null or empty text scores the same as one with no selected features. See the
    package docstring for the handling of duplicate rows, empty tables and extra columns.
    """
    scores_col = unique_column_name(docs, "_probabilities")
    new_columns = {}
    for index, category in reversed(list(enumerate(chain))):
        new_columns |= {
            category: col(scores_col)[index] > threshold,
            f"{category}_score": col(scores_col)[index],
        }
    broadcast_chain = BroadcastModel(docs.sparkSession, chain)
    predict = arrays.chunked_udf(
        partial(_predict, chain=broadcast_chain), "array<double>"
    )
    return (
        docs.withColumn(scores_col, predict("text"))
        .withColumns(new_columns)
        .drop(scores_col)
    )
