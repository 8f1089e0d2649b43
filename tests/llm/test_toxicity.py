"""Tests for classifier chain accuracy on held-out data. The insults are synthetic words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from skygauge.llm import toxicity
from skygauge.llm.queries import toxicity_scores
from skygauge.llm.tables import read_table
from skygauge.llm.toxicity import classify, train_chain
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "veiled"]


def make_labelled_examples(spark, doc_ids):
    """Build labelled documents where "veiled" (a threat without an insult) is a feature interaction."""
    rows = []
    for doc_id in doc_ids:
        rng = Random(doc_id)
        insult = rng.random() < 0.5
        threat = rng.random() < 0.4
        toxic_prefix = (
            f"zorg{rng.randrange(50)} " * 2 * insult + "VEXQUA! " * 2 * threat
        )
        labels = dict(zip(CATEGORIES, [insult, threat, threat and not insult]))
        rows.append(
            {
                "doc_id": doc_id,
                "text": toxic_prefix + generate_text(doc_id, 40),
                **labels,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2)


@pytest.fixture(scope="module")
def chain(spark):
    train_df = make_labelled_examples(spark, range(700))
    columns_with_nulls = {
        name: when(xxhash64("doc_id", lit(name)) % 9 != 0, col(name))
        for name in train_df.columns
    }
    train_df = train_df.withColumns(columns_with_nulls).union(train_df.limit(20))
    return train_chain(
        train_df,
        with_conflicting_columns(train_df, "labels", "fold"),
        CATEGORIES,
        max_rows=600,
    )


def test_chain_predicts_dependent_categories(spark, chain):
    holdout_df = make_labelled_examples(spark, range(1000, 1300))
    predictions = classify(holdout_df, chain).select("doc_id", *CATEGORIES)
    assert predictions.exceptAll(holdout_df.drop("text")).count() <= 3


def test_chain_trains_on_out_of_fold_predictions(spark, monkeypatch):
    """Labels are random, so a model can only predict them for documents it was trained on."""
    captured_probabilities = []
    with_prediction = toxicity._with_prediction

    def capture_prediction(evidence, link, probabilities):
        captured_probabilities.append(probabilities)
        return with_prediction(evidence, link, probabilities)

    docs = make_corpus(spark, [(n, generate_text(n, 200)) for n in range(400)])
    docs = docs.withColumn("noise", xxhash64("doc_id") % 2 == 0)
    with monkeypatch.context() as patch:
        patch.setattr(toxicity, "_MIN_DEVIATIONS", 0.5)
        patch.setattr(toxicity, "_with_prediction", capture_prediction)
        trained_chain = train_chain(docs, docs, ["noise"])
    predictions = classify(docs.withColumn("label", col("noise")), trained_chain)
    predictions = predictions.orderBy(xxhash64("text")).toPandas()
    assert np.corrcoef(predictions["noise_score"], predictions["label"])[0, 1] > 0.7
    assert abs(np.corrcoef(captured_probabilities[0], predictions["label"])[0, 1]) < 0.2


def test_classify_handles_edge_case_rows_and_empty_input(spark, chain):
    long_text = f"{generate_text(0, 20_000)} {'zorg1 ' * 600}"
    insults = [(None, "zorg7 zorg7"), (20, long_text), (20, long_text)]
    rows = [*enumerate(EDGE_CASE_TEXTS), *insults]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "insult", "_probabilities"
    )
    expected = [(n, False) for n in range(len(EDGE_CASE_TEXTS))] + [
        (n, True) for n, _ in insults
    ]
    assert_rows_equal(classify(docs, chain).select("doc_id", "insult"), expected)
    assert classify(make_corpus(spark, []), chain).collect() == []


def test_chain_trained_without_labels_flags_nothing(spark):
    docs = make_labelled_examples(spark, range(5))
    predictions = classify(docs, train_chain(docs, docs.limit(0), CATEGORIES))
    assert_rows_equal(predictions.select(CATEGORIES), [(False, False, False)] * 5)


def test_sample_corpus_meets_false_positive_and_recall_thresholds(spark, sample_data):
    labels = read_table(spark, sample_data, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    predictions = toxicity_scores(spark, sample_data).join(labels, "doc_id").toPandas()
    positive_rates = predictions.groupby("label")["toxic"].mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.5
