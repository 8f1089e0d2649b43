"""Tests for language identification, covering Kneser-Ney smoothing and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from skygauge.llm.languages import CharacterModel, identify_languages, learn_languages
from skygauge.llm.queries import document_languages
from skygauge.llm.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


def encode_ngrams(*texts):
    return np.frombuffer("".join(texts).encode("utf-16-le"), "<u8")


def make_labelled_corpus(spark):
    rows = [
        (generate_text(n, 60, language), language)
        for n in range(100)
        for language in ("aa", "bb")
    ]
    rows += [(generate_text(0, 500, "cc"), None), (None, "dd"), ("1 2 3", "ee")]
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["text", "lang"])).coalesce(
        2
    )


@pytest.fixture(scope="module")
def models(spark):
    return learn_languages(
        with_conflicting_columns(make_labelled_corpus(spark), "calibrates", "gram")
    )


def test_probabilities_match_kneser_ney_and_sum_to_one():
    model = CharacterModel(encode_ngrams("xabc", "yabc", "xabd"), np.array([5, 1, 2]))
    p_unigram = 0.25 / 2 + 0.75 * 2 / 2 / 2**16
    p_bigram = 0.25 / 2 + 0.75 * 2 / 2 * p_unigram
    p_trigram = 1.25 / 3 + 0.75 * 2 / 3 * p_bigram
    expected = [4.25 / 7 + 0.75 * 2 / 7 * p_trigram, p_trigram, p_bigram, p_unigram]
    assert model.probabilities(
        encode_ngrams("xabc", "zabc", "zzbc", "zzzc")
    ) == pytest.approx(expected)
    for context in encode_ngrams("xab\0", "zzb\0", "zzz\0"):
        continuations = context | np.arange(2**16, dtype=np.uint64) << 48
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_identifies_and_accepts_held_out_documents(spark, sample_data):
    predictions = document_languages(spark, sample_data).where("held_out")
    labelled = predictions.join(
        read_table(spark, sample_data, "documents"), "doc_id"
    ).toPandas()
    assert (labelled["lang_pred"] == labelled["lang"]).mean() > 0.98
    assert labelled["rejected"].mean() < 0.02 and labelled["score"].between(0, 1).all()


def test_rejects_unknown_languages_and_gibberish(spark, models):
    mostly_bb = f"{generate_text(1, 2000)} {generate_text(1, 40_000, 'bb')}"
    texts = [
        generate_text(-1, 8).upper(),
        mostly_bb,
        generate_text(0, 50, "cc"),
        generate_text(0, 50, "bb")[::-1],
    ]
    predictions = collect_by_id(
        identify_languages(make_corpus(spark, enumerate(texts)), models)
    )
    assert sorted(models.models) == ["aa", "bb"]
    assert [predictions[doc_id].lang_pred for doc_id in (0, 1)] == ["aa", "bb"]
    assert [predictions[doc_id].rejected for doc_id in range(4)] == [
        False,
        False,
        True,
        True,
    ]


def test_texts_without_letters_are_undetermined(spark, models):
    non_alpha_rows = [(1, None), (2, ""), (3, "12 % 😀 ́")]
    alpha_rows = [(None, "kame tilo"), (4, "kame tilo"), (4, "kame tilo")]
    predictions = identify_languages(
        with_conflicting_columns(
            make_corpus(spark, non_alpha_rows + alpha_rows), "score"
        ),
        models,
    )
    expected = [(doc_id, "und", 0.0, True) for doc_id, _ in non_alpha_rows]
    expected += [(doc_id, "aa", 1.0, False) for doc_id, _ in alpha_rows]
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred", "score", "rejected"), expected
    )


def test_identifies_languages_with_small_max_grams(spark):
    docs = make_corpus(
        spark, [(1, generate_text(-1, 20)), (2, generate_text(-1, 20, "bb"))]
    )
    predictions = identify_languages(
        docs, learn_languages(make_labelled_corpus(spark), max_grams=400)
    )
    assert_rows_equal(predictions.select("doc_id", "lang_pred"), [(1, "aa"), (2, "bb")])


@pytest.mark.parametrize("max_grams", [0, 400])
def test_predictions_are_independent_of_ngram_broadcast_limit(spark, models, max_grams):
    texts = [
        generate_text(n, 60, language)
        for n in range(-3, 4)
        for language in ("aa", "bb", "cc")
    ]
    docs = make_corpus(
        spark, enumerate([*texts, texts[0], "kame", "字 ｆｕｌｌ", "12", None])
    )
    capped_models = learn_languages(make_labelled_corpus(spark), max_grams=max_grams)
    expected, actual = (
        collect_by_id(identify_languages(docs, trained))
        for trained in (models, capped_models)
    )
    assert capped_models.limits == models.limits and actual.keys() == expected.keys()
    for doc_id, expected_row in expected.items():
        row = actual[doc_id]
        assert (row.lang_pred, row.rejected) == (
            expected_row.lang_pred,
            expected_row.rejected,
        )
        for column in ("score", "cross_entropy"):
            assert (row[column] or 0) == pytest.approx(
                expected_row[column] or 0, rel=1e-5
            )


def test_breaks_language_ties_alphabetically(spark):
    docs = make_corpus(spark, [(1, "kame")])
    models = learn_languages(docs.withColumn("lang", explode(lit(["zz", "yy"]))))
    assert_rows_equal(
        identify_languages(docs, models).select("lang_pred", "score"), [("yy", 0.5)]
    )


def test_empty_model_predicts_undetermined_without_rejecting(spark):
    models = learn_languages(make_labelled_corpus(spark).limit(0))
    assert identify_languages(make_corpus(spark, []), models).collect() == []
    predictions = identify_languages(make_corpus(spark, [(1, "kame")]), models)
    assert_rows_equal(predictions, [(1, "kame", "und", 0.0, None, False)])
