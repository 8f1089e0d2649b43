"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from skygauge.llm import decontamination
from skygauge.llm.decontamination import flag_contamination
from skygauge.llm.queries import benchmark_contamination
from skygauge.llm.tables import stage
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the harbour. "
    "How much further than {1} does {5} walk?"
)
ITEM = QUESTION_TEMPLATE.format("Ann", "Omar", 12, 5, "km", "Ann")
SHORT_ITEM = "which river feeds the lake"
PREAMBLE = (
    "read the whole question below with care and pick exactly 1 of the answers given"
)


def make_benchmark(spark, *rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_flags_reparameterised_items_only_if_substitutions_are_consistent(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df, label, **options):
        df.explain()
        return stage(df, label, **options)

    monkeypatch.setattr(decontamination, "stage", explain_and_stage)
    cases = {
        f"{generate_text(0, 20_000)} {ITEM}": (True, False),
        ITEM.upper().replace(" ", " |\n"): (True, False),
        QUESTION_TEMPLATE.format("Zoë", "Li", "1,200.5", 7, "miles", "Zoë"): (
            True,
            True,
        ),
        QUESTION_TEMPLATE.format("Omar", "Ann", 5, 5, "km", "Omar"): (True, True),
        QUESTION_TEMPLATE.format("Zoë", "Li", 3, 7, "miles", "Kim"): (False, False),
        QUESTION_TEMPLATE.format("Zoë", "Li", "far", "back", "again", "Zoë"): (
            False,
            False,
        ),
        " ".join(reversed(ITEM.split())): (False, False),
    }
    flagged = flag_contamination(
        make_corpus(spark, enumerate(cases)), make_benchmark(spark, (7, ITEM))
    )
    expected = [(doc_id, *values) for doc_id, values in enumerate(cases.values())]
    assert_rows_equal(
        flagged.select("doc_id", "contaminated", "reparameterised"), expected
    )
    flagged.explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )


@pytest.mark.parametrize("common_holders", [0, 1000])
def test_flags_parameter_heavy_questions_but_not_number_lists(
    spark, monkeypatch, common_holders
):
    def format_numbers(start):
        return " ".join(map(str, range(start, start + 20)))

    monkeypatch.setattr(decontamination, "COMMON_HOLDERS", common_holders)
    format_purchase = (
        "{} buys {} {} at {} {}; {} buys {} {} at {} {}. How much did they pay?".format
    )
    format_race = "{} ran {} {}, {} swam {} {}, {} rode {} {}, {} flew {} {}".format
    format_sort = "put into rising order all of these numbers: {}".format
    items = [
        format_purchase("Ann", 3, "kg", 5, "dollars", "Omar", 2, "kg", 4, "dollars"),
        format_race("Ann", 1, "km", "Omar", 2, "km", "Kim", 3, "km", "Eva", 4, "km"),
        format_sort(format_numbers(0)),
    ]
    cases = {
        format_purchase("Zoë", 7, "lbs", 9, "euros", "Li", 6, "lbs", 8, "euros"): (
            0,
            1.0,
            True,
        ),
        format_purchase("Zoë", 7, "lbs", 9, "euros", "Li", 6, "tons", 8, "yen"): (
            None,
            0.0,
            False,
        ),
        format_race("Zoë", 5, "ft", "Li", 6, "ft", "Bo", 7, "ft", "Max", 8, "ft"): (
            1,
            1.0,
            True,
        ),
        f"{generate_text(0, 9)} {format_sort(format_numbers(50))} {format_numbers(80)}": (
            2,
            1.0,
            True,
        ),
        format_sort(format_numbers(0)): (2, 1.0, False),
        format_sort(f"5 6 or else {format_numbers(50)}"): (2, 26 / 28, True),
        format_sort(f"5 6 {generate_text(0, 30)} {format_numbers(50)}"): (
            None,
            0.0,
            False,
        ),
        f"we dialled all of these numbers: {format_numbers(50)}": (None, 0.0, False),
        format_numbers(50): (None, 0.0, False),
    }
    docs = make_corpus(spark, enumerate(cases))
    flagged = flag_contamination(docs, make_benchmark(spark, *enumerate(items)))
    expected = [(doc_id, *values) for doc_id, values in enumerate(cases.values())]
    assert_rows_equal(
        flagged.select("doc_id", "item_id", "coverage", "reparameterised"), expected
    )


def test_requires_minimum_overlap_with_item(spark):
    words = generate_text(1, 52, "bb").split()
    numbers = " ".join(map(str, range(20)))
    items = make_benchmark(
        spark, (1, " ".join(words)), (2, SHORT_ITEM), (3, numbers), (4, "too short")
    )
    cases = {
        " ".join(words[20:33]): (1, 0.25),
        " ".join(words[20:32]): (None, 0.0),
        " ".join([*words[:13], "inserted", *words[13:26]]): (1, 0.5),
        f"tell me {SHORT_ITEM}?": (2, 1.0),
        numbers: (3, 1.0),
        " ".join(map(str, range(50, 90))): (None, 0.0),
        "too short": (None, 0.0),
    }
    flagged = flag_contamination(make_corpus(spark, enumerate(cases)), items)
    expected = [(doc_id, *values) for doc_id, values in enumerate(cases.values())]
    assert_rows_equal(flagged.select("doc_id", "item_id", "coverage"), expected)


@pytest.mark.parametrize("common_holders", [2, 1000])
def test_results_are_independent_of_common_window_threshold(
    spark, monkeypatch, common_holders
):
    monkeypatch.setattr(decontamination, "COMMON_HOLDERS", common_holders)
    preamble_items = [
        f"{PREAMBLE} {'q' * n} {generate_text(n, 15 * n - 1, 'bb')}"
        for n in range(1, 5)
    ]
    template_items = [
        QUESTION_TEMPLATE.format("Ann", "Omar", 20 + n, 30 + n, "km", "Ann")
        for n in range(3)
    ]
    three_name_item = QUESTION_TEMPLATE.format("Ann", "Omar", 1, 2, "km", "Kim")
    cases = {
        PREAMBLE: (4, 0, 0.5, False),
        f"{generate_text(0, 9)} {PREAMBLE} {generate_text(1, 9)}": (4, 0, 0.5, False),
        PREAMBLE.replace("1", "2"): (4, 0, 0.5, True),
        PREAMBLE.removesuffix(" the answers given"): (0, None, 0.0, False),
        preamble_items[2]: (4, 2, 1.0, False),
        f"{PREAMBLE} q": (4, 0, 16 / 30, False),
        f"{PREAMBLE} qqq": (4, 0, 0.5, False),
        template_items[1]: (4, 5, 1.0, False),
        QUESTION_TEMPLATE.format("Zoë", "Li", 3, 7, "miles", "Zoë"): (4, 4, 1.0, True),
        QUESTION_TEMPLATE.format("Zoë", "Li", 3, 7, "miles", "Eva"): (1, 7, 1.0, True),
    }
    items = make_benchmark(
        spark, *enumerate([*preamble_items, *template_items, three_name_item])
    )
    flagged = flag_contamination(make_corpus(spark, enumerate(cases)), items)
    expected = [(doc_id, *values) for doc_id, values in enumerate(cases.values())]
    assert_rows_equal(flagged.drop("text", "contaminated"), expected)


def test_shared_preamble_does_not_cause_join_explosion(spark, monkeypatch):
    item_overlaps = decontamination._item_overlaps
    pair_counts = []
    n_items = 200

    def spy_item_overlaps(matches):
        pair_counts.append(matches.select("owner", "item").distinct().count())
        return item_overlaps(matches)

    monkeypatch.setattr(decontamination, "_item_overlaps", spy_item_overlaps)
    items = [
        (n, f"{PREAMBLE} {'q' * (n + 1)} {generate_text(n, 14, 'bb')}")
        for n in range(n_items)
    ]
    preamble_rows = [
        (n_items + n, PREAMBLE.replace("1", str(n))) for n in range(n_items)
    ]
    flagged = flag_contamination(
        make_corpus(spark, items + preamble_rows), make_benchmark(spark, *items)
    )
    expected = [(n, n_items, n if n < n_items else 0) for n in range(2 * n_items)]
    assert_rows_equal(flagged.select("doc_id", "n_items", "item_id"), expected)
    assert sum(pair_counts) == 3 * n_items


def test_handles_edge_case_documents_and_items(spark):
    items = make_benchmark(
        spark, (9, ITEM), (8, ITEM), (5, SHORT_ITEM), (None, None), (1, "")
    )
    contaminated = [(None, ITEM), (20, ITEM), (20, ITEM), (21, f"{ITEM} {SHORT_ITEM}")]
    clean = [*enumerate(EDGE_CASE_TEXTS), (20, "another text"), (None, None)]
    docs = with_conflicting_columns(
        make_corpus(spark, contaminated + clean), "item_id", "template", "_best"
    )
    flagged = flag_contamination(docs, with_conflicting_columns(items, "owner"))
    expected = [
        (None, 1, 8),
        (20, 1, 8),
        (20, 1, 8),
        (21, 2, 5),
        *((doc_id, 0, None) for doc_id, _ in clean),
    ]
    assert_rows_equal(flagged.select("doc_id", "n_items", "item_id"), expected)


def test_sample_corpus_matches_brute_force(spark, sample_data):
    def read_ngrams(table):
        for row in pq.read_table(f"{sample_data}/{table}.parquet").to_pylist():
            words = re.findall(r"\w+", row["text"].lower())
            yield row.get("doc_id"), set(zip(*(words[n:] for n in range(13))))

    benchmark_ngrams = set().union(*(ngrams for _, ngrams in read_ngrams("benchmark")))
    expected = [
        (doc_id, bool(ngrams & benchmark_ngrams))
        for doc_id, ngrams in read_ngrams("documents")
    ]
    flagged = benchmark_contamination(spark, sample_data)
    assert_rows_equal(flagged.select("doc_id", "contaminated"), expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contamination(
            make_corpus(spark, []), make_benchmark(spark, (1, ITEM))
        ).collect()
        == []
    )
    flagged = flag_contamination(make_corpus(spark, [(1, ITEM)]), make_benchmark(spark))
    assert_rows_equal(flagged, [(1, ITEM, False, 0, None, 0.0, False)])
