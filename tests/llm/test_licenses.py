"""Tests for detecting licence notices and their positions. The modified notices are synthetic."""

import re
from random import Random

import pytest

from skygauge.llm.license_templates import NOTICES, Template
from skygauge.llm.licenses import scan_licenses
from skygauge.llm.queries import license_mentions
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

(GRANT,) = [
    notice.text for notice in NOTICES if notice.label == "mit" and notice.key_phrases
]


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    rng = Random(0)
    parts = [
        "GNU General",
        "public",
        "License",
        "MIT",
        "apache",
        "cc",
        "BY",
        "licenses",
        "é",
        "İ",
    ]
    random_texts = [
        rng.choice(" _-\n\xa0").join(rng.choices(parts, k=40)) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "license",
        "by cc",
        f"{generate_text(0, 20_000)} {'cc by ' * 3000}",
    ]
    for data_dir in (small_data, write_documents(spark, tmp_path, enumerate(texts))):
        assert_query_matches(
            spark, license_mentions, "license_name_places.sql", data_dir
        )


def test_finds_every_notice_at_correct_offset_without_shuffle(spark, capsys):
    docs = make_corpus(
        spark,
        [
            (doc_id, f"two words\n# {notice.text}.")
            for doc_id, notice in enumerate(NOTICES)
        ],
    )
    scanned = scan_licenses(docs, NOTICES)
    for doc_id, row in collect_by_id(scanned).items():
        assert (doc_id, NOTICES[doc_id].label, 2, 1.0) in row.licenses
    scanned.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


def test_fuzzy_match_requires_exact_key_phrases(spark):
    texts = [
        GRANT.replace("software", "library"),
        GRANT.replace("Permission", "Permission now"),
        GRANT.replace("free of charge", "at a charge"),
        "Leave is hereby granted, free of charge, for one week in summer.",
        " ".join(sorted(GRANT.split())),
    ]
    results = collect_by_id(scan_licenses(make_corpus(spark, enumerate(texts))))
    for match in (*results[0].licenses, *results[1].licenses):
        assert match.label == "mit" and 0.8 < match.score < 1
    assert [len(results[doc_id].licenses) for doc_id in range(5)] == [1, 1, 0, 0, 0]


def test_reports_additional_labels_alongside_base_labels(spark, tmp_path):
    data_dir = write_documents(
        spark, tmp_path, [(1, "MIT License; CC BY-NC; cc by"), (2, None)]
    )
    expected = [(1, 7, 3, 0, 5, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0)]
    assert_rows_equal(
        license_mentions(spark, data_dir),
        [*expected, (2, 0, 0, None, None, "", "", 0.0)],
    )


def test_edge_case_rows_empty_input_and_invalid_template(spark):
    rows = [(None, "cc by"), (1, "a cc by"), (1, "a cc by"), (1, None)]
    scanned = scan_licenses(
        with_conflicting_columns(make_corpus(spark, rows), "licenses", "_words")
    )
    expected = [
        (None, [0], "mine"),
        (1, [1], "mine"),
        (1, [1], "mine"),
        (1, [], "mine"),
    ]
    assert_rows_equal(scanned.select("doc_id", "licenses.start", "_words"), expected)
    assert scan_licenses(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="lacks the phrase"):
        scan_licenses(
            make_corpus(spark, []), [Template("own", "some terms", ("other terms",))]
        )
