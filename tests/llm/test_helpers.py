"""Tests for the operators' shared helpers: tokenisation, word hashing and table staging."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skygauge.llm.tables import scratch_stages, stage
from skygauge.llm.words import LOWER_CASE, Words

words = st.lists(st.sampled_from(["a", "A", "\0", "x" * 8, "é" * 4]), max_size=3).map(
    "".join
)
texts = st.none() | st.text() | st.lists(words).map("\t".join)


@settings(deadline=None)
@given(st.lists(texts, min_size=1), st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenised = [(text or "").encode().lower().split() for text in texts]
    windows = [
        window
        for tokens in tokenised
        for window in zip(*(tokens[n:] for n in range(width)))
    ]
    hashes, _ = Words(
        pa.array(["skipped", *texts], pa.string())[1:], LOWER_CASE
    ).windows(width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_scratch_stages_cleans_up_only_temporary_tables(spark):
    with scratch_stages():
        tables = [
            stage(spark.range(1), "numbers", persistent) for persistent in (False, True)
        ]
    tables.append(stage(spark.range(1), "numbers"))
    files = [Path(urlsplit(table.inputFiles()[0]).path) for table in tables]
    assert [file.exists() for file in files] == [False, True, True]
