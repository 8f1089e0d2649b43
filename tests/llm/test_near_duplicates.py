"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skygauge.llm import arrays, near_duplicates
from skygauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from skygauge.llm.queries import near_duplicate_groups
from skygauge.llm.shingles import Banding, similarities
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_corpus, generate_text, with_conflicting_columns


def compute_reference_groups(rows, width):
    shingles = {}
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        shingles[doc_id] = set(zip(*(words[n:] for n in range(min(width, len(words))))))
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in components.items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(["x", "y"])
    return " ".join(words)


def test_lsh_banding_matches_theoretical_miss_rate():
    banding, n_pairs = Banding(n_halves=6), 4000
    shingles = arrays.mix64(np.arange(50 * n_pairs)).reshape(n_pairs, 50)
    starts = 45 * np.arange(n_pairs)
    a, b = (
        banding.halves(sets.ravel(), starts)
        for sets in (shingles[:, :45], shingles[:, 5:])
    )
    assert np.mean((a == b).sum(axis=1) < 2) == pytest.approx(
        banding.miss_rate(0.8), abs=0.015
    )
    assert Banding().miss_rate(0.8) < 2e-5


def test_similarity_uses_distinct_shingles_and_ascii_only_case_folding():
    pairs = {
        ("A b\tc", "a  B c"): 1,
        ("É b", "é b"): 0,
        ("a b a b a", "b a b"): 1,
        ("a", "a a"): 0,
    }
    pairs |= {("a b c d", "b c d e"): 0.5, ("", ""): 0, (None, "a"): 0, ("a", " A "): 1}
    assert similarities(*map(pa.array, zip(*pairs)), width=2).to_pylist() == list(
        pairs.values()
    )


def test_sample_corpus_matches_brute_force(spark, small_data):
    documents = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected = compute_reference_groups(zip(documents["doc_id"], documents["text"]), 4)
    assert_rows_equal(near_duplicate_groups(spark, small_data), expected)


class SingleBucketHasher(Banding):
    def halves(self, shingles, starts):
        return np.tile(np.arange(self.n_halves), (len(starts), 1))


@pytest.mark.parametrize("banding", [Banding(), SingleBucketHasher(n_halves=2)])
def test_chains_and_clusters_near_threshold_match_brute_force(spark, banding):
    rng = Random(3)
    tokens = [f"w{n}" for n in range(300)]
    texts = [
        apply_random_edits(rng, generate_text("crowd", 120), rng.randint(0, 5))
        for _ in range(120)
    ]
    texts += [
        f"{generate_text('frame', 60)} {generate_text(n, rng.randint(5, 30))}"
        for n in range(80)
    ]
    # Adjacent texts have Jaccard similarity of exactly 0.8 in the first chain, and just below
    # that in the second.
    texts += [
        " ".join(tokens[pos : pos + 49])
        for pos in [*range(0, 60, 5), *range(150, 200, 6)]
    ]
    texts += [
        generate_text("long", 20_000),
        apply_random_edits(rng, generate_text("long", 20_000), 300),
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    grouped = group_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(), banding, tile_nodes=16
    )
    assert_rows_equal(grouped.drop("text"), compute_reference_groups(rows, 5))


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = {"_confirmed": 0, "_tiles": 0}

    def make_spy(name, func):
        def spy(df, *args):
            row_counts[name] += df.count()
            return func(df, *args)

        return spy

    for name in row_counts:
        monkeypatch.setattr(
            near_duplicates, name, make_spy(name, getattr(near_duplicates, name))
        )
    texts = [f"{generate_text('crowd', 80)} {n}" for n in range(1000)] + [
        generate_text("copy", 80)
    ] * 1000
    texts += [
        f"{generate_text('frame', 60)} {generate_text(n, 25)}" for n in range(1000)
    ]
    assert drop_near_duplicates(make_corpus(spark, enumerate(texts))).count() == 1002
    assert row_counts["_confirmed"] < 5 * len(texts) and row_counts["_tiles"] == 0


def test_groups_edge_case_rows_by_text(spark):
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, " "),
        (5, "a b"),
        (5, "a b"),
        (6, "A  b"),
        (6, "c"),
    ]
    rows += [(None, "c"), (None, "d")]
    grouped = group_near_duplicates(
        with_conflicting_columns(make_corpus(spark, rows), "kept", "node", "_group")
    )
    groups = [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 5),
        (1, 5),
        (1, 5),
        (1, 6),
        (1, 6),
        (1, None),
    ]
    expected = [
        (*row, *group, row[0] == group[1], "mine") for row, group in zip(rows, groups)
    ]
    columns = ["doc_id", "text", "n_shingles", "component_id", "kept", "_group"]
    assert_rows_equal(grouped.select(columns), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []
