"""Near-duplicate detection using MinHash with tensored banding.

Documents with identical shingle sets are collapsed into one *node*. Nodes that match on a pair of
half keys share a *bucket*. Three steps avoid generating all pairs within a bucket:

1. Every member is compared with the bucket's *pivot*, the member with the highest typicality. This
   connects a group of near-duplicates with one comparison per member.
2. The members of all of a pivot's buckets form its candidate group (the ``crowd`` column). If a
   group still spans several components, those that share too few shingles with the others to reach
   the threshold are pruned. This resolves groups caused by boilerplate.
3. The remaining cross-component pairs are filtered in fixed-size tiles, using an upper bound on
   their overlap that has no false negatives.

Every edge is verified on the full shingle sets, and the result is the same as comparing all pairs
in every bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from skygauge.llm import arrays, shingles
from skygauge.llm.arrays import Batches
from skygauge.llm.shingles import Banding
from skygauge.llm.tables import (
    join_by_row_key,
    row_key,
    scratch_stages,
    unique_column_name,
    stage,
)
from skygauge.operators.components import connected_components
from skygauge.operators.joins import null_safe_join

TILE_NODES = 256
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for two texts to be near-duplicates."""

    shingle_words: int = 5
    threshold: float = 0.8

    def least_shared(self, total_size):
        """Return the overlap two sets need to reach the threshold, given the sum of their sizes."""
        return (
            total_size * (self.threshold / (1 + self.threshold)) - _ROUNDING_TOLERANCE
        )


def _nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with a row key and its smallest id."""
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "halves", "parity")
    ]
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row").alias("row"),
            F.min("row.doc_id").alias("first_id"),
            *sketch_aggs,
        )
    )
    return stage(
        shingle_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _build_pivot_edges(nodes: DataFrame) -> DataFrame:
    """Return candidate edges from each pivot ``a`` to the other members ``b`` of its buckets.

    A node's ``typicality`` is the total frequency of its shared half keys.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    # A unique half key cannot produce a shared bucket, so most nodes generate no bucket keys.
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    keys_by_node = (
        null_safe_join(half_keys, shared_keys, ["half"])
        .groupBy("node")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("typicality"),
        )
    )
    key_pairs = keys_by_node.select(
        "*", posexplode("halves").alias("nth", "half")
    ).withColumn("other", explode(F.slice("halves", 1, col("nth"))))
    bucketed = key_pairs.select(
        xxhash64("other", "half").alias("bucket"), "node", "typicality"
    )
    pivots = bucketed.groupBy("bucket").agg(
        F.max(struct("typicality", "node")).alias("pivot")
    )
    members = null_safe_join(bucketed, pivots, ["bucket"]).select("pivot.*", "node")
    return stage(
        members.toDF("typicality", "a", "b").filter("a != b").distinct(), "spokes"
    )


def _attach_candidate_texts(
    docs: DataFrame, nodes: DataFrame, pivot_edges: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, each with a representative text."""
    endpoints = pivot_edges.select(explode(array("a", "b")).alias("node")).distinct()
    texts = docs.select(row_key().alias("row"), "text").join(
        nodes.join(endpoints, "node"), "row"
    )
    return stage(texts.dropDuplicates(["row"]).drop("row", "halves"), "texts")


def _confirmed(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    texts = texts.select("node", "text")
    pairs = candidates.join(texts.toDF("b", "text_b"), "b").join(
        texts.toDF("a", "text_a"), "a"
    )
    similarity_fn = partial(shingles.similarities, width=likeness.shingle_words)
    similarity = arrays.chunked_udf(similarity_fn, "double")("text_a", "text_b")
    return pairs.filter(similarity >= likeness.threshold).select(candidates.columns)


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``edges``, updating each node's ``component`` and its size."""
    # Mapping endpoints to components deduplicates a pivot's many edges, which avoids a hot key.
    for endpoint in "ba":
        labelled = edges.join(
            nodes.select("node", "component").toDF(endpoint, "component"), endpoint
        )
        edges = (
            labelled.drop(endpoint).withColumnRenamed("component", endpoint).distinct()
        )
    contracted = nodes.drop("component_size").withColumnRenamed("node", "member")
    merged = connected_components(
        contracted.withColumnRenamed("component", "node"), edges.filter("a != b")
    )
    return merged.drop("node").withColumnRenamed("member", "node")


def _find_unresolved_nodes(pivot_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes of each group spanning several components, with its ``smallest`` set size."""
    members = pivot_edges.select("a", "b").toDF("crowd", "node").join(nodes, "node")
    group_stats = members.groupBy("crowd").agg(
        (F.min("component") < F.max("component")).alias("mixed"),
        F.min("n_shingles").alias("smallest"),
    )
    return stage(
        null_safe_join(members, group_stats.filter("mixed"), ["crowd"]), "unsettled"
    )


def _filter_by_shingle_overlap(
    unresolved: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep nodes whose component shares enough shingles with others to match within their group."""
    shingle_fn = partial(shingles.shingle_lists, width=likeness.shingle_words)
    shingle = explode(arrays.chunked_udf(shingle_fn, "array<bigint>")("text")).alias(
        "shingle"
    )
    node_components = unresolved.groupBy("node").agg(
        F.min("component").alias("component")
    )
    component_shingles = (
        texts.join(node_components, "node").select("component", shingle).distinct()
    )
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("component"), count("*").alias("n")
    )
    exclusive = shingle_counts.filter("n = 1").drop("shingle").withColumn("n", lit(-1))
    count_deltas = component_shingles.select("component", lit(1).alias("n")).union(
        exclusive
    )
    shared_counts = count_deltas.groupBy("component").agg(F.sum("n").alias("n_shared"))

    size = col("n_shingles")
    min_overlap = likeness.least_shared(
        size + greatest("smallest", size * likeness.threshold)
    )
    eligible = null_safe_join(unresolved, shared_counts, ["component"]).filter(
        col("n_shared") >= min_overlap
    )
    return stage(eligible, "linkable")


def _tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Pair each block of a group with each block of its nodes outside the largest component."""
    component_counts = members.groupBy("crowd", "component", "component_size").count()
    largest = F.max(struct("component_size", "component", "count"))
    group_stats = component_counts.groupBy("crowd").agg(
        largest["component"].alias("main"),
        ceil((F.sum("count") - largest["count"]) / tile_nodes).alias("n_left"),
        ceil(F.sum("count") / tile_nodes).alias("n_right"),
    )
    with_stats = null_safe_join(members, group_stats.filter("n_left > 0"), ["crowd"])

    def build_blocks(df: DataFrame, side: str, other: str) -> DataFrame:
        block = pmod(xxhash64("node"), col(f"n_{side}")).alias(side)
        node_list = collect_list(struct("node", "component", "n_shingles", "parity"))
        grouped = df.groupBy("crowd", block, f"n_{other}").agg(
            node_list.alias(f"{side}_nodes")
        )
        return grouped.withColumn(
            other, explode(sequence(lit(0), col(f"n_{other}") - 1))
        )

    left_blocks = build_blocks(
        with_stats.filter(col("component") != col("main")), "left", "right"
    )
    tiles = left_blocks.hint("merge").join(
        build_blocks(with_stats, "right", "left"), ["crowd", "left", "right"]
    )
    return tiles.select("left_nodes", "right_nodes")


def _iter_blocks(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    *numeric_columns, parity = lists.flatten().flatten()
    bits = arrays.from_binary(parity)[0].view(np.uint64).reshape(len(parity), -1)
    boundaries = np.cumsum(lists.value_lengths().to_numpy())[:-1]
    return zip(
        *(
            np.split(column, boundaries)
            for column in [*map(np.asarray, numeric_columns), bits]
        )
    )


def _filter_candidate_pairs(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Yield the cross-component pairs that pass the set size and parity bit filters."""
    for tiles in arrays.iter_chunks(batches, 32 * TILE_NODES):
        pairs = []
        for left, right in zip(*map(_iter_blocks, tiles.columns)):
            (a, component_a, size_a, bits_a), (b, component_b, size_b, bits_b) = (
                left,
                right,
            )
            total_size = np.add.outer(size_a, size_b)
            hamming_distance = np.bitwise_count(bits_a[:, None] ^ bits_b).sum(
                axis=2, dtype=np.int64
            )
            max_overlap = np.minimum(
                np.minimum.outer(size_a, size_b), (total_size - hamming_distance) // 2
            )
            is_cross_component = np.not_equal.outer(component_a, component_b)
            i, j = np.nonzero(
                is_cross_component & (max_overlap >= likeness.least_shared(total_size))
            )
            pairs.append([a[i], b[j]])
        yield pa.record_batch(
            list(np.sort(np.concatenate(pairs, axis=1), axis=0)), ["a", "b"]
        )


@scratch_stages()
def _find_components(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return the nodes that share a bucket, labelled with their connected ``component``."""
    pivot_edges = _build_pivot_edges(nodes)
    texts = _attach_candidate_texts(docs, nodes, pivot_edges)
    edges = stage(_confirmed(pivot_edges, texts, likeness), "links")
    # Assigning each node to its most typical pivot first contracts most of the graph.
    best_pivot = F.max(struct("typicality", "a"))["a"]
    assignments = edges.groupBy("b").agg(best_pivot).toDF("node", "component")
    assigned = texts.drop("text").join(assignments, "node", "left")
    components = _merge_components(
        assigned.withColumn("component", coalesce("component", "node")), edges
    )
    components = stage(components, "components")

    tiles = _tiles(
        _filter_by_shingle_overlap(
            _find_unresolved_nodes(pivot_edges, components), texts, likeness
        ),
        tile_nodes,
    )
    candidates = tiles.mapInArrow(
        partial(_filter_candidate_pairs, likeness=likeness), "a bigint, b bigint"
    )
    cross_component_edges = _confirmed(candidates.distinct(), texts, likeness)
    return stage(
        _merge_components(components, cross_component_edges), "components", lasting=True
    )


def _assign_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig, banding: Banding, tile_nodes: int
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` by row key, for rows with at least one word."""
    sketch_fn = partial(shingles.sketch, width=likeness.shingle_words, banding=banding)
    sketch = arrays.chunked_udf(sketch_fn, shingles.SKETCH_SCHEMA)("text")
    sketched = docs.select(row_key().alias("row"), sketch.alias("of"))
    sketches = stage(sketched.select("row", "of.*"), "sketches")
    nodes = _nodes(sketches)
    components = _find_components(docs, nodes, likeness, tile_nodes)
    component_ids = components.groupBy("component").agg(F.min("first_id").alias("name"))
    labelled = null_safe_join(
        components.select("digest", "component"), component_ids, ["component"]
    )
    shingle_sets = nodes.select("digest", "n_shingles", "first_id").join(
        labelled, "digest", "left"
    )
    rows = null_safe_join(
        sketches.select("row", "digest").distinct(), shingle_sets, ["digest"]
    )
    component_id = coalesce("name", "first_id").alias("component_id")
    return rows.select("row", struct("n_shingles", component_id))


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: Banding = Banding(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    A-Z is lower-cased, and words are split on ASCII whitespace. A text shorter than a shingle
    counts as one shingle. There are no false positives; a pair at the threshold is missed with
    probability ``banding.miss_rate(threshold)``, about 1 in 80,000 by default.

    ``kept`` is true if the row's id equals its ``component_id``. A text that is null or has no
    words matches nothing. Rows that share an id are each compared by their own text, regardless of
    length. ``component_id`` is null only if the component has no non-null id. See the package
    docstring for how duplicate rows, empty tables and extra columns are handled.
    """
    group_col = unique_column_name(docs, "_group")
    group = col(group_col)
    component_id = coalesce(group["component_id"], "doc_id")
    new_columns = {
        "n_shingles": coalesce(group["n_shingles"], lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc_id")),
    }
    groups = _assign_duplicate_groups(docs, likeness, banding, tile_nodes)
    return (
        join_by_row_key(docs, groups, group_col)
        .withColumns(new_columns)
        .drop(group_col)
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``group_near_duplicates`` marks as ``kept``, deduplicated by id and text."""
    key_col = unique_column_name(docs, "_row")
    group_col = unique_column_name(docs, "_group")
    # The join reuses the shuffle from dropDuplicates.
    deduplicated = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    grouped = join_by_row_key(
        deduplicated,
        _assign_duplicate_groups(docs, likeness, Banding(), TILE_NODES),
        group_col,
        col(key_col),
    )
    component_id = col(group_col)["component_id"]
    return grouped.filter(component_id.isNull() | (component_id == col("doc_id"))).drop(
        key_col, group_col
    )
