"""Approximate maximum inner product search with a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast. Every vector is assigned to a leaf, and the
leaves are concatenated and split into equal-sized *shards*, so a large leaf spans several shards.
Each query is routed to the shards of the leaves it probes. The number of leaves to probe is
calibrated against the exact neighbours of a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from skygauge.llm import arrays
from skygauge.llm.arrays import Batches
from skygauge.llm.buckets import bucket_count
from skygauge.llm.kmeans_tree import KMeansTree
from skygauge.llm.tables import BroadcastModel, stage
from skygauge.operators.joins import null_safe_join

SHARD_ROWS = 4096
QUERIES_PER_GROUP = 4096
MAX_SAMPLE_VALUES = 2**23

_BLOCK_QUERIES = 512
_RESULT_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class _IndexLayout:
    """The tree and the starting row offset of each leaf when all leaves are concatenated."""

    tree: KMeansTree
    offsets: np.ndarray
    shard_rows: int


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their ``leaf``, and the broadcast layout."""

    rows: DataFrame
    layout: BroadcastModel
    dimensions: int


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    vec_id = col("vec_id").cast("bigint")
    valid_vectors = vectors.filter(
        vec_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_vectors.groupBy(vec_id.alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return arrays.from_lists(rows["vector"])[0].reshape(
        len(rows), -1 if len(rows) else 0
    )


def _sample_by_id(df: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` rows by id hash, filtering out most rows before the sort."""
    normalised_hash = xxhash64("vec_id") / 2.0**64 + 0.5
    return (
        df.filter(normalised_hash * df.count() <= 1.1 * size + 100)
        .orderBy(normalised_hash)
        .limit(size)
        .toArrow()
    )


def _assign_leaves(vectors: pa.ListArray, tree: BroadcastModel) -> pa.Array:
    return pa.array(tree.value.leaves_of(_to_matrix(pa.table({"vector": vectors}))))


def build_index(
    vectors: DataFrame,
    branching: int = 32,
    leaf_size: int = 32,
    sample_rows: int = 100_000,
    shard_rows: int = SHARD_ROWS,
) -> VectorIndex:
    """Index every ``embedding`` by its ``vec_id``.

    The tree is fitted on at most ``sample_rows`` rows and ``MAX_SAMPLE_VALUES`` components. Rows
    are dropped if their id is null, or their vector is null, zero, not of the most common length,
    or has a null or non-finite component. For duplicate ids, the lexicographically greatest vector
    is used.
    """
    spark = vectors.sparkSession
    valid_vectors = stage(_select_valid_vectors(vectors), "vectors")
    dimensions = (
        valid_vectors.agg(mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    sample = _sample_by_id(
        valid_vectors, min(sample_rows, MAX_SAMPLE_VALUES // dimensions)
    )
    tree = KMeansTree(_to_matrix(sample), branching, leaf_size)

    leaf_udf = arrays.chunked_udf(
        partial(_assign_leaves, tree=BroadcastModel(spark, tree)), "bigint"
    )
    rows = stage(valid_vectors.withColumn("leaf", leaf_udf("vector")), "index")
    leaf_counts = rows.groupBy("leaf").count().toArrow()
    leaf_sizes = np.bincount(
        leaf_counts["leaf"].to_numpy(), leaf_counts["count"].to_numpy(), tree.n_leaves
    )
    layout = _IndexLayout(tree, arrays.lengths_to_offsets(leaf_sizes), shard_rows)
    return VectorIndex(rows, BroadcastModel(spark, layout), dimensions)


def _top_k_pairs(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` pairs for each query, in descending order of score."""
    order = np.lexsort([vec_ids, -scores, query_ids])
    queries, counts = np.unique(query_ids, return_counts=True)
    top_indices = order[arrays.ragged_indices(counts)[1] < k]
    offsets = arrays.lengths_to_offsets(np.minimum(counts, k))
    list_columns = [
        arrays.to_lists(column[top_indices], offsets) for column in (vec_ids, scores)
    ]
    return pa.record_batch([queries, *list_columns], ["query_id", "vec_ids", "scores"])


def _top_k_from_products(
    products: np.ndarray, queries: pa.Table, rows: pa.Table, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` from an inner product matrix, where -inf marks excluded pairs.

    Rounding in a matrix product depends on position, so the candidates are rescored one dimension
    at a time. This gives identical vectors exactly the same score.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries)
    index_matrix = _to_matrix(rows)
    products[query_ids[:, None] == vec_ids] = -np.inf
    kth_score = np.partition(products, -min(k, len(rows)), axis=1)[
        :, -min(k, len(rows))
    ]
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(index_matrix).max()
    i, j = np.nonzero(
        (products >= (kth_score - tolerance)[:, None]) & (products > -np.inf)
    )
    scores = np.zeros(len(i))
    for query_values, index_values in zip(query_matrix.T, index_matrix.T):
        scores += query_values[i] * index_values[j]
    return _top_k_pairs(query_ids[i], vec_ids[j], scores, k)


def _iter_query_blocks(queries: pa.Table) -> Iterator[pa.Table]:
    return (
        queries[start : start + _BLOCK_QUERIES]
        for start in range(0, len(queries), _BLOCK_QUERIES)
    )


def _merge_top_k(partial_results: DataFrame, n_queries: int, k: int) -> DataFrame:
    """Merge partial results per query. A task holds only the running top ``k`` of a few queries."""

    def merge(batches: Batches) -> Batches:
        top_k = []
        for chunk in arrays.iter_chunks(batches):
            pairs = []
            for batch in [*top_k, chunk]:
                vec_ids, offsets = arrays.from_lists(batch["vec_ids"])
                query_ids = batch["query_id"].to_numpy()[
                    arrays.offsets_to_row_indices(offsets)
                ]
                pairs.append(
                    (query_ids, vec_ids, arrays.from_lists(batch["scores"])[0])
                )
            top_k = [_top_k_pairs(*map(np.concatenate, zip(*pairs)), k)]
        yield from top_k

    n_buckets = bucket_count(partial_results.sparkSession, n_queries, QUERIES_PER_GROUP)
    bucket = pmod(xxhash64("query_id"), lit(n_buckets))
    merged = (
        partial_results.withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(merge, _RESULT_SCHEMA)
    )
    exploded = merged.select("query_id", posexplode(arrays_zip("vec_ids", "scores")))
    ranked = exploded.select("query_id", col("pos") + 1, "col.*")
    return ranked.toDF("query_id", "rank", "vec_id", "score")


def _exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force search by broadcasting a small query set and scanning the whole index."""
    broadcast_queries = BroadcastModel(index.rows.sparkSession, queries)

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            for block in _iter_query_blocks(broadcast_queries.value):
                yield _top_k_from_products(
                    _to_matrix(block) @ _to_matrix(batch).T, block, batch, k
                )

    return _merge_top_k(index.rows.mapInArrow(scan, _RESULT_SCHEMA), len(queries), k)


def _calibrate_probe_count(
    index: VectorIndex, queries: pa.Table, k: int, target_recall: float
) -> int:
    """Increase the probe count until mean recall minus two standard errors reaches the target."""
    ground_truth = _exact_neighbours(index, queries, k).join(index.rows, "vec_id")
    leaves_by_query = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )
    tree = index.layout.value.tree
    probe_ranks = [
        np.argsort(list(tree.visits(vector)))[leaves_by_query[query_id]]
        for query_id, vector in zip(queries["vec_id"].to_pylist(), _to_matrix(queries))
        if query_id in leaves_by_query
    ]
    n_visits = 1
    while probe_ranks:
        recalls = np.array([np.mean(ranks < n_visits) for ranks in probe_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            break
        n_visits = math.ceil(1.1 * n_visits)
    return n_visits


def _route_queries(
    batches: Batches, layout: BroadcastModel, n_visits: int, k: int
) -> Batches:
    """Emit one row per query and shard, listing the leaves to probe in that shard."""
    tree = layout.value.tree
    offsets = layout.value.offsets
    shard_rows = layout.value.shard_rows
    leaf_sizes = np.diff(offsets).tolist()

    def select_leaves(query: np.ndarray) -> Iterator[int]:
        n_rows = 0
        for rank, leaf in enumerate(tree.visits(query)):
            if rank >= n_visits and n_rows > k:
                return
            n_rows += leaf_sizes[leaf]
            yield leaf

    for block in (block for batch in batches for block in _iter_query_blocks(batch)):
        leaves_by_query = [
            np.fromiter(select_leaves(query), np.int64) for query in _to_matrix(block)
        ]
        leaves, (rows, _) = np.concatenate(leaves_by_query), arrays.ragged_indices(
            list(map(len, leaves_by_query))
        )
        first_shard = offsets[leaves] // shard_rows
        visits, shard_offsets = arrays.ragged_indices(
            (offsets[leaves + 1] - 1) // shard_rows + 1 - first_shard
        )
        order = np.lexsort([first_shard[visits] + shard_offsets, rows[visits]])
        shards = (first_shard[visits] + shard_offsets)[order]
        visits = visits[order]
        starts = np.flatnonzero(arrays.group_start_mask(rows[visits], shards))
        probes = block.take(rows[visits[starts]]).append_column(
            "shard", pa.array(shards[starts])
        )
        leaf_lists = arrays.to_lists(leaves[visits], np.append(starts, len(visits)))
        yield probes.append_column("leaves", leaf_lists)


def _assign_shard(layout: BroadcastModel) -> Column:
    def compute_shard(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        starts, ends = (
            layout.value.offsets[leaves.to_numpy() + shift] for shift in (0, 1)
        )
        return pa.array(
            (starts + hashes.to_numpy() % (ends - starts)) // layout.value.shard_rows
        )

    return arrow_udf(compute_shard, "bigint")("leaf", xxhash64("vec_id"))


def _search_shard(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("leaf")
    row_leaves = rows["leaf"].to_numpy()
    results = [_top_k_pairs(row_leaves[:0], row_leaves[:0], np.zeros(0), k)]
    for block in _iter_query_blocks(probes) if len(rows) else []:
        query_matrix = _to_matrix(block)
        index_matrix = _to_matrix(rows)
        leaves, offsets = arrays.from_lists(block["leaves"])
        order = np.argsort(leaves)
        unique_leaves, starts = np.unique(leaves[order], return_index=True)
        products = np.full((len(block), len(rows)), -np.inf)
        for leaf, query_rows in zip(
            unique_leaves,
            np.split(arrays.offsets_to_row_indices(offsets)[order], starts[1:]),
        ):
            leaf_rows = slice(*np.searchsorted(row_leaves, [leaf, leaf + 1]))
            products[query_rows, leaf_rows] = (
                query_matrix[query_rows] @ index_matrix[leaf_rows].T
            )
        results.append(_top_k_from_products(products, block, rows, k))
    return pa.Table.from_batches(results)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    calibration_queries: int = 256,
    lane_queries: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return the top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have ``vec_id`` and ``embedding`` and are validated like the indexed rows; other columns
    are not read. A query never matches its own id, and returns all other vectors if there are fewer
    than ``k``. Scores are exact in double precision, and ties go to the smaller id. The result is
    empty if there are no queries or indexed rows. A shard probed by more than ``lane_queries``
    queries is searched by several tasks.
    """
    queries = stage(
        _select_valid_vectors(queries).filter(F.size("vector") == index.dimensions),
        "queries",
    )
    n_visits = _calibrate_probe_count(
        index, _sample_by_id(queries, calibration_queries), k, recall
    )
    route_fn = partial(_route_queries, layout=index.layout, n_visits=n_visits, k=k)
    schema = "vec_id bigint, vector array<double>, shard bigint, leaves array<bigint>"
    # Repartition by query count: tree traversal costs far more than the input size suggests.
    n_queries = queries.count()
    repartitioned = queries.repartition(n_queries // _BLOCK_QUERIES + 1, "vec_id")
    probes = stage(repartitioned.mapInArrow(route_fn, schema), "probes")

    probe_counts = probes.groupBy("shard").count()
    n_salts = ceil(col("count") / lane_queries)
    shard_salts = probe_counts.select(
        "shard", explode(sequence(lit(0), n_salts - 1)).alias("lane")
    )
    rows = null_safe_join(
        index.rows.withColumn("shard", _assign_shard(index.layout)),
        shard_salts,
        ["shard"],
    )
    query_salt = pmod(xxhash64("vec_id"), n_salts)
    probes = (
        null_safe_join(probes, probe_counts, ["shard"])
        .withColumn("lane", query_salt)
        .drop("count")
    )
    # Re-alias the columns to avoid ambiguous references, as they share lineage with ``rows``.
    probes = probes.toDF(*probes.columns)
    cogrouped = rows.groupBy("shard", "lane").cogroup(probes.groupBy("shard", "lane"))
    partial_results = cogrouped.applyInArrow(
        lambda rows, probes: _search_shard(rows, probes, k), _RESULT_SCHEMA
    )
    return _merge_top_k(partial_results, n_queries, k)
