"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges and labels each with a
randomly chosen representative node. The edges between local components form a smaller graph for
the next iteration. A local component contains at least a node and its neighbours, so the graph
shrinks by a constant factor per iteration even for a path graph, and much faster when edges connect
nearby ids (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, least, struct
from pyspark.sql.types import StructType

from skygauge.operators.joins import null_safe_join
from skygauge.sources.tables import read_folders
from skygauge.workspace import scratch_folder, stage, materialise

CHUNK_LINKS = 2_000_000


def _find_local_components(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Return each node's local component (``piece``) and whether it is an edge source (``is_home``)."""
    n_edges = edges.num_rows
    endpoints, nodes = pd.factorize(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    )
    permutation = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes = nodes[permutation]
    endpoints = np.argsort(permutation)[endpoints]
    is_source = np.bincount(endpoints[:n_edges], minlength=len(nodes)) > 0

    root = np.arange(len(nodes))
    a, b = endpoints[:n_edges], endpoints[n_edges:]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return pa.record_batch({"node": nodes, "piece": nodes[root], "is_home": is_source})


def _find_partition_components(
    batches: Iterator[pa.RecordBatch], seed: int, chunk_links: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_links:
            yield _find_local_components(buffer.slice(0, chunk_links), seed)
            buffer = buffer.slice(chunk_links)
    if buffer is not None and buffer.num_rows:
        yield _find_local_components(buffer, seed)


def _contract_graph(
    edges: DataFrame, seed: int, chunk_links: int
) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once; return each node's representative and the remaining edges."""
    directions = [struct(col(a).alias("a"), col(b).alias("b")) for a, b in ("ab", "ba")]
    # Range partitioning on both endpoints spreads a high-degree node over several tasks.
    sorted_edges = edges.select(inline(array(*directions))).orderBy("a", "b")
    find_components = partial(
        _find_partition_components, seed=seed, chunk_links=chunk_links
    )
    members = stage(
        sorted_edges.mapInArrow(
            find_components, "node bigint, piece bigint, is_home boolean"
        ),
        "pieces",
    )
    representatives = (
        members.where("is_home").groupBy("node").agg(F.min("piece").alias("home"))
    )
    cross_edges = members.join(representatives, "node").where(
        col("piece") != col("home")
    )
    remaining_edges = cross_edges.select(
        least("piece", "home").alias("a"), greatest("piece", "home").alias("b")
    )
    return representatives, remaining_edges.distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_links: int = CHUNK_LINKS
) -> DataFrame:
    """Add ``component``, the lowest ``node`` that a row is connected to, and ``component_size``.

    ``edges`` has the node id columns ``a`` and ``b``. Several rows of ``nodes`` may share a node,
    and the size counts rows. Each task processes at most ``chunk_links`` edges at a time.
    """
    spark, contractions = nodes.sparkSession, []
    for seed in count():
        with scratch_folder(spark, "links") as scratch_path:
            edges = materialise(edges.select("a", "b"), scratch_path)
            if edges.isEmpty():
                break
            representatives, edges = _contract_graph(edges, seed, chunk_links)
        contractions.append(representatives)

    # Compose the mappings in reverse, smallest first, so that only one join is full-size.
    labels = read_folders(spark, StructType.fromDDL("node bigint, _label bigint"), [])
    for representatives in reversed(contractions):
        parent_labels = labels.withColumnRenamed("node", "home")
        label = coalesce("_label", "home").alias("_label")
        labels = null_safe_join(
            representatives, parent_labels, ["home"], "left"
        ).select("node", label)

    labelled = null_safe_join(nodes, labels, ["node"], "left").withColumn(
        "_label", coalesce("_label", "node")
    )
    components = labelled.groupBy("_label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return null_safe_join(labelled, components, ["_label"]).drop("_label")
