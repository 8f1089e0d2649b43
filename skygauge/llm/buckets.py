"""Bucketed shuffle for workloads that emit one small record per word of a corpus.

Shuffled as individual rows, these records would be several times the size of the corpus. Instead,
the records from each chunk of documents are packed into one binary value per bucket, and
byte-transposed so that they compress well.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, xxhash64

from skygauge.llm.arrays import Batches, group_start_mask, iter_chunks

HELD_RECORDS = 2**21


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including a small per-row overhead."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return a bucket count that meets the target size, with several per shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(total_size / bucket_size), 4 * n_partitions)


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    by_bucket = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    starts = np.flatnonzero(group_start_mask(buckets))
    blobs = [
        by_bucket[start:end].T.tobytes()
        for start, end in pairwise([*starts, len(buckets)])
    ]
    return pa.record_batch(
        {"bucket": buckets[starts], "records": pa.array(blobs, pa.binary())}
    )


def _unpack_records(blobs: pa.Array, layout: np.dtype) -> np.ndarray:
    shape = (layout.itemsize, -1)
    parts = [np.frombuffer(blob, np.uint8).reshape(shape) for blob in blobs.to_pylist()]
    return np.frombuffer(b"".join(part.T.tobytes() for part in parts), layout)


def shuffle_and_reduce(
    df: DataFrame,
    layout: np.dtype,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    reduce_fn: Callable[[np.ndarray, bool], tuple[pa.RecordBatch, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Map rows to records, shuffle them by bucket and reduce each bucket incrementally.

    ``map_fn`` returns the records for a chunk of rows and their bucket ids.

    ``reduce_fn`` receives some of a bucket's records and a flag marking the final call. It returns
    output rows and one combined record per key to carry into the next call. This keeps a task from
    buffering all records of a hot key in memory.
    """

    def map_partition(batches: Batches) -> Batches:
        return (_pack_records(*map_fn(chunk)) for chunk in iter_chunks(batches))

    def reduce_bucket(batches: Batches) -> Batches:
        buffered = [np.empty(0, layout)]
        for batch in batches:
            if sum(map(len, buffered[1:])) > HELD_RECORDS:
                output, *buffered = reduce_fn(np.concatenate(buffered), False)
                yield output
            buffered.append(_unpack_records(batch["records"], layout))
        yield reduce_fn(np.concatenate(buffered), True)[0]

    packed = df.mapInArrow(map_partition, "bucket bigint, records binary").repartition(
        "bucket"
    )
    # Sort deterministically so that a retried task produces the same output.
    ordered = packed.withColumn("lot", xxhash64("records")).sortWithinPartitions(
        "bucket", "lot"
    )
    return ordered.groupBy("bucket").applyInArrow(reduce_bucket, schema)
