"""Token id storage, compressed with a single Huffman code for the whole corpus.

A token folder holds three Parquet tables, so it works on any file system and a failed task
leaves no partial output:

- ``code``: the ``length`` of each ``id``'s canonical code (see ``huffman``).
- ``documents``: ``doc_id``, ``n_tokens``, ``bits`` and ``checkpoints``, sorted by ascending id
  within and across files. ``shard`` is the file number and ``offset`` the token offset in that file.
- ``shards``: the global token offset, ``first``, of each ``shard``. This table is written last.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from skygauge.llm import arrays
from skygauge.llm.arrays import Batches
from skygauge.llm.huffman import HuffmanCode, code_lengths
from skygauge.llm.tables import (
    BroadcastModel,
    read_tokenizer,
    materialize,
    sanitized_text,
)
from skygauge.llm.tokenising import TextEncoder
from skygauge.workspace import scratch_folder

SHARD_TOKENS = 2**25

_CODE_SCHEMA = "id bigint, length int"
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, bits binary, checkpoints array<bigint>"
)
_DOCUMENTS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int, offset bigint"
_SHARDS_SCHEMA = "shard int, first bigint"


def _pack_ids(ids: np.ndarray, offsets: np.ndarray, kind: np.dtype) -> pa.BinaryArray:
    return arrays.to_binary(ids.astype(kind).view(np.uint8), offsets * kind.itemsize)


def _unpack_ids(packed: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = arrays.from_binary(packed)
    return data.view(kind).astype(np.intp), byte_offsets // kind.itemsize


def _tokenise(
    batches: Batches, encoder: BroadcastModel, end_id: int, kind: np.dtype
) -> Batches:
    for chunk in arrays.iter_chunks(batches):
        ids, offsets = arrays.from_lists(encoder.value.encode(chunk["text"]))
        packed = _pack_ids(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets)), kind
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "packed": packed})


def _count_token_ids(tokenised: DataFrame, n_ids: int, kind: np.dtype) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        id_counts = np.zeros(n_ids, np.int64)
        for chunk in arrays.iter_chunks(batches):
            id_counts += np.bincount(
                _unpack_ids(chunk["packed"], kind)[0], minlength=n_ids
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(id_counts), "n": id_counts[id_counts > 0]}
        )

    partial_counts = tokenised.select("packed").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compress(batches: Batches, code: BroadcastModel, kind: np.dtype) -> Batches:
    for chunk in arrays.iter_chunks(batches, arrays.CHUNK_BYTES // 8):
        ids, offsets = _unpack_ids(chunk["packed"], kind)
        columns = [chunk["doc_id"], np.diff(offsets), *code.value.encode(ids, offsets)]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "bits", "checkpoints"])


def _assign_shard_offsets(batches: Batches) -> Batches:
    shard = np.int32(TaskContext.get().partitionId())
    next_offset = 0
    for batch in batches:
        offsets = next_offset + arrays.lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        with_shard = batch.append_column("shard", pa.repeat(shard, len(batch)))
        yield with_shard.append_column("offset", pa.array(offsets[:-1]))


def _write_in_order(encoded: DataFrame, path: str, n_tokens: int) -> None:
    n_cores = encoded.sparkSession.sparkContext.defaultParallelism
    sort_keys = [col("doc_id").asc_nulls_last(), "n_tokens", xxhash64("bits"), "serial"]
    partitioned = encoded.repartitionByRange(
        max(math.ceil(n_tokens / SHARD_TOKENS), 4 * n_cores), *sort_keys
    )
    sharded = (
        partitioned.sortWithinPartitions(*sort_keys)
        .drop("serial")
        .mapInArrow(_assign_shard_offsets, _DOCUMENTS_SCHEMA)
    )
    shard_sizes = (
        materialize(sharded, f"{path}/documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
    )
    # An unpartitioned window is safe here: there is only one row per file.
    shard_start = F.sum("n").over(Window.orderBy("shard")) - col("n")
    materialize(
        shard_sizes.select("shard", shard_start.alias("first")), f"{path}/shards"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
) -> None:
    """Tokenise each ``text`` in full, append ``end_id``, and write a new token folder at ``path``.

    A null or empty text produces only the end id. Null document ids sort last. Rows sharing an id,
    including duplicates, are all written, shortest first. Other columns are not stored, and empty
    input produces a folder that reads back as empty. If the folder already contains tokens, an
    error is raised and the folder is left unchanged.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(read_tokenizer(tokenizer_path))
    n_ids = max(encoder.n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(n_ids - 1)
    tokenise = partial(
        _tokenise, encoder=BroadcastModel(spark, encoder), end_id=end_id, kind=id_dtype
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))

    with scratch_folder(spark, "coded") as encoded_path:
        with scratch_folder(spark, "tokens") as tokens_path:
            tokenised = texts.mapInArrow(tokenise, "doc_id bigint, packed binary")
            tokenised = materialize(tokenised, tokens_path)
            counts = _count_token_ids(tokenised, n_ids, id_dtype)
            lengths = code_lengths(counts, max_code_bits)
            code_table = pa.table(
                {"id": np.arange(n_ids), "length": lengths.astype(np.int32)}
            )
            materialize(spark.createDataFrame(code_table).coalesce(1), f"{path}/code")

            compress = partial(
                _compress,
                code=BroadcastModel(spark, HuffmanCode(lengths)),
                kind=id_dtype,
            )
            encoded = tokenised.mapInArrow(compress, _ENCODED_SCHEMA)
            # The serial number is a tie-breaker that lets range partitioning split duplicate rows.
            encoded = materialize(
                encoded.withColumn("serial", monotonically_increasing_id()),
                encoded_path,
            )
        _write_in_order(encoded, path, counts.sum())


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian 32-bit integers if ``packed`` is set.
    """
    code_table = (
        spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow().sort_by("id")
    )
    code = BroadcastModel(spark, HuffmanCode(code_table["length"].to_numpy()))

    def decode(batches: Batches) -> Batches:
        for chunk in arrays.iter_chunks(batches, arrays.CHUNK_BYTES // 4):
            counts = chunk["n_tokens"].to_numpy()
            ids = code.value.decode(chunk["bits"], chunk["checkpoints"], counts)
            offsets = arrays.lengths_to_offsets(counts)
            ids = (
                _pack_ids(ids, offsets, np.dtype("<u4"))
                if packed
                else arrays.to_lists(ids, offsets)
            )
            yield chunk.drop_columns(["bits", "checkpoints"]).append_column("ids", ids)

    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    joined = documents.join(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"), "shard"
    )
    start = (col("first") + col("offset")).alias("start")
    encoded = joined.select("doc_id", start, "n_tokens", "bits", "checkpoints")
    ids_type = "binary" if packed else "array<int>"
    return encoded.mapInArrow(
        decode, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )
