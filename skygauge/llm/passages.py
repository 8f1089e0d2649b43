"""Substring deduplication with sharded Aho-Corasick automata.

1. Hash every word window to find candidate spans that may be duplicated in a later document.
2. Extract the text of those passages from the earlier document.
3. Partition documents into shards. Each shard builds automata from its candidate passages and
   scans all its documents with them to verify and locate every occurrence.

Each automaton contains only its own shard's candidates, so the work scales linearly with the
corpus regardless of how many passages repeat. Words are removed only on an exact match.
"""

from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skygauge.llm import arrays
from skygauge.llm.arrays import Batches
from skygauge.llm.buckets import bucket_count, shuffle_and_reduce, estimate_text_bytes
from skygauge.llm.tables import unique_column_name, stage, with_fields
from skygauge.llm.words import CASE_SENSITIVE, SPACE, Words

SHARD_BYTES = 2**20
AUTOMATON_BYTES = 2**20
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_PASSAGE_WINDOWS = 8

_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("doc_id", "i8"), ("position", "i4"), ("once", "?")]
)
_LINKS_SCHEMA = "doc_id bigint, position int, once boolean, source_id bigint, start int"
_SPAN_COLUMNS = ("source_id", "start", "length")
_CLEANED_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


def _split_unique_and_repeated(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows with a unique hash, and the rest sorted by hash and document id."""
    is_duplicate = pd.Series(windows["hash"]).duplicated(keep=False).to_numpy()
    duplicates = windows.compress(is_duplicate)
    order = np.lexsort([duplicates["doc_id"], duplicates["hash"]])
    return windows.compress(~is_duplicate), duplicates.take(order)


def _first_occurrences(sorted_windows: np.ndarray) -> np.ndarray:
    """Map each sorted window to the first window with the same hash."""
    is_first = arrays.group_start_mask(sorted_windows["hash"])
    return sorted_windows.compress(is_first).take(np.cumsum(is_first) - 1)


def _partition_windows(
    docs: pa.RecordBatch, width: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a batch's windows and assign each to a bucket by hash.

    To avoid skew, occurrences in other documents go to a salted bucket, along with a copy of the
    batch's earliest occurrence.
    """
    words = Words(docs["text"], CASE_SENSITIVE)
    hashes, window_starts = words.windows(width)
    row_indices = words.rows[window_starts]
    windows = np.empty(len(hashes), _WINDOW_DTYPE)
    windows["hash"], windows["doc_id"] = hashes, docs["doc_id"].to_numpy()[row_indices]
    windows["position"], windows["once"] = (
        window_starts - words.offsets[row_indices],
        True,
    )

    unique, duplicates = _split_unique_and_repeated(windows)
    is_first_in_doc = arrays.group_start_mask(duplicates["hash"], duplicates["doc_id"])
    duplicates["once"] = np.roll(is_first_in_doc, -1)
    first_per_doc = duplicates.compress(is_first_in_doc)
    first_per_hash = first_per_doc.compress(
        arrays.group_start_mask(first_per_doc["hash"])
    )
    salted_keys = arrays.combine_hashes(
        first_per_doc["hash"],
        _first_occurrences(first_per_doc)["doc_id"].view(np.uint64),
    )
    partition_keys = np.concatenate(
        [unique["hash"], first_per_hash["hash"], salted_keys]
    )
    return np.concatenate(
        [unique, first_per_hash, first_per_doc]
    ), arrays.hash_to_bucket(partition_keys, n_buckets)


def _link_to_earlier(
    windows: np.ndarray, is_last: bool
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return links from duplicate windows to an earlier document, and the windows to carry over.

    Any earlier document is a valid source, so only the earliest seen so far is retained.
    """
    unique, duplicates = _split_unique_and_repeated(windows)
    sources = _first_occurrences(duplicates)
    is_later = duplicates["doc_id"] > sources["doc_id"]
    target_columns = {
        name: duplicates[name][is_later] for name in ("doc_id", "position", "once")
    }
    source_columns = {
        "source_id": sources["doc_id"][is_later],
        "start": sources["position"][is_later],
    }
    carryover = (
        windows[:0]
        if is_last
        else np.concatenate([unique, duplicates.compress(~is_later)])
    )
    return pa.record_batch(target_columns | source_columns), carryover


def _merge_links_into_spans(batches: Batches, width: int) -> Batches:
    """Merge windows that are consecutive in both documents into spans of the source document.

    Spans are split at fixed source positions so that near duplicates produce identical spans. A
    window repeated within a document is left unmerged so that it matches in every context.
    """
    for batch in batches:
        doc_id, position, occurs_once, source_id, start = (
            c.to_numpy(False) for c in batch.columns
        )
        indices = np.arange(len(start))
        block = start // (_PASSAGE_WINDOWS * width)
        is_boundary = arrays.group_start_mask(
            doc_id, position - indices, occurs_once, source_id, start - indices, block
        )
        span_starts = np.flatnonzero(is_boundary | ~occurs_once)
        length = np.diff(span_starts, append=len(start)) + width - 1
        spans = [
            doc_id[span_starts],
            source_id[span_starts],
            start[span_starts],
            length,
        ]
        yield pa.record_batch(spans, ["doc_id", *_SPAN_COLUMNS])


def _find_duplicate_spans(docs: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """For each ``doc_id``, find spans of earlier documents that cover all its duplicate windows."""
    texts_df = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    partition_fn = partial(_partition_windows, width=width, n_buckets=n_buckets)
    # Sort so that partitioning and merging are deterministic across task retries.
    links_df = shuffle_and_reduce(
        texts_df.sortWithinPartitions("doc_id"),
        _WINDOW_DTYPE,
        partition_fn,
        _link_to_earlier,
        _LINKS_SCHEMA,
    )
    sorted_links_df = links_df.repartition("doc_id").sortWithinPartitions(
        *links_df.columns
    )
    schema = "doc_id bigint, source_id bigint, start int, length bigint"
    return sorted_links_df.mapInArrow(
        partial(_merge_links_into_spans, width=width), schema
    )


class _Shard:
    """A shard's documents, concatenated into one ``line`` of words separated by single spaces.

    ``gaps[i]`` is the byte offset of the space before word i.
    """

    def __init__(self, docs: pa.Table):
        self.rows = docs["row"].combine_chunks()
        self.words = Words(self.rows.field("text"), CASE_SENSITIVE)
        is_word_byte = self.words.data != SPACE
        self.line = (
            b" " + self.words.data[is_word_byte | np.roll(is_word_byte, 1)].tobytes()
        )
        self.gaps = arrays.lengths_to_offsets(self.words.ends - self.words.starts + 1)
        self.doc_ids = self.rows.field("doc_id").cast(pa.int64())


def _extract_passages(docs: pa.Table, spans: pa.Table) -> pa.Table:
    shard = _Shard(docs)
    offsets = shard.words.offsets
    sources = pa.table(
        {"source_id": shard.doc_ids, "first": offsets[:-1], "end": offsets[1:]}
    )
    spans = spans.join(sources, "source_id", join_type="inner", use_threads=False)
    starts = spans["first"].to_numpy() + spans["start"].to_numpy()
    ends = starts + spans["length"].to_numpy()
    in_bounds = ends <= spans["end"].to_numpy()
    byte_ranges = zip(shard.gaps[starts[in_bounds]], shard.gaps[ends[in_bounds]])
    passages = pa.array(
        [shard.line[start : end + 1] for start, end in byte_ranges], pa.binary()
    )
    return (
        spans.filter(in_bounds).select(_SPAN_COLUMNS).append_column("passage", passages)
    )


def _repeated_word_mask(shard: _Shard, passages: pa.Table) -> np.ndarray:
    """Return a mask of the words covered by a passage from a document with a smaller id."""
    shard_text = shard.line.decode("latin-1")
    row_indices = shard.words.rows
    doc_ids = shard.doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    coverage_deltas = np.zeros(len(row_indices) + 1, np.int64)
    # The automaton overwrites duplicate keys, so the earliest document must be added last.
    passages = passages.select(["passage", "source_id", "length"])
    passages = passages.sort_by([("source_id", "descending")])
    for chunk in arrays.chunk_slices([passages["passage"]], AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton()
        for passage, *payload in zip(*passages[chunk].to_pydict().values()):
            automaton.add_word(passage.decode("latin-1"), payload)
        automaton.make_automaton()
        matches = np.fromiter(
            ((end, *payload) for end, payload in automaton.iter(shard_text)),
            (np.int64, 3),
        )
        ends = np.searchsorted(shard.gaps, matches[:, 0])
        starts = ends - matches[:, 2]
        is_valid = (row_indices[starts] == row_indices[ends - 1]) & (
            matches[:, 1] < doc_ids[row_indices[starts]]
        )
        np.add.at(coverage_deltas, starts[is_valid], 1)
        np.add.at(coverage_deltas, ends[is_valid], -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _clean_shard(docs: pa.Table, passages: pa.Table, row_type: pa.DataType) -> pa.Table:
    shard = _Shard(docs)
    words = shard.words
    removed = np.flatnonzero(_repeated_word_mask(shard, passages))
    is_span_start = arrays.group_start_mask(
        removed - np.arange(len(removed)), words.rows[removed]
    )
    span_starts = removed[is_span_start]
    span_ends = removed[np.roll(is_span_start, -1)] + 1
    row_indices = words.rows[span_starts]

    keep_mask = np.ones(len(words.written), bool)
    keep_mask[words.bounds[1:] - 1] = False
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[span_ends],
        words.bounds[row_indices + 1] - 1,
    )
    for start, stop in zip(words.starts[span_starts], byte_ends):
        keep_mask[start:stop] = False
    bytes_removed = np.bincount(
        row_indices, byte_ends - words.starts[span_starts], len(words.counts)
    ).astype(np.int64)
    text_offsets = arrays.lengths_to_offsets(np.diff(words.bounds) - 1 - bytes_removed)
    texts = arrays.to_binary(words.written[keep_mask], text_offsets)

    spans = arrays.to_struct(
        start=span_starts - words.offsets[row_indices],
        end=span_ends - words.offsets[row_indices],
    )
    cleaned = arrays.to_struct(
        text=texts.view(pa.string()),
        n_words=words.counts,
        n_removed=np.diff(np.searchsorted(removed, words.offsets)),
        removed_spans=arrays.to_lists(
            spans, np.searchsorted(span_starts, words.offsets)
        ),
    )
    return pa.table({"row": shard.rows.cast(row_type), "cleaned": cleaned})


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from ``text`` each window of ``window_words`` words found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input. Each word is removed with its trailing whitespace; all other formatting is
    preserved. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based
    word positions, end exclusive).

    Null texts and texts shorter than a window are unchanged. Duplicates within a document, or
    between rows with the same id, are ignored. Rows with a null id are neither modified nor used as
    sources. Long texts are not truncated. See the package docstring for how empty tables and extra
    columns are handled.
    """
    spark = docs.sparkSession
    text_bytes = estimate_text_bytes(docs)
    n_shards = bucket_count(spark, text_bytes, SHARD_BYTES)

    def assign_shard(doc_id: Column) -> Column:
        return pmod(xxhash64(doc_id.cast("bigint")), lit(n_shards)).alias("shard")

    def group_docs_by_shard():
        shard_key = coalesce("doc_id", xxhash64("text"))
        return docs.select(assign_shard(shard_key), struct("*").alias("row")).groupBy(
            "shard"
        )

    spans = _find_duplicate_spans(
        docs, window_words, bucket_count(spark, text_bytes, _TEXT_BYTES_PER_BUCKET)
    )
    shard_spans_df = stage(
        spans.select(assign_shard(col("doc_id")), *_SPAN_COLUMNS).distinct(), "spans"
    )
    spans_by_source = (
        shard_spans_df.select(assign_shard(col("source_id")), *_SPAN_COLUMNS)
        .distinct()
        .groupBy("shard")
    )
    passages_df = (
        group_docs_by_shard()
        .cogroup(spans_by_source)
        .applyInArrow(
            _extract_passages,
            "source_id bigint, start int, length bigint, passage binary",
        )
    )
    passages_by_target = shard_spans_df.join(passages_df, list(_SPAN_COLUMNS)).groupBy(
        "shard"
    )
    schema = (
        StructType()
        .add("row", docs.schema)
        .add("cleaned", StructType.fromDDL(_CLEANED_SCHEMA))
    )
    row_type = to_arrow_type(docs.schema)
    cogrouped = group_docs_by_shard().cogroup(passages_by_target)
    cleaned_df = cogrouped.applyInArrow(
        lambda shard_docs, passages: _clean_shard(shard_docs, passages, row_type),
        schema,
    )

    cleaned_col = unique_column_name(docs, "_cleaned")
    text = when(col("row.text").isNotNull(), col("cleaned.text"))
    result_df = cleaned_df.select(
        "row.*", col("cleaned").withField("text", text).alias(cleaned_col)
    )
    return with_fields(result_df, col(cleaned_col)).drop(cleaned_col)
