"""SentencePiece encoding using a DataFrame-based lattice, and decoding.

Each distinct word in the corpus is exploded into substrings, which are joined to the piece table.
The matches form the edges of the word's lattice, and the Viterbi algorithm finds the best path.

Byte-pair encoding (BPE) scores are ranks rather than probabilities, so summing them would produce
different ids from those a network was trained on. Instead, the cost of a path is the sorted list
of merges that build its pieces, compared lexicographically. Wherever two paths differ, the one
with the earliest merge is chosen, which matches BPE exactly.
"""

import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from skygauge.llm import arrays, tables
from skygauge.llm.arrays import Batches
from skygauge.llm.lexicon import Lexicon
from skygauge.llm.piece_model import RANK_STEP, PieceModel
from skygauge.llm.tables import BroadcastModel, stage, sanitized_text

LATTICE_WORD_BYTES = 96
_LATTICE_BYTES_PER_TASK = 200_000
_AFTER_ALL_MERGES = 2**63 - 1


def load_piece_model(path: str) -> PieceModel:
    return PieceModel(tables.read_tokenizer(path))


def _encode_span(start: Column, end: Column) -> Column:
    """Pack a span's start and end offsets into a single bigint."""
    return end.cast("bigint") * RANK_STEP + start


def _build_lattice_edges(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return an edge for each substring of a word that matches a piece.

    An out-of-vocabulary character also gets an edge, with its negated one-based position as the id.
    """
    start, end = col("start"), col("end")
    min_start = greatest(lit(0), end - model.longest_piece)
    substrings_df = (
        words_df.withColumn("end", explode(sequence(lit(1), F.length("word"))))
        .withColumn("start", explode(sequence(min_start, end - 1)))
        .withColumn("piece", substring("word", start + 1, end - start))
    )
    pieces_df = broadcast(words_df.sparkSession.createDataFrame(model.pieces()))
    is_edge = col("id").isNotNull() | (end == start + 1)
    edges_df = substrings_df.join(pieces_df, "piece", "left").filter(is_edge)
    return edges_df.withColumns(
        {"id": coalesce("id", -end), "span": _encode_span(start, end)}
    )


def _viterbi(edges: Column, length: Column) -> Column:
    """Return the positions on the best path, given multi-character edges sorted by end position.

    The accumulator tracks the minimum cost at each position. Single characters need no merge and
    have zero cost, so a position with no incoming multi-character edge inherits the previous cost.
    """

    def relax(best_costs: Column, edge: Column) -> Column:
        start = edge["start"]
        end = edge["end"]
        last_cost = element_at(best_costs, -1)
        merges = transform(edge["merges"], lambda merge: merge + start)
        candidate_cost = sort_array(
            concat(coalesce(get(best_costs, start), last_cost), merges)
        )
        prefix_costs = F.slice(best_costs, 1, end), array_repeat(
            last_cost, end - size(best_costs)
        )
        return concat(*prefix_costs, array(least(last_cost, candidate_cost)))

    initial_costs = array(array(lit(_AFTER_ALL_MERGES))).cast("array<array<bigint>>")
    cost = element_at(aggregate(edges, initial_costs, relax), -1)
    # The cost encodes the boundaries removed by its merges, so no backtracking is needed.
    removed_boundaries = transform(cost, lambda merge: merge % RANK_STEP)
    return array_except(sequence(lit(0), length.cast("bigint")), removed_boundaries)


def segment_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` for each ``word``. Words must be distinct and non-empty."""
    merge_edge = when(size("merges") > 0, struct("end", "start", "merges"))
    lattices_df = (
        _build_lattice_edges(words_df, model)
        .groupBy(*words_df.columns)
        .agg(
            sort_array(collect_list(merge_edge)).alias("merging"),
            collect_list(struct("span", "id")).alias("edges"),
        )
    )
    paths_df = lattices_df.select(
        *words_df.columns,
        _viterbi(col("merging"), F.length("word")).alias("path"),
        map_from_entries("edges").alias("ids"),
    )

    def apply_byte_fallback(piece_id: Column) -> Column:
        hex_bytes = regexp_extract_all(
            F.hex(substring("word", -piece_id, 1)), lit(".."), 0
        )
        first_byte_id = model.first_byte_id
        byte_ids = transform(
            hex_bytes, lambda byte: first_byte_id + conv(byte, 16, 10).cast("int")
        )
        return when(piece_id < 0, byte_ids).otherwise(array(piece_id))

    ends = F.slice("path", 2, size("path"))
    path_ids = transform(
        ends, lambda end, i: col("ids")[_encode_span(get("path", i), end)]
    )
    return paths_df.select(
        *words_df.columns,
        flatten(transform(path_ids, apply_byte_fallback)).alias("ids"),
    )


def _fits_in_lattice(words: pa.Array) -> pa.BooleanArray:
    return pc.less_equal(pc.binary_length(words), LATTICE_WORD_BYTES)


def _count_words(batches: Batches, model: BroadcastModel) -> Batches:
    for chunk in arrays.iter_chunks(batches, 4 * arrays.CHUNK_BYTES):
        words, counts = model.value.split(chunk["text"]).values.value_counts().flatten()
        yield pa.record_batch({"word": words, "n": counts}).filter(
            _fits_in_lattice(words)
        )


def _find_rare_words(
    texts: pa.Array, model: BroadcastModel, common: BroadcastModel
) -> pa.ListArray:
    words = model.value.split(texts)
    encoded = words.values.dictionary_encode()
    common_words = common.value.words
    is_common = pc.is_in(
        encoded.dictionary,
        common_words.filter(pc.is_in(common_words, encoded.dictionary)),
    )
    is_rare = pc.and_not(_fits_in_lattice(encoded.dictionary), is_common).take(
        encoded.indices
    )
    offsets = arrays.lengths_to_offsets(is_rare.to_numpy(zero_copy_only=False))[
        words.offsets
    ]
    return arrays.to_lists(words.values.filter(is_rare), offsets)


def _compress(texts: pa.Array) -> pa.BinaryArray:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(text) for text in texts.cast(pa.binary()).to_pylist()], pa.binary()
    )


def _assemble_encodings(
    compressed: pa.Array,
    rare: pa.ListArray,
    model: BroadcastModel,
    common: BroadcastModel,
) -> pa.StructArray:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, compressed.to_pylist()), pa.binary())
    lexicon = common.value.extended(model.value.spell(rare.flatten()), rare.flatten())
    ids, _ = lexicon.encode(model.value.split(texts), model.value.encode_words)
    round_trips = pc.equal(model.value.decode(ids), texts)
    n_pieces = ids.value_lengths().cast(pa.int64())
    return arrays.to_struct(ids=ids, n_pieces=n_pieces, round_trips=round_trips)


@tables.scratch_stages()
def encode_pieces(
    docs: DataFrame, model: PieceModel, broadcast_bytes: int = 32 * 2**20
) -> DataFrame:
    """Replace ``text`` with ``ids`` (matching the SentencePiece library) and ``n_pieces``.

    ``round_trips`` indicates whether decoding reproduces the text. It is false only when the text
    contains the model's whitespace marker, U+2581.

    Ids for the most frequent repeated words are broadcast, up to ``broadcast_bytes``. The rest are
    looked up with a join, which therefore has no hot keys. The few words longer than
    ``LATTICE_WORD_BYTES`` would make the Viterbi pass slow, so they fall back to the library.

    Null and empty texts produce no ids. Merges of equal rank apply left to right. Rows with a null
    ``doc_id`` are encoded normally. See the package docstring for how duplicate rows, empty tables
    and extra columns are handled.
    """
    spark = docs.sparkSession
    broadcast_model = BroadcastModel(spark, model)
    partial_counts_df = docs.select(sanitized_text().alias("text")).mapInArrow(
        partial(_count_words, model=broadcast_model), "word string, n bigint"
    )
    words_df = stage(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    n_bytes = words_df.agg(F.sum(octet_length("word"))).first()[0] or 1
    n_partitions = math.ceil(n_bytes / _LATTICE_BYTES_PER_TASK)
    lexicon_df = stage(
        segment_words(words_df.repartition(n_partitions, "word"), model), "lexicon"
    )

    # Each entry stores the word, its ids and two offsets.
    cumulative_bytes = tables.cumulative_bin_totals(
        lexicon_df, octet_length("word") + 4 * (size("ids") + 2)
    )
    min_bin = tables.lowest_bin_within_budget(
        cumulative_bytes, broadcast_bytes, at_least=2
    )
    is_common = tables.log2_bin(col("n")) >= min_bin
    common_table = lexicon_df.filter(is_common).select("word", "ids").toArrow()
    common = Lexicon.empty().extended(
        *(column.combine_chunks() for column in common_table.columns)
    )
    broadcasts = {"model": broadcast_model, "common": BroadcastModel(spark, common)}
    rare_words = arrays.chunked_udf(
        partial(_find_rare_words, **broadcasts), "array<string>"
    )(sanitized_text())
    rare = tables.look_up(
        docs, rare_words, lexicon_df.filter(~is_common).select("word", "ids")
    )

    key_col = tables.unique_column_name(docs, "_row")
    rare_col = tables.unique_column_name(docs, "_rare")
    # The join shuffles every text, so compress them to just over half their size first.
    compressed = docs.withColumn(key_col, tables.row_key()).withColumn(
        "text", arrays.chunked_udf(_compress, "binary")(sanitized_text())
    )
    schema = "ids array<int>, n_pieces bigint, round_trips boolean"
    assemble_udf = arrays.chunked_udf(
        partial(_assemble_encodings, **broadcasts), schema
    )
    joined_df = tables.join_by_row_key(compressed, rare, rare_col, col(key_col))
    return tables.with_fields(joined_df, assemble_udf("text", rare_col)).drop(
        "text", key_col, rare_col
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    Null and empty lists decode to an empty string. Control ids are skipped, null or out-of-range
    ids decode to the model's unknown token, and invalid UTF-8 becomes replacement characters.
    """
    broadcast_model = BroadcastModel(df.sparkSession, model)
    decode_udf = arrays.chunked_udf(
        lambda ids: broadcast_model.value.decode(ids), "binary"
    )
    return df.withColumn("text", make_valid_utf8(decode_udf("ids").cast("string")))
