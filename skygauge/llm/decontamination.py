"""Template-based benchmark decontamination using only built-in Spark functions.

Document and benchmark item windows (see ``templates``) are joined on their hashes. Windows that
match at the same offset form an *alignment*, which is consistent if each of the item's slot values
is substituted the same way throughout. This distinguishes a reparameterised question from a text
that merely has similar wording.

A window that is mostly slots would match any list of numbers or names, so it counts only in an
alignment that is *informative* overall (the ``telling`` column flags informative windows). A
*blank* window contains only slots and never seeds an alignment. It is looked up only at the
position an existing alignment predicts, so lists are never joined to each other.

A *common* window, such as part of a preamble shared by many items, would cause a join explosion
between those items and every document containing it. A document is therefore compared directly with
an item only if they share a rare window. Its common windows are hashed into a *signature* (the
``quote`` column), and each distinct signature is compared with the remaining items once for all
documents that share it. The result is equivalent to an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    arrays_zip,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from skygauge.llm.tables import (
    join_by_row_key,
    row_key,
    scratch_stages,
    unique_column_name,
    stage,
)
from skygauge.llm.templates import is_slot, keyed_windows, with_template
from skygauge.operators.joins import null_safe_join

COMMON_HOLDERS = 16

_PREFILTER_BITS = 24


def _count_fixed_words(template_col: str) -> Column:
    """Count the words in a template that are not slots."""
    return size(template_col) - size(F.filter(template_col, is_slot))


def _build_item_windows(
    benchmark: DataFrame, window_words: int, min_item_words: int, enough_fixed: Column
) -> DataFrame:
    items = benchmark.groupBy("text").agg(
        F.min(col("item_id").cast("bigint")).alias("item_id")
    )
    keyed = items.withColumn(
        "owner", struct("item_id", xxhash64("text").alias("text_hash"))
    )
    sizes = {"item_length": size("words"), "enough_fixed": enough_fixed}
    texts = with_template(keyed).withColumns(sizes)
    width = least("item_length", lit(window_words))
    windows = keyed_windows(
        texts.filter(col("item_length") >= min_item_words), array(width)
    )
    verbatim = col("verbatim")
    n_fixed = _count_fixed_words("template")
    flags = {
        "telling": verbatim | (2 * n_fixed >= col("width")),
        "blank": ~verbatim & (n_fixed == 0),
    }
    renames = {name: f"item_{name}" for name in ("at", "words", "template")}
    return (
        windows.withColumns(flags)
        .drop("has_slots")
        .withColumnsRenamed({"owner": "item", **renames})
    )


def _find_candidate_windows(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return document windows whose key is in the benchmark index.

    Windows are prefiltered before the shuffle against a broadcast set of key prefixes. Using
    prefixes bounds the broadcast size for any benchmark.
    """
    widths = [width for (width,) in index.select("width").distinct().collect()]
    texts = with_template(docs.select(row_key().alias("owner"), "text"))
    windows = keyed_windows(texts, lit(sorted(widths)).cast("array<int>"))
    prefix = shiftrightunsigned("key", 64 - _PREFILTER_BITS)
    prefilter = broadcast(index.select(prefix.alias("hole")).distinct())
    is_common = (count("*") > COMMON_HOLDERS) | bool_or("blank")
    keys = index.groupBy("key").agg(is_common.alias("common"))
    hits = null_safe_join(
        windows.join(prefilter, prefix == col("hole"), "left_semi"), keys, ["key"]
    )
    # Position is irrelevant for windows without slots, so null it to deduplicate their repeats.
    position = when(col("has_slots"), col("at")).alias("at")
    return hits.select(
        "owner", "key", "common", position, "words", "template"
    ).distinct()


def _alignment_offset() -> Column:
    return (col("at") - col("item_at")).alias("shift")


def _extend_matches(
    matches: DataFrame, common: DataFrame, index: DataFrame
) -> DataFrame:
    """Add blank windows found at the positions predicted by the alignments in ``matches``."""
    alignments = matches.select("owner", "item", _alignment_offset()).distinct()
    blanks = alignments.join(index.filter("blank"), "item")
    expected = blanks.withColumn("at", col("item_at") + col("shift")).drop("shift")
    return matches.unionByName(expected.join(common, ["owner", "key", "at"]))


def _is_consistent(slots_col: str) -> Column:
    return size(slots_col) == size(array_distinct(f"{slots_col}.item_words"))


def _item_overlaps(matches: DataFrame) -> DataFrame:
    """Count the words of each item that a document covers, verbatim or in consistent alignments.

    If an alignment fails as a whole, fall back to its informative windows, then its verbatim ones.
    """
    verbatim = col("verbatim")
    informative = col("telling")
    same_words, same_template = (
        col(c) == col(f"item_{c}") for c in ("words", "template")
    )
    aligned = matches.filter(
        when(verbatim, same_words).otherwise(same_template)
    ).select(
        "owner",
        "item",
        "item_length",
        "width",
        "enough_fixed",
        "item_at",
        "verbatim",
        "telling",
        _alignment_offset(),
        posexplode(arrays_zip("item_template", "item_words", "words")).alias(
            "nth", "pair"
        ),
    )
    position = col("item_at") + col("nth")
    in_slot = is_slot(col("pair.item_template"))
    grouped = aligned.groupBy(
        "owner", "item", "item_length", "width", "enough_fixed", "shift"
    )
    alignments = grouped.agg(
        collect_set(position).alias("matched"),
        collect_set(when(informative, position)).alias("told"),
        collect_set(when(verbatim, position)).alias("copied"),
        size(collect_set(when(~in_slot, position))).alias("n_fixed"),
        collect_set(when(in_slot, col("pair"))).alias("slots"),
        collect_set(when(in_slot & informative, col("pair"))).alias("told_slots"),
    )
    min_fixed = greatest(col("width") / 2, least(size("matched") / 2, "enough_fixed"))
    accepted = (
        when((col("n_fixed") >= min_fixed) & _is_consistent("slots"), col("matched"))
        .when(_is_consistent("told_slots"), col("told"))
        .otherwise(col("copied"))
    )
    covered = alignments.withColumn(
        "replaced", size(accepted) > size("copied")
    ).withColumn("position", explode(accepted))
    overlaps = covered.groupBy("owner", "item", "item_length").agg(
        size(collect_set("position")).alias("n_covered"),
        bool_or("replaced").alias("replaced"),
    )
    return overlaps.withColumn("coverage", col("n_covered") / col("item_length"))


def _score_matches(matches: DataFrame, is_contained: Column) -> DataFrame:
    """Return a ``finding`` struct for each item a document contains. The best match sorts first."""
    finding = struct((-col("coverage")).alias("rank"), "replaced", "item.item_id")
    return (
        _item_overlaps(matches)
        .filter(is_contained)
        .select("owner", "item", finding.alias("finding"))
    )


def _common_window_signatures(common: DataFrame) -> DataFrame:
    """Hash each document's common windows on the properties that affect ``_item_overlaps``."""
    relative_pos = col("at") - F.min("at").over(Window.partitionBy("owner"))
    words = common.withColumn("at", relative_pos).select(
        "*", posexplode("words").alias("nth", "word")
    )
    # Identifying a word by its first position discards slot values but preserves their equality.
    word_id = F.min(col("at") + col("nth")).over(Window.partitionBy("owner", "word"))
    hashed = words.select("owner", xxhash64("key", "at", "nth", word_id).alias("cell"))
    return hashed.groupBy("owner").agg(bit_xor("cell").alias("quote"))


def _match_common_items(
    common: DataFrame, index: DataFrame, compared_pairs: DataFrame, is_contained: Column
) -> DataFrame:
    """Return each document's best match and contained item count, excluding ``compared_pairs``."""
    signatures = stage(_common_window_signatures(common), "quotes")
    representatives = signatures.groupBy("quote").agg(F.min("owner").alias("owner"))
    deduped = common.join(representatives, "owner").withColumn("owner", col("quote"))
    by_signature = Window.partitionBy("quote")
    rank_cols = {
        "place": row_number().over(by_signature.orderBy("finding", "item")),
        "n_held": count("*").over(by_signature),
    }
    matches = _extend_matches(
        deduped.join(index.filter("NOT blank"), "key"), deduped, index
    )
    contained = _score_matches(matches, is_contained).withColumnRenamed(
        "owner", "quote"
    )
    ranking = stage(contained.withColumns(rank_cols), "ranking")

    already_scored = compared_pairs.join(signatures, "owner").join(
        ranking, ["quote", "item"]
    )
    scored_ranks = already_scored.groupBy("owner").agg(
        collect_set("place").alias("taken")
    )
    excluded = coalesce("taken", array())
    best_rank = array_min(array_except(sequence(lit(1), size(excluded) + 1), excluded))
    lookup_keys = signatures.join(scored_ranks, "owner", "left").withColumn(
        "place", best_rank
    )
    best = null_safe_join(lookup_keys, ranking, ["quote", "place"])
    return best.select(
        "owner", "finding", (col("n_held") - size(excluded)).alias("n_items")
    )


def _find_contained_items(
    hits: DataFrame, index: DataFrame, is_contained: Column
) -> DataFrame:
    """Return each document's best match and the number of items it contains."""
    common = hits.filter("common")
    rare = hits.filter("NOT common").join(index, "key")
    pairs = stage(rare.select("owner", "item").distinct(), "compared")
    common_matches = common.join(pairs, "owner").join(
        index.filter("NOT blank"), ["key", "item"]
    )
    matches = _extend_matches(rare.unionByName(common_matches), common, index)
    direct = _score_matches(matches, is_contained).select(
        "owner", "finding", lit(1).alias("n_items")
    )
    findings = direct.unionByName(
        _match_common_items(common, index, pairs, is_contained)
    )
    best = F.min("finding").withField("n_items", F.sum("n_items"))
    return findings.groupBy("owner").agg(best.alias("best"))


@scratch_stages()
def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.8,
    min_item_words: int = 5,
) -> DataFrame:
    """Flag documents containing a ``benchmark`` item (``item_id``, ``text``), with any slot values.

    A document contains an item if matching windows cover at least ``min_words`` of the item's
    words, or a ``min_coverage`` fraction of them. Case, punctuation and layout are ignored. Adds
    ``contaminated`` and ``n_items``, plus ``item_id``, ``coverage`` (0 to 1) and
    ``reparameterised`` for the item with the highest coverage. Ties prefer an item with its
    original values, then the smallest id.

    A span with substituted values needs at least half a window of fixed words (words other than
    numbers, names or units). Their count must also reach half the span, ``min_words``, or a
    ``min_coverage`` fraction of the item's fixed words. A plain list of values therefore only
    matches verbatim.

    An item shorter than a window must match in full. Items that are null or have fewer than
    ``min_item_words`` words are not distinctive and are ignored; duplicate items count once. Null
    and empty documents are never flagged, null ids get no special treatment, and texts are never
    truncated. See the package docs for duplicate rows, empty tables and extra columns.
    """
    enough_fixed = least(lit(min_words), _count_fixed_words("template") * min_coverage)
    windows = _build_item_windows(benchmark, window_words, min_item_words, enough_fixed)
    index = stage(windows, "item-windows")
    hits = stage(_find_candidate_windows(docs, index), "hits")
    is_contained = (col("n_covered") >= min_words) | (col("coverage") >= min_coverage)
    findings = stage(
        _find_contained_items(hits, index, is_contained), "contaminated", lasting=True
    )

    temp_col = unique_column_name(docs, "_best")
    best_match = col(temp_col)
    output_cols = {
        "contaminated": best_match.isNotNull(),
        "n_items": coalesce(best_match["n_items"], lit(0)),
        "item_id": best_match["item_id"],
        "coverage": coalesce(-best_match["rank"], lit(0.0)),
        "reparameterised": coalesce(best_match["replaced"], lit(False)),
    }
    return (
        join_by_row_key(docs, findings, temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )
