"""Load and compare successive editions of the feeds' location lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, every, inline, lit, min_by, struct, when

from skygauge.functions.times import ntz_to_micros
from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import (
    explode_entries,
    cast_numeric_columns,
    with_province,
)
from skygauge.operators.sequences import assign_balanced_blocks, with_adjacent_rows
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table
from skygauge.workspace import stage


def load_location_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds' JSON lists as typed rows, and report files that are empty or unreadable."""
    entries = cast_numeric_columns(
        explode_entries(read_table(spark, data_dir, "location_files"))
    )
    string_cols = ("city", "admin_name", "country", "iso2", "capital")
    numeric_cols = ("lat", "lng", "population", "population_proper")
    return entries.select("file_id", "slot", "status", *string_cols, *numeric_cols)


def _comparison_side(newer_col: str, older_col: str, is_new: bool) -> Column:
    """Build a struct identifying a pair of editions and which side of the diff a file is on."""
    file_ids = (col(newer_col).alias("newer_id"), col(older_col).alias("older_id"))
    return struct(*file_ids, lit(is_new).alias("is_new"))


def diff_editions(files: DataFrame) -> DataFrame:
    """Return the places added, removed or moved by each non-empty edition.

    Each entry appears in up to two comparisons, as the new side and as the old side. Grouping both
    sides together detects all changes and selects each place's first entry in a single shuffle.
    """
    entries = with_province(cast_numeric_columns(explode_entries(files))).filter(
        col("status") == "ok"
    )
    edition_key = ("feed_id", "issued_at", "file_id")
    entries = stage(
        entries.select(*edition_key, "slot", *PLACE_KEY, "lat", "lng"), "entries"
    )

    edition_blocks = assign_balanced_blocks(
        entries.select(*edition_key), ntz_to_micros(col("issued_at"))
    ).distinct()
    editions = with_adjacent_rows(
        edition_blocks, edition_key[:1], edition_key[1:], col("block")
    )
    sides = array(
        _comparison_side("file_id", "previous.file_id", True),
        _comparison_side("next.file_id", "file_id", False),
    )
    comparisons = editions.select("file_id", inline(sides)).dropna()

    def first_value(name: str, side: Column) -> Column:
        return min_by(name, when(side, col("slot")))

    is_new, is_old = col("is_new"), ~col("is_new")
    coords_equal = [
        first_value(name, is_new).eqNullSafe(first_value(name, is_old))
        for name in ("lat", "lng")
    ]
    change_type = (
        when(every(is_new), "added")
        .when(every(is_old), "removed")
        .when(~(coords_equal[0] & coords_equal[1]), "moved")
    )
    return (
        null_safe_join(entries, comparisons, ["file_id"])
        .groupBy("feed_id", "newer_id", "older_id", *PLACE_KEY)
        .agg(change_type.alias("change_type"))
        .dropna(subset="change_type")
        .withColumnsRenamed({"newer_id": "file_id", "older_id": "previous_file_id"})
    )


def location_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which places each edition of a feed's list added, removed or moved."""
    return diff_editions(read_table(spark, data_dir, "location_files"))
