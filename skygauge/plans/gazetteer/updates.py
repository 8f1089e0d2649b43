"""Upsert the feeds' latest location lists into the gazetteer. Places are never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from skygauge.functions.names import has_place_names
from skygauge.operators.locations import (
    check_coordinates,
    explode_entries,
    deduplicate_places,
    cast_numeric_columns,
    with_province,
)
from skygauge.schemas import PLACE_KEY
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Partitioning, read_table
from skygauge.workspace import new_scratch_path, scratch_folder, materialise

GAZETTEER_SCHEMA = (
    "city string, province string, lat double, lng double, population bigint, "
    "file_id bigint, action string"
)
QUARANTINE_SCHEMA = (
    "file_id bigint, issued_at timestamp_ntz, slot int, "
    "city string, province string, lat string, lng string, reason string"
)

_NUMERIC_COLUMNS = ("lat", "lng", "population")


def gazetteer_table(
    spark: SparkSession, path: str, n_buckets: int = 8
) -> SnapshotTable:
    """Return the gazetteer: one row per place, with its latest source file and merge action."""
    return SnapshotTable(
        spark, path, GAZETTEER_SCHEMA, Partitioning.by_hash(PLACE_KEY, n_buckets)
    )


def quarantine_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of files and entries rejected by the latest update."""
    return SnapshotTable(
        spark, path, QUARANTINE_SCHEMA, Partitioning.by_day("issued_at")
    )


def _validate_entries(files: DataFrame) -> DataFrame:
    reason = (
        when(col("status") != "ok", col("status"))
        .when(~has_place_names(), "no_name")
        .otherwise(col("reject_reason"))
    )
    return with_province(check_coordinates(explode_entries(files))).withColumn(
        "reason", reason
    )


def _get_latest_entries(valid_entries: DataFrame) -> DataFrame:
    latest = F.max(struct("issued_at", "file_id", "slot", *_NUMERIC_COLUMNS)).alias(
        "newest"
    )
    return (
        cast_numeric_columns(valid_entries)
        .groupBy(*PLACE_KEY)
        .agg(latest)
        .select(*PLACE_KEY, "newest.*")
    )


def _merge_entries(stored: DataFrame, entries: DataFrame) -> DataFrame:
    target = stored.select(
        *PLACE_KEY, struct(*_NUMERIC_COLUMNS).alias("old"), col("file_id").alias("was")
    )
    source = entries.select(
        *PLACE_KEY, struct(*_NUMERIC_COLUMNS).alias("new"), "file_id"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    return target.join(source, list(PLACE_KEY), "full").select(
        *PLACE_KEY,
        *[coalesce("new", "old")[name].alias(name) for name in _NUMERIC_COLUMNS],
        coalesce("file_id", "was").alias("file_id"),
        action.alias("action"),
    )


def merge_location_files(
    gazetteer: SnapshotTable, files: DataFrame, quarantine: SnapshotTable
) -> None:
    """Upsert each place's latest valid entry into ``gazetteer``. Safe to rerun."""
    with scratch_folder(files.sparkSession, "entries") as scratch:
        entries = materialise(_validate_entries(files), scratch)
        quarantine.replace(entries.dropna(subset="reason"), quarantine.partitions())
        gazetteer.merge(
            _get_latest_entries(entries.filter(isnull("reason"))), _merge_entries
        )


def upsert_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new places from the feeds' lists, and update existing coordinates and populations."""
    out_dir = out_dir or new_scratch_path(spark, "gazetteer")
    gazetteer = gazetteer_table(spark, f"{out_dir}/gazetteer")
    if not gazetteer.exists():
        defaults = {"file_id": lit(None).cast("bigint"), "action": lit("unchanged")}
        gazetteer.replace(
            deduplicate_places(read_table(spark, data_dir, "locations")).withColumns(
                defaults
            )
        )
    files = read_table(spark, data_dir, "location_files")
    merge_location_files(
        gazetteer, files, quarantine_table(spark, f"{out_dir}/set_aside")
    )
    return gazetteer.read()
