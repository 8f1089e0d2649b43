"""Validate the gazetteer's locations before they are polled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import (
    check_coordinates,
    cast_numeric_columns,
    filter_valid_locations,
    with_province,
)
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table
from skygauge.workspace import new_scratch_path, materialise

_DEDUP_KEY = (*PLACE_KEY, "lat", "lng")
_COLUMNS = ("location_id", *_DEDUP_KEY, "population")


def mark_duplicates(locations: DataFrame) -> DataFrame:
    """Add ``same_as``: the lowest ID among locations with the same names and coordinates."""
    canonical_ids = locations.groupBy(*_DEDUP_KEY).agg(
        F.min("location_id").alias("same_as")
    )
    return null_safe_join(locations, canonical_ids, _DEDUP_KEY)


def validate_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast and validate locations, rejecting invalid coordinates so they cannot fail a whole poll.

    Writes typed ``accepted_locations`` to ``out_dir``, along with ``rejected_locations``, which
    keeps the raw strings for manual correction. Returns their union, one row per location.
    """
    out_dir = out_dir or new_scratch_path(spark, "gazetteer")
    locations = read_table(spark, data_dir, "locations")
    valid = filter_valid_locations(locations).select(*_COLUMNS)
    accepted = materialise(mark_duplicates(valid), f"{out_dir}/accepted_locations")
    invalid = check_coordinates(locations).filter(col("reject_reason").isNotNull())
    rejected = with_province(
        cast_numeric_columns(materialise(invalid, f"{out_dir}/rejected_locations"))
    )
    combined = accepted.unionByName(rejected, allowMissingColumns=True)
    return combined.select(*_COLUMNS, "reject_reason", "same_as")
