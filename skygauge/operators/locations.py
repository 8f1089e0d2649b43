"""Parse raw string rows from location lists and the gazetteer into typed place records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    size,
    when,
)

from skygauge.functions.measures import Range
from skygauge.functions.names import has_place_names
from skygauge.functions.parsing import decimal_number, decode_utf8, whole_number
from skygauge.operators.json_values import with_json
from skygauge.schemas import LOCATION_ENTRY_SCHEMA, PLACE_KEY

LATITUDE = Range(-90, 90)
LONGITUDE = Range(-180, 180)


def explode_entries(files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into one row per entry, with its index ``slot`` and ``status`` 'ok'.

    A file without entries produces one row of nulls with slot -1. Its status is 'empty' for an
    empty array, or 'unreadable' for anything that is not one complete JSON array of objects.
    """
    entries = col("_entries")
    text = decode_utf8(col("file_text"))
    status = (
        when(entries.isNull() | exists(entries, isnull), "unreadable")
        .when(size(entries) == 0, "empty")
        .otherwise("ok")
    )
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    exploded = posexplode_outer(when(col("status") == "ok", entries))
    return (
        with_json(files, "_entries", text, f"array<struct<{LOCATION_ENTRY_SCHEMA}>>")
        .withColumn("status", status)
        .select(*passthrough_cols, "status", exploded.alias("slot", "entry"))
        .select(
            *passthrough_cols,
            coalesce("slot", lit(-1)).alias("slot"),
            "status",
            "entry.*",
        )
    )


def check_coordinates(locations: DataFrame) -> DataFrame:
    """Add ``reject_reason``, null for valid coordinates. The string columns are left unchanged."""
    lat = decimal_number(col("lat"))
    lng = decimal_number(col("lng"))
    lng_reason = when(lng.between(*LONGITUDE), None).otherwise("bad_lng")
    reason = when(lat.between(*LATITUDE), lng_reason).otherwise("bad_lat")
    return locations.withColumn("reject_reason", reason)


def cast_numeric_columns(locations: DataFrame) -> DataFrame:
    """Cast the coordinate and population strings to numbers. Invalid values become null."""
    return locations.withColumns(
        {
            "lat": decimal_number(col("lat")),
            "lng": decimal_number(col("lng")),
            "population": whole_number(col("population")),
            "population_proper": whole_number(col("population_proper")),
        }
    )


def with_province(locations: DataFrame) -> DataFrame:
    """Rename ``admin_name`` to ``province``, the name used everywhere else."""
    return locations.withColumnRenamed("admin_name", "province")


def filter_valid_locations(locations: DataFrame) -> DataFrame:
    """Return typed rows for the locations with valid coordinates."""
    valid_locations = check_coordinates(locations).filter(col("reject_reason").isNull())
    return with_province(cast_numeric_columns(valid_locations.drop("reject_reason")))


def lookup_status(locations: DataFrame) -> DataFrame:
    """Return each location's id, coordinates and ``status`` ('ok' or 'bad_coordinates')."""
    status = (
        when(isnull("reject_reason"), "ok").otherwise("bad_coordinates").alias("status")
    )
    return cast_numeric_columns(check_coordinates(locations)).select(
        "location_id", "lat", "lng", status
    )


def deduplicate_places(locations: DataFrame) -> DataFrame:
    """Return the valid location with the lowest id for each fully named place."""
    return (
        filter_valid_locations(locations)
        .filter(has_place_names())
        .groupBy(*PLACE_KEY)
        .agg(
            F.min("location_id").alias("location_id"),
            *[
                min_by(name, "location_id").alias(name)
                for name in ("lat", "lng", "population")
            ],
        )
    )
