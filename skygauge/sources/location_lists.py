"""Location lists: UTF-8 files that each contain one JSON array of locations to poll."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from skygauge.operators.locations import explode_entries
from skygauge.workspace import stage

log = logging.getLogger(__name__)


class LocationListError(ValueError):
    """Raised when a location list is unreadable or contains no valid locations."""


def load_location_list(spark: SparkSession, path: str) -> DataFrame:
    """Load the entries of the location list files at ``path`` as strings.

    The files are parsed once, so later changes to them have no effect. An unreadable file raises
    an error, because polling a partial list would go unnoticed. An empty list is also an error.
    """
    raw_df = spark.read.text(path, wholetext=True)
    files_df = raw_df.select(
        col("_metadata.file_path").alias("list_file"), col("value").alias("file_text")
    )
    entries_df = stage(explode_entries(files_df), "location-list")
    status = col("status")
    n_readable, n_entries, unreadable_file = entries_df.agg(
        count_distinct(when(status != "unreadable", col("list_file"))),
        count_if(status == "ok"),
        F.min(when(status == "unreadable", col("list_file"))),
    ).first()
    # Spark skips zero-byte files, so they can only be detected by comparing file counts.
    if n_readable < len(raw_df.inputFiles()):
        raise LocationListError(
            f"not a JSON array of objects: {unreadable_file or f'a file in {path}'}"
        )
    if not n_entries:
        raise LocationListError(f"the location list is empty: {path}")
    log.info("loaded %d locations from %d files", n_entries, n_readable)
    return entries_df.filter(status == "ok").drop("status")
