"""A single provider lookup shared by all feeds, since their location lists overlap heavily."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import lookup_status
from skygauge.operators.lookup import (
    COORDINATE_COLUMNS,
    RequestLimits,
    distinct_coordinates,
    fetch_current_conditions,
)
from skygauge.schemas import MEASURES
from skygauge.sources.provider import Provider
from skygauge.workspace import new_scratch_path


def fetch_feed_conditions(
    feed_locations: DataFrame,
    locations: DataFrame,
    provider: Provider,
    limits: RequestLimits = RequestLimits(),
) -> DataFrame:
    """Fetch current conditions for every feed slot, requesting each distinct coordinate once.

    ``status`` is 'ok', 'bad_coordinates' or 'unknown_location'. Only 'ok' slots are looked up.
    Their measures are unrounded, and null if the provider's response had to be discarded.
    """
    locations_with_status = lookup_status(locations)
    feed_location_ids = feed_locations.select("location_id").distinct()
    locations_to_fetch = locations_with_status.filter(col("status") == "ok").join(
        feed_location_ids, "location_id", "semi"
    )
    path = new_scratch_path(locations_with_status.sparkSession, "answers")
    responses = fetch_current_conditions(
        distinct_coordinates(locations_to_fetch, limits), provider, path, limits=limits
    )
    conditions = null_safe_join(
        locations_with_status, responses, COORDINATE_COLUMNS, "left"
    )
    return null_safe_join(feed_locations, conditions, ["location_id"], "left").select(
        "feed_id",
        "slot",
        "location_id",
        coalesce("status", lit("unknown_location")).alias("status"),
        *MEASURES,
    )
