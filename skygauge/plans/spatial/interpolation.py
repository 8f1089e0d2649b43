"""Interpolate temperatures for places that no feed covered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from skygauge.functions.geo import to_cartesian
from skygauge.operators.locations import deduplicate_places
from skygauge.operators.observations import filter_valid_temperatures
from skygauge.operators.proximity import find_nearest_by_group
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_tables
from skygauge.workspace import stage


def interpolate_daily_means(
    locations: DataFrame, observations: DataFrame, neighbours: int, radius_m: int
) -> DataFrame:
    """Interpolate daily means for unobserved sites from the nearest observed ones.

    Uses inverse distance weighting with a power of 2. A site is paired only with the dates on
    which a nearby site was observed.
    """
    position = to_cartesian(col("lat"), col("lng"))
    places = deduplicate_places(locations)
    daily_groups = filter_valid_temperatures(observations).groupBy(
        *PLACE_KEY, col("local_date").alias("group")
    )
    observed_means = stage(
        daily_groups.agg(avg("temperature").alias("mean"))
        .join(places, list(PLACE_KEY))
        .select(
            "group",
            col("location_id").alias("target_id"),
            position.alias("target"),
            "mean",
        ),
        "observed-days",
    )

    def filter_unobserved(searches: DataFrame) -> DataFrame:
        observed_keys = observed_means.select(
            col("target_id").alias("origin_id"), "group"
        )
        return searches.join(observed_keys, ["origin_id", "group"], "anti")

    origins = places.select(
        col("location_id").alias("origin_id"), position.alias("origin")
    )
    weight = F.pow("distance_m", -2)
    return (
        find_nearest_by_group(
            origins, observed_means, neighbours, radius_m, wanted=filter_unobserved
        )
        .groupBy(
            col("origin_id").alias("location_id"), col("group").alias("local_date")
        )
        .agg(
            count("*").cast("int").alias("n_neighbours"),
            F.min(struct("distance_m", "target_id"))["target_id"].alias("nearest_id"),
            (F.sum(weight * col("mean")) / F.sum(weight)).alias("estimated_temp"),
        )
    )


def estimate_unobserved_locations(
    spark: SparkSession, data_dir: str, neighbours: int = 4, radius_m: int = 25_000
) -> DataFrame:
    """Estimate daily temperatures for places that no feed covered, from their neighbours."""
    locations, observations = read_tables(spark, data_dir, "locations", "observations")
    return interpolate_daily_means(locations, observations, neighbours, radius_m)
