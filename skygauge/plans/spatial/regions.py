"""Spatial clustering with connected components: urban areas and multi-day heat events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    floor,
    unix_date,
)

from skygauge.functions.geo import grid_cell_for_distance, to_cartesian
from skygauge.functions.measures import HEAT_LIMIT
from skygauge.operators.components import connected_components
from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import deduplicate_places, filter_valid_locations
from skygauge.operators.observations import filter_valid_temperatures
from skygauge.operators.proximity import find_nearest_by_group
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table, read_tables
from skygauge.workspace import stage

CELLS_PER_DEGREE = 8

# A cell ID encodes the date, row and column as digits in this base. The base is larger than the
# grid, so incrementing one digit never carries into the next.
_BASE = 4096
_CELL_ID_STRIDES = {"cell_x": 1, "cell_y": _BASE, "local_date": _BASE**2}


def cluster_locations(locations: DataFrame, link_m: int) -> DataFrame:
    """Cluster valid locations by single linkage, with a maximum link distance of ``link_m``.

    All locations in a 3D grid cell are within range of each other, so each cell collapses to one
    node regardless of density. Two cells share an edge if their closest pair is within range.
    """
    position = to_cartesian(col("lat"), col("lng")).alias("spot")
    points = filter_valid_locations(locations).select("location_id", position)
    points = points.withColumn("cube", grid_cell_for_distance(col("spot"), link_m))
    cell_nodes = points.groupBy("cube").agg(F.min("location_id").alias("node"))
    members = stage(
        null_safe_join(points, cell_nodes, ["cube"]).drop("cube"), "members"
    )

    distinct_positions = members.groupBy("node", "spot").agg(F.min("location_id"))
    nearest = find_nearest_by_group(
        origins=distinct_positions.toDF("node", "origin", "origin_id"),
        targets=distinct_positions.toDF("group", "target", "target_id"),
        k=1,
        radius_m=link_m,
        wanted=lambda candidates: candidates.filter(col("group") < col("node")),
    )
    edges = (
        nearest.join(members, col("origin_id") == col("location_id"))
        .select(col("node").alias("a"), col("group").alias("b"))
        .distinct()
    )
    return connected_components(members.select("location_id", "node"), edges).select(
        "location_id",
        col("component").alias("cluster_id"),
        col("component_size").alias("cluster_size"),
    )


def find_hot_cells(
    locations: DataFrame, observations: DataFrame, heat_limit: float
) -> DataFrame:
    """Return each grid cell and date where at least one place reached ``heat_limit``."""
    cell_columns = [
        floor(col(coordinate) * CELLS_PER_DEGREE).cast("int").alias(name)
        for name, coordinate in (("cell_y", "lat"), ("cell_x", "lng"))
    ]
    return (
        filter_valid_temperatures(observations)
        .filter(col("temperature") >= heat_limit)
        .groupBy(*PLACE_KEY, "local_date")
        .agg(F.max("temperature").alias("high"))
        .join(deduplicate_places(locations), list(PLACE_KEY))
        .groupBy("local_date", *cell_columns)
        .agg(F.max("high").alias("max_temp"))
    )


def _encode_cell_id() -> Column:
    date_offset = (
        unix_date("local_date").cast("bigint") * _CELL_ID_STRIDES["local_date"]
    )
    return date_offset + sum(
        (col(name) + _BASE // 2) * _CELL_ID_STRIDES[name]
        for name in ("cell_y", "cell_x")
    )


def find_heat_events(cells: DataFrame) -> DataFrame:
    """Group hot cells that share a side on the same date, or are the same cell on consecutive dates."""
    nodes = stage(cells.withColumn("node", _encode_cell_id()), "hot-cells")
    neighbour_ids = array(
        *[col("node") + stride for stride in _CELL_ID_STRIDES.values()]
    )
    candidate_edges = nodes.select(
        col("node").alias("a"), explode(neighbour_ids).alias("b")
    )
    edges = candidate_edges.join(nodes.select(col("node").alias("b")), "b", "semi")

    first_cell = {
        name: floor(col("component") / stride)
        for name, stride in _CELL_ID_STRIDES.items()
    }
    return connected_components(nodes, edges).select(
        *cells.columns,
        date_from_unix_date(first_cell["local_date"].cast("int")).alias("event_date"),
        (first_cell["cell_y"] % _BASE - _BASE // 2).cast("int").alias("event_y"),
        (first_cell["cell_x"] % _BASE - _BASE // 2).cast("int").alias("event_x"),
        col("component_size").alias("event_size"),
    )


def location_clusters(
    spark: SparkSession, data_dir: str, link_m: int = 5_000
) -> DataFrame:
    """Cluster nearby locations into urban areas that can be charted and polled as a unit."""
    return cluster_locations(read_table(spark, data_dir, "locations"), link_m)


def heat_regions(
    spark: SparkSession, data_dir: str, heat_limit: float = HEAT_LIMIT
) -> DataFrame:
    """Track heat events across grid cells and dates, identifying each by its first cell."""
    locations, observations = read_tables(spark, data_dir, "locations", "observations")
    return find_heat_events(find_hot_cells(locations, observations, heat_limit))
