"""Exact radius and k-nearest-neighbour searches that scale to densely clustered points."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    explode,
    min_by,
    nth_value,
    row_number,
    struct,
)
from pyspark.sql.window import WindowSpec

from skygauge.functions.geo import (
    AXES,
    min_box_distance_m,
    max_box_distance_m,
    grid_cell,
    grid_cell_for_distance,
    neighbouring_grid_cells,
    distance_m,
    round_to_metres,
)
from skygauge.operators.joins import null_safe_join
from skygauge.workspace import stage

Filter = Callable[[DataFrame], DataFrame]

LEAF_SIZE = 64
BOUNDARY_LEAF_SIZE = 16

_SPLIT_FACTOR = 4
_SEARCH_KEY = ("origin_id", "group")
_GROUP_CUBE_KEY = ["group", "cube"]


def _aggregate_per_axis(
    agg_fn: Callable[[Column], Column], position_col: str
) -> Column:
    """Aggregate each axis independently and return the results as a position struct."""
    return struct(*[agg_fn(col(position_col)[axis]).alias(axis) for axis in AXES])


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast: cubes are far larger in memory than on disk."""
    return df.hint("merge")


def with_cube(points: DataFrame, radius_m: float) -> DataFrame:
    """Add ``x``, ``y`` and ``z``: the grid cube of each ``spot``, at most ``radius_m`` across."""
    cube = grid_cell_for_distance(col("spot"), radius_m)
    return points.withColumns({axis: cube[axis] for axis in AXES})


def explode_cubes_in_radius(points: DataFrame, radius_m: float) -> DataFrame:
    """Repeat each row for every cube (see ``with_cube``) that may hold a point within ``radius_m``.

    ``is_inside`` flags cubes whose points are all within the radius. Only a few dozen cubes fit in
    the radius, so the output grows linearly rather than quadratically with the number of points.
    """
    position = col("spot")
    box_min = col("low")
    box_max = col("high")
    # A bounding box is at most one radius wide, so any box in range has its corner within two radii.
    corner_radius_m = 2 * radius_m
    bounding_boxes = (
        with_cube(points, radius_m)
        .groupBy(*AXES)
        .agg(
            _aggregate_per_axis(F.min, "spot").alias("low"),
            _aggregate_per_axis(F.max, "spot").alias("high"),
        )
        .withColumn("area", grid_cell(box_min, 2 * corner_radius_m))
    )
    is_inside = max_box_distance_m(position, box_min, box_max) <= radius_m
    return (
        points.withColumn(
            "area",
            explode(
                neighbouring_grid_cells(position, 2 * corner_radius_m, corner_radius_m)
            ),
        )
        .join(_hint_shuffle_join(bounding_boxes), "area")
        .filter(min_box_distance_m(position, box_min, box_max) <= radius_m)
        .select(*points.columns, *AXES, is_inside.alias("is_inside"))
    )


def decompose_radius_searches(
    searches: DataFrame, points: DataFrame, keys: Sequence[str], radius_m: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the matches within ``radius_m`` of each ``centre`` into cells and individual points.

    ``searches`` has the format of ``explode_cubes_in_radius`` and ``points`` that of ``with_cube``.
    Rows match only on equal ``keys``. Returns three DataFrames:

    1. One row per search and dense ``cell`` fully contained in its radius.
    2. One row per point and dense, in-range cell that contains it.
    3. One row per search and remaining point within its radius.

    Boundary cells are subdivided until they are small enough to check point by point, so the cost
    of a search is roughly the square root of the number of points in range.
    """
    centre, position, box_min, box_max = map(col, ("centre", "spot", "low", "high"))
    is_inside = col("is_inside")
    is_dense = col("count") > BOUNDARY_LEAF_SIZE
    root_cell = array(struct(*AXES))
    cell_keys = [*keys, "cell"]
    searches, points = (
        df.withColumn("cell", root_cell).drop(*AXES) for df in (searches, points)
    )
    searches = stage(
        null_safe_join(searches, points.groupBy(*cell_keys).count(), cell_keys),
        "searches",
    )
    cell_matches = []
    cell_members = []
    point_matches = []
    side_m = radius_m / 2
    while True:
        candidate_cells = searches.groupBy(*cell_keys, "count").agg(
            bool_or(~is_inside).alias("on_rim")
        )
        candidate_points = stage(
            null_safe_join(points, _hint_shuffle_join(candidate_cells), cell_keys),
            "cells",
        )
        leaf_matches = (
            _hint_shuffle_join(searches.filter(~is_dense))
            .join(candidate_points.filter(~is_dense).select(points.columns), cell_keys)
            .filter(is_inside | (distance_m(centre, position) <= radius_m))
        )
        point_matches.append(
            stage(
                leaf_matches.drop("cell", "count", "is_inside", "centre", "spot"), "rim"
            )
        )
        dense_searches = searches.filter(is_dense).drop("count")
        cell_matches.append(
            dense_searches.filter(is_inside).drop("is_inside", "centre")
        )
        cell_members.append(candidate_points.filter(is_dense).select(points.columns))
        boundary_searches = dense_searches.filter(~is_inside)
        if boundary_searches.isEmpty():
            return tuple(
                reduce(DataFrame.unionByName, dfs)
                for dfs in (cell_matches, cell_members, point_matches)
            )

        side_m /= _SPLIT_FACTOR
        child_cols = {
            "parent": col("cell"),
            "cell": array_append("cell", grid_cell(position, side_m)),
        }
        child_points = candidate_points.filter(is_dense & col("on_rim")).withColumns(
            child_cols
        )
        bounding_boxes = child_points.groupBy(*cell_keys, "parent").agg(
            F.count("*").alias("count"),
            _aggregate_per_axis(F.min, "spot").alias("low"),
            _aggregate_per_axis(F.max, "spot").alias("high"),
        )
        child_searches = (
            boundary_searches.withColumnRenamed("cell", "parent")
            .join(bounding_boxes, [*keys, "parent"])
            .filter(min_box_distance_m(centre, box_min, box_max) <= radius_m)
            .withColumn(
                "is_inside", max_box_distance_m(centre, box_min, box_max) <= radius_m
            )
        )
        searches = stage(child_searches.select(searches.columns), "rim")
        points = child_points.select(points.columns)


def _summarise_cubes(indexed_targets: DataFrame) -> DataFrame:
    """Compute the target count, bounding box and lowest-id target for each group and cube."""
    return indexed_targets.groupBy("group", "parent", "cube").agg(
        F.count("*").alias("n_targets"),
        _aggregate_per_axis(F.min, "target").alias("low"),
        _aggregate_per_axis(F.max, "target").alias("high"),
        F.min("target_id").alias("first_id"),
        _aggregate_per_axis(lambda axis: min_by(axis, "target_id"), "target").alias(
            "first"
        ),
    )


def _prune_cubes(cubes_in_radius: DataFrame, k: int) -> DataFrame:
    """Drop cubes in which no target can outrank the lowest-id targets of ``k`` other cubes."""
    upper_bound = struct(
        round_to_metres(distance_m(col("origin"), col("first"))).alias("metres"),
        "first_id",
    )
    lower_bound = struct(col("at_least_m").alias("metres"), "first_id")
    search_window = Window.partitionBy(*_SEARCH_KEY).orderBy("certain")
    full_frame = search_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = (*_SEARCH_KEY, "origin", "cube", "n_targets")
    return (
        cubes_in_radius.select(
            *output_cols, upper_bound.alias("certain"), lower_bound.alias("at_best")
        )
        .withColumn("to_beat", nth_value("certain", k).over(full_frame))
        .filter(col("to_beat").isNull() | (col("at_best") <= col("to_beat")))
        .select(*output_cols)
    )


def _generate_candidates(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: int,
    wanted: Filter,
    leaf_size: int,
) -> Iterator[DataFrame]:
    """Yield candidate origin-target pairs from the unpruned leaf cubes at each grid level."""
    side_m = 2.0 * (radius_m + 2)
    origin, target = col("origin"), col("target")
    searches = origins.withColumn(
        "parent", explode(neighbouring_grid_cells(origin, side_m, radius_m + 1))
    )
    min_distance_m = round_to_metres(
        min_box_distance_m(origin, col("low"), col("high"))
    )
    is_leaf = col("n_targets") <= leaf_size

    for level in count():
        grid_cols = {
            "parent": grid_cell(target, side_m),
            "cube": grid_cell(target, side_m / _SPLIT_FACTOR),
        }
        indexed_targets = targets.withColumns(grid_cols)
        # Top-level searches have no group yet; they inherit it from the cubes they join.
        cubes_in_radius = (
            searches.join(
                _summarise_cubes(indexed_targets),
                ["parent", "group"] if level else ["parent"],
            )
            .withColumn("at_least_m", min_distance_m)
            .filter(col("at_least_m") <= radius_m)
        )
        candidate_cubes = stage(
            _prune_cubes(cubes_in_radius if level else wanted(cubes_in_radius), k),
            "cubes",
        )
        yield candidate_cubes.filter(is_leaf).join(indexed_targets, _GROUP_CUBE_KEY)

        dense_cubes = candidate_cubes.filter(~is_leaf)
        if dense_cubes.isEmpty():
            return
        searches = dense_cubes.select(
            *_SEARCH_KEY, "origin", col("cube").alias("parent")
        )
        dense_targets = indexed_targets.join(
            dense_cubes.select(_GROUP_CUBE_KEY).distinct(), _GROUP_CUBE_KEY, "semi"
        )
        targets = stage(dense_targets.drop(*grid_cols), "targets")
        side_m /= _SPLIT_FACTOR


def _top_k(df: DataFrame, k: int, window: WindowSpec) -> DataFrame:
    """Keep the first ``k`` rows per window partition. Spark applies a partial limit pre-shuffle."""
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") <= k).drop("_rank")


def find_nearest_by_group(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: int,
    wanted: Filter = lambda searches: searches,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest targets within ``radius_m`` for each origin and target group.

    ``origins`` has ``origin_id`` and the position ``origin``; ``targets`` has ``group``,
    ``target_id``, the position ``target`` and any other columns, which are returned along with
    ``origin_id`` and ``distance_m``. Distances are whole metres, and ties go to the lower id.
    ``wanted`` can skip searches by filtering rows that have the origin columns and a ``group``.

    Origins are first joined to grid cube summaries. Cubes that cannot contain a top-k target are
    pruned, cubes with more than ``leaf_size`` targets are subdivided and re-evaluated, and only leaf
    cubes are joined to their targets. A dense area costs a few extra passes instead of a cross join.
    """
    # Subdividing never separates targets at the same position, and only the k lowest ids can qualify.
    position_window = Window.partitionBy("group", "target").orderBy("target_id")
    targets = stage(_top_k(targets, k, position_window), "targets")
    candidates_by_level = _generate_candidates(
        origins, targets, k, radius_m, wanted, leaf_size
    )
    distance = round_to_metres(distance_m(col("origin"), col("target")))
    in_radius = (
        reduce(DataFrame.unionByName, candidates_by_level)
        .select(
            "origin_id", *targets.drop("target").columns, distance.alias("distance_m")
        )
        .filter(col("distance_m") <= radius_m)
    )
    return _top_k(
        in_radius,
        k,
        Window.partitionBy(*_SEARCH_KEY).orderBy("distance_m", "target_id"),
    )
