"""Detect hours in which a place deviates from its normal temperature and its neighbours do not.

Joining every site to every neighbour would be quadratic in the size of a dense area, for each hour.
Instead, per-cube histograms first prune sites that cannot be outliers, and the medians for the few
remaining candidates are found with progressively finer histograms. Neighbours are compared
individually only in sparse cells.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from skygauge.functions.geo import AXES, grid_cell, to_cartesian
from skygauge.functions.times import HOUR, period_number, period_start
from skygauge.operators.groups import estimate_task_count
from skygauge.operators.locations import deduplicate_places
from skygauge.operators.observations import HOURS_PER_DAY, aggregate_hourly_temperatures
from skygauge.operators.proximity import (
    decompose_radius_searches,
    explode_cubes_in_radius,
    with_cube,
)
from skygauge.operators.ranks import (
    RankFn,
    lower_middle,
    upper_middle,
    find_values_in_buckets,
)
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_tables
from skygauge.workspace import stage

_SITE_HOUR_KEY = ["location_id", "hour"]
_CUBE_HOUR_KEY = [*AXES, "hour"]
_SEARCH_KEY = ["centre_id", "hour"]

_BUCKETS_PER_DEGREE = 2
# A bucket that contains a median and exceeds this site count is subdivided by the split factor.
_SITES_PER_BUCKET = 128
_BUCKET_SPLIT_FACTOR = 16

# Partitioning for candidate pruning: tile width in search radii, and target group size in a tile.
_RADII_PER_TILE = 4
_SITES_PER_GROUP = 256


def compute_site_anomalies(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the deviation of each hourly mean from the site's normal for that hour of the day."""
    hour_of_day_window = Window.partitionBy(*PLACE_KEY, "hour_of_day")
    weighted_sum = F.sum(col("avg_temp") * col("n_obs")).over(hour_of_day_window)
    return (
        aggregate_hourly_temperatures(observations)
        # Each place has only one row per hour here, and one shuffle serves both window and join.
        .repartition(*PLACE_KEY)
        .withColumn(
            "normal_temp", weighted_sum / F.sum("n_obs").over(hour_of_day_window)
        )
        .join(deduplicate_places(locations), list(PLACE_KEY))
        .select(
            *_SITE_HOUR_KEY,
            to_cartesian(col("lat"), col("lng")).alias("spot"),
            "avg_temp",
            "normal_temp",
            (col("avg_temp") - col("normal_temp")).alias("anomaly"),
        )
    )


def _anomaly_bucket(
    anomaly: Column, buckets_per_degree: int = _BUCKETS_PER_DEGREE
) -> Column:
    return floor(anomaly * buckets_per_degree)


def _with_partition_keys(
    site_hours: DataFrame, sites: DataFrame, radius_m: float, n_tasks: int
) -> DataFrame:
    """Add ``day`` and a ``task`` partition id shared by the sites of one tile on that day.

    Dense tiles are salted across tasks in proportion to their site count. Results are unaffected.
    """
    tile = grid_cell(col("spot"), _RADII_PER_TILE * radius_m).alias("tile")
    n_groups = ceil(count("*") / _SITES_PER_GROUP).alias("n_groups")
    dense_tiles = stage(
        sites.groupBy(tile).agg(n_groups).filter(col("n_groups") > 1), "towns"
    )
    salt = zeroifnull(pmod(xxhash64("location_id"), "n_groups"))
    partition_id = pmod(xxhash64("tile", salt, "day"), lit(n_tasks)).cast("int")
    return (
        site_hours.select(
            "*", tile, period_number(col("hour"), HOURS_PER_DAY).alias("day")
        )
        .join(dense_tiles, "tile", "left")
        .select(*site_hours.columns, "day", partition_id.alias("task"))
    )


def find_outlier_candidates(
    site_hours: DataFrame,
    cubes_in_radius: DataFrame,
    limit: float,
    min_neighbours: int,
    n_tasks: int,
) -> DataFrame:
    """Return the site-hours that histogram counts cannot rule out. True outliers are never pruned.

    The median is more than ``limit`` above or below a site only if half its neighbours are. Cubes
    that overlap the radius give an upper bound on that count, and cubes fully inside it give a
    lower bound on the rest. Temperatures are bounded, so a cube's histogram stays small regardless
    of its site count.

    Site-hours are partitioned by ``task``, and histograms are replicated to the few tasks that
    need them. This avoids shuffling the (site-hour, cube) pairs, which far outnumber both inputs.
    """
    bucket, anomaly = col("band"), col("anomaly")

    def count_sites_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def median_may_exceed_limit(may_exceed_limit: Column) -> Column:
        max_beyond_limit = count_sites_where(may_exceed_limit)
        min_within_limit = count_sites_where(col("is_inside") & ~may_exceed_limit) - 1
        return (max_beyond_limit >= min_within_limit) & (
            2 * max_beyond_limit >= min_neighbours
        )

    def repartition_by_task(df: DataFrame) -> DataFrame:
        # Hash partitioning would cause another shuffle for each join with additional keys.
        return df.repartitionById(n_tasks, "task")

    median_may_be_colder = median_may_exceed_limit(
        bucket <= _anomaly_bucket(anomaly - limit)
    )
    median_may_be_warmer = median_may_exceed_limit(
        bucket >= _anomaly_bucket(anomaly + limit)
    )
    site_day_key = ["location_id", "day", "task"]
    required_cubes = stage(
        site_hours.select(site_day_key).distinct().join(cubes_in_radius, "location_id"),
        "needed",
    )
    histograms = (
        site_hours.groupBy(
            *_CUBE_HOUR_KEY, "day", _anomaly_bucket(anomaly).alias("band")
        )
        .count()
        .join(required_cubes.select("task", *AXES, "day").distinct(), [*AXES, "day"])
    )
    candidates = (
        repartition_by_task(site_hours.select(*site_day_key, "hour", "anomaly"))
        .join(repartition_by_task(required_cubes), site_day_key)
        # A hash table of a task's histograms takes less memory than sorting its pairs.
        .join(
            repartition_by_task(histograms.drop("day")).hint("shuffle_hash"),
            [*_CUBE_HOUR_KEY, "task"],
        )
        .groupBy("task", *_SITE_HOUR_KEY)
        .agg((median_may_be_colder | median_may_be_warmer).alias("is_suspect"))
        .filter("is_suspect")
    )
    return site_hours.drop("day", "task").join(candidates, _SITE_HOUR_KEY, "semi")


def _find_sub_buckets_at_ranks(
    counts: DataFrame, ranks: Mapping[str, RankFn]
) -> DataFrame:
    """Return the sub-buckets of each ``wider`` bucket that contain one of the search's ``ranks``."""
    parent_key = [*_SEARCH_KEY, "wider", "n_below", "n_total"]
    running_window = Window.partitionBy(*parent_key).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, n_below = col("n"), col("n_below")
    rank_columns = {
        "n_below": n_below + F.sum(n).over(running_window) - n,
        "n_total": coalesce("n_total", F.sum(n).over(full_window)),
    }
    contains_rank = [
        rank(col("n_total")).between(n_below + 1, n_below + n)
        for rank in ranks.values()
    ]
    buckets = (
        counts.groupBy(*parent_key, "band")
        .agg(F.sum(n).alias("n"))
        .withColumns(rank_columns)
    )
    return stage(
        buckets.filter(array_contains(array(*contains_rank), True)).drop("wider"),
        "bands",
    )


def _find_anomalies_at_ranks(
    searches: DataFrame,
    site_hours: DataFrame,
    radius_m: float,
    ranks: Mapping[str, RankFn],
) -> DataFrame:
    """For each search, find the anomalies at ``ranks`` among the sites within ``radius_m``.

    ``searches`` has one row per cube in range of a ``centre``. Cells in the search area are counted
    from their histograms, and exact values are read only for the few small buckets containing a rank.
    """
    points = site_hours.select(*_CUBE_HOUR_KEY, "spot", "anomaly")
    search_cells, cell_points, point_matches = decompose_radius_searches(
        searches, points, ["hour"], radius_m
    )
    anomaly = col("anomaly")
    cell_key = ["hour", "cell"]

    def count_sites_by_bucket(
        selected_buckets: DataFrame | None, parent_bucket: Column, sub_bucket: Column
    ) -> DataFrame:
        """Count each search's sites by ``sub_bucket``, within ``selected_buckets`` if given."""
        parent_bucket = parent_bucket.alias("wider")
        histograms = cell_points.groupBy(*cell_key, parent_bucket, sub_bucket).agg(
            count("*").alias("n")
        )
        point_counts = point_matches.select(
            *_SEARCH_KEY, parent_bucket, sub_bucket, lit(1).alias("n")
        )
        if selected_buckets is None:
            all_counts = (
                search_cells.join(histograms, cell_key)
                .drop("cell")
                .unionByName(point_counts)
            )
            initial_rank_columns = {
                "n_below": lit(0),
                "n_total": lit(None).cast("bigint"),
            }
            return all_counts.withColumns(initial_rank_columns)
        cell_counts = (
            selected_buckets.join(search_cells, _SEARCH_KEY)
            .join(histograms, [*cell_key, "wider"])
            .drop("cell")
        )
        return cell_counts.unionByName(
            selected_buckets.join(point_counts, [*_SEARCH_KEY, "wider"])
        )

    buckets_to_split, value_counts = None, []
    parent_bucket, buckets_per_degree = lit(0), _BUCKETS_PER_DEGREE
    while True:
        bucket = _anomaly_bucket(anomaly, buckets_per_degree)
        buckets = _find_sub_buckets_at_ranks(
            count_sites_by_bucket(
                buckets_to_split, parent_bucket, bucket.alias("band")
            ),
            ranks,
        )
        buckets = buckets.withColumnRenamed("band", "wider")
        # Cap the depth: splitting cannot separate equal values, but they aggregate to one row per cell.
        is_leaf = (col("n") <= _SITES_PER_BUCKET) | (
            buckets_per_degree > _BUCKET_SPLIT_FACTOR**4
        )
        value_counts.append(
            count_sites_by_bucket(buckets.filter(is_leaf).drop("n"), bucket, anomaly)
        )
        buckets_to_split = buckets.filter(~is_leaf).drop("n")
        if buckets_to_split.isEmpty():
            # Bucket ids can collide across widths, so identify buckets by their unique n_below.
            leaf_counts = reduce(DataFrame.unionByName, value_counts).withColumn(
                "band", col("n_below")
            )
            return find_values_in_buckets(leaf_counts, _SEARCH_KEY, "anomaly", ranks)
        parent_bucket, buckets_per_degree = (
            bucket,
            buckets_per_degree * _BUCKET_SPLIT_FACTOR,
        )


def with_neighbours_median(
    candidates: DataFrame,
    site_hours: DataFrame,
    cubes_in_radius: DataFrame,
    radius_m: float,
) -> DataFrame:
    """Add ``n_neighbours`` and the neighbours' exact ``median`` anomaly to each candidate site-hour.

    Co-located sites share a single search, which finds the middle values of all sites in the radius.
    Each site then excludes itself: values at or above its own shift down by one rank.
    """
    centre_id = F.min("location_id").over(Window.partitionBy("hour", "spot"))
    candidates = stage(
        candidates.drop(*AXES).withColumn("centre_id", centre_id), "suspects"
    )
    searches = (
        candidates.filter(col("location_id") == col("centre_id"))
        .join(cubes_in_radius, "location_id")
        .select(*_SEARCH_KEY, *AXES, "is_inside", col("spot").alias("centre"))
    )
    ranks = {
        "lower": lambda n: lower_middle(n - 1),
        "after_lower": lambda n: lower_middle(n - 1) + 1,
        "upper": lambda n: upper_middle(n - 1),
        "after_upper": lambda n: upper_middle(n - 1) + 1,
    }
    middle_values = _find_anomalies_at_ranks(searches, site_hours, radius_m, ranks)
    lower, upper = (
        when(col(name) < col("anomaly"), col(name)).otherwise(col(f"after_{name}"))
        for name in ("lower", "upper")
    )
    neighbour_stats = {"n_neighbours": col("n") - 1, "median": (lower + upper) / 2}
    return candidates.join(middle_values, _SEARCH_KEY).withColumns(neighbour_stats)


def detect_spatial_outliers(
    anomalies: DataFrame, radius_m: float, limit: float, min_neighbours: int
) -> DataFrame:
    """Find site-hours whose anomaly is more than ``limit`` degrees from the neighbours' median."""
    site_hours = with_cube(stage(anomalies, "anomalies"), radius_m)
    sites = stage(
        site_hours.groupBy("location_id", "spot").agg(count("*").alias("n_hours")),
        "spots",
    )
    cubes_in_radius = stage(
        explode_cubes_in_radius(sites, radius_m).drop("spot"), "reach"
    )
    n_pairs = cubes_in_radius.agg(zeroifnull(F.sum("n_hours"))).first()[0]
    cubes_in_radius = cubes_in_radius.drop("n_hours")
    n_tasks = estimate_task_count(anomalies.sparkSession, n_pairs)
    keyed_site_hours = _with_partition_keys(site_hours, sites, radius_m, n_tasks)
    candidates = find_outlier_candidates(
        keyed_site_hours, cubes_in_radius, limit, min_neighbours, n_tasks
    )
    expected_temp = col("normal_temp") + col("median")
    return (
        with_neighbours_median(candidates, site_hours, cubes_in_radius, radius_m)
        .filter(col("n_neighbours") >= min_neighbours)
        .filter(F.round(F.abs(col("avg_temp") - expected_temp), 6) > limit)
        .select(
            "location_id",
            period_start(col("hour"), HOUR).alias("hour_start"),
            "n_neighbours",
            "avg_temp",
            "normal_temp",
            expected_temp.alias("expected_temp"),
        )
    )


def neighbour_check(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 25_000,
    limit: float = 3.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find hours in which a place is an outlier among its neighbours, due to storms or bad data."""
    anomalies = compute_site_anomalies(
        *read_tables(spark, data_dir, "locations", "observations")
    )
    return detect_spatial_outliers(anomalies, radius_m, limit, min_neighbours)
