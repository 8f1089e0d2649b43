"""Compare graph and neighbour searches with brute force on skewed and edge-case layouts."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skygauge.definitions import load_job_sql
from skygauge.functions.geo import to_cartesian
from skygauge.operators.components import connected_components
from skygauge.operators.proximity import find_nearest_by_group
from skygauge.plans.spatial.anomalies import detect_spatial_outliers, neighbour_check
from skygauge.plans.spatial.interpolation import estimate_unobserved_locations
from skygauge.plans.spatial.regions import heat_regions, location_clusters
from skygauge.workspace import stage
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.costs import measure_job_cost
from tests.rows import NAN, frame, location, make_observation, write_tables


def distance_metres(point_a, point_b):
    lat1, lng1, lat2, lng2 = map(math.radians, (*point_a, *point_b))
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    central_angle = 2 * math.asin(
        math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lng_term)
    )
    return max(1, round(6_371_000 * central_angle))


def generate_random_points(rng, centre, spread, n):
    points = [
        [coord + rng.uniform(-spread, spread) for coord in centre] for _ in range(n)
    ]
    return [(min(lat, 90.0), (lng + 180) % 360 - 180) for lat, lng in points]


def generate_skewed_points(rng):
    """Return sparse, dense, near-identical, identical, antimeridian and polar points, keyed by ID."""
    points = [
        *generate_random_points(rng, (15, 105), 0.6, 80),
        *generate_random_points(rng, (15.1, 105.1), 0.02, 150),
        *generate_random_points(rng, (15.2, 105.2), 0.000003, 80),
        *generate_random_points(rng, (15.0, 105.2), 0, 80),
        *generate_random_points(rng, (0, 180), 0.1, 30),
        *[(89.9 + rng.random() / 10, rng.uniform(-180, 180)) for _ in range(30)],
    ]
    return dict(enumerate(rng.sample(points, len(points))))


@pytest.mark.parametrize("chunk_links", [40, 1_000_000])
def test_connected_components_of_chains_stars_and_isolated_nodes(spark, chunk_links):
    rng = Random(4)
    ids = rng.sample(range(-1000, 2**40), 700)
    chain_nodes = ids[:300]
    star_nodes = ids[300:500]
    random_graph_nodes = ids[500:680]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(star_nodes[0], node) for node in star_nodes],
    ]
    edges += [tuple(rng.choices(random_graph_nodes, k=2)) for _ in range(110)]

    components = {node: {node} for node in ids}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    nodes = frame(spark, "node bigint", [(node,) for node in ids])
    result = connected_components(
        nodes, frame(spark, "a bigint, b bigint", edges), chunk_links
    )
    assert_rows_equal(
        result,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


@pytest.mark.parametrize(("k", "leaf_size"), [(1, 64), (4, 8)])
def test_nearest_neighbours_match_brute_force(spark, k, leaf_size):
    rng = Random(5)
    origins = generate_skewed_points(rng)
    targets = generate_skewed_points(rng)
    expected = []
    for origin_id, origin in origins.items():
        ranked = sorted(
            (distance_metres(origin, target), n) for n, target in targets.items()
        )
        for group in (0, 1):
            neighbours = [
                (n, metres)
                for metres, n in ranked
                if n % 2 == group and metres <= 20_000
            ]
            expected += [(origin_id, group, *neighbour) for neighbour in neighbours[:k]]

    def create_points_df(points, name):
        records = [(n, *point) for n, point in points.items()]
        df = frame(spark, "id bigint, lat double, lng double", records)
        return df.select("id", to_cartesian(col("lat"), col("lng"))).toDF(
            f"{name}_id", name
        )

    targets_df = create_points_df(targets, "target").withColumn(
        "group", col("target_id") % 2
    )
    result = find_nearest_by_group(
        create_points_df(origins, "origin"), targets_df, k, 20_000, leaf_size=leaf_size
    )
    assert_rows_equal(
        result.select("origin_id", "group", "target_id", "distance_m"), expected
    )


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    rng = Random(6)
    points = generate_skewed_points(rng)
    observations = [
        make_observation(86_400 * day, 31 + rng.gauss(0, 1) + anomaly, city=f"Town {n}")
        for n, (lat, _) in points.items()
        for day in rng.sample(range(5), 4)
        for anomaly in [
            rng.choice([0] * 8 + [-5, 4]) + (6 if day == 2 and lat > 15.15 else 0)
        ]
    ]
    locations = [location(n, *point) for n, point in points.items()]
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(folder, locations=locations, observations=observations)


@pytest.mark.parametrize(
    "job",
    [estimate_unobserved_locations, neighbour_check, location_clusters, heat_regions],
)
def test_jobs_match_reference_sql_on_dense_locations(spark, crowded_data, job):
    result = job(spark, crowded_data)
    assert not result.isEmpty()
    assert_matches_sql(result, load_job_sql(job), crowded_data)


def test_hourly_site_rows_are_not_shuffled_once_per_neighbouring_cell(tmp_path):
    rng = Random(7)
    points = generate_random_points(rng, (15, 105), 0.5, 150)
    observations = [
        make_observation(
            3600 * hour, rng.gauss(rng.choice([25] * 199 + [40]), 0.3), city=city
        )
        for city in [f"Town {n}" for n in range(len(points))]
        for hour in range(168)
    ]
    locations = [location(n, *point) for n, point in enumerate(points)]
    data_dir = write_tables(
        tmp_path / "data", locations=locations, observations=observations
    )
    assert measure_job_cost(neighbour_check, data_dir, tmp_path).n_shuffled < 15 * len(
        observations
    )


def test_outliers_are_unaffected_by_null_names_duplicates_and_empty_rows(
    spark, tmp_path
):
    # The sites surround the intersection of the equator and prime meridian, so they span four tiles.
    corners = [
        (0.01, 0.01),
        (0.01, -0.01),
        (-0.01, 0.01),
        (-0.01, -0.01),
        (-0.01, -0.01),
    ]
    locations = [location(n, *corner) for n, corner in enumerate(corners)] * 2
    locations += [
        location(5, 0, 0, city=None),
        location(6, None, 0),
        {"location_id": 7},
    ]
    observations = [
        make_observation(
            86_400 * day, 32.0 if (n, day) == (0, 1) else 20.0, city=f"Town {n}"
        )
        for n in range(7)
        for day in range(3)
    ]
    observations += [
        *observations,
        make_observation(86_400, 50.0, city=None),
        make_observation(0, NAN, city="Town 1"),
        {},
    ]
    result = neighbour_check(
        spark, write_tables(tmp_path, locations=locations, observations=observations)
    )
    expected = [(0, 4, avg_temp, 24.0, 24.0) for avg_temp in (20.0, 32.0, 20.0)]
    assert_rows_equal(result.drop("hour_start"), expected)


def test_clustering_threshold_applies_to_rounded_distance(spark, tmp_path):
    degrees_per_metre = 180 / math.pi / 6_371_000
    offsets_m = [0, 5000.4, 10_000.8, 15_001.4]
    locations = [
        location(n, metres * degrees_per_metre, 0) for n, metres in enumerate(offsets_m)
    ]
    clusters = location_clusters(spark, write_tables(tmp_path, locations=locations))
    assert Counter(row.cluster_id for row in clusters.collect()) == {0: 3, 3: 1}


def create_town_anomalies(spark, n_sites):
    """Create one hour of anomalies in a square about 50 km wide, with one warm outlier per 50 sites."""
    rng = Random(n_sites)
    rows = [
        (
            n,
            rng.uniform(15, 15.45),
            rng.uniform(105, 105.45),
            rng.gauss(mean_anomaly, 0.3),
        )
        for n, mean_anomaly in enumerate([6, *[0] * 49] * (n_sites // 50))
    ]
    sites = frame(
        spark, "location_id bigint, lat double, lng double, anomaly double", rows
    )
    default_columns = {
        "hour": lit(0),
        "avg_temp": col("anomaly"),
        "normal_temp": lit(0.0),
    }
    return sites.withColumns(
        default_columns | {"spot": to_cartesian(col("lat"), col("lng"))}
    )


def test_candidate_pairs_grow_subquadratically_with_site_count(spark, monkeypatch):
    def stage_and_count_pairs(df, label):
        staged = stage(df, label)
        pair_counts[-1] += staged.count() * (label == "rim")
        return staged

    monkeypatch.setattr("skygauge.operators.proximity.stage", stage_and_count_pairs)
    pair_counts = []
    for n_sites in (3000, 6000):
        pair_counts.append(0)
        sites = create_town_anomalies(spark, n_sites)
        result = detect_spatial_outliers(
            sites, radius_m=25_000, limit=3, min_neighbours=3
        )
    assert 0 < pair_counts[1] < 3.2 * pair_counts[0]

    values = np.array(
        sites.orderBy("location_id").select("spot.*", "anomaly").collect()
    )
    chord_m = 2 * 6_371_000 * math.sin(25_000 / 2 / 6_371_000)
    expected = []
    for n in range(0, n_sites, 50):
        other_sites = np.delete(values, n, axis=0)
        neighbour_anomalies = other_sites[
            np.linalg.norm(other_sites[:, :3] - values[n, :3], axis=1) <= chord_m, 3
        ]
        expected.append(
            (n, len(neighbour_anomalies), float(np.median(neighbour_anomalies)))
        )
    assert_rows_equal(
        result.select("location_id", "n_neighbours", "expected_temp"), expected
    )
