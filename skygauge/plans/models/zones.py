"""Cluster places into climate zones using features from the observation archive.

With a small k, k-means can converge to a poor local optimum, depending on how the input is
partitioned. To avoid this, several times as many clusters are fitted and the closest are merged.
"""

import json
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    stddev_pop,
    stddev_samp,
    zeroifnull,
)

from skygauge.operators.observations import filter_valid_measures
from skygauge.schemas import PLACE_KEY
from skygauge.sources.files import SharedPath
from skygauge.sources.tables import read_table
from skygauge.workspace import new_scratch_path, materialise

FEATURES = ("avg_temp", "sd_temp", "avg_humidity", "avg_wind_speed")
MIN_OBSERVATIONS = 24

# A standard deviation below this is floating-point noise, so the feature is ignored.
_MIN_STDDEV = 1e-9
_CLUSTERS_PER_ZONE = 8


def compute_climate_features(observations: DataFrame) -> DataFrame:
    """Compute climate features for each place with enough complete observations."""
    return (
        filter_valid_measures(observations)
        .groupBy(*PLACE_KEY)
        .agg(
            avg("temperature").alias("avg_temp"),
            stddev_samp("temperature").alias("sd_temp"),
            avg("humidity").alias("avg_humidity"),
            avg("wind_speed").alias("avg_wind_speed"),
            count("*").alias("n_obs"),
        )
        .filter(col("n_obs") >= MIN_OBSERVATIONS)
        .drop("n_obs")
    )


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (col(name) - mean) * scale for name, mean, scale in zip(FEATURES, means, scales)
    ]


def _merge_clusters(
    centres: list[np.ndarray], sizes: list[int], n_zones: int
) -> list[list[float]]:
    """Merge clusters pairwise using Ward's linkage until at most ``n_zones`` remain."""
    clusters = [(centre, size) for centre, size in zip(centres, sizes) if size]

    def merge_cost(pair: tuple[int, int]) -> float:
        (centre_a, m), (centre_b, n) = (clusters[index] for index in pair)
        return m * n / (m + n) * np.sum((centre_a - centre_b) ** 2)

    while len(clusters) > n_zones:
        i, j = min(combinations(range(len(clusters)), 2), key=merge_cost)
        (centre_a, m), (centre_b, n) = clusters[i], clusters.pop(j)
        clusters[i] = ((m * centre_a + n * centre_b) / (m + n), m + n)
    return sorted(centre.tolist() for centre, _ in clusters)


@dataclass(frozen=True)
class Zones:
    """Feature scaling parameters and each zone's cluster centre in standardised units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def train(cls, features: DataFrame, n_zones: int, seed: int = 0) -> "Zones":
        means, stddevs = features.agg(
            array(*[zeroifnull(avg(name)) for name in FEATURES]),
            array(*[zeroifnull(stddev_pop(name)) for name in FEATURES]),
        ).first()
        scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
        if not any(scales):
            return cls(means, scales, [[0.0] * len(FEATURES)])
        feature_vector = array_to_vector(array(*_standardise_features(means, scales)))
        points = features.select(feature_vector.alias("features"))
        # MLlib fails if k exceeds the number of distinct points.
        k = points.distinct().limit(_CLUSTERS_PER_ZONE * n_zones).count()
        model = KMeans(k=k, maxIter=10, seed=seed).fit(points)
        centres = _merge_clusters(
            model.clusterCenters(), model.summary.clusterSizes, n_zones
        )
        return cls(means, scales, centres)

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Zones":
        return cls(**json.loads(SharedPath(spark, path).read_text()))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``zone_id`` of the nearest centre. Zones are numbered from cool to warm."""
        point = _standardise_features(self.means, self.scales)
        distances = array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )
        nearest = array_position(distances, array_min(distances)) - 1
        return features.withColumn("zone_id", nearest.cast("int"))


def climate_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_zones: int = 4
) -> DataFrame:
    """Cluster places into climate zones and save the model to ``zones.json`` for new places."""
    out_dir = out_dir or new_scratch_path(spark, "zones")
    observations = read_table(spark, data_dir, "observations")
    features = materialise(
        compute_climate_features(observations), f"{out_dir}/place_climates"
    )
    zones = Zones.train(features, n_zones)
    zones.save(spark, f"{out_dir}/zones.json")
    return zones.assign(features)
