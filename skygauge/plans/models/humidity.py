"""Impute missing humidity values.

Relative humidity falls with rising temperature at a similar rate everywhere, but its baseline
varies by place. The model is therefore linear in temperature and time-of-day features, with shared
weights and one intercept per place. Training takes a single pass over the archive.
"""

import json
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, isnull, lit, sin, when

from skygauge.functions.measures import HUMIDITY
from skygauge.functions.times import DAY
from skygauge.operators.joins import null_safe_join
from skygauge.operators.observations import filter_valid_temperatures
from skygauge.operators.regression import (
    fit_fixed_effects,
    mean_of,
    moment_aggregates,
    weighted_sum,
)
from skygauge.plans.models.evaluation import write_error_metrics
from skygauge.schemas import PLACE_KEY
from skygauge.sources.files import SharedPath
from skygauge.sources.tables import read_table
from skygauge.workspace import new_scratch_path, materialise

_FEATURES = ("temperature", "cosine", "sine")
_DEFAULT_PREDICTION = 50.0


def _with_features(observations: DataFrame) -> DataFrame:
    angle = col("epoch_s") % DAY / DAY * math.tau
    return observations.withColumns({"cosine": cos(angle), "sine": sin(angle)})


@dataclass(frozen=True)
class HumidityModel:
    """A trained model. ``places`` holds per-place means; unseen places use ``intercept``."""

    weights: dict[str, float]
    intercept: float
    places: DataFrame

    @classmethod
    def train(cls, observations: DataFrame, path: str) -> "HumidityModel":
        """Train on observations with a valid humidity and save the model to ``path``."""
        places = _with_features(observations).groupBy(*PLACE_KEY)
        places = materialise(
            places.agg(*moment_aggregates([*_FEATURES, "humidity"])), f"{path}/places"
        )
        weights, intercept = fit_fixed_effects(places, _FEATURES, "humidity")
        intercept = _DEFAULT_PREDICTION if intercept is None else intercept
        params_json = json.dumps({"weights": weights, "intercept": intercept}, indent=2)
        SharedPath(places.sparkSession, f"{path}/shared.json").write_text(params_json)
        return cls(weights, intercept, places)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HumidityModel":
        params = json.loads(SharedPath(spark, f"{path}/shared.json").read_text())
        return cls(**params, places=spark.read.parquet(f"{path}/places"))

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add ``predicted_humidity`` and ``usual_humidity``, the mean used as a baseline."""
        mean_effect = sum(
            weight * mean_of(name) for name, weight in self.weights.items()
        )
        intercepts = self.places.select(
            *PLACE_KEY,
            "mean_humidity",
            (mean_of("humidity") - mean_effect).alias("intercept"),
        )
        global_mean = self.places.select(
            F.sum(col("n") * mean_of("humidity")) / F.sum("n")
        )
        estimate = coalesce("intercept", lit(self.intercept)) + weighted_sum(
            self.weights
        )
        return null_safe_join(
            _with_features(observations), intercepts, PLACE_KEY, "left"
        ).select(
            *observations.columns,
            HUMIDITY.clamp(estimate).alias("predicted_humidity"),
            coalesce("mean_humidity", global_mean.scalar()).alias("usual_humidity"),
        )


def impute_humidity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = date(2024, 3, 3),
) -> DataFrame:
    """Impute missing or invalid humidity, and evaluate on valid values from ``test_from`` onwards.

    Writes ``model``, ``predictions`` and ``errors.json`` to ``out_dir``. The error report compares
    the model with a baseline of each place's mean humidity.
    """
    out_dir = out_dir or new_scratch_path(spark, "humidity")
    is_valid = coalesce(HUMIDITY.holds("humidity"), lit(False))
    role = when(~is_valid, "imputed").when(col("local_date") >= test_from, "test")
    rows = filter_valid_temperatures(
        read_table(spark, data_dir, "observations")
    ).select(*PLACE_KEY, "epoch_s", "temperature", "humidity", role.alias("row_role"))
    model = HumidityModel.train(rows.filter(isnull("row_role")), f"{out_dir}/model")
    predictions = materialise(
        model.predict(rows.dropna(subset="row_role")), f"{out_dir}/predictions"
    )
    test_rows = predictions.filter(col("row_role") == "test")
    write_error_metrics(
        test_rows, "humidity", "predicted_humidity", "usual_humidity", out_dir
    )
    return predictions.drop("usual_humidity")
