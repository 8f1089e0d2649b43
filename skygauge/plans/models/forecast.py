"""Forecast each place's mean temperature one hour ahead.

The hourly change is modelled with three components: the mean change for that hour of day, a
per-place scale factor, and an autoregressive correction from the previous hour's residual.
"""

import json
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lit, pmod, when, zeroifnull

from skygauge.functions.measures import Range
from skygauge.functions.times import HOUR, ntz_literal, period_start
from skygauge.operators.joins import null_safe_join
from skygauge.operators.observations import HOURS_PER_DAY, aggregate_hourly_temperatures
from skygauge.operators.regression import (
    fit_fixed_effects,
    moment_aggregates,
    weighted_sum,
)
from skygauge.plans.models.evaluation import write_error_metrics
from skygauge.schemas import PLACE_KEY
from skygauge.sources.files import SharedPath
from skygauge.sources.tables import read_table
from skygauge.workspace import new_scratch_path, scratch_folder, materialise

# Larger hourly changes and residuals are outliers from storms or faults, and carry little signal.
TYPICAL_CHANGE_RANGE = Range(-4.0, 4.0)
TYPICAL_RESIDUAL_RANGE = Range(-1.0, 1.0)
# Weight of the prior, in squared degrees, that shrinks each place's scale factor towards 1.
PRIOR_STRENGTH = 5.0

_RESIDUAL_FEATURES = ("surprise", "shock")


def compute_hourly_changes(observations: DataFrame) -> DataFrame:
    """Return place-hours that follow an observed hour, with one- and two-hour temperature lags."""
    place_window = Window.partitionBy(*PLACE_KEY).orderBy("hour")

    def lag_temperature(hours: int) -> Column:
        is_observed = lag("hour", hours).over(place_window) == col("hour") - hours
        return when(is_observed, lag("avg_temp", hours).over(place_window))

    return (
        aggregate_hourly_temperatures(observations)
        .select(
            *PLACE_KEY,
            period_start(col("hour"), HOUR).alias("hour_start"),
            "hour_of_day",
            lag_temperature(2).alias("earlier_temp"),
            lag_temperature(1).alias("previous_temp"),
            col("avg_temp").alias("actual_temp"),
        )
        .filter(col("previous_temp").isNotNull())
    )


@dataclass(frozen=True)
class Forecaster:
    """A trained model. ``swings`` holds the per-place scale factors for ``typical_changes``."""

    typical_changes: list[float]
    weights: dict[str, float]
    swings: DataFrame

    @classmethod
    def train(cls, changes: DataFrame, path: str) -> "Forecaster":
        """Train on ``compute_hourly_changes`` output and save to the new directory ``path``."""
        change = TYPICAL_CHANGE_RANGE.clamp(col("actual_temp") - col("previous_temp"))
        mean_by_hour = dict(changes.groupBy("hour_of_day").agg(avg(change)).collect())
        typical_changes = [mean_by_hour.get(hour, 0.0) for hour in range(HOURS_PER_DAY)]

        typical = lit(typical_changes)[col("hour_of_day")]
        scale = (F.sum(change * typical) + PRIOR_STRENGTH) / (
            F.sum(typical**2) + PRIOR_STRENGTH
        )
        place_scales = materialise(
            changes.groupBy(*PLACE_KEY).agg(scale.alias("swing")), f"{path}/places"
        )

        model = cls(typical_changes, {}, place_scales)
        residuals = model._with_features(changes).withColumn(
            "miss", change - col("expected")
        )
        moments = residuals.agg(*moment_aggregates([*_RESIDUAL_FEATURES, "miss"]))
        weights, _ = fit_fixed_effects(moments, _RESIDUAL_FEATURES, "miss")
        params_json = json.dumps(
            {"typical_changes": typical_changes, "weights": weights}, indent=2
        )
        SharedPath(changes.sparkSession, f"{path}/shared.json").write_text(params_json)
        return replace(model, weights=weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        params = json.loads(SharedPath(spark, f"{path}/shared.json").read_text())
        return cls(**params, swings=spark.read.parquet(f"{path}/places"))

    def predict(self, changes: DataFrame) -> DataFrame:
        """Add ``predicted_temp``. The ``actual_temp`` column is not used and may be absent."""
        predicted = col("previous_temp") + col("expected") + weighted_sum(self.weights)
        features = self._with_features(changes)
        return features.select(*changes.columns, predicted.alias("predicted_temp"))

    def _with_features(self, changes: DataFrame) -> DataFrame:
        def expected_change(lag_hours: int) -> Column:
            hour = pmod(col("hour_of_day") - lag_hours, lit(HOURS_PER_DAY))
            return coalesce("swing", lit(1.0)) * lit(self.typical_changes)[hour]

        residual = zeroifnull(
            col("previous_temp") - col("earlier_temp") - expected_change(1)
        )
        clamped_residual = TYPICAL_RESIDUAL_RANGE.clamp(col("missed"))
        return (
            null_safe_join(changes, self.swings, PLACE_KEY, "left")
            .withColumns({"expected": expected_change(0), "missed": residual})
            .withColumns(
                {
                    "surprise": clamped_residual,
                    "shock": col("missed") - clamped_residual,
                }
            )
        )


def next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = date(2024, 3, 2),
) -> DataFrame:
    """Train a one-hour-ahead model on dates before ``test_from`` and evaluate it on the rest.

    Writes ``model``, ``forecasts`` and ``errors.json`` to ``out_dir``. The error report compares
    the model with a persistence baseline, which repeats the previous hour's temperature.
    """
    out_dir = out_dir or new_scratch_path(spark, "forecast")
    is_training = col("hour_start") < ntz_literal(test_from)
    with scratch_folder(spark, "changes") as scratch:
        changes = materialise(
            compute_hourly_changes(read_table(spark, data_dir, "observations")), scratch
        )
        model = Forecaster.train(changes.filter(is_training), f"{out_dir}/model")
        forecasts = model.predict(changes.filter(~is_training)).drop(
            "hour_of_day", "earlier_temp"
        )
        forecasts = materialise(forecasts, f"{out_dir}/forecasts")
    write_error_metrics(
        forecasts, "actual_temp", "predicted_temp", "previous_temp", out_dir
    )
    return forecasts
