"""Validate trained models against NumPy, their baselines and held-out data."""

import json
import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skygauge.plans.models.daily_cycle import daily_cycle_fit
from skygauge.plans.models.forecast import (
    Forecaster,
    compute_hourly_changes,
    next_hour_forecast,
)
from skygauge.plans.models.humidity import HumidityModel, impute_humidity
from skygauge.plans.models.zones import FEATURES, Zones, climate_zones
from skygauge.sources.tables import read_table, table_path
from tests.comparison import assert_rows_equal, connect, collect_rows
from tests.rows import frame, make_observation, write_tables

MARCH_1 = datetime.fromisoformat("2024-03-01 00:00+07:00").timestamp()


def load_temperatures(data_dir):
    """Load valid observations, adding ``place`` (city, province) and ``days`` since March 1."""
    with connect(data_dir) as connection:
        pdf = connection.sql("SELECT * FROM observations").df()
    is_valid = pdf.epoch_s.between(
        946684800, 4102444800, "left"
    ) & pdf.temperature.between(-90, 60)
    days = (pdf.epoch_s - MARCH_1) / 86400
    pdf = pdf.assign(place=list(zip(pdf.city, pdf.province)), days=days)
    return pdf[is_valid].astype({"humidity": float})


def write_modified_copy(spark, data_dir, target_dir, **columns):
    observations = read_table(spark, data_dir, "observations")
    observations.withColumns(columns).write.parquet(
        table_path(target_dir, "observations")
    )
    return str(target_dir)


def test_daily_cycles_match_numpy(spark, any_data):
    expected = []
    for place, group in load_temperatures(any_data).groupby("place"):
        hours = (group.epoch_s - MARCH_1) // 3600
        if (hours // 24).nunique() >= 3 and (hours % 24).nunique() >= 12:
            x = group.days.to_numpy()
            design_matrix = np.c_[
                np.ones_like(x), x, np.cos(math.tau * x), np.sin(math.tau * x)
            ]
            (intercept, trend, a, b), (rss,), *_ = np.linalg.lstsq(
                design_matrix, group.temperature
            )
            peak_hour = math.atan2(b, a) / math.tau * 24 % 24
            fit_stats = (
                intercept,
                trend,
                math.hypot(a, b),
                peak_hour,
                math.sqrt(rss / len(x)),
            )
            expected.append((*place, len(x), *map(float, fit_stats)))
    assert_rows_equal(daily_cycle_fit(spark, any_data), expected)


def test_daily_cycle_fit_recovers_parameters_from_noiseless_data(spark, tmp_path):
    curves = {
        "Flat": lambda x: 21.3,
        "Afternoon": lambda x: 25 + 0.5 * x + 4 * math.cos(math.tau * (x - 15 / 24)),
        "Midnight": lambda x: 25 + 4 * math.cos(math.tau * x),
    }
    observations = [
        make_observation(0, curve(hour / 24), city=city, epoch_s=MARCH_1 + 3600 * hour)
        for city, curve in curves.items()
        for hour in range(-30, 50)
    ]
    fits = daily_cycle_fit(spark, write_tables(tmp_path, observations=observations))
    assert_rows_equal(
        fits.drop("province", "n_obs"),
        [
            ("Flat", 21.3, 0.0, 0.0, None, 0.0),
            ("Afternoon", 25.0, 0.5, 4.0, 15.0, 0.0),
            ("Midnight", 25.0, 0.0, 4.0, 0.0, 0.0),
        ],
    )


def test_forecasts_cover_every_hour_with_observed_previous_hour(spark, any_data):
    pdf = load_temperatures(any_data)
    hourly_means = (
        pdf.groupby(["place", (pdf.epoch_s - MARCH_1) // 3600])
        .temperature.mean()
        .to_dict()
    )
    expected = [
        (*place, hourly_means[place, hour - 1], mean)
        for (place, hour), mean in hourly_means.items()
        if hour >= 24 and (place, hour - 1) in hourly_means
    ]
    forecasts = next_hour_forecast(spark, any_data)
    assert_rows_equal(forecasts.drop("hour_start", "predicted_temp"), expected)
    assert all(math.isfinite(row[-1]) for row in collect_rows(forecasts))


def test_forecast_beats_persistence_baseline(spark, sample_data, out_dir):
    forecasts = next_hour_forecast(spark, sample_data, out_dir)
    pdf = forecasts.toPandas()
    model_error = (pdf.predicted_temp - pdf.actual_temp).abs().mean()
    baseline_error = (pdf.previous_temp - pdf.actual_temp).abs().mean()
    assert model_error <= 0.6 * baseline_error
    report = {
        "n_tested": len(pdf),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert json.loads(Path(out_dir, "errors.json").read_text()) == pytest.approx(report)

    changes = compute_hourly_changes(read_table(spark, sample_data, "observations"))
    reloaded_forecasts = Forecaster.load(spark, f"{out_dir}/model").predict(changes)
    assert_rows_equal(
        reloaded_forecasts.where("hour_start >= '2024-03-02'").select(*pdf.columns),
        collect_rows(forecasts),
    )


def test_forecast_has_no_leakage_from_target_or_future_hours(
    spark, small_data, tmp_path
):
    is_at_or_after_cutoff = col("epoch_s") >= MARCH_1 + 36 * 3600
    shifted_temp = col("temperature") + when(is_at_or_after_cutoff, 7).otherwise(0)
    modified_dir = write_modified_copy(
        spark, small_data, tmp_path, temperature=shifted_temp
    )

    def collect_forecasts_to_cutoff(data_dir):
        forecasts = next_hour_forecast(spark, data_dir).drop("actual_temp")
        return collect_rows(forecasts.where("hour_start <= '2024-03-02 12:00:00'"))

    assert_rows_equal(
        collect_forecasts_to_cutoff(modified_dir),
        collect_forecasts_to_cutoff(small_data),
    )


def test_every_non_training_row_gets_humidity_in_valid_range(spark, any_data):
    expected = [
        (*row.place, row.epoch_s, row.temperature, "test" if is_labelled else "imputed")
        for row in load_temperatures(any_data).itertuples()
        if not (is_labelled := 0 <= row.humidity <= 100) or row.days >= 2
    ]
    predictions = impute_humidity(spark, any_data)
    assert_rows_equal(predictions.drop("humidity", "predicted_humidity"), expected)
    assert all(0 <= row[-1] <= 100 for row in collect_rows(predictions))


def test_humidity_model_beats_place_mean_baseline(spark, sample_data, out_dir):
    pdf = load_temperatures(sample_data)
    labelled = pdf[pdf.humidity.between(0, 100)]
    training = labelled[labelled.days < 2]
    test = labelled[labelled.days >= 2]
    place_means = test.place.map(training.groupby("place").humidity.mean().to_dict())
    baseline_error = (
        (place_means.fillna(training.humidity.mean()) - test.humidity).abs().mean()
    )

    predictions = impute_humidity(spark, sample_data, out_dir)
    test_predictions = predictions.where("row_role = 'test'").toPandas()
    model_error = (
        (test_predictions.predicted_humidity - test_predictions.humidity).abs().mean()
    )
    assert model_error <= 0.3 * baseline_error
    report = {
        "n_tested": len(test),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert json.loads(Path(out_dir, "errors.json").read_text()) == pytest.approx(report)

    model = HumidityModel.load(spark, f"{out_dir}/model")
    reloaded_predictions = model.predict(predictions.drop("predicted_humidity")).drop(
        "usual_humidity"
    )
    assert_rows_equal(reloaded_predictions, collect_rows(predictions))


def test_humidity_model_has_no_leakage_from_test_labels(spark, small_data, tmp_path):
    humidity = col("humidity")
    inverted_humidity = when(
        col("epoch_s") >= MARCH_1 + 2 * 86400, 100 - humidity
    ).otherwise(humidity)
    modified_dir = write_modified_copy(
        spark, small_data, tmp_path, humidity=inverted_humidity
    )
    expected = collect_rows(impute_humidity(spark, small_data).drop("humidity"))
    assert_rows_equal(impute_humidity(spark, modified_dir).drop("humidity"), expected)


def test_climate_zones_computes_features_and_zone_per_place(spark, any_data, out_dir):
    pdf = load_temperatures(any_data)
    complete_cases = pdf[pdf.humidity.between(0, 100) & pdf.wind_speed.between(0, 400)]
    expected = [
        (
            *place,
            *group.temperature.agg(["mean", "std"]),
            group.humidity.mean(),
            group.wind_speed.mean(),
        )
        for place, group in complete_cases.groupby("place")
        if len(group) >= 24
    ]
    zones = climate_zones(spark, any_data, out_dir)
    assert_rows_equal(zones.drop("zone_id"), expected)
    assert {row[-1] for row in collect_rows(zones)} <= {0, 1, 2, 3}
    model = Zones.load(spark, f"{out_dir}/zones.json")
    assert_rows_equal(model.assign(zones.drop("zone_id")), collect_rows(zones))


@pytest.mark.parametrize("data", ["small_data", "sample_data"])
def test_zones_have_lower_inertia_than_temperature_quartiles(spark, request, data):
    places = (
        climate_zones(spark, request.getfixturevalue(data))
        .orderBy("avg_temp")
        .toPandas()
    )
    points = places[list(FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    zones = [points[places.zone_id == zone] for zone in places.zone_id.unique()]
    assert compute_inertia(zones) <= 0.9 * compute_inertia(np.array_split(points, 4))


@pytest.mark.parametrize("seed", range(4))
def test_zones_recover_imbalanced_clusters(spark, seed):
    rng = np.random.default_rng(9)
    centroids_by_size = {
        600: (15, 2, 60, 5),
        40: (20, 4, 60, 9),
        25: (25, 2, 80, 9),
        10: (30, 4, 80, 5),
    }
    rows = [
        (n, *rng.normal(centroid, 0.2))
        for n, centroid in centroids_by_size.items()
        for _ in range(n)
    ]
    climates = frame(
        spark, "n int, " + ", ".join(f"{name} double" for name in FEATURES), rows
    )
    assignments = Zones.train(climates, n_zones=4, seed=seed).assign(climates)
    assert_rows_equal(
        assignments.select("zone_id", "n").distinct(), enumerate(centroids_by_size)
    )


@pytest.mark.parametrize("levels", [[20.0], [20.0, 20.0, 30.0]])
def test_handles_fewer_distinct_climates_than_zones(spark, tmp_path, levels):
    observations = [
        make_observation(n, temperature, city=f"Town {town}")
        for town, temperature in enumerate(levels)
        for n in range(24)
    ]
    zones = climate_zones(spark, write_tables(tmp_path, observations=observations))
    assert_rows_equal(
        zones.select("avg_temp", "zone_id"),
        [(temperature, int(temperature > 20)) for temperature in levels],
    )
