from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skygauge.functions import geo, measures, names, parsing, times
from tests.comparison import assert_rows_equal
from tests.rows import INF, NAN, START_S, frame, local_timestamp


def check(spark, kind, expression, cases):
    """Assert that ``expression`` gives the expected result for each ``(input, expected)`` case."""
    input_df = frame(spark, f"value {kind}", [(value,) for value, _ in cases])
    assert_rows_equal(input_df.select("value", expression(col("value"))), cases)


def test_round_measure_matches_python_round(spark):
    single_precision = (
        np.random.default_rng(0).uniform(-60, 60, 5000).astype(np.float32).tolist()
    )
    values = [28.125, 3.375, -0.625, NAN, INF, -INF, *single_precision]
    check(
        spark,
        "double",
        measures.round_measure,
        [(value, round(value, 2)) for value in values],
    )


def test_humidity_is_truncated_toward_zero(spark):
    cases = [
        (79.9, 79),
        (-0.9, 0),
        (-2.5, -2),
        (NAN, None),
        (INF, None),
        (3e9, None),
        (None, None),
    ]
    check(spark, "double", measures.whole_percent, cases)


def test_wind_force_changes_exactly_at_thresholds(spark):
    cases = [
        (0.0, 0),
        (0.99, 0),
        (1.0, 1),
        (28.99, 4),
        (29.0, 5),
        (118.0, 12),
        (400.0, 12),
    ]
    check(spark, "double", measures.wind_force, cases)


def test_decimal_parsing_is_strict(spark):
    valid_cases = [(" 21.5 ", 21.5), ("-.5", -0.5), ("+7.", 7.0), ("1e2", 100.0)]
    invalid_inputs = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "15,5",
        "1d",
        "0x1p3",
        "1 2",
        "1\n",
        "٣",
    ]
    check(
        spark,
        "string",
        parsing.decimal_number,
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_integer_parsing_is_strict(spark):
    valid_cases = [(" 007 ", 7), ("0", 0), ("9" * 18, 10**18 - 1)]
    invalid_inputs = [None, "", "-1", "+1", "12,300", "1.0", "9" * 19, "1\n", "٣"]
    check(
        spark,
        "string",
        parsing.whole_number,
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_event_time_is_null_for_invalid_timestamps(spark):
    valid_cases = [
        (946684800.0, datetime(2000, 1, 1)),
        (START_S + 14.999, datetime(2024, 1, 1, 0, 0, 14, 999000)),
        (4102444799.5, datetime(2099, 12, 31, 23, 59, 59, 500000)),
    ]
    invalid_inputs = [None, NAN, INF, 0.0, 946684799.9, 4102444800.0, START_S * 1000.0]
    cases = valid_cases + [(epoch_s, None) for epoch_s in invalid_inputs]
    check(
        spark,
        "double",
        lambda epoch_s: times.to_wall_clock(times.event_time(epoch_s), "UTC"),
        cases,
    )


def test_fractional_seconds_round_without_carrying_into_next_second(spark):
    def epoch_just_before(seconds):
        return float(np.nextafter(START_S + seconds, 0))

    cases = [
        (epoch_just_before(0.123), local_timestamp(0.123)),
        (epoch_just_before(15), local_timestamp(14.999999)),
    ]
    check(spark, "double", times.local_time, [*cases, (None, None)])


def test_local_date_changes_at_local_midnight(spark):
    midnight = START_S + 17 * times.HOUR
    cases = [(midnight - 0.001, date(2024, 1, 1)), (float(midnight), date(2024, 1, 2))]
    check(spark, "double", times.local_date, cases)


def test_local_time_follows_daylight_saving_time(spark):
    cases = [
        (1711846799.0, datetime(2024, 3, 31, 1, 59, 59)),
        (1711846800.0, datetime(2024, 3, 31, 3)),
    ]
    check(
        spark,
        "double",
        lambda epoch_s: times.local_time(epoch_s, "Europe/Berlin"),
        cases,
    )


def test_floor_ntz_ignores_session_time_zone(spark):
    time_in_session_dst_gap = datetime(2024, 3, 10, 2, 30)
    cases = [
        (time_in_session_dst_gap, datetime(2024, 3, 10, 2)),
        (datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1969, 12, 31, 23)),
        (local_timestamp(0), local_timestamp(0)),
    ]
    check(
        spark,
        "timestamp_ntz",
        lambda timestamp: times.floor_ntz(timestamp, times.HOUR),
        cases,
    )


def test_fold_name_normalises_case_accents_and_whitespace(spark):
    cases = [(" Đà\t Nẵng ", "da nang"), ("Đà NẴNG", "da nang"), (None, None)]
    check(spark, "string", names.fold_name, cases)


def test_place_hash_distinguishes_null_from_empty_names(spark):
    name_values = [None, "", "A"]
    places = frame(
        spark, "city string, province string", product(name_values, repeat=2)
    )
    assert places.select(names.place_hash()).distinct().count() == 9


@pytest.mark.parametrize(
    ("one", "other", "degrees"),
    [
        ((0, 0), (0, 1), 1),
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((0, 0), (0, 180), 180),
    ],
)
def test_distance_matches_great_circle_distance(spark, one, other, degrees):
    endpoints = [geo.to_cartesian(lit(lat), lit(lng)) for lat, lng in (one, other)]
    (metres,) = spark.range(1).select(geo.distance_m(*endpoints)).first()
    assert metres == pytest.approx(geo.EARTH_RADIUS_M * np.radians(degrees), abs=1e-6)
