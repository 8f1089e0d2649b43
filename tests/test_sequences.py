"""Compare sequence and rank operators with plain Python, for blocks from one row to a full series."""

import math
import statistics
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, floor

from skygauge.operators.ranks import compute_medians, nearest_rank, find_values_at_ranks
from skygauge.operators.sequences import (
    compute_preceding_max,
    find_runs,
    with_adjacent_rows,
)
from tests.comparison import assert_rows_equal
from tests.rows import frame

pytestmark = pytest.mark.parametrize("block_size", [1, 3, 20, 10_000])


@pytest.fixture(scope="module")
def series():
    rng = Random(2)

    def generate_points(n, values):
        steps = sorted(rng.sample(range(-50, 400), n))
        return [(step, rng.choice(values), rng.randint(1, 4)) for step in steps]

    return {
        "busy": generate_points(300, [1, 1, 1, 2]),
        "steady": generate_points(60, [7]),
        "alone": generate_points(1, [5]),
        None: generate_points(40, [None, 3]),
    }


@pytest.fixture
def rows(spark, series):
    records = [(key, *point) for key, points in series.items() for point in points]
    return frame(spark, "key string, step bigint, value bigint, n bigint", records)


@pytest.fixture
def block(spark, block_size):
    return floor(col("step") / block_size)


def test_adjacent_rows_cross_block_boundaries(series, rows, block):
    expected = []
    for key, points in series.items():
        steps = [None, *[step for step, _, _ in points], None]
        expected += [(key, *triple) for triple in zip(steps, steps[1:], steps[2:])]
    result = with_adjacent_rows(rows, ["key"], ["step"], block)
    assert_rows_equal(
        result.select("key", "previous.step", "step", "next.step"), expected
    )


def test_runs_cross_block_boundaries(series, rows, block):
    expected = []
    for key, points in series.items():
        runs = [list(run) for _, run in groupby(points, lambda point: point[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run, next_start in zip(runs, next_starts):
            total = sum(n for _, _, n in run)
            expected.append(
                (key, run[0][1], run[0][0], run[-1][0], next_start, len(run), total)
            )
    result = find_runs(rows, ["key"], ["step"], block, "value", ["n"])
    columns = (
        "key",
        "value",
        "first.step",
        "last.step",
        "following.step",
        "n_rows",
        "n",
    )
    assert_rows_equal(result.select(*columns), expected)


def test_preceding_max_covers_all_earlier_blocks(spark, block_size):
    rng = Random(3)
    ticks = [
        (rng.randint(-40, 90), rng.choice([None, *range(500)])) for _ in range(200)
    ]
    expected = {
        (tick, max((v for t, v in ticks if t < tick and v is not None), default=None))
        for tick, _ in ticks
    }
    df = frame(spark, "tick bigint, value bigint", ticks)
    assert_rows_equal(compute_preceding_max(df, "tick", "value", block_size), expected)


def _expand_series(series):
    return {
        key: [step for step, _, n in points for _ in range(n)]
        for key, points in series.items()
    }


def test_values_at_ranks_are_exact(series, rows, block):
    percentiles = (1, 50, 95, 100)
    expected = [
        (
            key,
            len(values),
            *[values[math.ceil(p * len(values) / 100) - 1] for p in percentiles],
        )
        for key, values in _expand_series(series).items()
    ]
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}
    assert_rows_equal(
        find_values_at_ranks(rows, ["key"], "step", block, ranks), expected
    )


def test_medians_are_exact(series, rows, block):
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in _expand_series(series).items()
    ]
    assert_rows_equal(compute_medians(rows, ["key"], "step", block), expected)
