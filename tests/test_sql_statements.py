"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from random import Random

import pytest

from skygauge.catalog import JOBS
from skygauge.definitions import has_sql
from skygauge.plans.climate.temperatures import diurnal_profile
from tests.comparison import assert_job_matches
from tests.rows import make_observation, write_tables


@pytest.mark.parametrize("job", list(filter(has_sql, JOBS)))
def test_job_matches_reference_sql(spark, job, sample_data, awkward_data, empty_data):
    assert_job_matches(spark, job, sample_data, awkward_data, empty_data)


def test_medians_of_unrounded_temperatures_are_exact(spark, tmp_path):
    rng = Random(8)
    observations = [
        make_observation(1800 * n, round(rng.gauss(25, 0.02), decimals), city=city)
        for city, decimals in [("Alder", 2), ("Birch", 3), (None, 12)]
        for n in rng.choices(range(200), k=500)
    ]
    assert_job_matches(
        spark, diurnal_profile, write_tables(tmp_path, observations=observations)
    )
