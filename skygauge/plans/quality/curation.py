"""Curate the raw archive: normalise place names and deduplicate by place and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from skygauge.functions.measures import HUMIDITY, TEMPERATURE, WIND_SPEED
from skygauge.functions.times import HOUR, is_valid_epoch, local_date, period_number
from skygauge.operators.groups import LoadEstimate, group_by, estimate_load
from skygauge.operators.joins import null_safe_join
from skygauge.operators.ranks import lower_middle, find_values_at_ranks
from skygauge.operators.sequences import assign_series_blocks
from skygauge.plans.quality.faults import detect_flatlines, detect_spikes
from skygauge.plans.quality.spellings import find_name_variants
from skygauge.schemas import MEASURES, PLACE_KEY
from skygauge.sources.tables import ParquetTable, Partitioning, read_table, table_path
from skygauge.workspace import new_scratch_path, scratch_folder, materialise

CURATED_SCHEMA = (
    "city string, province string, epoch_s double, temperature double, humidity int, "
    "wind_speed double, n_rows bigint, temp_flag string"
)

_OBSERVATION_KEY = [*PLACE_KEY, "epoch_s"]
_VALID_RANGES = {
    "temperature": TEMPERATURE,
    "humidity": HUMIDITY,
    "wind_speed": WIND_SPEED,
}


def _normalise_observations(observations: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each place to its most frequent spelling and set out-of-range measures to null.

    The variants are materialised so Spark knows their small size before it shuffles the archive.
    """
    variants = find_name_variants(observations).select(
        *PLACE_KEY, *[f"preferred_{name}" for name in PLACE_KEY]
    )
    normalised = null_safe_join(
        observations,
        materialise(variants, f"{scratch_dir}/variants"),
        PLACE_KEY,
        "left",
    ).select(
        *[coalesce(f"preferred_{name}", name).alias(name) for name in PLACE_KEY],
        "epoch_s",
        *[
            valid_range.keep(name).cast("double").alias(name)
            for name, valid_range in _VALID_RANGES.items()
        ],
    )
    return materialise(normalised, f"{scratch_dir}/respelt")


def _filter_by_keys(
    observations: DataFrame, keys_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Keep observations whose key is in ``keys_df``, prefiltering on its far smaller set of hours."""
    hour = period_number(col("epoch_s"), HOUR).alias("hour")
    hours = materialise(
        keys_df.select(*PLACE_KEY, hour).distinct(), f"{scratch_dir}/hours"
    )
    candidates = null_safe_join(
        observations.select("*", hour), hours, hours.columns, "left_semi"
    )
    return null_safe_join(
        candidates.drop("hour"),
        keys_df.select(*_OBSERVATION_KEY),
        _OBSERVATION_KEY,
        "left_semi",
    )


def _deduplicate_observations(
    observations: DataFrame, series_load: LoadEstimate, scratch_dir: str
) -> DataFrame:
    """Deduplicate by place and timestamp, taking the lower median of each measure's distinct values.

    For up to two values this is the minimum, so only the few keys with more need ranking.
    Rows are stored sorted by series so that repeated names compress well in later shuffles.
    Each row keeps its series ``block``, so the time series checks need not reassign blocks.
    """
    has_conflict = greatest(
        *[F.min(name) < F.max(name) for name in MEASURES], lit(False)
    )
    minimums = group_by(
        assign_series_blocks(observations, PLACE_KEY, col("epoch_s"), series_load),
        [*_OBSERVATION_KEY, "block"],
        *[F.min(name).alias(name) for name in MEASURES],
        count("*").alias("n_rows"),
        ((count("*") > 2) & has_conflict).alias("has_more"),
        together=[*PLACE_KEY, "block"],
        coarser=series_load,
    )
    # Sort conflicts to the start of each file so that reading them skips all other Parquet pages.
    conflicts_first = when(~col("has_more"), col("city")).asc_nulls_first()
    minimums = materialise(
        minimums.sortWithinPartitions(conflicts_first, *_OBSERVATION_KEY),
        f"{scratch_dir}/lowest",
    )
    conflicts = materialise(minimums.filter("has_more"), f"{scratch_dir}/disputed")
    conflicting_rows = _filter_by_keys(observations, conflicts, scratch_dir)
    values = conflicting_rows.unpivot(
        _OBSERVATION_KEY, MEASURES, "measure", "value"
    ).dropna(subset="value")
    values = materialise(
        values.distinct().withColumn("n", lit(1)), f"{scratch_dir}/values"
    )
    bucket = floor(col("value") * 16)
    keys = [*_OBSERVATION_KEY, "measure"]
    medians = find_values_at_ranks(
        values, keys, "value", bucket, {"middle": lower_middle}
    )
    median_by_measure = map_from_entries(
        collect_list(struct("measure", "middle"))
    ).alias("middles")
    resolved = null_safe_join(
        conflicts,
        medians.groupBy(*_OBSERVATION_KEY).agg(median_by_measure),
        _OBSERVATION_KEY,
        "left",
    )
    resolved_measures = [
        coalesce(col("middles")[name], name).alias(name) for name in MEASURES
    ]
    resolved = materialise(
        resolved.select(*_OBSERVATION_KEY, "block", *resolved_measures, "n_rows"),
        f"{scratch_dir}/ranked",
    )
    return minimums.filter(~col("has_more")).select(*resolved.columns).union(resolved)


def _detect_faults(observations: DataFrame, n_tasks: int) -> DataFrame:
    """Union spikes and flatlines into one DataFrame so that they share a scan and a shuffle."""
    spikes = detect_spikes(observations, n_tasks=n_tasks).select(
        *_OBSERVATION_KEY, lit(True).alias("is_spike")
    )
    flatlines = detect_flatlines(observations, n_tasks=n_tasks).select(
        struct("*").alias("run")
    )
    return spikes.unionByName(flatlines, allowMissingColumns=True)


def _flag_faults(observations: DataFrame, n_tasks: int, scratch_dir: str) -> DataFrame:
    faults = materialise(_detect_faults(observations, n_tasks), f"{scratch_dir}/faults")
    run = col("run")
    # Materialise each fault type separately so Spark can choose a join strategy for its size.
    spikes = materialise(faults.filter("is_spike").drop("run"), f"{scratch_dir}/spikes")
    flatlines = materialise(
        faults.filter(run.isNotNull()).select(run), f"{scratch_dir}/frozen"
    )
    in_run = [col(name).eqNullSafe(run[name]) for name in (*PLACE_KEY, "temperature")]
    in_run.append(col("epoch_s").between(run["first_s"], run["last_s"]))
    flag = (
        when(isnull("temperature"), "missing")
        .when(col("is_spike"), "spike")
        .when(run.isNotNull(), "frozen")
        .otherwise("ok")
    )
    with_faults = null_safe_join(observations, spikes, _OBSERVATION_KEY, "left").join(
        flatlines, in_run, "left"
    )
    return with_faults.withColumn("temp_flag", flag)


def curate_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the archive: normalise names, deduplicate, null invalid values and flag suspect ones.

    Writes the result as the ``observations`` table in the new directory ``out_dir``, which analyses
    can use as input. Spikes and flatlines are kept and marked in ``temp_flag``. Rows without a
    valid timestamp are quarantined in ``untimed_observations``.
    """
    out_dir = out_dir or new_scratch_path(spark, "curated")
    observations = read_table(spark, data_dir, "observations")
    epoch_s = col("epoch_s")
    invalid_timestamp_rows = observations.filter(
        epoch_s.isNull() | ~is_valid_epoch(epoch_s)
    )
    materialise(invalid_timestamp_rows, f"{out_dir}/untimed_observations")
    date_partitioning = Partitioning("local_date", local_date(epoch_s))
    table = ParquetTable(
        spark, table_path(out_dir, "observations"), CURATED_SCHEMA, date_partitioning
    )
    with scratch_folder(spark, "curation") as scratch_dir:
        normalised = _normalise_observations(
            observations.filter(is_valid_epoch(epoch_s)), scratch_dir
        )
        series_load = estimate_load(normalised, PLACE_KEY)
        table.append(
            _flag_faults(
                _deduplicate_observations(normalised, series_load, scratch_dir),
                series_load.n_tasks,
                scratch_dir,
            )
        )
    return table.read()
