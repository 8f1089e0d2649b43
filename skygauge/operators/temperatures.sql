-- The timed observations with a possible temperature. Parquet statistics leave NaN out, so DuckDB
-- may skip a range check that only NaN would fail; isfinite keeps it honest here and elsewhere.
SELECT * FROM {{timed_observations}}
WHERE isfinite(temperature) AND temperature BETWEEN -90 AND 60
