"""Tests for JDBC tables, run against an embedded in-process database."""

from datetime import datetime

import pytest
from pyspark.sql.functions import second
from skygauge.schemas import WINDOW_KEY, WINDOW_STATS_SCHEMA
from skygauge.sources.database import Database, DatabaseTable, KeyedDatabaseTable
from tests.comparison import assert_rows_equal
from tests.rows import INF, NAN, frame, local_timestamp, make_stats_row


@pytest.fixture
def database(spark, out_dir):
    return Database.embedded(spark, out_dir)


@pytest.fixture
def machine_in_nepal(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Kathmandu"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_append_preserves_city_names_and_existing_rows(spark, database):
    table = DatabaseTable(spark, database, "weather_stats", WINDOW_STATS_SCHEMA)
    assert table.read().isEmpty()
    cities = [None, "", " padded ", "Bến Mây", "Bến", "O'Brien", "long " * 20_000]
    rows = [
        (local_timestamp(15 * n), local_timestamp(15 * n + 15), city, None, 1 / 3, 0.0)
        for n, city in enumerate(cities)
    ]
    table.append(frame(spark, WINDOW_STATS_SCHEMA, rows))
    reopened = DatabaseTable(spark, database, "weather_stats", WINDOW_STATS_SCHEMA)
    reopened.append(frame(spark, WINDOW_STATS_SCHEMA, rows))
    assert_rows_equal(table.read(), rows * 2)


def test_unsupported_values_are_written_as_null(spark, database):
    table = DatabaseTable(spark, database, "weather_stats", WINDOW_STATS_SCHEMA)
    table.append(
        frame(spark, "weather_stats", [make_stats_row(0, NAN, avg_wind_speed=INF)])
    )
    assert_rows_equal(table.read().select("avg_temp", "avg_wind_speed"), [(None, None)])


def test_timestamps_are_stored_without_time_zone_conversion(
    spark, database, machine_in_nepal
):
    session_dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    table = DatabaseTable(spark, database, "weather_stats", WINDOW_STATS_SCHEMA)
    row = make_stats_row(0, window_start=session_dst_gap_timestamp)
    table.append(frame(spark, "weather_stats", [row]))

    query = '(SELECT HOUR("window_start") h, MINUTE("window_start") m FROM weather_stats) parts'
    assert_rows_equal(spark.read.jdbc(database.url, query), [(2, 30)])
    assert_rows_equal(
        table.read().select("window_start"), [(session_dst_gap_timestamp,)]
    )


def test_failed_write_raises(spark, database):
    table = DatabaseTable(spark, database, "weather_stats", WINDOW_STATS_SCHEMA)
    table.read()
    database.execute(spark, 'ALTER TABLE weather_stats ADD CHECK ("avg_temp" < 100)')
    with pytest.raises(Exception, match="check constraint"):
        table.append(frame(spark, "weather_stats", [make_stats_row(0, 451.0)]))


def test_upsert_is_null_safe_and_atomic(spark, database):
    def upsert(rows):
        table = KeyedDatabaseTable(
            spark, database, "weather_stats", WINDOW_STATS_SCHEMA
        )
        table.upsert(frame(spark, "weather_stats", rows), WINDOW_KEY)
        return table

    upsert([make_stats_row(0, 1.0, city=None), make_stats_row(0, 2.0, city="null")])
    for _ in range(2):
        table = upsert(
            [make_stats_row(0, 3.0, city=None), make_stats_row(15, 4.0, city=None)]
        )
    database.execute(spark, 'ALTER TABLE weather_stats ADD CHECK ("avg_temp" < 100)')
    with pytest.raises(Exception, match="check constraint"):
        upsert(
            [make_stats_row(0, 5.0, city=None), make_stats_row(15, 451.0, city=None)]
        )

    actual = table.read().select(second("window_start"), "city", "avg_temp")
    assert_rows_equal(actual, [(0, None, 3.0), (0, "null", 2.0), (15, None, 4.0)])


def test_upsert_deduplicates_rows_from_retried_tasks(spark, database):
    table = KeyedDatabaseTable(spark, database, "weather_stats", WINDOW_STATS_SCHEMA)
    df = frame(
        spark, "weather_stats", [make_stats_row(15 * n, float(n)) for n in range(2000)]
    )
    table.upsert(df.union(df), WINDOW_KEY)
    assert_rows_equal(
        table.read().select("avg_temp"), [(float(n),) for n in range(2000)]
    )
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    )
    assert_rows_equal(
        spark.read.jdbc(database.url, user_tables_query), [("WEATHER_STATS",)]
    )


def test_postgres_uses_untyped_strings_and_repr_hides_password():
    # The URL and password are dummy test values.
    database = Database(
        "jdbc:postgresql://db.invalid/weather", {"password": "not-a-secret"}
    )
    assert database.options()["stringtype"] == "unspecified"
    assert "not-a-secret" not in repr(database)


def test_postgres_preserves_nan_and_replaces_nul_characters(spark):
    database = Database("jdbc:postgresql://db.invalid/weather")
    df = frame(spark, "city string, avg_temp double", [("A\0B", NAN), (None, INF)])
    assert_rows_equal(
        df.select(*map(database.storable, df.schema)), [("A\ufffdB", NAN), (None, INF)]
    )
