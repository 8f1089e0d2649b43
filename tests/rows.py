"""Helpers for building small test tables. All names and values are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skygauge.schemas import TABLE_SCHEMAS
from skygauge.sources.tables import table_path

NAN = float("nan")
INF = float("inf")

# Test timestamps are offsets in seconds from 2024-01-01 00:00 UTC (07:00 local time).
START_S = 1_704_067_200

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_offsets = count()


def utc_timestamp(seconds: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def local_timestamp(seconds: float) -> datetime:
    return utc_timestamp(seconds) + timedelta(hours=7)


def _build_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame using a DDL schema or a named table's schema. Omitted values are null."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_build_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _build_arrow_table(schema, tables.get(name, ())), table_path(folder, name)
        )
    return str(folder)


def make_observation(
    seconds: float, temperature: float | None = 20.0, **others
) -> dict:
    defaults = {"city": "Alder", "province": "North", "humidity": 70, "wind_speed": 4.0}
    return {
        **defaults,
        "temperature": temperature,
        "epoch_s": START_S + seconds,
        **others,
    }


def record(value: bytes | str | None, arrived: float = 0) -> dict:
    """Build a topic record with a unique offset."""
    return {
        "msg_offset": next(_offsets),
        "partition_id": 0,
        "topic": "weather_data",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "appended_at": utc_timestamp(arrived),
    }


def message(
    seconds: float, temperature: object = 20.0, arrived: float = 0, **others
) -> dict:
    """Build a topic record whose payload is a JSON-encoded observation."""
    payload = make_observation(seconds, temperature, **others)
    payload["timestamp"] = payload.pop("epoch_s")
    return record(json.dumps(payload), arrived)


def location(
    location_id: int, lat: object = 21.5, lng: object = 105.25, **others
) -> dict:
    defaults = {"city": f"Town {location_id}", "admin_name": "North"}
    return {
        "location_id": location_id,
        "lat": str(lat),
        "lng": str(lng),
        **defaults,
        **others,
    }


def make_stats_row(
    seconds: float, avg_temp: float | None = 20.0, batch_id: int = 0, **others
) -> dict:
    return {
        "window_start": local_timestamp(seconds),
        "window_end": local_timestamp(seconds + 15),
        "city": "Alder",
        "province": "North",
        "avg_temp": avg_temp,
        "avg_wind_speed": 4.0,
        "batch_id": batch_id,
        **others,
    }
