"""Query the weather provider for batches of coordinates from the executors."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from skygauge.schemas import MEASURES
from skygauge.sources.provider import Provider, Request
from skygauge.workspace import materialise

COORDINATE_COLUMNS = ("lat", "lng")

_RESPONSE_SCHEMA = (
    "lat double, lng double, temperature double, humidity double, wind_speed double, "
    "error_text string, is_answered boolean"
)
_ARROW_RESPONSE_SCHEMA = pa.schema(
    [(name, pa.float64()) for name in (*COORDINATE_COLUMNS, *MEASURES)]
    + [("error_text", pa.string()), ("is_answered", pa.bool_())]
)


@dataclass(frozen=True)
class RequestLimits:
    """Provider limits on coordinates per request and on concurrent requests.

    A single failed request fails the whole poll, so each is tried up to ``attempts`` times.
    """

    size: int = 200
    concurrency: int = 8
    attempts: int = 3
    retry_after_s: float = 1.0

    def __post_init__(self) -> None:
        if min(self.size, self.concurrency, self.attempts) < 1:
            raise ValueError(
                "request size, concurrency and attempts must be at least 1"
            )


def _parse_reading(raw_reading: Sequence[float | None] | None) -> dict[str, object]:
    try:
        values = [None if value is None else float(value) for value in raw_reading]
        return dict(zip(MEASURES, values, strict=True))
    except (TypeError, ValueError, OverflowError):
        return {"error_text": f"unreadable answer: {raw_reading!r}"}


def _fetch_readings(
    provider: Provider, request: Request, limits: RequestLimits
) -> list[dict]:
    """Fetch one reading per coordinate. Provider exceptions become error rows, not task failures."""
    n_coordinates = len(request.lats)
    for attempt in range(limits.attempts):
        time.sleep(attempt * limits.retry_after_s)
        try:
            response = provider(request)
            if len(response) == n_coordinates:
                return [
                    {**_parse_reading(raw_reading), "is_answered": True}
                    for raw_reading in response
                ]
            error_text = f"{len(response)} answers for {n_coordinates} coordinates"
        except Exception as error:
            error_text = repr(error)
    return [{"error_text": error_text, "is_answered": False}] * n_coordinates


def _fetch_batch(
    provider: Provider, request: Request, limits: RequestLimits
) -> pa.RecordBatch:
    results = zip(
        request.lats, request.lngs, _fetch_readings(provider, request, limits)
    )
    rows = [{"lat": lat, "lng": lng, **reading} for lat, lng, reading in results]
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW_RESPONSE_SCHEMA)


def distinct_coordinates(locations: DataFrame, limits: RequestLimits) -> DataFrame:
    """Return distinct ``lat``/``lng`` pairs, spread evenly over ``limits.concurrency`` partitions."""
    return (
        locations.select(*COORDINATE_COLUMNS).distinct().repartition(limits.concurrency)
    )


def fetch_current_conditions(
    coordinates: DataFrame,
    provider: Provider,
    path: str,
    poll_id: int = 0,
    limits: RequestLimits = RequestLimits(),
    give_up: bool = False,
) -> DataFrame:
    """Fetch the current conditions for each row returned by ``distinct_coordinates``.

    If a request fails or its response has the wrong length, ``is_answered`` is false for all its
    coordinates. An unparseable reading sets only that row's ``error_text``. Provider responses are
    non-deterministic, so the results are written to ``path`` and read back from there.
    If ``give_up`` is set, a task stops sending requests after its first failed request.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, limits.size):
                chunk = batch.slice(offset, limits.size).to_pydict()
                readings = _fetch_batch(
                    provider, Request(poll_id, chunk["lat"], chunk["lng"]), limits
                )
                yield readings
                if give_up and readings["is_answered"].false_count:
                    return

    coalesced = coordinates.coalesce(limits.concurrency)
    return materialise(coalesced.mapInArrow(fetch_partition, _RESPONSE_SCHEMA), path)
