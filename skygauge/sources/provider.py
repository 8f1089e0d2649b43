"""Client for the weather provider API, the system's only request/response source."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlencode
from urllib.request import urlopen

# The provider's names for temperature, humidity and wind speed.
VARIABLES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")


class Request(NamedTuple):
    """The poll ID and coordinates for one API call."""

    poll_id: int
    lats: Sequence[float]
    lngs: Sequence[float]


# One result per coordinate, in request order: temperature, humidity and wind speed.
Responses = Sequence[Sequence[float | None] | None]
Provider = Callable[[Request], Responses]


def http_get(url: str, timeout_s: float) -> bytes:
    with urlopen(url, timeout=timeout_s) as response:
        return response.read()


@dataclass(frozen=True)
class HttpProvider:
    """A client for a forecast endpoint that accepts lists of ``latitude`` and ``longitude``.

    The endpoint returns one JSON object per coordinate, with the variables in ``current``.
    """

    url: str
    timeout_s: float = 10.0
    get: Callable[[str, float], bytes] = http_get

    def __call__(self, request: Request) -> Responses:
        params = {
            "latitude": request.lats,
            "longitude": request.lngs,
            "current": VARIABLES,
        }
        query = urlencode(
            {k: ",".join(map(str, items)) for k, items in params.items()}, safe=","
        )
        separator = "&" if "?" in self.url else "?"
        body = json.loads(self.get(f"{self.url}{separator}{query}", self.timeout_s))
        return [
            _extract_current_values(result)
            for result in (body if isinstance(body, list) else [body])
        ]


def _extract_current_values(result: object) -> list[float | None] | None:
    current = result.get("current") if isinstance(result, dict) else None
    return (
        [current.get(name) for name in VARIABLES] if isinstance(current, dict) else None
    )
