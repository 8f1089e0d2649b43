"""Time expressions that give the same result in any session or machine time zone.

An *instant* is a ``timestamp``. A *wall-clock* time is a ``timestamp_ntz``, in UTC or in a local
zone. Spark's built-in casts between the two depend on the session time zone, so they are
avoided throughout.
"""

import os
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    least,
    lit,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

# Time zone of all stored local times and dates. Jobs that share tables must use the same one.
LOCAL_ZONE = os.environ.get("SKYGAUGE_ZONE", "Asia/Ho_Chi_Minh")

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Only timestamps from the start of 2000 to the end of 2099, UTC, are valid. A single timestamp in
# milliseconds would otherwise push the watermark past every open window.
VALID_EPOCH_START_S = 946_684_800
VALID_EPOCH_END_S = 4_102_444_800

_EPOCH_DATE = date(1970, 1, 1)


def ntz_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def is_valid_epoch(epoch_s: Column) -> Column:
    """Return whether epoch seconds fall in the years 2000 to 2099. NaN is invalid."""
    return (epoch_s >= VALID_EPOCH_START_S) & (epoch_s < VALID_EPOCH_END_S)


def _epoch_to_timestamp(epoch_s: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond in the same second.

    A cast would truncate, losing a microsecond when the double is just below the exact value.
    """
    micros = least(epoch_s * 1e6 + 0.5, floor(epoch_s) * 1e6 + 999_999)
    return timestamp_micros(floor(micros))


def event_time(epoch_s: Column) -> Column:
    """Convert epoch seconds to a microsecond-precision timestamp, or null if out of range."""
    return when(is_valid_epoch(epoch_s), _epoch_to_timestamp(epoch_s))


def to_wall_clock(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    micros = unix_micros(from_utc_timestamp(instant, zone))
    return timestamp_add("MICROSECOND", micros, ntz_literal(_EPOCH_DATE))


def local_time(epoch_s: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to wall-clock time in ``zone``, preserving fractional seconds."""
    return to_wall_clock(_epoch_to_timestamp(epoch_s), zone)


def period_number(seconds: Column, length_s: int) -> Column:
    """Return the index, from the epoch, of the ``length_s``-second period containing a time."""
    return floor(floor(seconds) / length_s)


def local_period_number(
    epoch_s: Column, length_s: int, zone: str = LOCAL_ZONE
) -> Column:
    """Return the ``period_number`` in local time, for use as a cheap integer grouping key."""
    local_ts = from_utc_timestamp(epoch_s.try_cast("timestamp"), zone)
    return period_number(unix_seconds(local_ts), length_s)


def local_date(epoch_s: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a date in ``zone``."""
    return date_from_unix_date(local_period_number(epoch_s, DAY, zone).cast("int"))


def period_start(period_index: Column, length_s: int) -> Column:
    """Return the start of the given period as a ``timestamp_ntz``."""
    return timestamp_add("SECOND", period_index * length_s, ntz_literal(_EPOCH_DATE))


def ntz_to_seconds(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 1970, rounded down (epoch seconds if UTC)."""
    # The cast truncates toward zero, which only rounds down if the interval is positive.
    return (ts_ntz - ntz_literal(date.min)).cast("bigint") - (
        _EPOCH_DATE - date.min
    ).days * DAY


def _ntz_to_decimal_seconds(ts_ntz: Column) -> Column:
    return (ts_ntz - ntz_literal(_EPOCH_DATE)).cast("decimal(19,6)")


def ntz_to_millis(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to milliseconds since 1970, rounded to the nearest."""
    return F.round(_ntz_to_decimal_seconds(ts_ntz) * 1000).cast("bigint")


def ntz_to_micros(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970."""
    return (_ntz_to_decimal_seconds(ts_ntz) * 1_000_000).cast("bigint")


def ntz_period_number(ts_ntz: Column, length_s: int) -> Column:
    """Return the index of the ``length_s``-second period containing a ``timestamp_ntz``."""
    return period_number(ntz_to_seconds(ts_ntz), length_s)


def floor_ntz(ts_ntz: Column, length_s: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``length_s`` seconds."""
    return period_start(ntz_period_number(ts_ntz, length_s), length_s)


def utc_now() -> Column:
    """Return the UTC wall-clock time at the start of the query or micro-batch."""
    return to_wall_clock(current_timestamp(), "UTC")
