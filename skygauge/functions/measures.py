"""Expressions over temperature (°C), relative humidity (%) and wind speed (km/h)."""

import sys
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, exp, when


class Range(NamedTuple):
    """A closed interval. NaN is always out of range, since Spark orders it above every number."""

    low: float
    high: float

    def holds(self, col_name: str) -> Column:
        """Return whether the column is within the range, or null for null input."""
        return col(col_name).between(self.low, self.high)

    def keep(self, col_name: str) -> Column:
        """Replace out-of-range values with null so that aggregates skip them."""
        return when(self.holds(col_name), col(col_name))

    def clamp(self, value: Column) -> Column:
        """Clamp a value to the range, preserving nulls."""
        low, high = self
        return when(value < low, low).when(value > high, high).otherwise(value)


# Physically plausible ranges. Anything outside is a sentinel, a wrong unit or a fault.
TEMPERATURE = Range(-90, 60)
HUMIDITY = Range(0, 100)
WIND_SPEED = Range(0, 400)
FINITE = Range(-sys.float_info.max, sys.float_info.max)

HEAT_LIMIT = 35

# Lower bounds, in km/h, of Beaufort forces 1 to 12.
WIND_FORCE_LIMITS = (1, 6, 12, 20, 29, 39, 50, 62, 75, 89, 103, 118)


def round_measure(value: Column) -> Column:
    """Round to two decimals, ties to even. NaN and infinities are unchanged."""
    return bround(value, 2)


def whole_percent(value: Column) -> Column:
    """Truncate toward zero, returning null if the value does not fit a 32-bit integer."""
    return value.try_cast("int")


def wind_force(speed: Column) -> Column:
    """Convert a wind speed to its Beaufort force, 0 to 12."""
    return sum((speed >= threshold).cast("int") for threshold in WIND_FORCE_LIMITS)


def apparent_temperature(
    temperature: Column, humidity: Column, wind_speed: Column
) -> Column:
    """Compute Steadman's apparent temperature in the shade."""
    vapour_hpa = (
        6.105 * humidity / 100 * exp(17.27 * temperature / (237.7 + temperature))
    )
    return temperature + 0.33 * vapour_hpa - 0.7 * wind_speed / 3.6 - 4
