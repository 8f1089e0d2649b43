"""Geometry on a spherical Earth.

A *position* is a struct of Cartesian coordinates in metres from the Earth's centre. A 3D grid of
cubic cells over positions has no discontinuity at the antimeridian and no distortion at the poles.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

# Positions are quantised to about a nanometre, so recursive cell subdivision always terminates.
_STEPS_PER_METRE = 2.0**30


def to_cartesian(lat: Column, lng: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    unit_vector = (
        cos(lat_rad) * cos(lng_rad),
        cos(lat_rad) * sin(lng_rad),
        sin(lat_rad),
    )
    scale = EARTH_RADIUS_M * _STEPS_PER_METRE
    return struct(
        *[
            (rint(coord * scale) / _STEPS_PER_METRE).alias(a)
            for a, coord in zip(AXES, unit_vector)
        ]
    )


def _arc_length_m(deltas: list[Column]) -> Column:
    chord = sqrt(sum(delta * delta for delta in deltas))
    return 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres between two positions."""
    return _arc_length_m([point_a[axis] - point_b[axis] for axis in AXES])


def min_box_distance_m(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return a lower bound on the distance from ``point`` to any position in a bounding box."""
    return _arc_length_m(
        [greatest(box_min[a] - point[a], point[a] - box_max[a], lit(0.0)) for a in AXES]
    )


def max_box_distance_m(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return an upper bound on the distance from ``point`` to any position in a bounding box."""
    return _arc_length_m(
        [greatest(box_max[a] - point[a], point[a] - box_min[a]) for a in AXES]
    )


def round_to_metres(distance: Column) -> Column:
    """Round a distance to whole metres, with a minimum of 1 to avoid division by zero."""
    return greatest(floor(distance + 0.5), lit(1))


def _shifted_grid_cell(
    point: Column, cell_size_m: float | Column, shift_m: tuple[float, ...]
) -> Column:
    return struct(
        *[
            floor((point[a] + shift) / cell_size_m).alias(a)
            for a, shift in zip(AXES, shift_m)
        ]
    )


def grid_cell(point: Column, cell_size_m: float | Column) -> Column:
    """Return the grid cell that contains a position."""
    return _shifted_grid_cell(point, cell_size_m, (0, 0, 0))


def neighbouring_grid_cells(
    point: Column, cell_size_m: float, radius_m: float
) -> Column:
    """Return up to eight cells covering a search radius of at most half the cell size."""
    corners = product((-radius_m, radius_m), repeat=len(AXES))
    return array_distinct(
        array(*[_shifted_grid_cell(point, cell_size_m, corner) for corner in corners])
    )


def grid_cell_for_distance(point: Column, distance: float) -> Column:
    """Return the point's cell, sized so that any two positions in it are within ``distance``."""
    return grid_cell(point, distance / 1.75)
