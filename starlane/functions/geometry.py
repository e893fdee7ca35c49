"""Distances between points whose coordinates are columns or numbers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Coordinates = Sequence[Column | float]

EARTH_RADIUS_KM = 6371.0


def squared_distance(point: Sequence[Column], other: Coordinates) -> Column:
    """Return the squared Euclidean distance, or null if any coordinate is null."""
    deltas = [a - b for a, b in zip(point, other, strict=True)]
    return reduce(operator.add, [delta * delta for delta in deltas])


def nearest_centre(
    point: Sequence[Column], centres: Sequence[Coordinates]
) -> tuple[Column, Column]:
    """Return the nearest centre's index and squared distance, breaking ties by lowest index.

    Centres with null coordinates are skipped. Both results are null if no centre remains.
    """
    distances = F.array(*[squared_distance(point, centre) for centre in centres])
    distances = distances.cast("array<double>")
    min_distance = F.array_min(distances)
    return (F.array_position(distances, min_distance) - 1).cast("int"), min_distance


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance between two structs of `latitude` and `longitude` in degrees."""
    lat_a = F.radians(a["latitude"])
    lat_b = F.radians(b["latitude"])
    delta_lon = F.radians(b["longitude"] - a["longitude"])
    h = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(h), F.sqrt(F.abs(1 - h)))
