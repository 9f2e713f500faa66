"""Outlet coordinates. Distances are Euclidean in raw degrees, not km, and are only for ranking stops."""

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt, struct

from cartway.functions.predicates import is_finite


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are both finite. Never returns null."""
    return is_finite(col("latitude")) & is_finite(col("longitude"))


def position() -> Column:
    """Combine latitude and longitude into a struct."""
    return struct("latitude", "longitude")


def squared_distance(origin: Column, destination: Column) -> Column:
    """Return the squared distance between two structs with ``latitude`` and ``longitude`` fields."""
    delta_lat = origin["latitude"] - destination["latitude"]
    delta_lon = origin["longitude"] - destination["longitude"]
    return delta_lat * delta_lat + delta_lon * delta_lon


def distance(origin: Column, destination: Column) -> Column:
    """Return the Euclidean distance between two positions."""
    return sqrt(squared_distance(origin, destination))
