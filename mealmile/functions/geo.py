"""Geospatial helpers: great-circle distances, grid cells and restaurant position keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmile.functions.numbers import null_if_not_finite, round_half_even

EARTH_RADIUS_KM = 6371.0
POSITION_DECIMALS = 4


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the haversine distance in km. Inputs are in degrees; any null input yields null."""
    sin_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_dlng = F.sin(F.radians(lng2 - lng1) / 2)
    haversine = sin_dlat * sin_dlat + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * (sin_dlng * sin_dlng)
    clamped = F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def to_cartesian_km(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian `x`, `y` and `z` in km.

    A grid in this space has no discontinuity at the antimeridian and no distortion at the poles,
    and Euclidean distance ranks neighbours in the same order as great-circle distance.
    """
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lng_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lng_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return lat.between(-90, 90) & lng.between(-180, 180)


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid cell index of a coordinate along one axis."""
    return F.floor(degrees * cells_per_degree).cast("int")


def round_coordinate(degrees: Column, decimals: int = POSITION_DECIMALS) -> Column:
    """Round a coordinate to the precision used for restaurant keys; null if not finite."""
    return null_if_not_finite(round_half_even(degrees, decimals))


def position_key(lat: Column, lng: Column, decimals: int = POSITION_DECIMALS) -> Column:
    """Build a key such as `14.25_79.0` from rounded coordinates, using `nan` for missing ones."""

    def format_coordinate(degrees: Column) -> Column:
        rounded = round_coordinate(degrees, decimals)
        formatted = F.regexp_replace(
            F.format_string(f"%.{decimals}f", rounded), r"(\.\d+?)0*$", "$1"
        )
        return F.when(rounded.isNull(), "nan").otherwise(formatted)

    return F.concat_ws("_", format_coordinate(lat), format_coordinate(lng))
