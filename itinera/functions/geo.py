"""Geospatial expressions for great-circle distances and quadkey map tiles."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
TILE_ZOOM = 14


def is_position(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(one: Column, other: Column) -> Column:
    """Compute the haversine distance between two structs of ``latitude`` and ``longitude`` in degrees."""
    sin_half_dlat = F.sin(F.radians(other.latitude - one.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other.longitude - one.longitude) / 2)
    cos_lat_product = F.cos(F.radians(one.latitude)) * F.cos(F.radians(other.latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    clamped = F.when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def cartesian_km(position: Column) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates, avoiding pole and antimeridian edge cases."""
    latitude = F.radians(position.latitude)
    longitude = F.radians(position.longitude)
    return [
        EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    ]


def is_quadkey(quadkey: Column) -> Column:
    """Check whether a quadkey consists of exactly 14 base-4 digits."""
    return quadkey.rlike(rf"^[0-3]{{{TILE_ZOOM}}}\z")


def enclosing_tile(quadkey: Column, zoom: Column | int) -> Column:
    """Return the quadkey of the ancestor tile at a lower zoom level."""
    return F.substring(quadkey, 1, zoom)


def tile_code(quadkey: Column) -> Column:
    """Encode a valid quadkey as a Morton (Z-order) code, which interleaves the tile's column and row bits."""
    return F.conv(quadkey, 4, 10).cast("int")


def tile_quadkey(code: Column) -> Column:
    """Decode a :func:`tile_code` back into a quadkey."""
    return F.lpad(F.conv(code.cast("string"), 10, 4), TILE_ZOOM, "0")


def _deinterleave_bits(code: Column) -> Column:
    return reduce(
        add, [F.shiftright(code, bit).bitwiseAND(1 << bit) for bit in range(TILE_ZOOM)]
    )


def tile_column(code: Column) -> Column:
    """Return a tile's column (x) index, counted from the west."""
    return _deinterleave_bits(code)


def tile_row(code: Column) -> Column:
    """Return a tile's row (y) index, counted from the north."""
    return _deinterleave_bits(F.shiftright(code, 1))
