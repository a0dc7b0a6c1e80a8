"""Coordinates: rounding, and seeded uniform draws in the sales region.

Random draws are derived from an MD5 hash of a seed and a row's key, never
from ``rand()``, so the same seed gives the same points whatever the
partitioning or the order rows are processed in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bounding box of the sales region (latitude, longitude ranges, degrees).
#: Points are drawn uniformly inside it; these are the corners of the
#: region polygon the locations are generated for.
REGION_BOX = {
    "lat_min": 35.1469915,
    "lat_max": 38.3134395,
    "lon_min": 136.6144705,
    "lon_max": 140.1449626,
}

_TWO_POW_32 = 4294967296.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(*parts: Column | str | int) -> Column:
    """A number in [0, 1) from the parts joined by ``:``.

    It is the first 8 hex digits of the MD5 of the UTF-8 text, read as an
    unsigned integer and divided by 2^32.
    """
    cols = [F.lit(str(p)) if isinstance(p, int) else _col(p).cast("string") for p in parts]
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_TWO_POW_32)


def box_point(u_lat: Column, u_lon: Column, box: dict[str, float] = REGION_BOX) -> tuple[Column, Column]:
    """Latitude and longitude at fractions ``u_lat``, ``u_lon`` of the box."""
    lat = F.lit(box["lat_min"]) + u_lat * F.lit(box["lat_max"] - box["lat_min"])
    lon = F.lit(box["lon_min"]) + u_lon * F.lit(box["lon_max"] - box["lon_min"])
    return lat, lon


def round_half_even(value: Column | str, places: int = 4) -> Column:
    """Round to ``places`` decimals, ties to even, as value * 10^p to the
    nearest integer, divided by 10^p."""
    scale = float(10 ** places)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)
