"""Great-circle geometry as Spark column expressions.

Distances use the haversine formula on a sphere. Rounding can take the value
under its root slightly below 0 (two names of one point beyond a pole) or above
1 (near the antipode), so it is clamped. The clamp is a ``when`` rather than
``least`` or ``greatest``, which would invent a distance for a missing
coordinate; a coordinate that is not a number gives a distance that is none.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerreach.schemas import EARTH_RADIUS_M


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def haversine_m(lat1, lon1, lat2, lon2, earth_radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    Arguments are column names, columns or numbers. NULL in, NULL out.
    Longitudes need no wrapping: the formula is periodic in them.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    clamped = F.when(a < 0.0, 0.0).when((a > 1.0) & ~F.isnan(a), 1.0).otherwise(a)
    return F.lit(2.0 * earth_radius_m) * F.asin(F.sqrt(clamped))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere, (cos φ cos λ, cos φ sin λ, sin φ)."""
    p = F.radians(_col(lat))
    l = F.radians(_col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
