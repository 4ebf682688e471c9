"""Longitude/latitude to UTM zone 15N (EPSG:26915, GRS80 ellipsoid) and back.

The transverse Mercator is evaluated with Krüger's series in the third flattening
`n`, written as native column arithmetic so projection stays inside whole-stage
code generation.  Three terms give sub-millimetre agreement inside the zone.
The datum shift between NAD83 and WGS84 is ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and UTM zone 15N parameters.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING = 0.0
CENTRAL_MERIDIAN_DEG = -93.0

_f = 1.0 / INVERSE_FLATTENING
_n = _f / (2.0 - _f)
_A = SEMI_MAJOR_AXIS / (1.0 + _n) * (1.0 + _n**2 / 4.0 + _n**4 / 64.0)
_ALPHA = (
    _n / 2.0 - 2.0 * _n**2 / 3.0 + 5.0 * _n**3 / 16.0,
    13.0 * _n**2 / 48.0 - 3.0 * _n**3 / 5.0,
    61.0 * _n**3 / 240.0,
)
_BETA = (
    _n / 2.0 - 2.0 * _n**2 / 3.0 + 37.0 * _n**3 / 96.0,
    _n**2 / 48.0 + _n**3 / 15.0,
    17.0 * _n**3 / 480.0,
)
_DELTA = (
    2.0 * _n - 2.0 * _n**2 / 3.0 - 2.0 * _n**3,
    7.0 * _n**2 / 3.0 - 8.0 * _n**3 / 5.0,
    56.0 * _n**3 / 15.0,
)
_E2N = 2.0 * math.sqrt(_n) / (1.0 + _n)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lonlat_to_utm_x(lon: Column | str, lat: Column | str) -> Column:
    return lonlat_to_utm(lon, lat)[0]


def lonlat_to_utm_y(lon: Column | str, lat: Column | str) -> Column:
    return lonlat_to_utm(lon, lat)[1]


def lonlat_to_utm(lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """(easting, northing) in metres for lon/lat in degrees."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon)) - F.lit(math.radians(CENTRAL_MERIDIAN_DEG))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(_E2N) * F.atanh(F.lit(_E2N) * sin_phi))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    easting = F.lit(FALSE_EASTING) + F.lit(SCALE_FACTOR * _A) * eta
    northing = F.lit(FALSE_NORTHING) + F.lit(SCALE_FACTOR * _A) * xi
    return easting, northing


def utm_to_lonlat(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees for UTM zone 15N metres."""
    xi = (_col(y) - F.lit(FALSE_NORTHING)) / F.lit(SCALE_FACTOR * _A)
    eta = (_col(x) - F.lit(FALSE_EASTING)) / F.lit(SCALE_FACTOR * _A)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    lon = F.degrees(lam) + F.lit(CENTRAL_MERIDIAN_DEG)
    lat = F.degrees(phi)
    return lon, lat


def utm_sql(lon: str, lat: str) -> tuple[str, str]:
    """The same forward projection as SQL text, for DuckDB reference queries."""

    def lit(v: float) -> str:
        return repr(float(v))

    phi = f"radians({lat})"
    lam = f"(radians({lon}) - {lit(math.radians(CENTRAL_MERIDIAN_DEG))})"
    t = f"sinh(atanh(sin({phi})) - {lit(_E2N)} * atanh({lit(_E2N)} * sin({phi})))"
    xi_p = f"atan2({t}, cos({lam}))"
    eta_p = f"atanh(sin({lam}) / sqrt(1.0 + ({t}) * ({t})))"
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi += f" + {lit(a)} * sin({2 * j} * {xi_p}) * cosh({2 * j} * {eta_p})"
        eta += f" + {lit(a)} * cos({2 * j} * {xi_p}) * sinh({2 * j} * {eta_p})"
    x = f"({lit(FALSE_EASTING)} + {lit(SCALE_FACTOR * _A)} * ({eta}))"
    y = f"({lit(FALSE_NORTHING)} + {lit(SCALE_FACTOR * _A)} * ({xi}))"
    return x, y
