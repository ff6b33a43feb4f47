"""British National Grid (OSGB36 eastings/northings) to WGS-84 latitude and longitude.

Plain Spark math expressions, evaluated per row with no shuffle and no lookup table. The method
follows Ordnance Survey's public guide to coordinate systems in Great Britain:

1. inverse transverse Mercator on the Airy 1830 ellipsoid (meridional arc solved by a fixed number
   of corrections) gives OSGB36 latitude and longitude;
2. those become Cartesian coordinates at height 0;
3. a seven-parameter Helmert transformation moves them to WGS-84 (accurate to a few metres);
4. Bowring's closed form turns them back into WGS-84 latitude and longitude.

Each step is its own projection of named columns, so the optimizer never inlines one step's
trigonometry into every use in the next (the expression tree would otherwise grow exponentially).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Airy 1830 ellipsoid and the National Grid projection.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
GRID_SCALE = 0.9996012717
GRID_LAT0 = math.radians(49.0)
GRID_LON0 = math.radians(-2.0)
GRID_E0 = 400000.0
GRID_N0 = -100000.0

# WGS-84 ellipsoid.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

# OSGB36 to WGS-84 Helmert parameters: translations in metres, rotations in arc-seconds, scale in ppm.
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_R = (0.1502, 0.2470, 0.8421)
HELMERT_S_PPM = -20.4894

# Degrees are rounded to this many decimals (about 0.1 mm), far below the method's metre-level
# accuracy, so the output does not depend on the last bit of the platform's trigonometry.
OUTPUT_DECIMALS = 9

# Corrections of the meridional-arc latitude; four reach well below a millimetre on the grid.
ARC_ITERATIONS = 4

_E2 = 1.0 - (AIRY_B * AIRY_B) / (AIRY_A * AIRY_A)
_N = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _meridional_arc(lat: Column) -> Column:
    n, n2, n3 = _N, _N * _N, _N * _N * _N
    d = lat - _lit(GRID_LAT0)
    s = lat + _lit(GRID_LAT0)
    return _lit(AIRY_B * GRID_SCALE) * (
        _lit(1 + n + 1.25 * n2 + 1.25 * n3) * d
        - _lit(3 * n + 3 * n2 + 2.625 * n3) * F.sin(d) * F.cos(s)
        + _lit(1.875 * n2 + 1.875 * n3) * F.sin(d * 2.0) * F.cos(s * 2.0)
        - _lit(35.0 / 24.0 * n3) * F.sin(d * 3.0) * F.cos(s * 3.0)
    )


def with_wgs84(
    df: DataFrame,
    easting: str = "Easting",
    northing: str = "Northing",
    lat_out: str = "Latitude",
    lon_out: str = "Longitude",
) -> DataFrame:
    """Add WGS-84 latitude and longitude (degrees) computed from grid easting and northing.

    Null easting or northing gives null latitude and longitude. Points outside the grid still get
    a value; nothing is dropped. Temporary columns are prefixed with `_g` and removed.
    """
    e, n = F.col(easting), F.col(northing)
    out = df.withColumn("_gdn", n - _lit(GRID_N0)).withColumn("_gde", e - _lit(GRID_E0))
    out = out.withColumn("_glat", F.col("_gdn") / _lit(AIRY_A * GRID_SCALE) + _lit(GRID_LAT0))
    for _ in range(ARC_ITERATIONS):
        out = out.withColumn(
            "_glat",
            (F.col("_gdn") - _meridional_arc(F.col("_glat"))) / _lit(AIRY_A * GRID_SCALE) + F.col("_glat"),
        )

    lat = F.col("_glat")
    out = out.withColumns(
        {
            "_gsin": F.sin(lat),
            "_gtan": F.tan(lat),
            "_gsec": _lit(1.0) / F.cos(lat),
            "_gw": _lit(1.0) - _lit(_E2) * F.sin(lat) * F.sin(lat),
        }
    )
    out = out.withColumns(
        {
            "_gnu": _lit(AIRY_A * GRID_SCALE) / F.sqrt("_gw"),
            "_grho": _lit(AIRY_A * GRID_SCALE * (1 - _E2)) / F.pow(F.col("_gw"), 1.5),
        }
    )
    nu, rho, tan, sec = F.col("_gnu"), F.col("_grho"), F.col("_gtan"), F.col("_gsec")
    out = out.withColumns(
        {"_geta2": nu / rho - _lit(1.0), "_gt2": tan * tan}
    )
    eta2, t2 = F.col("_geta2"), F.col("_gt2")
    out = out.withColumns(
        {
            "_g7": tan / (_lit(2.0) * rho * nu),
            "_g8": tan / (_lit(24.0) * rho * F.pow(nu, 3)) * (_lit(5.0) + _lit(3.0) * t2 + eta2 - _lit(9.0) * t2 * eta2),
            "_g9": tan / (_lit(720.0) * rho * F.pow(nu, 5)) * (_lit(61.0) + _lit(90.0) * t2 + _lit(45.0) * t2 * t2),
            "_g10": sec / nu,
            "_g11": sec / (_lit(6.0) * F.pow(nu, 3)) * (nu / rho + _lit(2.0) * t2),
            "_g12": sec / (_lit(120.0) * F.pow(nu, 5)) * (_lit(5.0) + _lit(28.0) * t2 + _lit(24.0) * t2 * t2),
            "_g12a": sec / (_lit(5040.0) * F.pow(nu, 7))
            * (_lit(61.0) + _lit(662.0) * t2 + _lit(1320.0) * t2 * t2 + _lit(720.0) * t2 * t2 * t2),
        }
    )
    de = F.col("_gde")
    out = out.withColumns(
        {
            "_gphi": lat
            - F.col("_g7") * F.pow(de, 2)
            + F.col("_g8") * F.pow(de, 4)
            - F.col("_g9") * F.pow(de, 6),
            "_glam": _lit(GRID_LON0)
            + F.col("_g10") * de
            - F.col("_g11") * F.pow(de, 3)
            + F.col("_g12") * F.pow(de, 5)
            - F.col("_g12a") * F.pow(de, 7),
        }
    )

    # OSGB36 geodetic to Cartesian at height 0.
    phi, lam = F.col("_gphi"), F.col("_glam")
    out = out.withColumn("_gnu0", _lit(AIRY_A) / F.sqrt(_lit(1.0) - _lit(_E2) * F.sin(phi) * F.sin(phi)))
    nu0 = F.col("_gnu0")
    out = out.withColumns(
        {
            "_gx": nu0 * F.cos(phi) * F.cos(lam),
            "_gy": nu0 * F.cos(phi) * F.sin(lam),
            "_gz": _lit(1.0 - _E2) * nu0 * F.sin(phi),
        }
    )

    # Helmert transformation (position-vector rotations).
    s1 = 1.0 + HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R)
    tx, ty, tz = HELMERT_T
    x, y, z = F.col("_gx"), F.col("_gy"), F.col("_gz")
    out = out.withColumns(
        {
            "_gx2": _lit(tx) + _lit(s1) * x - _lit(rz) * y + _lit(ry) * z,
            "_gy2": _lit(ty) + _lit(rz) * x + _lit(s1) * y - _lit(rx) * z,
            "_gz2": _lit(tz) - _lit(ry) * x + _lit(rx) * y + _lit(s1) * z,
        }
    )

    # Cartesian to WGS-84 geodetic (Bowring).
    a = WGS84_A
    f = 1.0 / WGS84_INV_F
    b = a * (1.0 - f)
    e2 = 2.0 * f - f * f
    ep2 = (a * a - b * b) / (b * b)
    x2, y2, z2 = F.col("_gx2"), F.col("_gy2"), F.col("_gz2")
    out = out.withColumns(
        {"_gp": F.sqrt(x2 * x2 + y2 * y2), "_glon": F.atan2(y2, x2)}
    )
    out = out.withColumn("_gth", F.atan2(z2 * _lit(a), F.col("_gp") * _lit(b)))
    th = F.col("_gth")
    out = out.withColumn(
        "_glatw",
        F.atan2(
            z2 + _lit(ep2 * b) * F.pow(F.sin(th), 3),
            F.col("_gp") - _lit(e2 * a) * F.pow(F.cos(th), 3),
        ),
    )
    scale = _lit(10.0 ** OUTPUT_DECIMALS)
    out = out.withColumns(
        {
            lat_out: F.when(e.isNotNull() & n.isNotNull(), F.rint(F.degrees("_glatw") * scale) / scale),
            lon_out: F.when(e.isNotNull() & n.isNotNull(), F.rint(F.degrees("_glon") * scale) / scale),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_g") and c not in df.columns])
