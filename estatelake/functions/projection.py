"""Plane-rectangular (Gauss-Krueger) to geographic conversion as column maths.

Japan's plane-rectangular systems are transverse Mercator projections of
the GRS80 ellipsoid with scale 0.9999 at the central meridian and no false
offsets.  The inverse uses the Krueger series to sixth order in the third
flattening n (Karney 2011, "Transverse Mercator with an accuracy of a few
nanometers"), which is far below a millimetre inside a zone, so it agrees
with an exact inverse well within 1e-7 degree.  Everything is built from
Spark's own math functions, so it runs inside generated code with no UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101

# Plane-rectangular zones by EPSG code: (origin latitude, origin longitude) in degrees.
# JGD2011 zones II (Fukuoka), VI (Osaka), VII (Aichi) and IX (Tokyo and surroundings).
PLANE_ZONES = {
    "EPSG:6670": (33.0, 131.0),
    "EPSG:6674": (36.0, 136.0),
    "EPSG:6675": (36.0, 137.0 + 10.0 / 60.0),
    "EPSG:6677": (36.0, 139.0 + 50.0 / 60.0),
}
PLANE_SCALE = 0.9999

# Coordinate systems whose vertices are already longitude/latitude degrees
# (JGD2011 geographic is treated as WGS84).
GEOGRAPHIC_CRS = ("EPSG:4326", "EPSG:6668")


def _series(n: float):
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
        4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
        4583 * n5 / 161280 - 108847 * n6 / 3991680,
        20648693 * n6 / 638668800,
    ]
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45 + 26 * n5 / 45 - 2854 * n6 / 675,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45 + 2704 * n5 / 315 + 2323 * n6 / 945,
        56 * n3 / 15 - 136 * n4 / 35 - 1262 * n5 / 105 + 73814 * n6 / 2835,
        4279 * n4 / 630 - 332 * n5 / 35 - 399572 * n6 / 14175,
        4174 * n5 / 315 - 144838 * n6 / 6237,
        601676 * n6 / 22275,
    ]
    return alpha, beta, delta


class TransverseMercator:
    """Constants of one transverse Mercator zone on GRS80."""

    def __init__(self, lat0: float, lng0: float, k0: float = PLANE_SCALE,
                 a: float = GRS80_A, f: float = GRS80_F):
        self.lat0, self.lng0, self.k0 = lat0, lng0, k0
        n = f / (2 - f)
        self.e = math.sqrt(f * (2 - f))
        self.A = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
        self.alpha, self.beta, self.delta = _series(n)
        chi0 = self.conformal_lat(math.radians(lat0))
        self.xi0 = chi0 + sum(al * math.sin(2 * (j + 1) * chi0) for j, al in enumerate(self.alpha))

    def conformal_lat(self, phi: float) -> float:
        e = self.e
        return math.atan(math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi))))

    # Plain-Python forward projection, used to check the inverse and to build test data.
    def forward(self, lat: float, lng: float) -> tuple[float, float]:
        phi, lam = math.radians(lat), math.radians(lng - self.lng0)
        chi = self.conformal_lat(phi)
        xi_p = math.atan2(math.tan(chi), math.cos(lam))
        eta_p = math.atanh(math.cos(chi) * math.sin(lam))
        xi = xi_p + sum(al * math.sin(2 * (j + 1) * xi_p) * math.cosh(2 * (j + 1) * eta_p)
                        for j, al in enumerate(self.alpha))
        eta = eta_p + sum(al * math.cos(2 * (j + 1) * xi_p) * math.sinh(2 * (j + 1) * eta_p)
                          for j, al in enumerate(self.alpha))
        northing = self.k0 * self.A * (xi - self.xi0)
        easting = self.k0 * self.A * eta
        return easting, northing

    def inverse_columns(self, easting: Column, northing: Column) -> tuple[Column, Column]:
        """(lng, lat) in degrees from easting/northing in metres, as Spark columns."""
        scale = self.k0 * self.A
        xi = northing / F.lit(scale) + F.lit(self.xi0)
        eta = easting / F.lit(scale)
        xi_p, eta_p = xi, eta
        for j, b in enumerate(self.beta):
            k = 2.0 * (j + 1)
            xi_p = xi_p - F.lit(b) * F.sin(F.lit(k) * xi) * F.cosh(F.lit(k) * eta)
            eta_p = eta_p - F.lit(b) * F.cos(F.lit(k) * xi) * F.sinh(F.lit(k) * eta)
        chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
        lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
        phi = chi
        for j, d in enumerate(self.delta):
            phi = phi + F.lit(d) * F.sin(F.lit(2.0 * (j + 1)) * chi)
        return F.degrees(lam) + F.lit(self.lng0), F.degrees(phi)

    def inverse(self, easting: float, northing: float) -> tuple[float, float]:
        """Plain-Python inverse with the same series, for checks."""
        scale = self.k0 * self.A
        xi = northing / scale + self.xi0
        eta = easting / scale
        xi_p, eta_p = xi, eta
        for j, b in enumerate(self.beta):
            k = 2 * (j + 1)
            xi_p -= b * math.sin(k * xi) * math.cosh(k * eta)
            eta_p -= b * math.cos(k * xi) * math.sinh(k * eta)
        chi = math.asin(math.sin(xi_p) / math.cosh(eta_p))
        lam = math.atan2(math.sinh(eta_p), math.cos(xi_p))
        phi = chi + sum(d * math.sin(2 * (j + 1) * chi) for j, d in enumerate(self.delta))
        return math.degrees(lam) + self.lng0, math.degrees(phi)


def zone(crs: str) -> TransverseMercator:
    lat0, lng0 = PLANE_ZONES[crs]
    return TransverseMercator(lat0, lng0)


def vertex_to_degrees(crs_col: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """(lng, lat) of a vertex given its layer's CRS; geographic CRSs pass through.

    An unknown or null CRS fails the job and is named, so that metres never pass as degrees.
    """
    unknown = F.raise_error(F.concat(F.lit("unknown coordinate system: "), F.coalesce(crs_col, F.lit("null"))))
    lng = F.when(crs_col.isin(*GEOGRAPHIC_CRS), x).otherwise(unknown.cast("double"))
    lat = F.when(crs_col.isin(*GEOGRAPHIC_CRS), y).otherwise(unknown.cast("double"))
    for code in PLANE_ZONES:
        zlng, zlat = zone(code).inverse_columns(x, y)
        lng = F.when(crs_col == code, zlng).otherwise(lng)
        lat = F.when(crs_col == code, zlat).otherwise(lat)
    return lng, lat
