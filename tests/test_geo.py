"""Geometry, grid and spatial-join laws, checked against brute force on built shapes."""

import math
import random

import pytest
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.functions.projection import zone
from estatelake.operators import cells, enrich, spatial

GEOM = "feature_id bigint, layer string, geometry array<array<array<struct<x:double,y:double>>>>"


def rect(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def features(spark):
    square_with_hole = [[rect(139.70, 35.60, 139.72, 35.62), rect(139.705, 35.605, 139.715, 35.615)]]
    sliver = [[rect(139.70, 35.6301, 139.75, 35.63014)]]          # about 4 m tall: holds no cell centre
    u_shape = [[[{"x": 139.80, "y": 35.60}, {"x": 139.83, "y": 35.60}, {"x": 139.83, "y": 35.63},
                 {"x": 139.82, "y": 35.63}, {"x": 139.82, "y": 35.61}, {"x": 139.81, "y": 35.61},
                 {"x": 139.81, "y": 35.63}, {"x": 139.80, "y": 35.63}, {"x": 139.80, "y": 35.60}]]]
    two_parts = [[rect(139.90, 35.60, 139.91, 35.61)], [rect(139.93, 35.60, 139.94, 35.61)]]
    return spark.createDataFrame([(1, "a", square_with_hole), (2, "b", sliver), (3, "c", u_shape),
                                  (4, "d", two_parts)], GEOM)


def brute_inside(geom, x, y, strict):
    def on_seg(a, b):
        cross = (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])
        ln = math.hypot(b["x"] - a["x"], b["y"] - a["y"])
        return (abs(cross) <= 1e-9 * max(ln, 1e-300) and min(a["x"], b["x"]) - 1e-9 <= x <= max(a["x"], b["x"]) + 1e-9
                and min(a["y"], b["y"]) - 1e-9 <= y <= max(a["y"], b["y"]) + 1e-9)

    def ring(r):
        on = any(on_seg(a, b) for a, b in zip(r, r[1:]))
        odd = False
        for a, b in zip(r, r[1:]):
            if (a["y"] > y) != (b["y"] > y) and x < (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]:
                odd = not odd
        return on, odd

    for part in geom:
        on, odd = ring(part[0])
        holes = [ring(h) for h in part[1:]]
        if strict:
            if odd and not on and all(not o and not d for o, d in holes):
                return True
        elif (on or odd) and all(o or not d for o, d in holes):
            return True
    return False


def random_points(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    pts = [(i, rnd.uniform(35.595, 35.635), rnd.uniform(139.695, 139.945)) for i in range(n)]
    # points exactly on edges and vertices of the square and in the sliver
    pts += [(n + 1, 35.60, 139.71), (n + 2, 35.62, 139.72), (n + 3, 35.61, 139.705), (n + 4, 35.63012, 139.72)]
    return spark.createDataFrame(pts, "property_id bigint, lat double, lng double"), pts


@pytest.mark.parametrize("predicate", ["covers", "contains"])
def test_join_equals_brute_force(spark, predicate):
    f = features(spark)
    pts_df, pts = random_points(spark)
    got = {(r.property_id, r.feature_id) for r in spatial.join_points_polygons(pts_df, f, predicate).collect()}
    geoms = {r.feature_id: [[[v.asDict() for v in ring] for ring in part] for part in r.geometry] for r in f.collect()}
    want = {(pid, fid) for pid, lat, lng in pts for fid, g in geoms.items()
            if brute_inside(g, lng, lat, predicate == "contains")}
    assert got == want
    assert ((3003, 1) in got) == (predicate == "covers")  # on the hole's edge
    assert any(fid == 2 for _, fid in got)  # the sliver still matches points inside it


def test_polyfill_keeps_empty_polygon_and_matches_centres(spark):
    f = features(spark)
    fill = cells.polyfill(f, 9)
    assert fill.filter((F.col("feature_id") == 2) & F.col("cell").isNull()).count() == 1
    lat, lng = geo.cell_center("cell")
    rows = fill.filter(F.col("cell").isNotNull()).select("feature_id", lat.alias("lat"), lng.alias("lng")).collect()
    geoms = {r.feature_id: [[[v.asDict() for v in ring] for ring in part] for part in r.geometry] for r in f.collect()}
    assert rows and all(brute_inside(geoms[r.feature_id], r.lng, r.lat, False) for r in rows)
    # and no centre inside a polygon is missed (brute force over each polygon's box)
    b = spatial.with_bounds(f.select("feature_id", "geometry"))
    cand = b.select("feature_id", F.explode(geo.cells_in_box(
        F.col("min_lat"), F.col("min_lng"), F.col("max_lat"), F.col("max_lng"), 9)).alias("cell"))
    la, ln = geo.cell_center("cell")
    want = {(r.feature_id, r.cell) for r in cand.select("feature_id", "cell", la.alias("lat"), ln.alias("lng")).collect()
            if brute_inside(geoms[r.feature_id], r.lng, r.lat, False)}
    got = {(r.feature_id, r.cell) for r in fill.filter(F.col("cell").isNotNull()).collect()}
    assert got == want


def test_point_cell_centre_within_one_edge(spark):
    pts_df, _ = random_points(spark, 500)
    for res in (6, 8, 9):
        c_lat, c_lng = geo.cell_center(geo.point_cell("lat", "lng", res))
        d = pts_df.select(geo.haversine_m("lat", "lng", c_lat, c_lng).alias("d")).agg(F.max("d")).first()[0]
        assert d <= geo.edge_m(res) * 1.02


def test_kring_sizes(spark):
    pts_df, _ = random_points(spark, 5)
    for k in (0, 1, 2, 3):
        n = cells.kring(pts_df, "property_id", 9, k).groupBy("property_id").count().agg(F.max("count")).first()[0]
        assert n == 3 * k * (k + 1) + 1


def test_representative_point_strictly_inside(spark):
    f = features(spark).withColumn("admin_code", F.col("layer"))
    reps = spatial.representative_points(f, "admin_code").collect()
    geoms = {r.layer: [[[v.asDict() for v in ring] for ring in part] for part in r.geometry] for r in f.collect()}
    assert len(reps) == 4
    for r in reps:
        assert brute_inside(geoms[r.admin_code], r.rep_lng, r.rep_lat, True)


def test_inverse_projection_round_trip(spark):
    z = zone("EPSG:6677")
    pts = [(lat, lng) + z.forward(lat, lng) for lat, lng in [(35.68, 139.77), (35.2, 139.3), (36.5, 140.4)]]
    df = spark.createDataFrame(pts, "lat double, lng double, x double, y double")
    lng_c, lat_c = z.inverse_columns(F.col("x"), F.col("y"))
    for r in df.select("lat", "lng", lat_c.alias("lat2"), lng_c.alias("lng2")).collect():
        assert abs(r.lat - r.lat2) < 1e-9 and abs(r.lng - r.lng2) < 1e-9


def test_nearest_and_radius_equal_brute_force(spark):
    rnd = random.Random(3)
    pts = [(i, rnd.uniform(35.0, 36.0), rnd.uniform(139.0, 140.0)) for i in range(300)]
    sites = [(100 + i, rnd.uniform(35.4, 35.6), rnd.uniform(139.4, 139.6)) for i in range(40)]
    p = spark.createDataFrame(pts, "property_id bigint, lat double, lng double")
    s = spark.createDataFrame(sites, "site_id bigint, lat double, lng double")
    got = {r.property_id: r.site_id for r in spatial.nearest_site(p, s, "property_id", "site_id").collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * geo.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))

    for pid, lat, lng in pts:
        best = min(sites, key=lambda t: (hav(lat, lng, t[1], t[2]), t[0]))
        assert got[pid] == best[0]
    within = {(r.property_id, r.site_id) for r in spatial.within_radius(p, s, 5000.0, "property_id", ("site_id",)).collect()}
    assert within == {(pid, sid) for pid, lat, lng in pts for sid, a, b in sites if hav(lat, lng, a, b) <= 5000.0}


def test_one_row_per_property_whatever_the_overlaps(spark):
    rows = [(i, "flood", [[rect(139.70, 35.60, 139.72 + i * 0.001, 35.62)]]) for i in range(5)]
    f = spark.createDataFrame(rows, GEOM).withColumn("depth_class", F.col("feature_id").cast("int"))
    for c in ("zoning_name", "hazard_grade", "admin_code", "mesh_code"):
        f = f.withColumn(c, F.lit(None).cast("string"))
    f = f.withColumn("year", F.lit(None).cast("int")).withColumn("population", F.lit(None).cast("long"))
    props = spark.createDataFrame([(1, 35.61, 139.71), (2, 35.0, 139.0)], "property_id bigint, lat double, lng double")
    out = {r.property_id: r for r in enrich.polygon_attributes(props, f).collect()}
    assert len(out) == 2 and out[1].flood_depth_class == 4 and out[1].n_flood_polygons == 5
    assert out[2].flood_depth_class is None and out[2].n_flood_polygons == 0


def test_nearest_site_has_no_distance_cap(spark):
    p = spark.createDataFrame([(1, 35.0, 139.0), (2, -35.0, -40.0)], "property_id long, lat double, lng double")
    s = spark.createDataFrame([(7, 35.0, 139.001)], "site_id long, lat double, lng double")
    got = {r.property_id: (r.site_id, r.distance_m) for r in spatial.nearest_site(p, s, "property_id", "site_id").collect()}
    assert got[1][0] == got[2][0] == 7 and got[2][1] > 15_000_000
