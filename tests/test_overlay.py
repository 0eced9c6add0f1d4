"""Merged outlines and clipped polygons against point tests on the original areas."""

import random

import pytest
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.operators import overlay, spatial
from estatelake.tables import GEOMETRY


def ring(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in [*xy, xy[0]]]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


AREAS = [
    # neighbours whose common border has other vertices on each side
    (1, "offset", [[box(0, 0, 1, 2)]]), (2, "offset", [[ring((1, 0), (2, 0), (2, 2), (1, 2), (1, 1.3), (1, 0.4))]]),
    (3, "overlap", [[box(0, 0, 2, 2)]]), (4, "overlap", [[box(1, 1, 3, 3)]]),
    # a ring of two halves around a hole, with an island in it
    (5, "hole", [[ring((0, 0), (2, 0), (2, 1), (1, 1), (1, 3), (2, 3), (2, 4), (0, 4))]]),
    (6, "hole", [[ring((2, 0), (4, 0), (4, 4), (2, 4), (2, 3), (3, 3), (3, 1), (2, 1))]]), (7, "hole", [[box(1.5, 1.5, 2.5, 2.5)]]),
    (8, "corner", [[box(0, 0, 1, 1)]]), (9, "corner", [[box(1, 1, 2, 2)]]),
    (10, "filled", [[box(0, 0, 3, 3), box(1, 1, 2, 2)]]), (11, "filled", [[box(1, 1, 2, 2)]]),
    (12, None, [[box(0, 0, 1, 1)]]),
]


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame(AREAS, f"feature_id bigint, code string, geometry {GEOMETRY}")


def test_merged_areas_cover_the_same_points(spark, areas):
    r = random.Random(1)
    points = spark.createDataFrame([(i, r.uniform(-0.5, 4.5), r.uniform(-0.5, 4.5)) for i in range(1500)], "id int, x double, y double")
    merged = overlay.dissolve(areas, "code")
    inside = lambda df: {(x.id, x.code) for x in df.crossJoin(points).where(geo.polygon_contains_strict("geometry", "x", "y")).select("id", "code").collect()}
    assert inside(merged) == inside(areas)
    shape = {m.code: sorted(len(part) for part in m.geometry) for m in merged.collect()}
    assert shape == {"offset": [1], "overlap": [1], "hole": [1, 2], "corner": [1, 1], "filled": [1], None: [1]}


def test_random_overlapping_triangles(spark):
    r = random.Random(2)
    rows = [(i, f"k{i % 6}", [[ring(*[(round(r.uniform(0, 1), 3), round(r.uniform(0, 1), 3)) for _ in range(3)])]]) for i in range(60)]
    areas = spark.createDataFrame(rows, f"feature_id bigint, code string, geometry {GEOMETRY}")
    points = spark.createDataFrame([(i, r.random(), r.random()) for i in range(1500)], "id int, x double, y double")
    inside = lambda df: {(x.id, x.code) for x in df.crossJoin(points).where(geo.polygon_contains_strict("geometry", "x", "y")).select("id", "code").collect()}
    assert inside(overlay.dissolve(areas, "code")) == inside(areas)


@pytest.mark.parametrize("predicate", ["covers", "contains"])
def test_clipped_join_equals_a_test_of_every_pair(spark, areas, predicate):
    r = random.Random(3)
    small = F.transform("geometry", lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda p: F.struct((139 + p["x"] / 20).alias("x"), (35 + p["y"] / 20).alias("y")))))
    features = areas.withColumn("geometry", small)
    at = [(139 + r.uniform(-1, 5) / 20, 35 + r.uniform(-1, 5) / 20) for _ in range(2000)] + [(139 + x / 20, 35 + y / 20) for x in range(5) for y in range(5)]
    points = spark.createDataFrame([(i, y, x) for i, (x, y) in enumerate(at)], "property_id int, lat double, lng double")
    test = (geo.polygon_covers if predicate == "covers" else geo.polygon_contains_strict)("geometry", "lng", "lat")
    want = sorted(tuple(x) for x in points.crossJoin(features).where(test).select("property_id", "feature_id").collect())
    assert sorted(tuple(x) for x in spatial.join_points_polygons(points, features, predicate).collect()) == want
    cells = spatial.clipped_cells(features)
    assert not cells.where("whole and edges is null").isEmpty() and cells.where("feature_id = 3").count() > 20
