"""Proposals and appraisals on odd rows, town blocks with nested names, and borders that neighbours share."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from estatelake.operators import geocode, proposals, simplify, spatial
from estatelake.tables import GEOMETRY


def test_proposals_equal_a_search_of_every_pair(spark):
    r = random.Random(4)
    pick = lambda *values: r.choice(values)
    properties = [(i, pick("a", "a", "a", "b", None), pick("x", "y", None), pick("売出中", "売出中", "成約済"), pick(1, 5, 999_999, 1_000_000, 7_500_000, r.randrange(9_000_000))) for i in range(300)]
    customers = [(i, pick("a", "b", "c", None), pick("x", "y", "どちらでも", None), pick(0, 5, 1_000_000, 9_000_000, None, r.randrange(9_000_000))) for i in range(80)]
    asked = [(pick(None, *range(80)), pick(None, *range(300))) for _ in range(4000)]
    got = proposals.customer_property_matches(
        spark.createDataFrame(customers, "customer_id long, home_area string, wanted_type string, budget_max long"),
        spark.createDataFrame(properties, "property_id long, area_code string, property_type string, status string, listing_price long"),
        spark.createDataFrame(asked + asked[:50], "customer_id long, property_id long"), 3)
    want = []
    for c, area, kind, budget in customers:
        fits = [(-price, p) for p, where, what, status, price in properties if budget is not None and area is not None and where == area and status == "売出中"
                and price <= budget and (kind in (None, "どちらでも") or what == kind) and (c, p) not in set(asked)]
        want += [(c, rank + 1, p, -price) for rank, (price, p) in enumerate(sorted(fits)[:3])]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 60


def test_nearest_sites_of_others_equal_a_search_of_every_pair(spark):
    """Dense and sparse places, many sites at one place, and owners with more sites than are wanted."""
    r = random.Random(6)
    spots = [(35.0 + r.gauss(0, s), 139.0 + r.gauss(0, s)) for s in (1e-4, 1e-3, 2e-2, 2.0) for _ in range(150)]
    sites = [(i, r.randrange(40) if i % 3 else 7, r.choice("xy"), *r.choice(spots[:5] if i % 2 else spots), r.randrange(9)) for i in range(3000)]
    points = [(i, r.choice("xy"), *r.choice(spots)) for i in range(200)] + [(200, None, *spots[0]), (201, "x", None, 139.0)]
    got = spatial.nearest_others_within(
        spark.createDataFrame(points, "p long, kind string, lat double, lng double"),
        spark.createDataFrame(sites, "s long, owner long, kind string, lat double, lng double, day int"),
        2000.0, 3, "p", "owner", ("s", "day"), (F.desc("day"), F.col("s")), same=("kind",)).collect()

    def far(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6371008.8 * math.asin(min(1, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    want = []
    for p, kind, lat, lng in points[:200]:
        near = sorted((round(far(lat, lng, y, x), 6), -day, s) for s, owner, what, y, x, day in sites if what == kind and owner != p)
        want += [(p, s) for distance, _, s in near[:3] if distance <= 2000]
    assert sorted((x.p, x.s) for x in got) == sorted(want) and 300 < len(want) < 600


def test_longest_town_name_wins(spark):
    blocks = [("3", "P県", "C市", "本", 1.0, 1.0), ("2", "P県", "C市", "本町", 2.0, 2.0), ("1", "P県", "C市", "本町", 3.0, 3.0), ("0", "Q県", "C市", "本町一", 4.0, 4.0), ("9", None, "D市", None, 0.0, 0.0)]
    addresses = ["C市本町5", "P県C市 本1-2", "P県C市本町一丁目", "Q県C市本町1丁目", "C市", "", None, "X県C市本町"]
    got = geocode.geocode(spark.createDataFrame(list(enumerate(addresses)), "property_id long, address string"),
                          spark.createDataFrame(blocks, "block_code string, pref_name string, city_name string, town_name string, lat double, lng double"))
    assert [r.block_code for r in got.orderBy("property_id").collect()] == ["1", "3", "1", "0", None, None, None, None]


def test_neighbours_keep_the_same_border(spark):
    """A grid of areas with ragged borders, an island in a hole and a ring of the least size."""
    r = random.Random(5)
    lines: dict = {}

    def side(a, b):
        if (b, a) in lines:
            return lines[b, a][::-1]
        if (a, b) not in lines:
            t = np.linspace(0, 1, 40)[1:-1]
            inner = [(a[0] + k * (b[0] - a[0]) + r.uniform(-0.02, 0.02), a[1] + k * (b[1] - a[1]) + r.uniform(-0.02, 0.02)) for k in t]
            lines[a, b] = [a, *inner, b]
        return lines[a, b]

    def area(corners):
        around = [p for a, b in zip(corners, corners[1:] + corners[:1]) for p in side(a, b)[:-1]]
        at = r.randrange(len(around))
        around = around[at:] + around[:at]
        return [{"x": float(x), "y": float(y)} for x, y in around + around[:1]]

    rows = [(i * 3 + k, "admin", [[area([(i, k), (i + 1, k), (i + 1, k + 1), (i, k + 1)])]]) for i in range(3) for k in range(3)]
    circle = [{"x": 1.5 + math.cos(t) / 5, "y": 1.5 + math.sin(t) / 5} for t in np.linspace(0, 2 * math.pi, 60)[:-1]]
    island, hole = circle + circle[:1], (circle[20:] + circle[:21])[::-1]
    rows[4][2][0].append(hole)
    small = [{"x": 9.0, "y": 9.0}, {"x": 9.001, "y": 9.0}, {"x": 9.0, "y": 9.001}, {"x": 9.0, "y": 9.0}]
    rows += [(20, "admin", [[island]]), (21, "admin", [[small]])]
    found = simplify.simplify(spark.createDataFrame(rows, f"feature_id long, layer string, geometry {GEOMETRY}"), 0.03).collect()
    rings = {(f.feature_id, k): [(p.x, p.y) for p in ring] for f in found for k, ring in enumerate(f.geometry[0])}
    sides = [frozenset(s) for ring in rings.values() for s in zip(ring, ring[1:])]
    # only sides along the outer border of the grid and the small ring belong to one area
    assert all(sides.count(s) == 2 or max(abs(x - 1.5) for x, _ in s) > 1.4 or max(abs(y - 1.5) for _, y in s) > 1.4 for s in sides)
    assert set(rings[4, 1]) == set(rings[20, 0]) and len(rings[21, 0]) == 4
    assert all(ring[0] == ring[-1] and len(set(ring)) >= 3 for ring in rings.values())
    before = {f: np.array([(p["x"], p["y"]) for p in g[0][0]]) for f, _, g in rows}
    assert sum(len(v) for v in rings.values()) < sum(map(len, before.values())) / 3
    for f, points in before.items():
        a, b = np.array(rings[f, 0][:-1]), np.array(rings[f, 0][1:])
        along = np.clip(((points[:, None] - a) * (b - a)).sum(2) / ((b - a) ** 2).sum(1), 0, 1)
        assert np.hypot(*(points[:, None] - a - along[..., None] * (b - a)).transpose(2, 0, 1)).min(1).max() <= 0.03 + 1e-9
