"""Office places against a plain greedy search, and price factors against a dense least squares fit."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from compare import duck
from estatelake.operators import placement, regression
from estatelake.plans import proposal_jobs


def metres(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_offices_are_placed_greedily(spark):
    r = random.Random(6)
    spot = lambda: (35 + r.uniform(0, 0.3), 139 + r.uniform(0, 0.3))
    properties, stations, offices = {i: spot() for i in range(150)}, {i: spot() for i in range(25)}, {1: spot(), 2: (None, None)}
    asked = [r.choice([None, *range(170)]) for _ in range(900)]
    table = lambda places, key: spark.createDataFrame([(k, *v) for k, v in places.items()], f"{key} long, lat double, lng double")
    inquiries = spark.createDataFrame([(p,) for p in asked], "property_id long")
    run = lambda n: placement.office_placement_plan(inquiries, table(properties, "property_id"), table(offices, "office_id"), table(stations, "station_id"), n).collect()
    demand = [properties[p] for p in asked if p in properties]
    left = [p for p in demand if metres(p, offices[1]) > 5000]
    want = []
    while len(want) < 40:
        gain, station = max((sum(metres(p, at) <= 5000 for p in left), -s) for s, at in stations.items())
        if not gain:
            break
        left = [p for p in left if metres(p, stations[-station]) > 5000]
        want.append((len(want) + 1, -station, gain, pytest.approx(1 - len(left) / len(demand))))
    assert [tuple(x) for x in run(40)] == want and len(want) > 5
    assert placement.office_placement_plan(inquiries.limit(0), table(properties, "property_id"), table(offices, "office_id"), table(stations, "station_id")).collect() == []


def test_terms_equal_a_dense_fit(spark):
    r = np.random.default_rng(7)
    x = np.column_stack([np.ones(400), r.normal(5, 1, 400), r.normal(0, 3, 400), np.zeros(400), r.integers(0, 2, 400)])
    x[:, 3] = 2 * x[:, 0] - x[:, 1]
    y = x[:, [0, 1, 2, 4]] @ [1, -2, 0.5, 3] + r.normal(0, 0.1, 400)
    rows = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)], "x array<double>, y double").repartition(7)
    got = regression.fit_terms(rows, list("abcde"))
    used = x[:, [0, 1, 2, 4]]
    want = np.linalg.lstsq(used, y)[0]
    error = np.sqrt(np.diag(np.linalg.inv(used.T @ used)) * ((y - used @ want) ** 2).sum() / 396)
    assert got[3] == ("d", None, None, 400)
    assert np.allclose([g[1] for g in got if g[0] != "d"], want) and np.allclose([g[2] for g in got if g[0] != "d"], error)
    assert regression.fit_terms(rows.limit(0), ["a"]) == [("a", None, None, 0)]
    assert regression.fit_terms(rows.limit(1), list("abcde"))[0][2] is None


def test_price_factors_leave_unusable_sales_out(spark):
    r = random.Random(8)
    day = dt.date(2024, 5, 1)
    sale = lambda **change: tuple(({"p": r.randrange(10**6, 10**7), "a": r.uniform(30, 90), "b": r.randrange(1970, 2020), "d": day, "l": r.uniform(1e5, 1e6),
                                    "s": r.uniform(0, 2000), "t": r.choice(["戸建", "マンション"]), "h": "ハザードなし", "z": None} | change).values())
    rows = [sale() for _ in range(40)] + [sale(h="レッドゾーン"), sale(h="レッドゾーン", z="商業地域"), sale(z="商業地域")]
    rows += [sale(p=0), sale(a=None), sale(a=-1.0), sale(b=None), sale(d=None), sale(l=0.0), sale(s=None, z="工業地域"), sale(t=None), sale(h=None)]
    schema = ("settled_price long, floor_area double, built_year int, contract_date date, landprice_estimate double, station_distance_m double, "
              "property_type string, hazard_type string, zoning_name string")
    got = regression.price_factors(spark.createDataFrame(rows, schema)).collect()
    assert [g.term for g in got] == ["intercept", "ln_floor_area", "age_years", "ln_landprice", "ln_station", "apartment", "hazard:レッドゾーン", "zoning:商業地域"]
    assert {g.n_contracts for g in got} == {43} and all(g.coefficient is not None and g.std_error > 0 for g in got)


def test_jobs_run_over_all_tables(spark, sf0001):
    plan = proposal_jobs.office_placement_plan(spark, sf0001).collect()
    gains = [p.n_inquiries for p in plan]
    assert gains == sorted(gains, reverse=True) and len({p.station_id for p in plan}) == len(plan)
    factors = {f.term: f for f in proposal_jobs.price_factor_model(spark, sf0001).collect()}
    n = duck(sf0001).execute("SELECT count(DISTINCT contract_id) FROM contracts").fetchone()[0]
    assert 0 < factors["intercept"].n_contracts <= n and factors["ln_floor_area"].coefficient is not None
