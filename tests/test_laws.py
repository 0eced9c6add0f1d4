"""Laws of the jobs whose output is not fixed by reference SQL, on the smallest tables."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.plans import geo_jobs, text_jobs, view_jobs
from estatelake.tables import load

KANJI = "一二三四五六七八九"


def brute_geocode(address, blocks):
    a = "".join(unicodedata.normalize("NFKC", address or "").split())
    a = "".join(a.split("　"))
    for d in range(1, 10):
        a = a.replace(f"{d}丁目", f"{KANJI[d - 1]}丁目") if not any(
            a[i - 1].isdigit() for i in [a.find(f"{d}丁目")] if i > 0) else a
    best = None
    for code, pref, city, town, lat, lng in blocks:
        for prefix in ("", pref):
            if a.startswith(prefix + city + town):
                key = (-len(town), code)
                if best is None or key < best[0]:
                    best = (key, code)
    return None if best is None else best[1]


def test_geocode_equals_brute_force(spark, sf0001):
    got = {r.property_id: r.block_code for r in view_jobs.geocode_addresses(spark, sf0001).collect()}
    props = {r.property_id: r.address for r in geo_jobs.Lake(spark, sf0001).properties.collect()}
    blocks = [tuple(r) for r in load(spark, sf0001, "address_points").select(
        "block_code", "pref_name", "city_name", "town_name", "lat", "lng").collect()]
    want = {pid: brute_geocode(addr, blocks) for pid, addr in props.items()}
    assert got == want
    assert sum(v is not None for v in got.values()) > len(got) // 2


@pytest.fixture(scope="module")
def enriched(spark, sf0001):
    return geo_jobs.property_geo_enriched(spark, sf0001).cache()


def test_enriched_one_row_per_property_and_masks_are_coarse(spark, sf0001, enriched):
    props = geo_jobs.Lake(spark, sf0001).properties
    assert enriched.count() == props.count() == enriched.select("property_id").distinct().count()
    j = enriched.join(props.select("property_id", "lat", "lng"), "property_id")
    assert j.filter((F.col("analyst_mask_lat") == F.col("lat")) & (F.col("analyst_mask_lng") == F.col("lng"))).count() == 0
    far = j.select(geo.haversine_m("lat", "lng", "analyst_mask_lat", "analyst_mask_lng").alias("d")).agg(F.max("d")).first()[0]
    assert far <= geo.edge_m(8) * 1.02


def test_viewer_point_inside_its_admin_area(spark, sf0001, enriched):
    reps = geo_jobs.geo_representative_point(spark, sf0001).withColumnRenamed("admin_code", "code")
    pts = reps.select(F.xxhash64("code").alias("property_id"), "code",
                      F.col("rep_lat").alias("lat"), F.col("rep_lng").alias("lng"))
    lk = geo_jobs.Lake(spark, sf0001)
    hits = geo_jobs.spatial.join_points_polygons(pts, lk.features.filter(F.col("layer") == "admin"), "contains",
                                                 keep=("admin_code",))
    ok = pts.join(hits, "property_id").filter(F.col("code") == F.col("admin_code")).select("property_id").distinct()
    assert ok.count() == pts.count()
    with_admin = enriched.filter(F.col("admin_code").isNotNull())
    assert with_admin.filter(F.col("viewer_mask_lat").isNull()).count() == 0


@pytest.mark.parametrize("role", ["analyst", "viewer", "guest"])
def test_no_exact_coordinates_outside_admin(spark, sf0001, role):
    v = view_jobs.secure_property_view(spark, sf0001, role)
    assert v.filter(F.col("lat").isNotNull() | F.col("lng").isNotNull()).count() == 0
    exact = geo_jobs.Lake(spark, sf0001).properties.select("property_id", F.col("lat").alias("x"), F.col("lng").alias("y"))
    assert v.join(exact, "property_id").filter((F.col("mask_lat") == F.col("x")) & (F.col("mask_lng") == F.col("y"))).count() == 0
    assert v.filter(~F.col("address").endswith("***")).count() == 0


def test_customer_masks_hide_names_and_phones(spark, sf0001):
    v = view_jobs.secure_customer_view(spark, sf0001, "analyst").collect()
    for r in v:
        assert r.name in (None, "***")
        assert r.phone is None or sum(ch.isdigit() for ch in r.phone) <= 4


def test_topics_are_labels_and_stable(spark, sf0001):
    t = text_jobs.classify_memos(spark, sf0001)
    labels = {r.topic for r in t.select("topic").distinct().collect()}
    assert labels <= {"住宅ローン相談", "リフォーム相談", "ハザード懸念", "その他"}
    lk = geo_jobs.Lake(spark, sf0001)
    per_memo = t.join(lk.inquiries.select("inquiry_id", "memo"), "inquiry_id").groupBy("memo").agg(
        F.count_distinct("topic").alias("n"))
    assert per_memo.filter("n > 1").count() == 0


def test_customers_enriched_keeps_master_without_memos(spark, sf0001):
    out = {r.customer_id: r for r in text_jobs.customers_enriched(spark, sf0001).collect()}
    lk = geo_jobs.Lake(spark, sf0001)
    with_memo = {r.customer_id for r in lk.inquiries.filter(F.length(F.trim("memo")) > 0).select("customer_id").collect()}
    for c in lk.customers.collect():
        assert c.customer_id in out
        if c.customer_id not in with_memo:
            o = out[c.customer_id]
            assert (o.income_range, o.family, o.life_stage, o.wanted_type, o.budget_max) == (
                c.income_range, c.family, c.life_stage, c.wanted_type, c.budget_max)
    assert all(o.budget_max is None or o.budget_max > 0 for o in out.values())
