"""Hand-built edge cases for the defined business rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelake.functions.bands import age_band, hazard_type, walk_band
from estatelake.functions.core import trim_blanks
from estatelake.operators import metric_views, quality, silver
from estatelake.operators.metrics import ComposedMeasure, Measure, MetricView


def test_hazard_type_first_match_wins(spark):
    df = spark.createDataFrame(
        [("特別警戒区域", 3), ("警戒区域", None), (None, 2), (None, None)], "g string, f int")
    got = [r[0] for r in df.select(hazard_type("g", "f")).collect()]
    assert got == ["レッドゾーン", "イエローゾーン", "浸水想定区域", "ハザードなし"]


def test_walk_and_age_bands(spark):
    w = spark.createDataFrame([(5,), (6,), (15,), (16,), (None,)], "m int")
    assert [r[0] for r in w.select(walk_band("m")).collect()] == ["5分以内", "10分以内", "15分以内", "15分超", "15分超"]
    a = spark.createDataFrame([(18,), (30,), (60,), (None,)], "a int")
    assert [r[0] for r in a.select(age_band("a")).collect()] == ["20代", "30代", "60代以上", "60代以上"]


def test_trim_unicode_blanks(spark):
    df = spark.createDataFrame([("　 内見\t",), ("a　b",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_blanks("s")).collect()] == ["内見", "a　b", None]


def _sales(spark, rows):
    df = spark.createDataFrame(rows, "contract_id bigint, discount_amount bigint, listing_price bigint")
    v = MetricView("t", lambda: df, {}, [
        Measure("n_contracts", "COUNT(contract_id)"),
        Measure("avg_discount_rate", "AVG(CAST(discount_amount AS DOUBLE) / NULLIF(listing_price, 0))")])
    return v.query().first()


def test_mean_of_ratios_skips_zero_listing(spark):
    r = _sales(spark, [(1, 10, 100), (2, 0, 300), (3, 5, 0)])
    assert r.n_contracts == 3 and r.avg_discount_rate == pytest.approx(0.05)


def test_funnel_rates_use_current_stage_counts(spark):
    stages = ["反響"] * 4 + ["内見"] * 2 + ["申込"] + ["成約"] * 3 + ["不明"]
    inq = spark.createDataFrame(
        [(f"IQ{i:06d}", 1, dt.date(2024, 1, 5), "来店", s, None) for i, s in enumerate(stages)],
        "inquiry_id string, office_id bigint, inquiry_date date, visit_kind string, funnel_stage string, property_id bigint")
    props = spark.createDataFrame([], "property_id bigint, property_type string")
    r = metric_views.load_view(spark, "metric_funnel", {"sl_inquiries": inq, "sl_properties": props}).query([]).first()
    assert r.n_total == 11
    assert (r.rate_kakyou_to_naiken, r.rate_naiken_to_moushikomi, r.rate_moushikomi_to_seiyaku) == (0.2, 0.5, 3.0)


def test_funnel_rate_null_without_viewings(spark):
    inq = spark.createDataFrame([("IQ1", 1, dt.date(2024, 1, 5), "来店", "申込", None)],
                                "inquiry_id string, office_id bigint, inquiry_date date, visit_kind string, funnel_stage string, property_id bigint")
    props = spark.createDataFrame([], "property_id bigint, property_type string")
    assert metric_views.load_view(spark, "metric_funnel", {"sl_inquiries": inq, "sl_properties": props}).query([]).first().rate_naiken_to_moushikomi is None


def test_customer_without_segment_counted_not_averaged(spark):
    cust = spark.createDataFrame([(1, 25, "F", "single"), (2, 35, "M", "single")],
                                 "customer_id bigint, age int, gender string, life_stage string")
    seg = spark.createDataFrame([(1, "loyal", 2, 200)],
                                "customer_id bigint, rm_segment string, n_contracts bigint, total_settled_price bigint")
    r = metric_views.load_view(spark, "metric_customer", {
        "sl_customers": metric_views.with_age_band(cust), "gd_customer_rm_segment": seg}).query([]).first()
    assert r.n_customers == 2 and r.avg_n_contracts == 2.0 and r.avg_total_settled_price == 200.0


def test_filtered_and_composed_measures(spark):
    df = spark.createDataFrame([(1, "loan", 100, 3), (2, "cash", 300, 9), (3, None, 50, None)],
                               "contract_id bigint, payment_method string, settled_price bigint, commission bigint")
    v = MetricView("t", lambda: df, {}, [
        Measure("n_loan", "COUNT(settled_price)", "payment_method = 'loan'", "0"),
        Measure("tc", "SUM(commission)"), Measure("ts", "SUM(settled_price)"),
        ComposedMeasure("share", "CAST(tc AS DOUBLE) / NULLIF(ts, 0)", ("tc", "ts"))])
    r = v.query([], ["n_loan", "share"]).first()
    assert r.n_loan == 1 and r.share == pytest.approx(12 / 450)


PROPS = ("property_id bigint, office_id bigint, property_type string, pref_code string, area_code string, "
         "address string, lat double, lng double, built_year int, floor_area double, land_area double, layout string, "
         "walk_minutes int, energy_grade int, insulation_grade int, quake_grade int, listing_price bigint, "
         "assessment_price bigint, listed_at date, status string, updated_at timestamp")


def _prop(pid, year, price, ts, status=" 売出中 "):
    return (pid, 1, "戸建", "13", "13101", "住所", 35.6, 139.7, year, 50.0, None, "3LDK", 5, None, None, None,
            price, price, dt.date(2024, 1, 1), status, ts)


def test_silver_properties_latest_version_no_fallback(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [_prop(1, 2000, 10, t0), _prop(1, 2000, 20, t1),      # newer version wins
            _prop(2, 2000, 10, t0), _prop(2, 1900, 10, t1),      # newest is bad: dropped, no fallback
            _prop(3, 2000, 10, t0), _prop(3, 2000, 10, t0)]      # exact copies count once
    out = {r.property_id: r for r in silver.silver_properties(spark.createDataFrame(rows, PROPS)).collect()}
    assert set(out) == {1, 3} and out[1].listing_price == 20 and out[1].status == "売出中"


def test_expect_or_fail_names_rule(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    with pytest.raises(quality.ExpectationFailed, match="x_present"):
        quality.expect_or_fail(df, [quality.Rule("x_present", "x IS NOT NULL")])


def test_expectation_metrics_counts_nulls_as_violations(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    r = quality.expectation_metrics(df, "t", [quality.Rule("pos", "x > 0")]).first()
    assert (r.n_rows, r.n_violations) == (3, 2)


def test_primary_and_foreign_key_audits(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    r = quality.check_primary_key(df, "t", ["k"]).first()
    assert (r.n_rows, r.n_null_keys, r.n_duplicate_keys, r.n_rows_in_duplicates) == (4, 1, 1, 2)
    parent = spark.createDataFrame([(1,)], "k bigint")
    f = quality.check_foreign_key(df, "c", "k", parent, "p", "k").first()
    assert (f.n_rows, f.n_null, f.n_orphan_rows, f.n_orphan_values) == (4, 1, 1, 1)


def test_detect_duplicates_one_survivor_among_copies(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (2, 1, "c")], "k bigint, v bigint, tag string")
    out = quality.detect_duplicates(df, ["k"], ["v"], "tag").collect()
    assert len(out) == 2 and sum(r.is_survivor for r in out) == 1 and all(r.n_rows == 2 for r in out)
