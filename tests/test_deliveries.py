"""Edge cases of delivered rows: identities of map points, coordinate systems, surveys, phone numbers."""

import random
import re

import pytest
from pyspark.sql import functions as F

from estatelake.functions.projection import PLANE_ZONES, vertex_to_degrees, zone
from estatelake.operators import cells, masking


def test_every_plane_zone_converts_back(spark):
    r = random.Random(1)
    points = [(crs, lat0 - r.uniform(0, 3), lng0 + r.uniform(-1, 1)) for crs, (lat0, lng0) in PLANE_ZONES.items() for _ in range(5)]
    rows = [(crs, *zone(crs).forward(lat, lng), lat, lng) for crs, lat, lng in points]
    lng, lat = vertex_to_degrees(F.col("crs"), F.col("x"), F.col("y"))
    df = spark.createDataFrame(rows, "crs string, x double, y double, lat double, lng double")
    off = df.select(F.greatest(F.abs(lng - F.col("lng")), F.abs(lat - F.col("lat"))).alias("off")).agg(F.max("off")).first()[0]
    assert len(PLANE_ZONES) == 4 and off < 1e-9


def plain_mask(text: str) -> str:
    def hide(run: re.Match) -> str:
        digits = [i for i, c in enumerate(run[0]) if c in "0123456789０１２３４５６７８９"]
        return "".join("*" if i in digits[:-4] else c for i, c in enumerate(run[0])) if len(digits) >= 10 else run[0]
    return re.sub(r"[0-9０-９](?:[-－ 　]?[0-9０-９])*", hide, text)


def test_phone_numbers_in_texts_are_masked_whole(spark):
    # Made-up numbers in many spellings.
    r = random.Random(2)
    texts = ["000-1234-5678 まで", "０００－１２３４－５６７８", "12345", "000--1234-5678", "a1234567890b 2024-01-05", "", "x" * 3]
    texts += ["".join(r.choice("0123456789９- －a") for _ in range(40)) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    got = [x[0] for x in df.select(masking.mask_phones_in_text(F.col("t"), "viewer")).collect()]
    assert got == [plain_mask(t) for t in texts] + [None] and got[0] == "***-****-5678 まで"


def test_offices_see_only_their_inquiries(spark):
    rows = spark.createDataFrame([("a", 1, "0123456789"), ("b", 2, None), ("c", None, "x")], "inquiry_id string, office_id bigint, memo string")
    for c in ("customer_id", "property_id", "inquiry_date", "visit_kind", "funnel_stage"):
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    see = lambda role: [(r.role, r.inquiry_id, r.memo) for r in masking.secure_inquiries(rows, role, 1).collect()]
    assert see("guest") == [("viewer", "a", "******6789")] and len(see("admin")) == 3 and see("admin")[0][2] == "0123456789"


def test_coverage_gaps_have_no_distance_limit(spark):
    points = spark.createDataFrame([(35.0, 139.0), (-34.0, -58.0), (None, None)], "lat double, lng double")
    offices = spark.createDataFrame([(1, 35.01, 139.0)], "office_id bigint, lat double, lng double")
    first = cells.office_coverage_gaps(points, offices).orderBy("gap_rank").first()
    assert first.center_lat < 0 and first.nearest_office_m > 1e7 and first.gap_score > 1e4
    assert {r.gap_score for r in cells.office_coverage_gaps(points, offices.limit(0)).collect()} == {None}
