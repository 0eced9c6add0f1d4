"""Business classifications used as metric dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landslide grades as published: special warning zone, warning zone.
SPECIAL_WARNING = "特別警戒区域"
WARNING = "警戒区域"

# Hazard classes, first match wins: red zone, yellow zone, flood-prone, none.
RED_ZONE = "レッドゾーン"
YELLOW_ZONE = "イエローゾーン"
FLOOD_ZONE = "浸水想定区域"
NO_HAZARD = "ハザードなし"

# Walking-time bands to the nearest station: within 5/10/15 minutes, over 15.
WALK_BANDS = ("5分以内", "10分以内", "15分以内", "15分超")

# Age bands: 20s (teens included), 30s, 40s, 50s, 60 and over (NULL included).
AGE_BANDS = ("20代", "30代", "40代", "50代", "60代以上")

# Funnel stages in order: lead, viewing, application, closed, lost.
FUNNEL_STAGES = ("反響", "内見", "申込", "成約", "失注")

# Property types: detached house, apartment.
PROPERTY_TYPES = ("戸建", "マンション")

# Prefectures in scope: code -> name.
PREFECTURES = {
    "11": "埼玉県",
    "12": "千葉県",
    "13": "東京都",
    "14": "神奈川県",
    "23": "愛知県",
    "27": "大阪府",
    "40": "福岡県",
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hazard_type(landslide_grade: Column | str, flood_depth_class: Column | str) -> Column:
    g, f = _c(landslide_grade), _c(flood_depth_class)
    return (
        F.when(g == SPECIAL_WARNING, F.lit(RED_ZONE))
        .when(g == WARNING, F.lit(YELLOW_ZONE))
        .when(f.isNotNull(), F.lit(FLOOD_ZONE))
        .otherwise(F.lit(NO_HAZARD))
    )


def walk_band(minutes: Column | str) -> Column:
    m = _c(minutes)
    return (
        F.when(m <= 5, F.lit(WALK_BANDS[0]))
        .when(m <= 10, F.lit(WALK_BANDS[1]))
        .when(m <= 15, F.lit(WALK_BANDS[2]))
        .otherwise(F.lit(WALK_BANDS[3]))
    )


def age_band(age: Column | str) -> Column:
    a = _c(age)
    return (
        F.when(a < 30, F.lit(AGE_BANDS[0]))
        .when(a < 40, F.lit(AGE_BANDS[1]))
        .when(a < 50, F.lit(AGE_BANDS[2]))
        .when(a < 60, F.lit(AGE_BANDS[3]))
        .otherwise(F.lit(AGE_BANDS[4]))
    )


def prefecture_name(code: Column | str) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in PREFECTURES.items() for x in kv])
    return mapping[_c(code)]
