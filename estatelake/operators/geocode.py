"""Address strings to town-block coordinates.

An address is normalised (NFKC, white space removed, the chome digit before
丁目 written in kanji) and matched against ``city_name || town_name`` of the
address points, optionally preceded by the block's prefecture name.

The match is one equi-join: every start of an address that is as long as some name is
looked up among the names.  The longest town name wins, then the smallest code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.text import nfkc
from estatelake.session import broadcast_if_small

# Chome numbers 1-9 as kanji numerals.
KANJI_DIGITS = {"1": "一", "2": "二", "3": "三", "4": "四", "5": "五", "6": "六", "7": "七", "8": "八", "9": "九"}
CHOME = "丁目"


def normalise_address(address) -> F.Column:
    a = F.regexp_replace(nfkc(address), r"[\s\p{Z}]", "")
    for digit, kanji in KANJI_DIGITS.items():
        a = F.regexp_replace(a, f"(?<![0-9]){digit}{CHOME}", f"{kanji}{CHOME}")
    return a


def geocode(properties: DataFrame, address_points: DataFrame) -> DataFrame:
    blocks = address_points.select(
        F.struct((-F.length("town_name")).alias("shorter"), "block_code", "lat", "lng").alias("block"),
        F.explode(F.array(F.concat("city_name", "town_name"), F.concat("pref_name", "city_name", "town_name"))).alias("start"))
    names = blocks.where("start is not null").groupBy("start").agg(F.min("block").alias("block")).checkpoint()
    # As many as the lengths that names have, a few dozen.
    lengths = F.array(*[F.lit(r[0]) for r in names.select(F.length("start")).distinct().orderBy(F.length("start")).collect()]).cast("array<int>")
    starts = properties.select("property_id", normalise_address(F.col("address")).alias("address")).select(
        "property_id", F.explode(F.transform(F.filter(lengths, lambda n: n <= F.length("address")), lambda n: F.substring(F.col("address"), F.lit(1), n))).alias("start"))
    best = starts.join(broadcast_if_small(names), "start").groupBy("property_id").agg(F.min("block").alias("block"))
    return properties.select("property_id").join(best, "property_id", "left").select(
        "property_id", "block.block_code", F.col("block.lat").alias("geo_lat"), F.col("block.lng").alias("geo_lng"))
