"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id with a link; a component is its smallest id.

    Alternates two contractions until nothing changes: every node links its
    larger neighbours to the smallest one near it, then its smaller ones.  Only
    grouped minimums and joins are used, so a node with millions of links is
    aggregated before the shuffle.  Each round is stored in the session's
    checkpoint folder.  Null ids and links from an id to itself are ignored.
    """
    stars = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct())
        before = state
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
