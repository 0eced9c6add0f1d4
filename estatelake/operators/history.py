"""What changed and when: property versions and moves through the inquiry funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.bands import FUNNEL_STAGES
from estatelake.functions.core import month_start, trim_blanks


def property_version_history(deliveries: DataFrame) -> DataFrame:
    """One row for each property and updated_at, valid until the next version.

    Differing rows of one version are one: the largest listing price, then assessment
    price, then status wins.  ``price_change`` is null for a first version or without both prices.
    """
    best = F.max(F.struct("listing_price", "assessment_price", trim_blanks("status").alias("status"))).alias("v")
    versions = (deliveries.groupBy("property_id", F.col("updated_at").alias("valid_from")).agg(best)
                .select("property_id", "valid_from", "v.status", "v.listing_price"))
    order = Window.partitionBy("property_id").orderBy("valid_from")
    return versions.select(
        "property_id", F.row_number().over(order).alias("version_no"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "status", "listing_price",
        (F.col("listing_price") - F.lag("listing_price").over(order)).alias("price_change"))


def funnel_stage_flows(inquiries: DataFrame) -> DataFrame:
    """How many inquiries moved from one stage to another in each month: (month, from_stage, to_stage, n_moves).

    Takes all deliveries of an inquiry, not only its current row.  Its first row is a move
    from null; a resent row with the same stage is none.  Rows at other stages do not count.
    """
    stages = F.array(*map(F.lit, FUNNEL_STAGES))
    rows = (inquiries.select("inquiry_id", "received_at", trim_blanks("funnel_stage").alias("to_stage"))
            .withColumn("place", F.array_position(stages, F.col("to_stage"))).where("place > 0"))
    order = Window.partitionBy("inquiry_id").orderBy("received_at", "place")
    moves = rows.withColumn("from_stage", F.lag("to_stage").over(order)).where("not (from_stage <=> to_stage)")
    return moves.groupBy(month_start(F.to_date("received_at")).alias("month"), "from_stage", "to_stage").agg(F.count("*").alias("n_moves"))
