"""Where new offices would reach the most customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators import spatial

PLAN = "site_rank int, station_id long, n_inquiries long, served_share double"


def office_placement_plan(inquiries: DataFrame, properties: DataFrame, offices: DataFrame, stations: DataFrame,
                          n: int = 10, radius_m: float = 5000.0) -> DataFrame:
    """Up to ``n`` stations, each the one that brings most further inquiries within ``radius_m`` of an office.

    An inquiry stands at its property's place.  Of stations that serve as many, the one with the
    smaller id is chosen; the plan ends early when no station would serve any more.

    Inquiries are counted by property first, and each property keeps the list of stations in its
    reach.  A round then filters and sums that stored table; only its best station comes to the driver.
    """
    demand = inquiries.groupBy("property_id").agg(F.count("*").alias("n")).join(
        properties.select("property_id", "lat", "lng"), "property_id").checkpoint()
    served = spatial.within_radius(demand, offices, radius_m, "property_id", ("office_id",)).select("property_id").distinct()
    reach = spatial.within_radius(demand, stations, radius_m, "property_id", ("station_id",)).groupBy("property_id").agg(
        F.collect_set("station_id").alias("stations"))
    unserved = demand.join(served, "property_id", "left_anti").join(reach, "property_id", "left").select("n", "stations").checkpoint()
    total = demand.agg(F.sum("n")).first()[0] or 0
    done = total - (unserved.agg(F.sum("n")).first()[0] or 0)
    plan: list[tuple[int, int, int, float]] = []
    while len(plan) < n:
        chosen = F.array(*[F.lit(site[1]) for site in plan]).cast("array<long>")
        best = (unserved.where(~F.arrays_overlap("stations", chosen)).select("n", F.explode("stations").alias("station_id"))
                .groupBy("station_id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "station_id").first())
        if best is None:
            break
        done += best.n
        plan.append((len(plan) + 1, best.station_id, best.n, done / total))
    return inquiries.sparkSession.createDataFrame(plan, PLAN)
