"""Run an operator that needs one id for each row on tables that have none."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_ids(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of ``operator`` on docs (doc_id, text), even if some doc_id is null or repeated.

    Only then are rows numbered, in the order of doc_id, nulls last, and text.  The result
    has one row for each row that the operator returns, with the doc_id that it came with.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return operator(docs)
    rows = docs.orderBy(F.asc_nulls_last("doc_id"), "text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = operator(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    return rows.select("row", "doc_id").join(found, "row").drop("row")
