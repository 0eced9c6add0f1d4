"""The business metric views.  Each is defined by its text in ``views/`` and nothing else."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.bands import age_band, walk_band
from estatelake.operators.metrics import MetricView, Tables

BUSINESS_VIEWS = ("metric_sales_summary", "metric_property", "metric_customer", "metric_funnel")


def view_text(name: str) -> str:
    return files("estatelake.operators").joinpath("views", f"{name}.yaml").read_text(encoding="utf-8")


def load_view(spark: SparkSession, name: str, tables: Tables, as_of: str | None = None) -> MetricView:
    return MetricView.from_yaml(spark, view_text(name), tables, as_of)


def with_walk_band(properties: DataFrame) -> DataFrame:
    return properties.withColumn("walk_band", walk_band("walk_minutes"))


def with_age_band(customers: DataFrame) -> DataFrame:
    return customers.withColumn("age_band", age_band("age"))


def grand_totals(spark: SparkSession, texts: dict[str, str], tables: Tables, as_of: str | None = None) -> DataFrame:
    """(view_name, measure_name, value): every measure of every view over all rows of its source."""
    def totals(name: str, text: str) -> DataFrame:
        view = MetricView.from_yaml(spark, text, tables, as_of)
        pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure_name"), F.col(m).cast("double").alias("value"))
                                    for m in view.measure_names])).alias("pair")
        return view.query().select(pairs).select(F.lit(name).alias("view_name"), "pair.*")

    return reduce(DataFrame.union, [totals(name, text) for name, text in texts.items()])
