"""Metric views loaded from their definition texts."""

import datetime as dt

import pytest

from compare import diff, duck, rows_duck, rows_spark
from estatelake.operators import metric_views
from estatelake.operators.metrics import MetricView
from estatelake.plans import brokerage
from estatelake.plans.lake import Lake

TEXT = """
version: 1.1
source: |
  SELECT c.id, c.price, CASE WHEN a.grade = '{x}' THEN 'odd' ELSE 'even' END AS kind,
         DATEDIFF(CURRENT_DATE(), c.signed) AS age   -- days
  FROM deals c LEFT JOIN areas a ON c.area = a.area;
dimensions:
  - name: kind
    expr: kind
measures:
  - name: n
    expr: COUNT(id)
  - name: mean_age
    expr: AVG(age)
"""


@pytest.fixture()
def tables(spark):
    def never(columns):
        raise AssertionError("the text does not name this table")

    deals = spark.createDataFrame([(1, 10, "a", dt.date(2024, 1, 1)), (2, 20, "b", dt.date(2024, 1, 3))], "id int, price int, area string, signed date")
    return {"deals": lambda columns: deals, "areas": spark.createDataFrame([("a", "{x}")], "area string, grade string"), "others": never}


def test_source_and_measures_come_from_the_text(spark, tables):
    view = MetricView.from_yaml(spark, TEXT, tables, as_of="2024-01-11")
    assert sorted(tuple(r) for r in view.query(["kind"]).collect()) == [("even", 1, 8.0), ("odd", 1, 10.0)]
    assert not [t for t in spark.catalog.listTables() if t.name in tables]


def test_a_changed_expression_changes_only_its_measure(spark, tables):
    changed = {"a": TEXT, "b": TEXT.replace("COUNT(id)", "SUM(price)")}
    got = {(r.view_name, r.measure_name): r.value for r in metric_views.grand_totals(spark, changed, tables, "2024-01-11").collect()}
    assert got == {("a", "n"): 2.0, ("a", "mean_age"): 9.0, ("b", "n"): 30.0, ("b", "mean_age"): 9.0}


def test_grand_totals_agree_with_finer_grains(spark, sf0001):
    got = {(r.view_name, r.measure_name): r.value for r in brokerage.metric_views_from_text(spark, sf0001).collect()}
    assert len(got) == 23
    sales = Lake(spark, sf0001).view("metric_sales_summary")
    for name, measures in (("n_contracts", ["n_contracts"]), ("total_commission", ["total_commission"])):
        assert sum(r[1] for r in sales.query(["area_code"], measures).collect()) == got["metric_sales_summary", name]
    funnel = brokerage.metric_funnel(spark, sf0001).collect()
    assert sum(r.n_naiken for r in funnel) == got["metric_funnel", "n_naiken"]
