"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import diff, duck, rows_duck, rows_spark
from estatelake.plans import analysis_jobs, brokerage, cell_jobs, geo_jobs, history_jobs, proposal_jobs, quality_jobs, silver_layer, text_jobs, view_jobs
from estatelake.plans.sql import reference_sql

MODULES = [brokerage, geo_jobs, analysis_jobs, quality_jobs, view_jobs, cell_jobs, text_jobs, silver_layer, history_jobs, proposal_jobs]


def library_jobs():
    jobs = {}
    for name in reference_sql.all_sql():
        for m in MODULES:
            if hasattr(m, name):
                jobs[name] = getattr(m, name)
    return jobs


JOBS = library_jobs()


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf0001, con, name):
    got = rows_spark(JOBS[name](spark, sf0001))
    want = rows_duck(con, reference_sql.sql_for(name))
    assert diff(got, want) is None, diff(got, want)


def test_ordered_flagship(spark, sf0001, con):
    got = rows_spark(brokerage.kpi_office_month(spark, sf0001))
    want = rows_duck(con, reference_sql.sql_for("kpi_office_month"))
    assert diff(got, want, ordered=True) is None


def test_jobs_over_stored_silver_layer(spark, sf0001, con, tmp_path):
    """KPI jobs give the same rows when they read a stored silver layer."""
    from estatelake.operators import marts
    from estatelake.plans.lake import Lake

    silver_layer.build_silver_layer(spark, sf0001, str(tmp_path / "silver"))
    lk = Lake(spark, sf0001, silver_root=str(tmp_path / "silver"))
    got = rows_spark(lk.view("metric_sales_summary").query(["office_id", "contract_month"],
                                           ["n_contracts", "total_settled_price", "avg_discount_rate"]))
    want = rows_duck(con, reference_sql.sql_for("kpi_office_month"))
    assert diff(got, want) is None
    got2 = rows_spark(marts.sales_funnel(lk.inquiries))
    assert diff(got2, rows_duck(con, reference_sql.sql_for("mv_sales_funnel"))) is None
