"""Check that each job with a DuckDB query matches its rows, column names and types exactly."""

from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_same_table, run_sql
from trisketch.plans.catalog import JOBS

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

parametrize_jobs = pytest.mark.parametrize("name", STATEMENTS)


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(autouse=True)
def guarded_intermediate_plans(monkeypatch):
    """Also check the physical plan of every intermediate table a job writes."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


def assert_job_matches_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_same_table(result_df.toArrow(), run_sql(data_dir, STATEMENTS[name]))
    assert_scalable_plan(result_df)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, sample_dir, name)


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_large_data_plans(
    spark, odd_dir, tight_limits, name
):
    assert_job_matches_sql(spark, odd_dir, name)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, empty_dir, name)
