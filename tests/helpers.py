"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trisketch import settings
from trisketch.sources.tables import SCHEMAS, create_summary_table, table_path

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1

LOW_LIMITS_CONF = {
    settings.BROADCAST_ROWS: "0",
    settings.TASK_ROWS: "20",
    settings.LIST_LENGTH: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def create_edges_df(spark, edges):
    return create_summary_table(spark, list(edges), "src bigint, dst bigint")


def create_items_df(spark, items):
    return create_summary_table(spark, [(item,) for item in items], "item bigint")


def sort_nulls_last(tuples):
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def rows(df):
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_nulls_last(map(tuple, df.collect()))


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_part_lines(directory):
    """Read the lines of all part files in a directory, in filename order."""
    text = "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(directory).glob("part-*"))
    )
    return text.split("\n")[:-1]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            _close(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _normalize_table(table):
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
