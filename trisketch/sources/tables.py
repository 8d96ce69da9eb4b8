"""Schemas and readers for the Parquet input tables, covering the columns the built-in jobs use."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "edge_lines": "line_id bigint, dataset string, line string",
    "graph_edges": "src bigint, dst bigint, added_at timestamp",
    "edge_changes": (
        "change_id bigint, changed_at timestamp, src bigint, dst bigint, removed boolean"
    ),
    "vertex_pairs": "pair_id bigint, src bigint, dst bigint, linked boolean, held_out boolean",
    "item_lines": "line_id bigint, batch_no bigint, line string",
    "item_feed": "seq_no bigint, feed string, sent_at timestamp, item bigint",
    "item_tallies": "tally_id bigint, item bigint, weight bigint",
    "item_probes": "probe_id bigint, item bigint",
    "item_ranges": "range_id bigint, lo bigint, hi bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "events": "event_id bigint, value double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to ``<table_name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_summary_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
