"""Helpers for adding result columns to a document DataFrame while preserving its other columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trisketch.operators.skew import lookup_join
from trisketch.sources.scratch import MaterializedTable, materialize

_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 16
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a key that identifies documents even when ids are null or duplicated. Rows with the
    same ``doc_id`` and ``text`` share a key. Keys sort by id, nulls first."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(to_utf8_bytes()).alias("digest"),
    )


def nest_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols`` without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unnest_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`nest_rows`. ``result_cols`` replace same-named input columns or are appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in _struct_field_names(rows, "row")
    }
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return rows.select(*columns.values())


def left_join_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, lookup_count: int
) -> DataFrame:
    """Apply :func:`nest_rows` and left-join ``lookup_df``, which must be unique on ``key``."""
    return lookup_join(
        nest_rows(rows, key=key), lookup_df, ["key"], "left", table_rows=lookup_count
    )


def apply_chunked_udf(
    func: Callable[..., list],
    schema: str,
    data_col: Column,
    *extra_cols: Column,
    chunk_size: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to small chunks of rows in an Arrow UDF and return a struct column.

    ``func`` receives one list of values for ``data_col``, a binary or array column, and one for
    each of ``extra_cols``. It must return one tuple per row.
    """
    use_small_batches(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(columns[0], chunk_size):
                results = func(*(column[chunk].to_pylist() for column in columns))
                yield pa.array(results, arrow_type)

    # Nondeterministic, so the optimizer does not duplicate the call per filter and field access.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return udf(
        F.struct(
            *(column.alias(f"_{i}") for i, column in enumerate((data_col, *extra_cols)))
        )
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    A task holds several off-heap copies of each batch, and the default limit is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def flatten_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    nested_df = nest_rows(rows, result=struct_col)
    return unnest_rows(
        nested_df,
        **{
            name: F.col("result")[name]
            for name in _struct_field_names(nested_df, "result")
        },
    )


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of a binary or array column, each about ``chunk_size`` bytes or elements."""
    is_nested = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_nested else pc.binary_length(values)
    end_offsets = np.cumsum(
        lengths.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    if len(end_offsets):
        target_offsets = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // chunk_size) + 1
        )
        boundaries = np.unique(
            np.searchsorted(end_offsets, target_offsets, "right")
        ).tolist()
        yield from map(slice, boundaries, boundaries[1:])


def checkpoint(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``rows`` to shared scratch storage and clean up its shuffle files immediately.

    Full-corpus shuffles would otherwise occupy disk space until the next garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _struct_field_names(rows: DataFrame, col_name: str) -> list[str]:
    return rows.schema[col_name].dataType.names
