"""Replay a stored table as a stream to backfill a streaming job from historical data."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.sources.paths import SharedPath
from trisketch.sources.tables import SCHEMAS, load_table, table_path


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table in place, in micro-batches of about ``batchBytes`` or a single file.
    A resumed job reads only new files."""
    path = table_path(data_dir, table_name)
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"no table at {path}")
    if not SharedPath(spark, path).is_folder():
        path = f"{path[:-1]}[{path[-1]}]"  # The file source accepts a single file only as a glob.
    return _read_parquet_stream(spark, path, table_name, bounded=True)


def replay_in_chunks(
    spark: SparkSession, data_dir: str, table_name: str, staging_dir: str, n_chunks: int
) -> Iterator[DataFrame]:
    """Replay a table in arbitrary order for ``StreamJob.backfill``. A directory is read in place.
    A single file cannot span micro-batches, so it is split by hash into ``n_chunks`` chunks.
    """
    if SharedPath(spark, table_path(data_dir, table_name)).is_folder():
        return iter([stream_table(spark, data_dir, table_name)])
    return replay_in_order(
        spark, data_dir, table_name, staging_dir, n_chunks, "pmod(xxhash64(*), 1024)"
    )


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_dir: str,
    at_least: int,
    batch_expr: str = "batch_no",
) -> Iterator[DataFrame]:
    """Replay a table ordered by the SQL expression ``batch_expr``, for ``StreamJob.backfill``.

    Each iteration copies the next range of complete batches to ``staging_dir`` using a pushed-down
    filter, and yields a stream over that directory. Ranges are copied lazily, without sorting the
    data. Each holds about ``batchBytes``, or less if needed to produce ``at_least`` ranges.

    When called again with the same staging directory, it first yields any unprocessed data from the
    last staged range, then resumes with the subsequent batches.
    """
    require_positive(at_least=at_least)
    staging_path = SharedPath(spark, staging_dir)
    source_df = load_table(spark, data_dir, table_name)

    def read_staged_stream(first: int, last: int) -> DataFrame:
        # Files in a range are not in batch order, so only single-batch ranges can be rate-limited.
        return _read_parquet_stream(
            spark, f"{staging_path}/range_*", table_name, bounded=first == last
        )

    is_pending = F.lit(True)
    if staged_ranges := [
        tuple(map(int, dir_name.split("_")[1:3]))
        for dir_name in staging_path.names("range_*")
    ]:
        yield read_staged_stream(*max(staged_ranges))
        is_pending = F.expr(batch_expr) > max(staged_ranges)[1]

    table_bytes = SharedPath(spark, table_path(data_dir, table_name)).size()
    n_ranges = max(at_least, math.ceil(table_bytes / settings.max_batch_bytes(spark)))
    consumed_path = None
    batch_numbers = source_df.filter(is_pending).selectExpr(f"{batch_expr} AS batch_no")
    for first, last in _compute_batch_ranges(batch_numbers, n_ranges):
        temp_path = staging_path.new_child("draft")
        range_path = staging_path.new_child(f"range_{first}_{last}_")
        source_df.filter(F.expr(batch_expr).between(first, last)).write.parquet(
            str(temp_path)
        )
        temp_path.move_to(range_path)
        if consumed_path:
            consumed_path.remove()
        yield read_staged_stream(first, last)
        consumed_path = range_path


def _compute_batch_ranges(df: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    """Return ``(first, last)`` batch numbers for about ``n_ranges`` ranges of similar row count.
    An oversized batch gets its own range. The windows process only one row per batch.
    """
    rows_per_range = F.ceil(F.sum("count").over(Window.partitionBy()) / n_ranges)
    row_offset = F.sum("count").over(Window.orderBy("batch_no")) - F.col("count")
    ranges = (
        df.groupBy("batch_no")
        .count()
        .withColumns(
            {
                "range": F.floor(row_offset / rows_per_range),
                "alone": F.col("count") > rows_per_range,
            }
        )
        .groupBy("range", "alone")
        .agg(F.min("batch_no").alias("first"), F.max("batch_no").alias("last"))
    )
    return sorted((row.first, row.last) for row in ranges.collect())


def _read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, bounded: bool
) -> DataFrame:
    # By default Spark skips files a week older than the newest, which could drop historical data.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if bounded:
        reader = reader.option("maxBytesPerTrigger", settings.max_batch_bytes(spark))
    return reader.parquet(path)
