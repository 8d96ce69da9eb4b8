"""Skew-aware joins and row expansion that keep tasks balanced in the presence of hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.sources.scratch import materialize

# A hot key must account for more than 1 / _HOT_SHARE of the rows across all oversized keys. This
# keeps the number of hot keys below _HOT_SHARE, which bounds the size of the broadcast.
_HOT_SHARE = 100_000

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLES_PER_TASK = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have one row per join key.

    ``table_rows`` is a counted or proven upper bound on the lookup table's row count. A small table
    is broadcast; otherwise both sides are shuffled, with the hot keys salted.
    """
    if table_rows <= settings.max_broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, find_hot_keys(df.select(*on)))


def lookup_vertices(
    df: DataFrame,
    vertices: DataFrame,
    vertex_cols: Sequence[str],
    how: str = "left",
    *,
    table_rows: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each column in ``vertex_cols`` to a lookup table keyed by ``(*by, vertex)``.

    Value columns are suffixed with the vertex column's name, e.g. ``degree_u`` for ``u``. Equivalent
    to one :func:`lookup_join` per vertex column, except that hot keys are detected only once.
    """
    value_cols = [name for name in vertices.columns if name not in (*by, "vertex")]
    can_broadcast = table_rows <= settings.max_broadcast_rows(df.sparkSession)
    hubs = None
    if not can_broadcast:
        hubs = find_hot_keys(
            df.select(*by, F.explode(F.array(*vertex_cols)).alias("vertex"))
        )
    for vertex_col in vertex_cols:
        aliased_cols = [f"{name} AS {name}_{vertex_col}" for name in value_cols]
        lookup_df = vertices.selectExpr(*by, f"vertex AS {vertex_col}", *aliased_cols)
        if can_broadcast:
            df = df.join(F.broadcast(lookup_df), [*by, vertex_col], how)
        else:
            hot_keys_df = (
                None if hubs is None else hubs.withColumnRenamed("vertex", vertex_col)
            )
            df = salted_join(df, lookup_df, [*by, vertex_col], how, hot_keys_df)
    return df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Run a sort-merge join that salts each hot key across several tasks and replicates its lookup
    row for every salt value. ``hot_keys_df`` comes from :func:`hot_keys` and may be keyed by a
    subset of the join columns."""
    if hot_keys_df is None:
        return df.join(lookup_df.hint("merge"), list(on), how)
    hot_key_cols = [name for name in on if name in hot_keys_df.columns]
    replicated_df = (
        lookup_df.join(F.broadcast(hot_keys_df), hot_key_cols, "left")
        .withColumn("_salt", F.expr("explode(sequence(0L, coalesce(_slices, 1) - 1))"))
        .drop("_slices")
    )
    salted_df = with_salt(df, hot_key_cols, hot_keys_df)
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def with_salt(df: DataFrame, on: Sequence[str], hot_keys_df: DataFrame) -> DataFrame:
    """Add a ``_salt`` column: a salt bucket for rows with a hot key, and 0 for all other rows.

    The salt hashes the row and its input partition ID, so even duplicate rows are spread out, and a
    retried task assigns the same salts regardless of row order. Keys containing nulls never match
    in a join but are still shuffled, so they are salted too.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(*hashable_cols, "_partition")
    key_aliases = {name: f"_hot_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return (
        df.withColumn("_partition", F.spark_partition_id())
        .join(
            F.broadcast(hot_keys_df.withColumnsRenamed(key_aliases)),
            join_conditions,
            "left",
        )
        .withColumn("_salt", F.coalesce(F.pmod(row_hash, "_slices"), F.lit(0)))
        .drop("_slices", "_partition", *key_aliases.values())
    )


def hot_keys(key_counts: DataFrame, count_col: str) -> DataFrame:
    """Return the keys too large for one task, with the number of tasks each needs as ``_slices``.
    ``key_counts`` has one row per key. The result is always small enough to broadcast.
    """
    max_rows = settings.max_task_rows(key_counts.sparkSession)
    oversized_keys = key_counts.filter(f"{count_col} > {max_rows}")
    return (
        oversized_keys.filter(
            F.col(count_col)
            > oversized_keys.agg(F.sum(count_col) / _HOT_SHARE).scalar()
        )
        .withColumn("_slices", F.expr(f"bigint(ceil({count_col} / {max_rows}))"))
        .drop(count_col)
    )


def find_hot_keys(keys_df: DataFrame) -> DataFrame | None:
    """Return :func:`hot_keys` for a DataFrame of key columns, or ``None`` if there are none.

    Row counts are estimated from a sample. Sampling affects only partitioning, never the results.
    """
    fraction = min(
        1.0, _SAMPLES_PER_TASK / settings.max_task_rows(keys_df.sparkSession)
    )
    estimated_counts = (
        keys_df.sample(fraction=fraction, seed=0)
        .groupBy(*keys_df.columns)
        .agg((F.count("*") / fraction).alias("_size"))
    )
    hot_keys_table = materialize(hot_keys(estimated_counts, "_size"))
    return hot_keys_table.rows if hot_keys_table.count else None


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbering the copies from 0 in
    ``index_col``. Large expansions are split into chunks and distributed across tasks.
    """
    spark = df.sparkSession
    chunk_size = settings.max_task_rows(spark)
    single_chunk_df = df.filter(f"{count_col} <= {chunk_size}").withColumn(
        "_start", F.expr("0L")
    )
    multi_chunk_df = (
        df.filter(f"{count_col} > {chunk_size}")
        .withColumn(
            "_start", F.expr(f"explode(sequence(0L, {count_col} - 1, {chunk_size}L))")
        )
        .repartition(settings.parallelism(spark), *df.columns, "_start")
    )
    copy_index = F.expr(
        f"explode(sequence(_start, least(_start + {chunk_size}, {count_col}) - 1))"
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn(index_col, copy_index)
        .drop("_start")
    )
