"""Large integer tables packed with many records per row for efficient grouping and shuffling.

A corpus has about as many windows and shingles as words, so per-row overhead would dominate the
computation. Instead, each row packs the records that stay in a bucket or move to one other bucket.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.compact_windows import Columns, mark_run_starts

_PACKED_SCHEMA = "bucket long, sender long, size long, names string, data binary"


def pack_bucket_rows(func: Callable[[pa.Table], Columns], rows: DataFrame) -> DataFrame:
    """Group ``rows`` by ``bucket``, apply ``func`` to each group and pack the results."""

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack(func(group), group["bucket"][0].as_py())

    return rows.groupBy("bucket").applyInArrow(pack_group, _PACKED_SCHEMA)


def map_buckets_without_shuffle(
    func: Callable[[Columns], Columns], packed_df: DataFrame, schema: str | None = None
) -> DataFrame:
    """Shuffle-free :func:`map_buckets` for one DataFrame whose records have not changed bucket."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            result = func(_unpack(row))
            output = (
                pa.table(result) if schema else _pack(result, row["bucket"][0].as_py())
            )
            yield from output.to_batches()

    return packed_df.mapInArrow(process_partition, schema or _PACKED_SCHEMA)


def map_buckets(
    func: Callable[..., Columns],
    *packed_dfs: DataFrame,
    rows: DataFrame | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each bucket's records from all ``packed_dfs`` and, if given, the unpacked
    ``rows``. Buckets with no records in the first DataFrame are skipped.

    Return unpacked rows if ``schema`` is given, otherwise a packed DataFrame. Packed records with a
    ``to`` column are routed to that bucket and gain a ``sender`` column; others keep their bucket.
    """
    n_inputs = len(packed_dfs)

    def process_bucket(group: pa.Table, *unpacked: Columns) -> pa.Table:
        sides = group["side"].to_numpy()
        if not (sides == 0).any():
            return pa.table({})
        result = func(
            *(_unpack(group.filter(sides == i)) for i in range(n_inputs)), *unpacked
        )
        return pa.table(result) if schema else _pack(result, group["bucket"][0].as_py())

    def process_group(group: pa.Table) -> pa.Table:
        return process_bucket(group)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return process_bucket(
            left, {name: right[name].to_numpy() for name in right.column_names}
        )

    tagged_dfs = (df.withColumn("side", F.lit(i)) for i, df in enumerate(packed_dfs))
    grouped = reduce(DataFrame.union, tagged_dfs).groupBy("bucket")
    if rows is None:
        return grouped.applyInArrow(process_group, schema or _PACKED_SCHEMA)
    return grouped.cogroup(rows.groupBy("bucket")).applyInArrow(
        process_cogroup, schema or _PACKED_SCHEMA
    )


def _pack(columns: Columns, bucket: int) -> pa.Table:
    names = [name for name in columns if name not in ("to", "sender")]
    values = np.array([columns[name] for name in names], np.int64)
    sender = bucket if "to" in columns else None
    if sender is not None:
        order = np.argsort(columns["to"])
        run_starts = np.flatnonzero(mark_run_starts(columns["to"][order]))
        targets = columns["to"][order[run_starts]]
        bounds = np.append(run_starts, len(order))
        buffers = bounds * values.itemsize * len(names), values.T[order].tobytes()
        data = pa.Array.from_buffers(
            pa.large_binary(), len(run_starts), [None, *map(pa.py_buffer, buffers)]
        )
    else:
        targets = np.array([bucket])
        bounds = np.array([0, values.shape[1]])
        data = pa.array([zstandard.compress(values.tobytes(), 1)])
    packed = {
        "bucket": targets,
        "sender": pa.repeat(pa.scalar(sender, pa.int64()), len(targets)),
        "size": np.diff(bounds),
        "names": pa.repeat(" ".join(names), len(targets)),
        "data": data.cast(pa.binary()),
    }
    return pa.table(packed).filter(packed["size"] > 0)


def _unpack(packed: pa.Table | pa.RecordBatch) -> Columns:
    if not len(packed):
        return defaultdict(lambda: np.zeros(0, np.int64))
    names = packed["names"][0].as_py().split()
    sizes = packed["size"].to_numpy()
    data = b"".join(packed["data"].to_pylist())
    if packed["sender"].null_count:
        values = np.frombuffer(zstandard.decompress(data), np.int64)
        return dict(zip(names, values.reshape(len(names), -1)))
    records = np.frombuffer(data, np.int64).reshape(-1, len(names))
    return dict(
        zip(names, records.T.copy()),
        sender=np.repeat(packed["sender"].to_numpy(), sizes),
    )
