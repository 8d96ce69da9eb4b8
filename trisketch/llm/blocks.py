"""DataFrames with one row per block of documents, storing compressed arrays in binary columns.

One row per n-gram would produce shuffle files several times the size of the corpus. Instead, the
unit of work is a block of a few million tokens. Blocks exchange data only via :func:`sum_by_key`.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from trisketch import settings
from trisketch.llm.words import offsets

Arrays = dict[str, np.ndarray]

# Packed keys are cheaper than rows, so scale the per-task row limit by this factor.
_KEYS_PER_ROW = 4

# Most counts fit in one byte. This sentinel marks a count stored in the `large` column instead.
_LARGE = 255
_COUNTS_SCHEMA = "small binary, large binary"


def block_schema(array_cols: list[str], count_cols: tuple[str, ...] = ()) -> str:
    """Return the DDL schema of a block table with the given array and integer columns."""
    columns = [
        *(f"{name} binary" for name in array_cols),
        *(f"{name} bigint" for name in count_cols),
    ]
    return ", ".join(["block bigint", *columns])


def block_row(block_id: int, values: dict[str, np.ndarray | int]) -> pa.RecordBatch:
    """Build one row of a block table, compressing the array values."""
    columns = {
        name: [v if isinstance(v, int) else _pack(v)] for name, v in values.items()
    }
    return pa.record_batch({"block": [block_id], **columns})


def map_blocks(
    func: Callable[[int, Arrays], pa.RecordBatch], schema: str, *dfs: DataFrame
) -> DataFrame:
    """Apply ``func`` to each block's id and its arrays from all ``dfs``."""

    def process_block(rows: pa.Table) -> pa.Table:
        names = [name for name in rows.column_names if name != "block"]
        arrays = {name: _unpack(rows[name].drop_null()[0].as_py()) for name in names}
        return pa.table(func(rows["block"][0].as_py(), arrays))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from process_block(pa.table(batch.slice(row_idx, 1))).to_batches()

    if len(dfs) == 1:
        return dfs[0].mapInArrow(process_partition, schema)
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.groupBy("block").applyInArrow(process_block, schema)


def sum_by_key(
    get_key_counts: Callable[[Arrays], tuple[np.ndarray, np.ndarray]],
    n_keys: int,
    *dfs: DataFrame,
) -> DataFrame:
    """Sum counts by key across all blocks and return the global totals for each block's keys.

    ``get_key_counts`` returns a block's distinct hashed keys in ascending order, with a row of
    counts for each. ``n_keys`` is the total number of keys it returns over all blocks. The result
    has the arrays ``totals`` (the summed counts) and ``first`` (true in exactly one block per key).
    Keys are shuffled in one packet per block and hash range, which limits skew: even a hot key
    reaches its task only once per block.
    """
    n_ranges = 1 + n_keys // (
        _KEYS_PER_ROW * settings.max_task_rows(dfs[0].sparkSession)
    )

    def scatter(block_id: int, arrays: Arrays) -> pa.RecordBatch:
        keys, counts = get_key_counts(arrays)
        range_ids = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        bounds = np.append(starts, len(keys))
        packets = {
            "keys": _split_into_packets(keys, bounds),
            **_encode_counts(counts, bounds),
        }
        return pa.record_batch(
            {
                "block": np.full(len(starts), block_id),
                "part": range_ids[starts],
                **packets,
            }
        )

    def aggregate(packets: pa.Table) -> pa.Table:
        packets = packets.sort_by("block")
        keys = _concat_packets(packets["keys"], np.uint64)
        counts = _decode_counts(packets).reshape(len(keys), -1)
        order = np.argsort(keys)
        starts = np.append(0, np.flatnonzero(np.diff(keys[order])) + 1)
        group_ids = np.empty_like(order)
        group_ids[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )
        sums = [np.bincount(group_ids, column).astype(np.int64) for column in counts.T]
        totals = np.column_stack(sums).take(group_ids, axis=0)
        is_first = np.zeros(len(keys), bool)
        is_first[np.minimum.reduceat(order, starts)] = True
        bounds = offsets([len(packet.as_buffer()) // 8 for packet in packets["keys"]])
        results = {
            "first": _split_into_packets(is_first, bounds),
            **_encode_counts(totals, bounds),
        }
        return pa.table({"block": packets["block"], "part": packets["part"], **results})

    def gather(results: pa.Table) -> pa.Table:
        results = results.sort_by("part")
        is_first = _concat_packets(results["first"], bool)
        totals = _decode_counts(results).reshape(len(is_first), -1)
        return pa.table(
            block_row(
                results["block"][0].as_py(), {"totals": totals, "first": is_first}
            )
        )

    return (
        map_blocks(
            scatter, f"block bigint, part bigint, keys binary, {_COUNTS_SCHEMA}", *dfs
        )
        .groupBy("part")
        .applyInArrow(
            aggregate, f"block bigint, part bigint, first binary, {_COUNTS_SCHEMA}"
        )
        .groupBy("block")
        .applyInArrow(gather, block_schema(["totals", "first"]))
    )


def _split_into_packets(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``rows`` at ``bounds`` into binary packets, without a Python loop."""
    byte_offsets = (bounds * rows[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _encode_counts(rows: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    counts = rows.ravel()
    bounds = bounds * rows[0].size
    large_idx = np.flatnonzero(counts >= _LARGE)
    return {
        "small": _split_into_packets(
            np.minimum(counts, _LARGE).astype(np.uint8), bounds
        ),
        "large": _split_into_packets(
            counts[large_idx].astype(np.int64), np.searchsorted(large_idx, bounds)
        ),
    }


def _decode_counts(packets: pa.Table) -> np.ndarray:
    counts = _concat_packets(packets["small"], np.uint8).astype(np.int64)
    counts[counts == _LARGE] = _concat_packets(packets["large"], np.int64)
    return counts


def _concat_packets(packets: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packets.to_pylist()), dtype)


def _pack(values: np.ndarray) -> bytes:
    """Split an integer array into byte planes and compress it. A header stores the original dtype,
    the downcast storage dtype and the number of columns (zero for a 1-D array)."""
    is_nonnegative = values.min(initial=0) >= 0
    storage_dtype = (
        np.min_scalar_type(values.max(initial=0)) if is_nonnegative else values.dtype
    )
    flat = values.T.astype(storage_dtype, order="C").ravel()
    planes = np.ascontiguousarray(
        flat.view(np.uint8).reshape(-1, storage_dtype.itemsize).T
    )
    header = bytes(
        [ord(values.dtype.char), ord(storage_dtype.char), sum(values.shape[1:])]
    )
    return header + zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    original_dtype = np.dtype(chr(data[0]))
    storage_dtype = np.dtype(chr(data[1]))
    n_cols = data[2]
    planes = np.frombuffer(zstandard.decompress(data[3:]), np.uint8).reshape(
        storage_dtype.itemsize, -1
    )
    values = planes[-1].astype(storage_dtype, copy=False)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    values = values.astype(original_dtype, copy=False)
    return values.reshape(n_cols, -1).T if n_cols else values
