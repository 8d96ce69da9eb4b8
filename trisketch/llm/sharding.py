"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. In round-robin order,
each shard takes the next free slot in its permutation. Slot counts are balanced to within one, and
adding or removing a shard remaps few keys of other shards.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trisketch.errors import require_positive
from trisketch.llm.frames import nest_rows, unnest_rows

MAX_SLOTS = 2**22


@dataclass(frozen=True)
class ShardTable:
    """Slot-to-shard lookup table: ``owners[slot]`` is the name of the assigned shard."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls,
        shards: int | Sequence[str] | Mapping[str, float],
        slots: int = 65_537,
        seed: int = 0,
    ) -> "ShardTable":
        """Build the table from a shard count, shard names, or a mapping of names to weights.

        ``slots`` must be a prime up to ``MAX_SLOTS``, ideally at least 100 times the shard count.
        A shard with half the maximum weight gets a slot every other round.
        """
        weights = _parse_weights(shards)
        if not (len(weights) <= slots <= MAX_SLOTS and _is_prime(slots)):
            raise ValueError(
                f"slots must be a prime from {len(weights)} to {MAX_SLOTS}"
            )
        next_slot = {
            name: xxh64_intdigest(name.encode(), seed) % slots for name in weights
        }
        step = {
            name: xxh64_intdigest(name.encode(), seed + 1) % (slots - 1) + 1
            for name in next_slot
        }
        owners = [None] * slots
        for _, name in zip(range(slots), _weighted_round_robin(weights)):
            while owners[next_slot[name]] is not None:
                next_slot[name] = (next_slot[name] + step[name]) % slots
            owners[next_slot[name]] = name
        return cls(tuple(owners))

    def slot_of(self, *keys: Column | str) -> Column:
        """Return a column with the slot that each row's key hashes to."""
        return F.pmod(F.xxhash64(*keys), F.lit(len(self.owners))).cast("int")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a ``(slot, shard)`` DataFrame with one row per slot."""
        slots = pa.array(range(len(self.owners)), pa.int32())
        return spark.createDataFrame(
            pa.table({"slot": slots, "shard": list(self.owners)})
        )


def assign_shards(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, using a broadcast join to avoid a shuffle.

    Assignment depends only on ``keys``, so duplicate rows and rows with equal keys get the same
    shard. Null keys are hashed like any other, and empty input gives an empty result.
    """
    lookup_df = F.broadcast(table.to_frame(df.sparkSession))
    joined_df = nest_rows(df, slot=table.slot_of(*keys)).join(lookup_df, "slot", "left")
    return unnest_rows(joined_df, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(
    df: DataFrame, table: ShardTable, path: str, keys: Sequence[str] = ("doc_id",)
) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Large shards are split across tasks."""
    assign_shards(df, table, keys).hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard"
    )


def _parse_weights(
    shards: int | Sequence[str] | Mapping[str, float],
) -> dict[str, float]:
    if isinstance(shards, int):
        require_positive(shards=shards)
        shards = [f"shard-{index:05d}" for index in range(shards)]
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or len(weights) < len(shards) or min(weights.values()) <= 0:
        raise ValueError("shards need distinct names and positive weights")
    return dict(sorted(weights.items()))


def _weighted_round_robin(weights: dict[str, float]):
    max_weight = max(weights.values())
    credit = dict.fromkeys(weights, 0.0)
    while True:
        for name, weight in weights.items():
            credit[name] += weight
            if credit[name] >= max_weight:
                credit[name] -= max_weight
                yield name


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
