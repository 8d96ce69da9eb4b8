import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from trisketch.llm import jobs
from trisketch.llm.sharding import ShardTable, assign_shards, write_shards


def test_slots_are_assigned_round_robin_in_preference_order():
    names, slots = ["a", "b", "c"], 31
    preferences = {}
    for name in names:
        offset, skip = (xxh64_intdigest(name.encode(), seed) for seed in (0, 1))
        preferences[name] = [
            (offset + j * (skip % (slots - 1) + 1)) % slots for j in range(slots)
        ]
        assert sorted(preferences[name]) == list(range(slots))
    owners = {}
    for i in range(slots):
        name = names[i % 3]
        owners[next(slot for slot in preferences[name] if slot not in owners)] = name
    assert ShardTable.fill(names[::-1], slots).owners == tuple(
        map(owners.get, range(slots))
    )


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(ShardTable.fill(100).owners).values()) == {655, 656}
    slot_counts = Counter(ShardTable.fill({"large": 3, "small": 1}, 4001).owners)
    assert slot_counts == {"large": 3001, "small": 1000}


def test_removing_shard_reassigns_few_other_slots():
    before = ShardTable.fill(50).owners
    after = ShardTable.fill(49).owners
    n_extra_reassignments = sum(
        old != new and old != "shard-00049" for old, new in zip(before, after)
    )
    assert n_extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [(3, 9), (8, 7), (0, 7), ([], 7), (["a", "a"], 7), ({"a": 0}, 7)]
)
def test_rejects_invalid_shard_tables(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_edge_case_rows_are_sharded_by_key_without_shuffle(spark):
    table = ShardTable.fill(5, 101)
    rows = [(1, "a"), (1, "a"), (1, None), (None, ""), (-(2**63), "long " * 100_000)]
    sharded_df = assign_shards(
        add_conflicting_columns(documents(spark, rows)).selectExpr("*", "0 shard"),
        table,
    )
    result = sharded_df.collect()
    assert len(result) == len(rows)
    for row in result:
        key_hash = (
            42
            if row.doc_id is None
            else xxh64_intdigest(struct.pack("<q", row.doc_id), 42)
        )
        assert row.shard == table.owners[(key_hash - (key_hash >> 63 << 64)) % 101]
    assert_conflicting_columns_preserved(result)
    assert (
        "BroadcastHashJoin" in (plan := get_executed_plan(sharded_df))
        and "hashpartitioning" not in plan
    )
    assert assign_shards(documents(spark, []), table).count() == 0


def test_written_shards_contain_all_rows(spark, sample_dir, tmp_path):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    table = ShardTable.fill(4, 101)
    write_shards(docs_df, table, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.collect()) == sorted(
        assign_shards(docs_df, table).collect()
    )
    assert jobs.sharded_documents(spark, sample_dir).dropna().count() == docs_df.count()
