"""Tests for versioned tables, the sketch and graph stores, and scratch storage."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.helpers import create_items_df, rows
from trisketch import settings
from trisketch.errors import SettingsMismatch
from trisketch.operators.sketch import count_sketch
from trisketch.plans.defaults import SKETCH
from trisketch.plans.edge_tables import merge_edge_changes
from trisketch.sources.scratch import materialize, scratch_path, scratch_scope
from trisketch.sources.tables import load_table, create_summary_table
from trisketch.stores.graph import GraphStore
from trisketch.stores.sketches import SketchStore
from trisketch.stores.versioned import VersionedTable, merge_by

COUNTS_SCHEMA = "item bigint, freq bigint"


def counts_table(spark, table_dir):
    return VersionedTable(spark, str(table_dir), COUNTS_SCHEMA, merge_by("item"))


def test_commit_is_idempotent_per_version(spark, tmp_path):
    table = counts_table(spark, tmp_path)
    delta_df = create_summary_table(spark, [(1, 5)], COUNTS_SCHEMA)
    assert (table.version, rows(table.read())) == (-1, [])
    assert table.commit(delta_df, 3, facts={"seen": 5})
    reopened = counts_table(spark, tmp_path)
    assert not reopened.commit(delta_df, 3) and not reopened.commit(delta_df, 2)
    assert (reopened.version, reopened.facts, rows(reopened.read())) == (
        3,
        {"seen": 5},
        [(1, 5)],
    )


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = counts_table(spark, tmp_path)
    table.commit(create_summary_table(spark, [(1, 5)], COUNTS_SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "id AS item", "if(id < 7, id, raise_error('lost')) AS freq"
    )
    with pytest.raises(Exception, match="lost"):
        table.commit(failing_df, replace=True)
    assert (table.version, rows(table.read())) == (0, [(1, 5)])


def test_compaction_merges_small_commits_without_rewriting_large_one(spark, tmp_path):
    table = counts_table(spark, tmp_path)
    table.commit(spark.range(100).selectExpr("id AS item", "1L AS freq"))
    for _ in range(20):
        table.commit(create_summary_table(spark, [(0, 1)], COUNTS_SCHEMA))
    assert rows(table.read()) == [(0, 21), *((item, 1) for item in range(1, 100))]
    assert len(list(tmp_path.glob("v*"))) <= 16
    assert len(list(tmp_path.glob("v0-*"))) == 1


def test_cleanup_only_removes_directories_from_current_run(spark, tmp_path):
    delta_df = create_summary_table(spark, [(1, 5)], COUNTS_SCHEMA)
    counts_table(spark, tmp_path).commit(delta_df)
    previous_run_paths = set(tmp_path.rglob("*"))
    table = counts_table(spark, tmp_path)
    for _ in range(4):
        table.commit(delta_df, replace=True)
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert sorted(version_dir.name[:2] for version_dir in tmp_path.glob("v*")) == [
        "v0",
        "v3",
        "v4",
    ]


def test_sketch_store_upserts_by_key(spark, tmp_path):
    def build_sketch(*records):
        items_df = create_summary_table(spark, records, "day int, item bigint")
        return count_sketch(items_df, SKETCH, by=["day"])

    SketchStore(spark, str(tmp_path)).save(build_sketch((1, 10), (2, 20), (2, 21)))
    SketchStore(spark, str(tmp_path)).save(build_sketch((2, 22), (3, 30)))
    loaded = SketchStore(spark, str(tmp_path)).load()
    assert (loaded.spec, loaded.by) == (SKETCH, ("day",))
    assert rows(loaded.cells) == rows(build_sketch((1, 10), (2, 22), (3, 30)).cells)


def test_sketch_store_rejects_mismatched_spec(spark, tmp_path):
    store = SketchStore(spark, str(tmp_path))
    items_df = create_items_df(spark, [1])
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save(count_sketch(items_df, SKETCH))
    with pytest.raises(SettingsMismatch):
        store.save(count_sketch(items_df, replace(SKETCH, width=512)))


def test_edge_change_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    expected = rows(merge_edge_changes(spark, odd_dir, str(tmp_path / "whole")))
    assert rows(merge_edge_changes(spark, odd_dir, str(tmp_path / "whole"))) == expected

    store = GraphStore(spark, str(tmp_path / "piecemeal"))
    store.create(load_table(spark, odd_dir, "graph_edges"))
    for predicate in ("change_id >= 120", "change_id < 40", "change_id < 150"):
        store.merge(load_table(spark, odd_dir, "edge_changes").filter(predicate))
    assert rows(store.edges()) == expected


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        table = materialize(spark.range(5))
        table_dir = Path(str(table.path).removeprefix("file:"))
        assert table.count == 5 and table_dir.is_dir()
        assert table_dir.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert not table_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(settings, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "table")
