"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table there truncates its lineage in a way that survives executor loss. It also
provides the exact row count, which determines whether the table can be broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.sources.paths import OwnPath, SharedPath

_application_dirs: dict[tuple[str, str], OwnPath] = {}
_scope: ContextVar[list[OwnPath] | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    path: OwnPath

    def release(self) -> None:
        """Delete the table's files. Call only when no DataFrame still in use depends on them."""
        self.path.remove()


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Eagerly write ``rows`` to scratch space, aggregating ``metrics`` in the same pass."""
    return write_table(rows, scratch_path(rows.sparkSession, "table"), **metrics)


def write_table(rows: DataFrame, path: OwnPath, **metrics: Column) -> MaterializedTable:
    """Write ``rows`` as Parquet to a new directory, aggregating ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, F.expr("count(*) AS _count"), *aggregates).write.parquet(
        str(path)
    )
    observed_metrics = dict(observation.get)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    return MaterializedTable(
        materialized_df, observed_metrics.pop("_count"), observed_metrics, path
    )


def scratch_path(spark: SparkSession, label: str) -> OwnPath:
    """Return a unique path accessible to all executors. It is deleted on application exit."""
    shared_dir = _get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_dirs:
        app_dir = SharedPath(spark, shared_dir).new_child("trisketch")
        app_dir.make_folder()
        app_dir.remove_on_exit()
        _application_dirs[cache_key] = app_dir
    path = _application_dirs[cache_key].new_child(label)
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block.

    Long-running applications should wrap each unit of work in a scope. Lazy results that depend on
    those tables are invalid once the scope exits.
    """
    paths: list[OwnPath] = []
    token = _scope.set(paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in paths:
            path.remove()


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not settings.is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"
