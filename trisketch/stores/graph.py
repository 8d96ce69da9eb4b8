"""A persistent simple graph, updated incrementally from change logs."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.changes import (
    STATE_SCHEMA,
    base_states,
    change_states,
    merge_states,
    present_edges,
)
from trisketch.operators.edges import simple_edges
from trisketch.stores.versioned import VersionedTable


class GraphStore:
    """A graph store whose merges write only the edges in the change log, not the full graph."""

    def __init__(self, spark: SparkSession, path: str):
        self._states = VersionedTable(spark, path, STATE_SCHEMA, merge_states)

    def create(self, edges: DataFrame) -> bool:
        """Write the initial graph. Return ``False`` without writing if the store is not empty."""
        return self._states.commit(base_states(simple_edges(edges)), version=0)

    def merge(self, changes: DataFrame) -> None:
        """Merge a log of inserts and deletes. Logs may overlap, repeat or arrive out of order."""
        self._states.commit(merge_states(change_states(changes)))

    def edges(self) -> DataFrame:
        """Return current edges as ``(u, v, is_new)``; new edges are not in the initial graph."""
        return present_edges(self._states.read())
