"""Incremental triangle counts and estimates for a changing graph.

The search starts from the edges a batch changes and never revisits unaffected triangles. The net
change in triangles is added to the previous totals. Totals are committed before the edges because
they are derived from the edges' pre-batch state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.hashing import Hash, hash_to_dict
from trisketch.functions.stats import array_median_floor
from trisketch.operators import changes
from trisketch.operators.changes import AFTER, BEFORE
from trisketch.operators.coloring import explode_by_coloring
from trisketch.operators.edges import simple_edges
from trisketch.operators.estimates import sample_edges_by_color
from trisketch.operators.summaries import union_by_name
from trisketch.operators.triangle_search import VERTEX_COLUMNS
from trisketch.sources.scratch import MaterializedTable, materialize
from trisketch.sources.tables import create_summary_table
from trisketch.stores.versioned import VersionedTable, merge_by
from trisketch.streaming.job import StreamJob


class RunningTriangleCount(StreamJob):
    """Maintains the exact triangle count of an edge stream, ignoring duplicate edges.

    The ``history`` table records the count after every batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.edges = self._table("edges", "u bigint, v bigint")
        self.history = self._table(
            "history", "n_simple bigint, triangles bigint, version bigint"
        )

    def count(self) -> DataFrame:
        """Return ``(n_simple, triangles)`` as of the latest batch."""
        return _read_latest_version(self.history, [(0, 0)])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.edges.version:
            return
        incoming = materialize(simple_edges(batch_df))
        existing_df = changes.filter_candidate_edges(
            self.edges.read(), self.edges.n_rows, incoming
        )
        transitions = materialize(
            changes.insert_only_transitions(existing_df, incoming.rows),
            n_new=F.expr(f"count_if(seen = {AFTER})"),
        )
        delta_df = changes.changed_triangles(transitions.rows).selectExpr(
            f"{transitions.metrics['n_new']}L AS n_simple",
            f"count_if(seen = {AFTER}) AS triangles",
        )
        self.history.commit(merge_by()(union_by_name(self.count(), delta_df)), batch_id)
        self.edges.commit(transitions.rows.filter(f"seen = {AFTER}"), batch_id)


class RunningTriangleEstimate(StreamJob):
    """Maintains node-coloring triangle estimates over a stream of edge changes.

    Input rows are ``(change_id, changed_at, src, dst, removed)``. State is kept only for edges that
    are monochromatic in at least one run. The ``history`` table records each run's estimate for the
    initial graph (version 0) and after every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        colors: int,
        colorings: Sequence[Hash],
    ):
        require_positive(colors=colors, repetitions=len(colorings))
        hashes = [hash_to_dict(coloring) for coloring in colorings]
        super().__init__(spark, state_dir, colors=colors, colorings=hashes)
        self.colors, self.colorings = colors, colorings
        self.states = self._table("edges", changes.STATE_SCHEMA, changes.merge_states)
        self.history = self._table(
            "history", "run int, n_monochrome bigint, estimate bigint, version bigint"
        )

    def estimates(self) -> DataFrame:
        """Return ``(run, n_monochrome, estimate, median_estimate)`` as of the latest batch."""
        runs_df = self._totals().selectExpr(
            "collect_list(struct(*)) AS runs", "collect_list(estimate) AS estimates"
        )
        median = array_median_floor("estimates").alias("median_estimate")
        return runs_df.select(F.inline("runs"), median)

    def start_from(self, edges_df: DataFrame) -> None:
        """Load the initial graph. Call this before the first batch; it is a no-op when resuming."""
        self._absorb(changes.base_states(edges_df), version=0)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._absorb(changes.change_states(batch_df), batch_id + 1)

    def _absorb(self, states_df: DataFrame, version: int) -> None:
        if version <= self.states.version:
            return
        sampled_df = sample_edges_by_color(
            states_df, self.colors, self.colorings, ["in_base", "latest"]
        )
        incoming = materialize(changes.merge_states(sampled_df))
        self.history.commit(self._totals_with(incoming), version)
        self.states.commit(incoming.rows, version)

    def _totals_with(self, incoming: MaterializedTable) -> DataFrame:
        existing_df = changes.filter_candidate_edges(
            self.states.read_unmerged(), self.states.n_rows, incoming
        )
        transitions_df = materialize(
            changes.transitions(existing_df, incoming.rows)
        ).rows
        changed_triangles_df = changes.changed_triangles(transitions_df)
        edges_df = explode_by_coloring(
            transitions_df, ["u", "v"], self.colors, self.colorings
        )
        triangles_df = explode_by_coloring(
            changed_triangles_df, VERTEX_COLUMNS, self.colors, self.colorings
        )
        delta_expr = f"(int(seen = {AFTER}) - int(seen = {BEFORE}))"
        return merge_by("run")(
            union_by_name(
                self._totals(),
                edges_df.selectExpr("run", f"{delta_expr} AS n_monochrome"),
                triangles_df.selectExpr(
                    "run", f"{self.colors**2}L * {delta_expr} AS estimate"
                ),
            )
        )

    def _totals(self) -> DataFrame:
        return _read_latest_version(
            self.history, [(run, 0, 0) for run in range(len(self.colorings))]
        )


def _read_latest_version(
    history: VersionedTable, default_rows: list[tuple]
) -> DataFrame:
    """Return the rows of the latest version, or ``default_rows`` if nothing has been committed."""
    version = history.version
    latest_df = history.read().filter(f"version = {version}").drop("version")
    return (
        latest_df
        if version >= 0
        else create_summary_table(
            latest_df.sparkSession, default_rows, latest_df.schema.toDDL()
        )
    )
