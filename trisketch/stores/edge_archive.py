"""An archive of graphs loaded from edge files, with a manifest of every file ever loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.datasets import EdgeDatasets
from trisketch.operators.edges import degrees, simple_edges
from trisketch.operators.skew import lookup_join
from trisketch.operators.summaries import merge_summaries
from trisketch.sources.scratch import materialize
from trisketch.stores.versioned import VersionedTable, latest_by

_MANIFEST_SCHEMA = (
    "dataset string, accepted boolean, n_lines bigint, n_bad bigint, first_bad_no bigint,"
    " first_bad_line string, n_simple bigint, n_vertices bigint, digest bigint, version bigint"
)


class EdgeArchive:
    """A store of graphs keyed by dataset name. The manifest (:meth:`ledger`) is committed last and
    records each dataset's current version, so an interrupted load has no visible effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        edge_schema = "dataset string, u bigint, v bigint, version bigint"
        self._edges = VersionedTable(spark, f"{path}/graphs", edge_schema)
        self._ledger = VersionedTable(
            spark, f"{path}/ledger", _MANIFEST_SCHEMA, latest_by("dataset")
        )

    def ledger(self) -> DataFrame:
        """Return one manifest row per dataset, with its graph size if it was ``accepted``, or the
        line number and full text of its first malformed line otherwise."""
        return self._ledger.read().drop("digest", "version")

    def graphs(self) -> DataFrame:
        """Return the simple edges of the accepted datasets as ``(dataset, u, v)``."""
        join_keys = ["dataset", "version"]
        current_versions = self._ledger.read().select(*join_keys)
        edges = lookup_join(
            self._edges.read(),
            current_versions,
            join_keys,
            "semi",
            table_rows=self._ledger.n_rows,
        )
        return edges.drop("version")

    def load(self, datasets: EdgeDatasets) -> int:
        """Upsert the graph and manifest row of each changed dataset; return the number changed."""
        graphs = materialize(simple_edges(datasets.edges, ["dataset"]))
        edge_stats = graphs.rows.groupBy("dataset").agg(
            F.count("*").alias("n_simple"), F.expr("bit_xor(xxhash64(u, v)) AS digest")
        )
        vertex_counts = degrees(graphs.rows, ["dataset"]).groupBy("dataset").count()
        manifest_df = merge_summaries(
            datasets.audit, edge_stats, vertex_counts, by=["dataset"]
        ).selectExpr(
            "dataset",
            "n_bad = 0 AS accepted",
            "n_lines",
            "n_bad",
            "first_bad.line_no AS first_bad_no",
            "first_bad.line AS first_bad_line",
            "if(n_bad = 0, coalesce(n_simple, 0), NULL) AS n_simple",
            "if(n_bad = 0, coalesce(count, 0), NULL) AS n_vertices",
            "digest",
        )
        updates = materialize(manifest_df.subtract(self._ledger.read().drop("version")))
        if updates.count:
            changed_datasets = updates.rows.select("dataset")
            edges = lookup_join(
                graphs.rows,
                changed_datasets,
                ["dataset"],
                "semi",
                table_rows=updates.count,
            )
            self._edges.commit(edges)
            self._ledger.commit(updates.rows, self._edges.version)
        graphs.release()
        return updates.count
