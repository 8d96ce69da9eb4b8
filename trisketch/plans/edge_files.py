"""Jobs for edge text files. The ``edge_lines`` table archives these files with one row per line.

Jobs that load the files reject any file containing a malformed line and log that line. If
``output_dir`` is given, they also write a table there with one row per rejected file.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.datasets import EdgeDatasets, load_edge_datasets
from trisketch.operators.ordering import with_position_presorted
from trisketch.operators.shuffling import sort_randomly
from trisketch.plans.defaults import COLORINGS, COLORS, SEED, resolve_output_dir
from trisketch.sources import edge_files
from trisketch.sources.scratch import scratch_path
from trisketch.sources.tables import load_table
from trisketch.stores.edge_archive import EdgeArchive
from trisketch.stores.text_datasets import read_datasets, write_datasets


def read_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each file into typed edges. A malformed line is reported and its whole file rejected."""
    return _restore_and_load_datasets(spark, data_dir, output_dir).edges


def ingest_edge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the graph from each valid file and return the ingestion ledger covering all files."""
    archive = EdgeArchive(spark, resolve_output_dir(spark, output_dir))
    archive.load(_restore_and_load_datasets(spark, data_dir))
    return archive.ledger()


def validate_edge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every malformed line and its rejection reason to a quarantine table."""
    quarantine_dir = resolve_output_dir(spark, output_dir)
    invalid_lines = edge_files.bad_edge_lines(load_table(spark, data_dir, "edge_lines"))
    invalid_lines.write.parquet(quarantine_dir)
    return spark.read.schema(invalid_lines.schema).parquet(quarantine_dir)


def write_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``graph_edges`` as text files, then read them back and return the parsed lines."""
    export_dir = resolve_output_dir(spark, output_dir)
    edge_files.write_edges(load_table(spark, data_dir, "graph_edges"), export_dir)
    lines = edge_files.read_lines(spark, export_dir)
    return edge_files.parse_edge_lines(lines).select("line", "src", "dst")


def shuffle_edge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite each file with its lines in random order so that input order cannot bias estimates."""
    lines = load_table(spark, data_dir, "edge_lines")
    # Reuse one sort for both the files and the positions. The ordering is total and the lineage is
    # preserved, so a partition lost to an executor failure is recomputed identically.
    shuffled_lines = sort_randomly(lines, ["line_id"], SEED, by=["dataset"])
    shuffled_lines.persist(StorageLevel.DISK_ONLY)
    try:
        write_datasets(shuffled_lines, resolve_output_dir(spark, output_dir))
        return with_position_presorted(shuffled_lines, by=["dataset"])
    finally:
        shuffled_lines.unpersist()


def compare_triangle_estimators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the median of five node-coloring estimates with a partition estimate for each file."""
    datasets = _restore_and_load_datasets(spark, data_dir, output_dir)
    return datasets.compare_estimators(COLORS, COLORINGS, SEED)


def triangle_report_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a fast approximate triangle count per file: the median of three 16-color estimates."""
    datasets = _restore_and_load_datasets(spark, data_dir, output_dir)
    return datasets.triangle_report(16, COLORINGS[:3], "approx")


def triangle_report_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the exact triangle count for each file."""
    return _restore_and_load_datasets(spark, data_dir, output_dir).triangle_report(
        8, COLORINGS[:3], "exact"
    )


def _restore_and_load_datasets(
    spark: SparkSession, data_dir: str, refusals_dir: str | None = None
) -> EdgeDatasets:
    """Restore the archived files with their lines in ``line_id`` order, then load them."""
    staging_dir = str(scratch_path(spark, "edge-files"))
    # Spark strips a byte-order mark at the start of a file, so escape any at the start of a line.
    escaped_line = F.regexp_replace("line", r"\A~*\uFEFF", "~$0")
    unescaped_line = F.regexp_replace("line", r"\A~(~*\uFEFF)", "$1")
    archived_lines = load_table(spark, data_dir, "edge_lines").withColumn(
        "line", escaped_line
    )
    write_datasets(archived_lines, staging_dir, order="line_id")
    datasets = load_edge_datasets(
        read_datasets(spark, staging_dir).withColumn("line", unescaped_line)
    )
    if refusals_dir:
        datasets.refusals().write.parquet(refusals_dir)
    return datasets
