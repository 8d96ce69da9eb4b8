"""Read, write and validate edge files: headerless text with one ``src,dst`` pair per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.errors import MalformedEdgeFile
from trisketch.functions.parsing import edge_line_error, parse_edge
from trisketch.sources.paths import SharedPath
from trisketch.sources.scratch import MaterializedTable, materialize


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """``(src bigint, dst bigint)`` from a file, folder or glob, one row per line.

    The text is parsed right away, and only once. Raises ``FileNotFoundError`` for a missing path,
    and ``MalformedEdgeFile``, naming the file, line number and text, if any line is bad.
    """
    parsed = parse_and_materialize(read_lines(spark, path))
    if parsed.metrics["n_bad"]:
        raise MalformedEdgeFile(
            format_audit_error(audit_edge_lines(parsed.rows).first())
        )
    return parsed.rows.select("src", "dst")


def write_edges(
    edges: DataFrame, path: str, src: str = "src", dst: str = "dst"
) -> None:
    """Write edges with non-null endpoints to a new directory that :func:`read_edges` can load."""
    edges.dropna(subset=[src, dst]).select(F.concat_ws(",", src, dst)).write.text(path)


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text as ``(line, file, split, row)``; ``(split, row)`` gives line order within a file.

    If ``line_sep`` is not set, lines end with LF, CR or CRLF. A leading byte-order mark is stripped
    from the first line of each file.
    """
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"no file or folder at {path}")
    return spark.read.text(path, lineSep=line_sep).selectExpr(
        "value AS line",
        "* EXCEPT (value)",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
    )


def write_lines(lines: DataFrame, path: str, order_col: str) -> None:
    """Write ``line`` to a new directory, sorted by ``order_col`` across part files in name order."""
    lines.repartitionByRange(order_col).sortWithinPartitions(order_col).select(
        "line"
    ).write.text(path)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``src`` and ``dst``, adding an error ``reason`` for malformed lines."""
    return lines.withColumn("_edge", parse_edge(F.col("line"))).select(
        *lines.columns,
        "_edge.src",
        "_edge.dst",
        edge_line_error(F.col("line"), F.col("_edge")).alias("reason"),
    )


def parse_and_materialize(lines: DataFrame) -> MaterializedTable:
    """Materialize :func:`parse_edge_lines` output, keeping raw text only for malformed lines."""
    parsed = parse_edge_lines(lines).withColumn(
        "line", F.expr("if(reason IS NULL, NULL, line)")
    )
    return materialize(parsed, n_bad=F.count("reason"))


def bad_edge_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose ``line`` is not a valid edge, with the error ``reason``."""
    return parse_edge_lines(lines).filter("reason IS NOT NULL").drop("src", "dst")


def audit_edge_lines(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize parsed rows from :func:`read_lines` as ``(*by, n_lines, n_bad, first_bad)``.

    ``first_bad`` is ``(file, line_no, reason, line)``. Each file split is aggregated map-side to
    one row, and line numbers are derived from the line counts of the preceding splits. Files in a
    ``by`` group are treated as parts of one dataset and numbered continuously in file name order.
    """
    split_keys = [*by, "file", "split"]
    split_sizes = parsed.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.max("row").alias("last")
    )
    split_errors = (
        parsed.filter("reason IS NOT NULL")
        .groupBy(*split_keys)
        .agg(
            F.count("*").alias("n_bad"), F.expr("min(struct(row, reason, line)) AS bad")
        )
    )
    cumulative_window = Window.partitionBy(*by or ["file"]).orderBy(
        F.length("file"), "file", "split"
    )
    return (
        split_sizes.join(split_errors, split_keys, "left")
        .withColumn(
            "line_no",
            F.sum("n_lines").over(cumulative_window) - F.expr("last - bad.row"),
        )
        .groupBy(*by)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.expr("coalesce(sum(n_bad), 0) AS n_bad"),
            F.expr(
                "min(struct(file, line_no, bad.reason, bad.line)) FILTER (WHERE n_bad > 0)"
            ).alias("first_bad"),
        )
    )


def format_audit_error(audit: Row, display_name: str | None = None) -> str:
    """Format the error message for an :func:`audit_edge_lines` row with malformed lines.
    If given, ``display_name`` replaces the file path."""
    file, line_no, reason, line = audit.first_bad
    return f"{display_name or file}, line {line_no}: {reason}: {line!r} (bad lines in all: {audit.n_bad})"
