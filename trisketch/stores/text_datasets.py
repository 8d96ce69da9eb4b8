"""Named text datasets, each stored as part files in a ``name=<dataset>.txt`` partition directory.

Names that could be invalid or collide on some file systems are hashed in the directory name. The
``_names`` lookup table maps them back to the original names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.skew import lookup_join
from trisketch.sources.edge_files import read_lines
from trisketch.sources.paths import SharedPath

_SAFE_NAME_PATTERN = r"\A[a-z0-9_.-]{1,100}\z"

# The suffix prevents Spark from inferring a numeric or date type for the partition column.
_SUFFIX = ".txt"


def write_datasets(lines: DataFrame, path: str, order: str | None = None) -> None:
    """Write ``(dataset, line)`` rows to a new directory, partitioned by dataset.

    Each dataset's lines are sorted by the ``order`` column if given. Otherwise they keep their
    input order, which avoids a shuffle. Large datasets are written by multiple tasks.
    """
    output_df = lines.withColumn("name", _dataset_dir_name())
    if order:
        output_df = output_df.repartitionByRange("name", order)
    else:
        output_df = output_df.withColumn("_arrival", F.monotonically_increasing_id())
    sorted_df = output_df.sortWithinPartitions("name", order or "_arrival")
    sorted_df.select("name", "line").write.partitionBy("name").text(path)

    unsafe_names = lines.select("dataset").filter(
        ~F.col("dataset").rlike(_SAFE_NAME_PATTERN)
    )
    if not unsafe_names.isEmpty():
        unsafe_names.distinct().withColumn("name", _dataset_dir_name()).write.parquet(
            f"{path}/_names"
        )


def read_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_datasets` output, returning the ``read_lines`` columns plus ``dataset``."""
    lines = read_lines(spark, path, line_sep="\n")
    if "name" not in lines.columns:
        return lines.withColumn("dataset", F.lit(""))
    dataset = F.expr(f"left(name, length(name) - {len(_SUFFIX)})")
    if SharedPath(spark, f"{path}/_names").exists():
        name_lookup = spark.read.parquet(f"{path}/_names/part-*")
        lines = lookup_join(
            lines, name_lookup, ["name"], "left", table_rows=name_lookup.count()
        )
        dataset = F.coalesce("dataset", dataset)
    return lines.withColumn("dataset", dataset).drop("name")


def _dataset_dir_name() -> Column:
    dataset = F.col("dataset")
    hashed_name = F.concat(F.lit("~"), F.sha2(dataset, 256))
    return F.concat(
        F.when(dataset.rlike(_SAFE_NAME_PATTERN), dataset).otherwise(hashed_name),
        F.lit(_SUFFIX),
    )
