"""Streaming text sources with one integer per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.functions.parsing import parse_item
from trisketch.sources.paths import SharedPath


def read_file_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``line`` rows from text files as they arrive in a directory, oldest first.

    Each micro-batch reads up to ``files_per_batch`` files. If that is not set, it reads as many as
    fit in ``bytes_per_batch`` (default: ``batchBytes``), and always at least one.
    """
    if not SharedPath(spark, path).is_folder():
        raise FileNotFoundError(f"no folder at {path}")
    reader = spark.readStream.schema("value string").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", bytes_per_batch or settings.max_batch_bytes(spark)
        )
    return reader.text(path).toDF("line")


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``line`` rows from a TCP socket. The connection opens when a query starts.

    Sockets are not replayable: lines received but not yet persisted are lost in a crash.
    """
    if not 1 <= port <= 65535:
        raise ValueError(f"port must lie between 1 and 65535, got {port}")
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port)
        .load()
        .toDF("line")
    )


def parse_items(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``item`` in a batch or streaming DataFrame; malformed lines give null."""
    return lines.withColumn("item", parse_item(F.col("line")))
