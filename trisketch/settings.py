"""Size thresholds for choosing between execution plans, read from the Spark session config.

They do not affect results: exceeding a threshold falls back to an exact plan with more shuffling.
"""

from pyspark.sql import SparkSession

BROADCAST_ROWS = "spark.trisketch.broadcastRows"
TASK_ROWS = "spark.trisketch.taskRows"
LIST_LENGTH = "spark.trisketch.listLength"
BATCH_BYTES = "spark.trisketch.batchBytes"


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table."""
    return int(spark.conf.get(BROADCAST_ROWS, "1000000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in one task; larger keys are split across tasks."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def max_list_length(spark: SparkSession) -> int:
    """Return the maximum size of a neighborhood or basket that is processed as a single array."""
    return int(spark.conf.get(LIST_LENGTH, "128"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the on-disk byte limit per file stream micro-batch (default: 32 MiB per core)."""
    return int(spark.conf.get(BATCH_BYTES, str(parallelism(spark) << 25)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the task count to use where adaptive query execution cannot derive it from data size.

    A cluster may still be acquiring executors, so outside local mode the shuffle partition count
    is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
