"""Deduplicated frequency counts for streams with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.operators.frequency import item_frequencies
from trisketch.sources.paths import SharedPath
from trisketch.sources.scratch import materialize
from trisketch.stores.versioned import merge_by
from trisketch.streaming.job import StreamJob

# Ranges of seq_no map round-robin to this many buckets, which caps the partitions a batch touches.
_NUM_BUCKETS = 4096

# seq_no is nearly unique, so a task's hash table is over ten times the on-disk size of its input.
_BYTES_PER_TASK = 8 << 20


class DeduplicatedFrequencies(StreamJob):
    """Maintains exact frequencies, deduplicating rows by ``seq_no`` with no time limit.

    Seen sequence numbers can never be evicted, so they are kept in Parquet rather than the state
    store, partitioned into ranges of ``bucket_width``. Each batch reads only the ranges it has rows
    in: the latest, plus one more for a late duplicate. Duplicates within a batch are combined
    before the shuffle, whereas streaming ``dropDuplicates`` would send them all to a single task.
    """

    def __init__(self, spark: SparkSession, state_dir: str, bucket_width: int = 2**26):
        require_positive(bucket_width=bucket_width)
        super().__init__(spark, state_dir, bucket_width=bucket_width)
        self.bucket_width = bucket_width
        num_partitions = max(
            settings.parallelism(spark),
            settings.max_batch_bytes(spark) // _BYTES_PER_TASK,
        )
        self.spark_conf = {
            "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_TASK),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_BYTES_PER_TASK),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
        }
        self._freqs = self._table(
            "frequencies", "item bigint, freq bigint", merge_by("item")
        )
        self._seen = SharedPath(spark, f"{state_dir}/seen")

    def frequencies(self) -> DataFrame:
        """Return the deduplicated frequencies as ``(item, freq)``."""
        return self._freqs.read()

    def seen_in(self, buckets: list[int]) -> DataFrame:
        """Return ``(seq_no, batch_id)``: each sequence number in ``buckets`` and its source batch."""
        partition_dirs = {f"bucket={bucket}" for bucket in buckets} & set(
            self._seen.names("bucket=*")
        )
        paths = [f"{self._seen}/{partition_dir}" for partition_dir in partition_dirs]
        return self.spark.read.schema("seq_no bigint, batch_id bigint").parquet(*paths)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = F.expr(f"pmod(seq_no div {self.bucket_width}, {_NUM_BUCKETS})")
        incoming = materialize(
            batch_df.filter("item IS NOT NULL").select("seq_no", "item").distinct(),
            buckets=F.collect_set(bucket),
        )
        if not incoming.count:
            return
        # Ignore any sequence numbers written by a failed attempt at this same batch.
        seen_df = self.seen_in(incoming.metrics["buckets"]).filter(
            f"batch_id < {batch_id}"
        )
        unseen = materialize(incoming.rows.join(seen_df, "seq_no", "anti"))
        seq_nos_df = unseen.rows.select(
            "seq_no", F.expr(f"{batch_id}L batch_id"), bucket.alias("bucket")
        )
        # Limit rows per task: each task sorts its output, and a whole batch may land in one bucket.
        num_partitions = 1 + unseen.count // settings.max_task_rows(self.spark)
        partitioned_df = seq_nos_df.repartitionByRange(
            num_partitions, "bucket", "seq_no"
        )
        partitioned_df.write.parquet(str(self._seen), "append", "bucket")
        self._freqs.commit(item_frequencies(unseen.rows), batch_id)
