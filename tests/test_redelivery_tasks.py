import pyarrow.parquet as pq

from tests.helpers import configured, rows
from trisketch.settings import TASK_ROWS
from trisketch.streaming.redeliveries import DeduplicatedFrequencies


def test_single_bucket_batch_is_sorted_across_multiple_tasks(spark, tmp_path):
    job = DeduplicatedFrequencies(spark, str(tmp_path))
    with configured(spark, {TASK_ROWS: "200"}):
        job.apply(spark.range(3000).selectExpr("id % 2000 AS seq_no", "7L AS item"), 0)
    row_counts = [
        pq.read_metadata(part).num_rows for part in tmp_path.glob("seen/*/part-*")
    ]
    assert sum(row_counts) == 2000 and max(row_counts) <= 400
    assert rows(job.frequencies()) == [(7, 2000)]
