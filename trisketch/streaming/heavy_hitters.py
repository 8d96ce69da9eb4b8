"""Streaming heavy-hitter detection using a fixed number of counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.operators.summaries import union_by_name
from trisketch.sources.scratch import materialize
from trisketch.streaming.job import StreamJob


class HeavyHitters(StreamJob):
    """Maintains a Misra-Gries summary, merged batch by batch (Agarwal et al., 2012).

    Each batch's counts are added to the counters, which are then all decremented until at most
    ``capacity`` are positive. After ``n`` items the total decrement, and therefore the undercount
    of any item, is at most ``n / (capacity + 1)``, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, state_dir: str, capacity: int = 2000):
        require_positive(capacity=capacity)
        super().__init__(spark, state_dir, capacity=capacity)
        self.capacity = capacity
        self.counters = self._table("counters", "item bigint, freq bigint")

    def frequent(self, one_in: int) -> DataFrame:
        """Return ``(item, est_freq)``, including all items with a share of at least ``1 / one_in``.

        Estimates are upper bounds, and are exact for items that have been tracked throughout.
        """
        if not 1 <= one_in <= self.capacity:
            raise ValueError(
                f"one_in must lie between 1 and the capacity, got {one_in}"
            )
        n_items, total_decrement = self._totals()
        return (
            self.counters.read()
            .filter(f"(freq + {total_decrement}) * {one_in} >= {n_items}")
            .selectExpr("item", f"double(freq + {total_decrement}) AS est_freq")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.counters.version:
            return
        n_items, total_decrement = self._totals()
        # Also count each occurrence under a null key, so the null group holds the batch total.
        items_df = batch_df.filter("item IS NOT NULL").selectExpr(
            "stack(2, item, NULL) item", "1L freq"
        )
        merged_df = (
            union_by_name(items_df, self.counters.read())
            .groupBy("item")
            .agg(F.sum("freq").alias("freq"))
        )
        top = materialize(
            merged_df.orderBy(F.isnotnull("item"), F.desc("freq"), "item").limit(
                self.capacity + 2
            ),
            last=F.expr("min(if(item IS NULL, NULL, freq))"),
            arrived=F.expr("coalesce(max(if(item IS NULL, freq, NULL)), 0)"),
            counters=F.count("item"),
        )
        decrement = (
            top.metrics["last"] if top.metrics["counters"] > self.capacity else 0
        )
        self.counters.commit(
            top.rows.dropna()
            .filter(f"freq > {decrement}")
            .selectExpr("item", f"freq - {decrement} AS freq"),
            batch_id,
            replace=True,
            facts={
                "n_items": n_items + top.metrics["arrived"],
                "discount": total_decrement + decrement,
            },
        )

    def _totals(self) -> tuple[int, int]:
        metadata = self.counters.facts
        return metadata.get("n_items", 0), metadata.get("discount", 0)
