"""Burst detection: alerts for items whose frequency spikes above their recent baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.functions.utc import utc_hour
from trisketch.operators.frequency import item_frequencies
from trisketch.operators.skew import lookup_join
from trisketch.sources.scratch import materialize
from trisketch.stores.versioned import merge_by, latest_by
from trisketch.streaming.job import StreamJob


class BurstAlerts(StreamJob):
    """Raises an alert when an item's count in a UTC hour of ``sent_at`` is at least ``min_freq``
    and at least ``factor`` times its mean over the preceding ``lookback`` hours.

    A late row changes its own hour's count and the baseline of later hours, so it can raise, update
    or retract alerts. Each batch re-evaluates those hours, only for the items it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        min_freq: int = 10,
        factor: int = 5,
        lookback: int = 24,
    ):
        require_positive(min_freq=min_freq, factor=factor, lookback=lookback)
        super().__init__(
            spark, state_dir, min_freq=min_freq, factor=factor, lookback=lookback
        )
        self.min_freq = min_freq
        self.factor = factor
        self.lookback = lookback
        counts_schema = "hour bigint, item bigint, freq bigint"
        self._counts = self._table("counts", counts_schema, merge_by("hour", "item"))
        self._alerts = self._table(
            "alerts",
            f"{counts_schema}, prior_freq bigint, raised boolean, version bigint",
            latest_by("hour", "item"),
        )

    def alerts(self) -> DataFrame:
        """Return ``(hour_start, item, freq, prior_freq)`` alerts for hours with a full baseline."""
        first_eligible_hour = self._alerts.facts.get("first_hour", 0) + self.lookback
        return (
            self._alerts.read()
            .filter(f"raised AND hour >= {first_eligible_hour}")
            .selectExpr(
                "timestamp_seconds(3600 * hour) hour_start",
                "item",
                "freq",
                "prior_freq",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = (F.unix_seconds(utc_hour("sent_at")) / 3600).cast("bigint").alias("hour")
        batch_counts = materialize(
            item_frequencies(batch_df.select(hour, "item").dropna(), by=["hour"]),
            span=F.array(F.min("hour"), F.max("hour")),
        )
        if not batch_counts.count:
            return
        self._counts.commit(batch_counts.rows, batch_id)

        min_hour, max_hour = batch_counts.metrics["span"]
        candidates_df = self._counts.read_unmerged().filter(
            F.col("hour").between(min_hour - self.lookback, max_hour + self.lookback)
        )
        items_df = batch_counts.rows.groupBy("item").agg(
            F.min("hour").alias("changed_from")
        )
        affected_df = lookup_join(
            candidates_df, items_df, ["item"], table_rows=batch_counts.count
        )
        lookback_window = (
            Window.partitionBy("item").orderBy("hour").rangeBetween(-self.lookback, -1)
        )
        alerts_df = (
            item_frequencies(affected_df, "freq", ["hour", "changed_from"])
            .withColumn(
                "prior_freq", F.coalesce(F.sum("freq").over(lookback_window), F.lit(0))
            )
            .filter(f"hour >= changed_from AND freq >= {self.min_freq}")
            .withColumn(
                "raised",
                F.expr(f"{self.lookback} * freq >= {self.factor} * prior_freq"),
            )
        )
        first_hour = min(min_hour, self._alerts.facts.get("first_hour", min_hour))
        self._alerts.commit(alerts_df, batch_id, facts={"first_hour": first_hour})
