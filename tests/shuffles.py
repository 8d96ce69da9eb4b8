"""Measuring what a piece of work shuffles."""

from unittest.mock import patch

from pyspark.sql import DataFrame

from trisketch.sources import scratch

ROWS, BYTES = "shuffleRecordsWritten", "dataSize"


def shuffled(metric, work):
    """What ``work()`` returns, and a metric summed over the shuffles behind that result and behind
    all the tables written on the way."""
    write, sizes = scratch.write_table, []

    def measure_and_write(frame, path, **metrics):
        sizes.append(_run_and_get_metric(frame, metric))
        return write(frame, path, **metrics)

    with patch.object(scratch, "write_table", measure_and_write):
        result = work()
    return result, sum(sizes) + (
        _run_and_get_metric(result, metric) if isinstance(result, DataFrame) else 0
    )


def _run_and_get_metric(frame, metric):
    execution = frame.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _sum_plan_metric(execution.executedPlan(), metric)


def _sum_plan_metric(node, metric):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _sum_plan_metric(node.executedPlan(), metric)
    if name.endswith("QueryStage"):
        return _sum_plan_metric(node.plan(), metric)
    own = node.metrics().apply(metric).value() if name == "Exchange" else 0
    children = node.children()
    return own + sum(
        _sum_plan_metric(children.apply(i), metric) for i in range(children.size())
    )
