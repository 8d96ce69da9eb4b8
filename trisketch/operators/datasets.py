"""Batch loading of edge files, rejecting invalid datasets without failing the job."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import Hash
from trisketch.operators.estimates import compare_triangle_estimators, triangle_report
from trisketch.operators.skew import lookup_join
from trisketch.operators.summaries import merge_summaries
from trisketch.sources.edge_files import (
    audit_edge_lines,
    format_audit_error,
    parse_and_materialize,
)
from trisketch.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EdgeDatasets:
    """Parsed edges and validation results for a batch of datasets.

    ``edges`` holds ``(dataset, src, dst)`` for datasets with no malformed lines. ``audit`` holds
    ``(dataset, n_lines, n_bad, first_bad)`` for all datasets.
    """

    edges: DataFrame
    audit: DataFrame

    def refusals(self) -> DataFrame:
        """Return each rejected dataset's first error as ``(dataset, n_bad, line_no, reason, line)``."""
        return (
            self.audit.filter("n_bad > 0")
            .select("dataset", "n_bad", "first_bad.*")
            .drop("file")
        )

    def compare_estimators(
        self, colors: int, colorings: Sequence[Hash], seed: int
    ) -> DataFrame:
        """Run ``compare_triangle_estimators`` per dataset. Rejected datasets get null results."""
        report = compare_triangle_estimators(
            self.edges, colors, colorings, seed, ["dataset"]
        )
        return self._with_refused(report, colors=colors, repetitions=len(colorings))

    def triangle_report(
        self, colors: int, colorings: Sequence[Hash], mode: str
    ) -> DataFrame:
        """Run ``triangle_report`` per dataset. Rejected datasets get null results."""
        report = triangle_report(self.edges, colors, colorings, mode, ["dataset"])
        return self._with_refused(
            report, colors=colors, repetitions=len(colorings), mode=mode
        )

    def _with_refused(self, report: DataFrame, **options) -> DataFrame:
        statuses = self.audit.selectExpr("dataset", "n_bad = 0 AS accepted")
        full_report = merge_summaries(statuses, report, by=["dataset"])
        return full_report.withColumns(
            {name: F.lit(value) for name, value in options.items()}
        )


def load_edge_datasets(lines: DataFrame) -> EdgeDatasets:
    """Parse ``read_datasets`` output, rejecting and logging any dataset with a malformed line."""
    parsed = parse_and_materialize(lines).rows
    audit = materialize(audit_edge_lines(parsed, ["dataset"]))
    for rejected in (
        audit.rows.filter("n_bad > 0").sortWithinPartitions("dataset").toLocalIterator()
    ):
        logger.warning(
            "refused dataset %s", format_audit_error(rejected, repr(rejected.dataset))
        )
    accepted = audit.rows.filter("n_bad = 0").select("dataset")
    edges = parsed.select("dataset", "src", "dst")
    return EdgeDatasets(
        lookup_join(edges, accepted, ["dataset"], "semi", table_rows=audit.count),
        audit.rows,
    )
