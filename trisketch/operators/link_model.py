"""Link prediction for candidate vertex pairs, based on triadic closure."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.operators.neighborhoods import pair_neighborhoods
from trisketch.sources.scratch import materialize

# All features are symmetric in the two endpoints. Binning the log features keeps cardinality low,
# so training iterates over a small table of weighted feature vectors instead of every pair.
FEATURES = {
    "is_pair": "common_neighbors IS NOT NULL",
    "both_known": "min_degree > 0",
    "is_adjacent": "adjacent",
    "closes_any": "common_neighbors > 0",
    "log_common": "round(8 * log1p(common_neighbors)) / 8",
    "log_min_degree": "round(2 * log1p(min_degree)) / 2",
    "log_max_degree": "round(2 * log1p(max_degree)) / 2",
}

# The L1 penalty is three standard errors of the gradient, so features that help only by chance get
# zero weight. A small extra weight on common neighbors breaks ties between otherwise equal scores.
_L1_PENALTY = 1.5
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class LinkModel:
    """A logistic regression model over :data:`FEATURES`."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the predicted link probability for rows from ``pair_neighborhoods``."""
        features = _feature_columns()
        terms = (features[name] * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_link_model(examples: DataFrame, label_col: str = "linked") -> LinkModel:
    """Fit a model on the rows from ``pair_neighborhoods`` with a non-null ``label_col``.

    If only one class is present, the model predicts it with probability 1. With no labeled rows,
    it predicts 0.5.
    """
    weighted_examples = materialize(
        examples.dropna(subset=[label_col])
        .withColumns(_feature_columns())
        .groupBy(*FEATURES, F.col(label_col).cast("double").alias("label"))
        .agg(F.count("*").alias("weight")),
        n_examples=F.sum("weight"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if not weighted_examples.count:
        return LinkModel(0.0, {})
    if weighted_examples.metrics["lowest"] == weighted_examples.metrics["highest"]:
        return LinkModel(
            float("inf" if weighted_examples.metrics["highest"] else "-inf"), {}
        )
    # Sort so that floating-point sums are deterministic regardless of input order or partitioning.
    ordered = weighted_examples.rows.coalesce(1).sortWithinPartitions(
        *weighted_examples.rows.columns
    )
    training = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(ordered)
    penalty = _L1_PENALTY / math.sqrt(weighted_examples.metrics["n_examples"])
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, elasticNetParam=1.0
    )
    model = estimator.fit(training)
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    weights["log_common"] += _TIE_BREAK
    return LinkModel(model.intercept, weights)


def link_prediction(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(pair_id, common_neighbors, score)`` for held-out pairs after training on the rest."""
    pair_features = materialize(pair_neighborhoods(edges, pairs)).rows
    model = fit_link_model(pair_features.filter("NOT held_out"))
    return pair_features.filter("held_out").select(
        "pair_id",
        F.expr("coalesce(common_neighbors, 0) AS common_neighbors"),
        model.score().alias("score"),
    )


def _feature_columns() -> dict[str, Column]:
    return {
        name: F.expr(f"coalesce(double({sql}), 0)") for name, sql in FEATURES.items()
    }
