"""Quality rules learned as a decision list, by sequential covering with reduced-error pruning
(Fuernkranz and Widmer, 1994; Cohen, 1995).

A rule is grown one threshold at a time on two thirds of the examples and pruned on the remaining
third. The examples it covers are removed and the next rule is learned from the rest. The result
is equivalent to ``if ... elif ... else`` and runs as one Spark ``CASE`` expression.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.llm.frames import checkpoint
from trisketch.llm.text_statistics import FEATURES, feature, with_statistics
from trisketch.operators.skew import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_COMPARISONS = {"<=": operator.le, ">": operator.gt}

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: str
    comparison: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that assigns the outcome ``keep`` to documents that meet all ``conditions``."""

    conditions: tuple[Condition, ...]
    keep: bool

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match determines the outcome, falling back to ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self) -> Column:
        """Return a boolean column indicating whether to keep a document, given its statistics."""
        return self._first_of([rule.keep for rule in self.rules], F.lit(self.default))

    def reason(self) -> Column:
        """Return a string column describing the first matching rule, or null if none matches."""
        return self._first_of(
            [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def to_json(self) -> str:
        """Serialize the decision list to JSON for storage, review and editing."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        """Deserialize a decision list written by :meth:`to_json`."""
        payload = json.loads(text)
        rules = [
            Rule(
                tuple(Condition(**condition) for condition in rule["conditions"]),
                rule["keep"],
            )
            for rule in payload["rules"]
        ]
        return cls(tuple(rules), payload["default"])

    def _first_of(self, outcomes: Sequence, otherwise: Column) -> Column:
        case = F.when(F.lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes):
            predicates = [
                condition.holds(feature(condition.feature))
                for condition in rule.conditions
            ]
            case = case.when(reduce(operator.and_, predicates, F.lit(True)), outcome)
        return case.otherwise(otherwise)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, min_support: int = 3
) -> DecisionList:
    """Learn which documents to keep from ``labels (doc_id, quality)``, where 1 means good.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. Rows
    with a null id or label, ids whose labels tie, and texts that fail the base rules are excluded.
    With no training examples, the resulting list keeps every document.
    """
    require_positive(max_examples=max_examples, min_support=min_support)
    sampled_labels = checkpoint(
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("approval"))
        .filter("approval != 0.5")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = lookup_join(
        docs.select("doc_id", "text"),
        sampled_labels.rows,
        ["doc_id"],
        table_rows=sampled_labels.count,
    )
    sample = (
        with_statistics(texts)
        .filter(~_fails_base_rules())
        .select("doc_id", "approval", *(feature(name).alias(name) for name in FEATURES))
        .orderBy(F.xxhash64("doc_id"), *FEATURES)
        .limit(max_examples)
        .toArrow()
    )
    sampled_labels.release()
    examples = {name: sample[name].to_numpy() for name in FEATURES}
    return learn_decision_list(
        examples, sample["approval"].to_numpy() > 0.5, min_support
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add each document's statistics, ``base_failed``, ``kept`` and the matching ``rule``.

    The base rules take precedence. They reject texts with fewer than ``MIN_WORDS`` words, including
    null and empty ones, and texts with over ``MAX_REPEAT_PERCENT`` of their words in repeated
    windows. Each row is evaluated independently on its full text, so duplicate rows get the same
    result.
    """
    return with_statistics(docs).withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & rules.verdict(),
            "rule": F.when(_fails_base_rules(), "base").otherwise(rules.reason()),
        }
    )


def learn_decision_list(
    examples: Examples, labels: np.ndarray, min_support: int = 3
) -> DecisionList:
    """Learn rules for the minority class, defaulting to the majority class (or to keep on a tie).

    Training stops at the first rule that has at most 50% precision on the holdout set, or that
    covers fewer than ``min_support`` minority-class examples.
    """
    default = bool(2 * labels.sum() >= len(labels))
    target = labels != default
    remaining, rules = np.arange(len(labels)), []
    while target[remaining].any():
        by_class = remaining[np.argsort(~target[remaining], kind="stable")]
        is_holdout = np.arange(len(remaining)) % 3 == 2
        unpruned = _grow_rule(examples, target, by_class[~is_holdout])
        conditions = _prune_rule(unpruned, examples, target, by_class[is_holdout])
        covered = _filter_covered_rows(conditions, examples, remaining)
        holdout_target = target[
            _filter_covered_rows(conditions, examples, by_class[is_holdout])
        ]
        fails_holdout = len(holdout_target) and holdout_target.mean() <= 0.5
        if not conditions or fails_holdout or target[covered].sum() < min_support:
            break
        rules.append(Rule(conditions, not default))
        remaining = np.setdiff1d(remaining, covered, assume_unique=True)
    return DecisionList(tuple(rules), default)


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _filter_covered_rows(
    conditions: Sequence[Condition], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.holds(examples[condition.feature][rows])]
    return rows


def _grow_rule(
    examples: Examples, target: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers only the target class or no
    split has positive gain."""
    conditions = []
    while not target[rows].all():
        splits = [
            split
            for name, values in examples.items()
            for split in _best_splits(name, values[rows], target[rows])
        ]
        gain, _, best = max(splits, key=lambda split: split[:2], default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(best)
        rows = _filter_covered_rows([best], examples, rows)
    return tuple(conditions)


def _best_splits(name: str, values: np.ndarray, target: np.ndarray):
    """Yield ``(FOIL gain, normalized margin, condition)`` for the best split in each direction."""
    levels, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    if len(levels) < 2:
        return
    positives_below = np.cumsum(np.bincount(inverse, target))[:-1]
    n_below = np.cumsum(counts)[:-1]
    sides = {
        "<=": (positives_below, n_below),
        ">": (target.sum() - positives_below, len(target) - n_below),
    }
    for comparison, (positives, n_covered) in sides.items():
        gains = positives * np.log2(
            np.maximum(positives, 1) / n_covered / target.mean()
        )
        best = int(gains.argmax())
        low, high = levels[best : best + 2].tolist()
        yield gains[best], (high - low) / values.std(), Condition(
            name, comparison, (low + high) / 2
        )


def _prune_rule(
    conditions: tuple[Condition, ...],
    examples: Examples,
    target: np.ndarray,
    rows: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` that minimizes errors on ``rows``."""

    def score_prefix(length: int) -> int:
        covered = target[_filter_covered_rows(conditions[:length], examples, rows)]
        return 2 * covered.sum() - len(covered)

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]
