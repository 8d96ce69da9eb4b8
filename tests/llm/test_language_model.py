import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import read_table_rows
from tests.llm.corpus import documents, add_conflicting_columns, tokenize_words
from trisketch.llm import jobs
from trisketch.llm.language_model import score_documents
from trisketch.llm.seating import (
    PitmanYor,
    log_stirling,
    sample_new_table_rates,
    sample_tables,
)
from trisketch.llm.words import mix64

END = ""
NOISE = mix64(np.arange(40_000, dtype=np.uint64))


def tokens(content):
    return [*tokenize_words(content), END]


def assert_counts_and_base_score(scored, rows, is_training_doc):
    counts = Counter(
        t
        for doc_id, content in rows
        if is_training_doc(doc_id)
        for t in tokens(content)
    )
    total, texts = counts.total(), dict(rows)
    assert len(scored) == len(rows)
    for row in scored:
        doc_tokens = tokens(texts[row.doc_id])
        assert (row.held_out, row.train_tokens) == (
            not is_training_doc(row.doc_id),
            total,
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
        )
        base_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


class ChineseRestaurantFranchise:
    """Reference Gibbs sampler that tracks tables explicitly and reassigns one customer at a time."""

    def __init__(self, model, n_types):
        self.model = model
        self.uniform = 1 / (n_types + 1)
        self.draw = random.Random(0)
        self.tables = defaultdict(list)
        self.n_customers = Counter()
        self.n_tables = Counter()

    def weights(self, context, word):
        discount = self.model.discounts[len(context)]
        strength = self.model.strengths[len(context)]
        parent_prob = self.chance(context[1:], word) if context else self.uniform
        new_table_weight = (strength + discount * self.n_tables[context]) * parent_prob
        return [size - discount for size in self.tables[context, word]] + [
            new_table_weight
        ]

    def chance(self, context, word):
        strength = self.model.strengths[len(context)]
        return sum(self.weights(context, word)) / (strength + self.n_customers[context])

    def move(self, context, word, delta):
        sizes = self.tables[context, word]
        weights = self.weights(context, word) if delta > 0 else sizes
        table_idx = self.draw.choices(range(len(weights)), weights)[0]
        updated_sizes = [*sizes, 0]
        updated_sizes[table_idx] += delta
        self.tables[context, word] = [size for size in updated_sizes if size]
        self.n_customers[context] += delta
        if len(self.tables[context, word]) != len(sizes):
            self.n_tables[context] += delta
            if context:
                self.move(context[1:], word, delta)


def events(content, order):
    padded = [END] * (order - 1) + tokens(content)
    return [
        (tuple(padded[i - order + 1 : i]), padded[i])
        for i in range(order - 1, len(padded))
    ]


def markov_text(seed):
    rng, words = random.Random(seed), [0, 1]
    for _ in range(40):
        words.append(
            (words[-1] + 2 * words[-2]) % 9 if rng.random() < 0.6 else rng.randrange(9)
        )
    return " ".join(f"w{word}" for word in words)


def test_stirling_numbers_sum_over_all_set_partitions():
    # Three customers have one partition into one table, three into two, and one into three.
    assert np.exp(log_stirling(3, 0.25)[3, 1:]) == pytest.approx(
        [0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("customers", [2, 7, 64, 65, 600])
@pytest.mark.parametrize("rate", [0.001, 0.7, 12.0, 5000.0])
@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_table_counts_follow_conditional_distribution(customers, rate, discount):
    counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, discount)[customers] + counts * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ counts
    size = len(NOISE)
    samples = sample_tables(
        np.full(size, customers), np.full(size, rate), discount, NOISE
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(
        mean, rel=0.01, abs=0.02 if customers <= 64 else 0.5
    )
    assert samples.std() == pytest.approx(
        (probs @ (counts - mean) ** 2) ** 0.5, rel=0.1, abs=0.15
    )


def test_new_table_rates_are_gamma_distributed():
    samples = sample_new_table_rates(np.full(len(NOISE), 6), 0.5, 1.0, NOISE) / 0.5
    assert (samples.mean(), samples.var()) == pytest.approx((8, 8), rel=0.03)


def test_trigram_scores_match_sequential_sampler(spark):
    model = PitmanYor((0.5, 0.6, 0.7), (1.0, 1.0, 1.0), burn_in=4, samples=4)
    rows = [(i, markov_text(i)) for i in range(40)]
    sampler = ChineseRestaurantFranchise(model, n_types=10)
    train_ngrams = [ngram for _, content in rows[:30] for ngram in events(content, 3)]
    held_out_ngrams = [
        ngram for _, content in rows[30:] for ngram in events(content, 3)
    ]
    probs = []
    for sweep in range(40):
        for ngram in train_ngrams:
            if sweep:
                sampler.move(*ngram, -1)
            sampler.move(*ngram, +1)
        probs.append([sampler.chance(*ngram) for ngram in held_out_ngrams])
    expected = np.log10(np.mean(probs[20:], axis=0)).sum()

    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") < 30, model
    ).filter("held_out")
    score, base_score = scored_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert score == pytest.approx(expected, rel=0.01)
    assert score > 0.85 * base_score


def test_edge_case_scores_are_independent_of_partitioning_and_block_size(
    spark, tight_limits
):
    rows = [(i, markov_text(i)) for i in range(12)]
    rows += [
        (20, None),
        (21, ""),
        (22, " \n"),
        (None, "W1 É é"),
        (23, "w1 " * 30_000),
        rows[0],
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    train_filter = F.col("doc_id") % 3 != 1
    model = PitmanYor(burn_in=1, samples=1)
    baseline = score_documents(docs_df.coalesce(1), train_filter, model).collect()
    partitioned = score_documents(
        docs_df.repartition(3), train_filter, model, block_bytes=300
    ).collect()
    assert_counts_and_base_score(
        partitioned, rows, lambda doc_id: doc_id is not None and doc_id % 3 != 1
    )
    assert {r.doc_id: r.score for r in partitioned} == pytest.approx(
        {r.doc_id: r.score for r in baseline}
    )


def test_predicted_probabilities_sum_to_one(spark):
    rows = [
        (0, "a a a b a c b a"),
        (1, ""),
        (2, "a"),
        (3, "b"),
        (4, "c"),
        (5, "unseen"),
    ]
    model = PitmanYor((0.6,), (2.0,), burn_in=1, samples=2)
    scored = score_documents(
        documents(spark, rows), F.col("doc_id") == 0, model
    ).collect()
    probs = {row.doc_id: 10**row.score for row in scored}
    assert probs[1] + sum(probs[i] / probs[1] for i in range(2, 6)) == pytest.approx(1)


def test_empty_training_set_and_empty_input(spark):
    model = PitmanYor(burn_in=1, samples=1)
    row = score_documents(documents(spark, [(1, "a b")]), F.lit(False), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_documents(documents(spark, []), F.lit(True), model).count() == 0


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    scored = jobs.language_model_scores(spark, sample_dir).collect()
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_counts_and_base_score(
        scored, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_rejects_invalid_settings():
    for settings in [{"discounts": (0.5, 1.0)}, {"strengths": (1.0,)}, {"samples": 0}]:
        with pytest.raises(ValueError):
            PitmanYor(**settings)
