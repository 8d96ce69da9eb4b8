from collections import Counter

import numpy as np

from tests.helpers import read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    shingle_list,
    text,
    add_conflicting_columns,
    tokenize_words,
)
from trisketch.llm import jobs
from trisketch.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    apply_quality_rules,
    fit_quality_rules,
    learn_decision_list,
)
from trisketch.sources.tables import create_summary_table


def assert_base_statistics(row, content):
    words = tokenize_words(content, lower=False)
    lines = [line for line in (content or "").split("\n") if tokenize_words(line)]
    shingle_counts = Counter(shingles := shingle_list(words, 8))
    repeated_positions = {
        i + j
        for i, shingle in enumerate(shingles)
        if shingle_counts[shingle] > 1
        for j in range(8)
    }
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_symbols == sum(character in "#*$%&|<>" for character in content or "")
    assert (row.n_dup_lines, row.n_repeat_words) == (
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    assert row.base_failed == (
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    )
    assert not (row.base_failed and row.kept)


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    x, y, z, noise_feature = rng.random((4, 6_000))
    is_low_quality = ((x > 0.7) & (y <= 0.4) | (z > 0.9)) ^ (rng.random(6_000) < 0.03)
    model = learn_decision_list(
        {"x": x, "y": y, "z": z, "useless": noise_feature}, ~is_low_quality
    )
    rounded_rules = [
        {(c.feature, c.comparison, round(c.threshold, 1)) for c in rule.conditions}
        for rule in model.rules
    ]
    assert model.default and not any(rule.keep for rule in model.rules)
    assert sorted(rounded_rules, key=len) == [
        {("z", ">", 0.9)},
        {("x", ">", 0.7), ("y", "<=", 0.4)},
    ]
    assert DecisionList.from_json(model.to_json()) == model


def test_learns_no_rules_from_single_class_or_constant_features():
    ones = np.ones(10)
    assert learn_decision_list({"x": np.arange(10.0)}, ones > 0) == DecisionList()
    assert learn_decision_list({"x": ones}, np.arange(10) < 5) == DecisionList()


def test_applies_first_matching_rule_to_edge_case_rows(spark):
    rules = DecisionList(
        (
            Rule((Condition("n_words", ">", 1000),), keep=True),
            Rule(
                (Condition("symbols_per_word", ">", 0.5), Condition("n_words", ">", 5)),
                False,
            ),
        )
    )
    shingle = random_words(0, 8)
    rows = [
        (1, text(random_words(1, 20))),
        (1, text(random_words(1, 20))),
        (2, text(random_words(1, 19))),
        (3, text(random_words(2, 30), ["#" * 20])),
        (4, text(random_words(3, 60_000), ["#" * 40_000])),
        (5, None),
        (6, ""),
        (7, "é\xa0語 <b>\n\n \n \né\xa0語 <b>\nÉ\x0bx\r\nÉ\x0bx"),
        (8, text(shingle, random_words(4, 56), shingle, ["x"], shingle)[:-1]),
        (9, "la " * 9),
        (None, text(shingle, random_words(5, 20), shingle)),
    ]
    docs = add_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'own' AS kept", "0 AS N_WORDS"
    )
    result = apply_quality_rules(docs.coalesce(1), rules).collect()
    for row in result:
        assert_base_statistics(row, row.text)
    assert [row.doc_id for row in result if row.kept] == [1, 1, 4, 8]
    assert [row.rule for row in result[1:5]] == [
        None,
        "base",
        *map(str, rules.rules[::-1]),
    ]
    assert_conflicting_columns_preserved(result)
    assert apply_quality_rules(documents(spark, []), rules).count() == 0


def test_learns_no_rules_from_null_conflicting_or_unmatched_labels(spark):
    docs = documents(spark, [(i, text(random_words(i, 30))) for i in (1, 2, None)])
    rows = [(1, None), (2, 0), (2, 1), (None, 0), (9, 0)]
    labels = create_summary_table(spark, rows, "doc_id bigint, quality int")
    assert fit_quality_rules(docs, labels) == DecisionList()


def test_rules_generalize_to_holdout_documents(spark, medium_dir):
    docs, labels = (
        jobs.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs, labels.filter("doc_id % 4 != 0"))
    predictions_df = apply_quality_rules(docs, rules).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    confusion_matrix = Counter(
        predictions_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False] > 0


def test_base_statistics_on_sample_corpus(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    result = jobs.quality_verdicts(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        assert_base_statistics(row, texts[row.doc_id])
