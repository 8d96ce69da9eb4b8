import unicodedata

import numpy as np
import pytest

from tests.helpers import get_executed_plan, read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    text,
    add_conflicting_columns,
)
from trisketch.llm import jobs
from trisketch.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    window_fingerprints,
)
from trisketch.llm.hamming import HammingIndex
from trisketch.llm.words import mix64


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 15])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = mix64(np.arange(60, dtype=np.uint64) // 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 18]) for n in range(900)
    ]
    queries = rng.choice(fingerprints, 900) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex.build(fingerprints, radius).search(queries), expected
    )


@pytest.mark.parametrize("sizes", [[1, 2, 7, 255], [6, 300, 2000]])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    hashes = mix64(np.arange(700, dtype=np.uint64) // 3)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, fingerprints in window_fingerprints(hashes, sizes).items():
        votes = [bits[i : i + size].sum(axis=0) for i in range(len(hashes) - size + 1)]
        assert fingerprints.tolist() == [
            sum(1 << b for b in range(64) if 2 * v[b] > size) for v in votes
        ]


@pytest.mark.parametrize("block_shingles", [100_000, 250])
def test_finds_leaks_in_edge_case_rows(spark, tight_limits, block_shingles):
    short_item = random_words(1, 5)
    medium_item = random_words(2, 33)
    long_item = random_words(3, 400)
    items = [
        (1, text(short_item)),
        (2, text(medium_item)),
        (3, text(long_item)),
        (2, text(medium_item)),
    ]
    items += [
        (4, "two words"),
        (5, None),
        (6, " ?! "),
        (None, text(random_words(4, 20))),
    ]
    rows = [
        (1, text(random_words(11, 7), short_item, random_words(12, 9), short_item)),
        (2, '"' + ",\n".join(medium_item).upper() + '."'),
        (
            3,
            text(
                random_words(13, 32_600),
                long_item,
                random_words(14, 40_000),
                medium_item,
            ),
        ),
        (4, text(medium_item[:30])),
        (5, text(random_words(15, 50), medium_item[:18], random_words(16, 50))),
        (6, text(random_words(17, 20), medium_item[:16])),
        (7, text(medium_item[16:], ["two", "words"])),
        (8, "Two words!"),
        (9, None),
        (9, ""),
        (None, text(random_words(4, 20))),
        (None, text(random_words(4, 20))),
        (None, "clean"),
    ]
    docs = add_conflicting_columns(documents(spark, rows)).coalesce(1)
    config = LeakSearchConfig(block_shingles=block_shingles)
    result = find_leaks(docs, benchmark(spark, items), config).collect()
    assert len(result) == len(rows) and sum(row.contaminated for row in result) == 7
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in result if row.leaks} == {
        1: [(1, 7, 12, 1.0)],
        2: [(2, 0, 33, 1.0)],
        3: [(2, 73_000, 73_033, 1.0), (3, 32_600, 33_000, 1.0)],
        4: [(2, 0, 30, pytest.approx(26 / 29))],
        8: [(4, 0, 5, 1.0)],
        None: [(None, 0, 20, 1.0)],
    }
    assert_conflicting_columns_preserved(result)


def test_finds_leaks_regardless_of_case_and_typography(spark):
    # The benchmark items and their perturbations are synthetic test data.
    items = [
        "L'été dernier, où était passée la clé de l'école?",
        "Wie groß ist die Straße, über die Bären laufen?",
        "Где стоит самый высокий маяк этого острова?",
        "Ποιος ταΐζει τους γλάρους κάθε πρωί στο λιμάνι;",
    ]
    perturbations = [
        str.upper,
        lambda item: unicodedata.normalize("NFD", item),
        lambda item: "«" + item.replace("'", "’").replace(",", " —") + "»",
        lambda item: item.replace(" ", "\N{NO-BREAK SPACE}"),
        "\N{SOFT HYPHEN}".join,
    ]
    rows = [
        (i, f"before {perturb(item)} after")
        for i, item in enumerate(items)
        for perturb in perturbations
    ]
    rows.append((None, "Wie größ ist die Sträße, uber die Baren laufen?"))
    docs = documents(spark, rows).union(
        spark.sql("SELECT null, string(unhex('41FFC3'))")
    )
    result = find_leaks(docs, benchmark(spark, enumerate(items))).select(
        "doc_id", "leaks"
    )
    for doc_id, leaks in result.collect():
        expected = [] if doc_id is None else [(doc_id, 1, 1.0)]
        assert [
            (leak.item_id, leak.start, leak.similarity) for leak in leaks
        ] == expected


def test_recall_of_edited_items_near_similarity_threshold(spark):
    # Changing one word in an item of 50 to 59 words gives a similarity of 0.80 to 0.83.
    items = [random_words(i, 50 + i % 10) for i in range(200)]
    rows = [
        (
            i,
            text(
                random_words(-i - 1, 30),
                words[:20],
                ["edit"],
                words[21:],
                random_words(1000 + i, 30),
            ),
        )
        for i, words in enumerate(items)
    ]
    items = benchmark(spark, enumerate(map(text, items)))
    assert drop_contaminated(documents(spark, rows), items).count() <= 0.1 * len(rows)


def test_shared_template_text_is_downweighted(spark):
    template = random_words(0, 44)
    items = benchmark(
        spark, [(i, text(template, random_words(i, 8))) for i in range(1, 40)]
    )
    docs = documents(
        spark, [(1, text(template)), (2, text(template, random_words(7, 8)))]
    )
    result = find_leaks(docs, items).select("doc_id", "leaks.item_id").collect()
    assert dict(result) == {1: [], 2: [7]}


def test_single_block_benchmark_avoids_shuffle(spark, tight_limits):
    item = text(random_words(1, 20))
    docs = documents(spark, [(i, item if i % 2 else "clean") for i in range(50)])
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert "Exchange" not in get_executed_plan(clean_df) and clean_df.count() == 25


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b c d e")]).selectExpr("*", "true AS contaminated")
    assert drop_contaminated(docs, benchmark(spark, [])).collect() == docs.collect()
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b c d e")])).count()
        == 0
    )


def test_benchmark_leaks_on_sample_corpus(spark, medium_dir):
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: sorted(
            item_id for item_id, item in items if item.lower() in content.lower()
        )
        for doc_id, content in read_table_rows(
            medium_dir, "documents", "doc_id", "text"
        )
    }
    leaks_df = jobs.benchmark_leaks(spark, medium_dir).select("doc_id", "leaks.item_id")
    assert dict(leaks_df.collect()) == expected and any(expected.values())
