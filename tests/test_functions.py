"""Tests for hashing, parsing and other column expressions."""

import pytest

from tests.helpers import MAX_LONG, MIN_LONG, create_items_df, rows
from tests.odd_tables import EDGE_CASE_IDS, BAD_INTEGERS, OVERFLOW_INTEGERS
from trisketch.functions.hashing import LARGEST_PRIME, LinearHash, draw_hashes
from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.functions.stats import array_median, array_median_floor, decimal_square
from trisketch.sources.edge_files import parse_edge_lines
from trisketch.sources.line_streams import parse_items
from trisketch.sources.tables import create_summary_table


@pytest.mark.parametrize("prime", [8191, LARGEST_PRIME])
def test_linear_hash_matches_arbitrary_precision_arithmetic(spark, prime):
    hash_fn = LinearHash(prime - 1, prime - 2, prime)
    hashed_df = create_items_df(spark, EDGE_CASE_IDS).selectExpr(
        "item", hash_fn.sql("item", 1000)
    )
    assert dict(rows(hashed_df)) == {
        x: (hash_fn.a * x + hash_fn.b) % prime % 1000 for x in EDGE_CASE_IDS
    }


def test_wide_hash_separates_ids_congruent_modulo_prime(spark):
    (linear_hash,), (wide_hash,) = draw_hashes(1, 0, prime=8191), draw_hashes(1, 0)
    bucket_counts_df = create_items_df(spark, range(0, 8191 * 200, 8191)).selectExpr(
        f"count(DISTINCT {linear_hash.sql('item', 8)})",
        f"count(DISTINCT {wide_hash.sql('item', 8)})",
    )
    assert rows(bucket_counts_df) == [(1, 8)]


@pytest.mark.parametrize("prime", [None, 8191])
def test_seeded_spec_is_deterministic_and_serializable(prime):
    spec = SketchSpec.seeded(3, 16, seed=1, prime=prime)
    assert spec == SketchSpec.seeded(3, 16, seed=1, prime=prime)
    assert spec != SketchSpec.seeded(3, 16, seed=2, prime=prime)
    assert spec == SketchSpec.from_dict(spec.to_dict())
    assert spec.period == prime


@pytest.mark.parametrize(
    "make",
    [
        lambda: LinearHash(0, 1),
        lambda: LinearHash(1, 8191),
        lambda: LinearHash(1, 1, prime=8192),
        lambda: LinearHash(1, 1, prime=2**61 - 1),
        lambda: draw_hashes(0, seed=1),
        lambda: SketchSpec.seeded(0, 8, seed=1),
        lambda: SketchSpec.seeded(3, 0, seed=1),
        lambda: SketchSpec(8, draw_hashes(2, 1), draw_hashes(3, 1)),
        lambda: SketchSpec.for_error(0.001, 1e-4, max_counters=1000, seed=1),
        lambda: Interval(5, 4),
        lambda: Interval(0, 2**63),
    ],
)
def test_invalid_parameters_raise(make):
    with pytest.raises(ValueError):
        make()


def test_parse_items(spark):
    # The malformed lines are synthetic test data.
    expected = {
        "7": 7,
        " \t+007 ": 7,
        "-0": 0,
        str(MIN_LONG): MIN_LONG,
        f"00{MAX_LONG}": MAX_LONG,
    }
    expected |= dict.fromkeys([*BAD_INTEGERS, *OVERFLOW_INTEGERS, "7\n", "7\r", "1,2"])
    lines_df = create_summary_table(
        spark, [(line,) for line in expected], "line string"
    )
    assert dict(rows(parse_items(lines_df))) == expected


def test_parse_edge_lines(spark):
    # The malformed lines are synthetic test data.
    valid = {"1,2": (1, 2), "1 , 2": (1, 2), '1,2,"x': (1, 2), "+1,-02\t,": (1, -2)}
    malformed = {
        " \t": "blank",
        "1": "short",
        "1\t2": "short",
        "1.0,2": "not_integer",
        "1_0,2": "not_integer",
        "1,,2": "not_integer",
        f"{2**63},x": "not_integer",
        f"1,{2**63}": "out_of_range",
    }
    lines_df = create_summary_table(
        spark, [(line,) for line in valid | malformed], "line string"
    )
    parsed = parse_edge_lines(lines_df).collect()
    assert {row.line: (row.src, row.dst) for row in parsed if not row.reason} == valid
    assert {row.line: row.reason for row in parsed if row.reason} == malformed


def test_medians_and_squares(spark):
    result_df = spark.range(1).select(
        array_median("array(9, -1, 2)"),
        array_median("array(-4, 9, -1, -8)"),
        array_median_floor(f"array(1L, {2**60}L, {2**60 + 3}L, {2**61}L)"),
        decimal_square(f"{MIN_LONG}L"),
    )
    assert rows(result_df) == [(2.0, -2.5, 2**60 + 1, 2**126)]
