"""Small test tables of edge-case rows. All data, including the corrupt lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import MAX_LONG, MIN_LONG
from trisketch.sources.tables import SCHEMAS, table_path

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The int64 bounds, adjacent values that collide when cast to double, and values equal modulo 8191.
EDGE_CASE_IDS = [
    MIN_LONG,
    MAX_LONG,
    2**62,
    2**62 + 1,
    0,
    -1,
    7,
    7 + 8191,
    7 - 8191,
    7 + 2 * 8191,
]

BAD_INTEGERS = [
    "",
    " \t",
    "1.0",
    "1e3",
    "--1",
    "+",
    "1 2",
    "1_0",
    "١٢",
    "7\xa0",
    "7\x0b",
    "0x10",
]
OVERFLOW_INTEGERS = [str(MAX_LONG + 1), str(MIN_LONG - 1), "9" * 60]


def write(folder, tables):
    """Write all standard tables to ``folder``; those not in ``tables`` are empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _TYPES[data_type]) for column, data_type in fields]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(folder), name)
        )
    return str(folder)


def build(seed=7):
    rng = random.Random(seed)
    vertices = EDGE_CASE_IDS + list(range(100, 150))
    edges = _edges(rng, vertices)
    endpoints = [*vertices[:16], 999, 1000, None]
    tables = {
        "graph_edges": [
            (*edge, _random_timestamp(rng)) for edge in edges + [(None, 5), (5, None)]
        ],
        "edge_lines": _edge_lines(rng, edges),
        "edge_changes": _add_duplicates(
            rng,
            [
                (
                    i,
                    _random_timestamp(rng, nullable=False),
                    *rng.choices(endpoints, k=2),
                    rng.random() < 0.4,
                )
                for i in range(200)
            ],
        ),
        "vertex_pairs": [
            (i, *pair, rng.choice([True, False, None]), rng.random() < 0.3)
            for i, pair in enumerate(
                [rng.choices(endpoints, k=2) for _ in range(150)] + [(0, 7)] * 70
            )
        ],
        "item_lines": _item_lines(rng),
        "item_feed": _item_feed(rng),
        "item_tallies": [
            (
                i,
                _random_item(rng),
                rng.choice([1, 2, -2, 0, None, 5 * 10**9, -(10**10)]),
            )
            for i in range(200)
        ],
        "item_probes": list(
            enumerate([_random_item(rng) for _ in range(90)] + [123456789])
        ),
        "item_ranges": [
            (i, *rng.choices([*EDGE_CASE_IDS, 5, 30, 255, 256, 10**12, None], k=2))
            for i in range(40)
        ]
        + [(40, MIN_LONG, MAX_LONG), (41, 2**62, 2**62), (42, MAX_LONG, MAX_LONG)],
        "lineitem": [
            (order_key, rng.choice([*vertices, None]))
            for order_key, size in enumerate([60, 14, 12] + [4] * 70 + [1])
            for _ in range(size)
        ],
        "events": [
            (i // 2, value)
            for i, value in enumerate(
                [
                    None,
                    float("nan"),
                    float("inf"),
                    -1e300,
                    2.0**63,
                    -(2.0**63),
                    -0.5,
                    4.99,
                    150.99,
                ]
                + [rng.expovariate(1 / 30) for _ in range(200)]
            )
        ],
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _edges(rng, vertices):
    dense = [pair for pair in combinations(vertices[:14], 2) if rng.random() < 0.85]
    sparse = [tuple(rng.choices(vertices, k=2)) for _ in range(130)]
    hub = [(0, vertex) for vertex in vertices]
    peripheral = [(149, 200), (200, 201), (201, 202), (300, 301), (400, 400)]
    return (
        dense
        + sparse
        + hub
        + peripheral
        + [(v, u) for u, v in dense[:20]]
        + [(7, 0)] * 120
    )


def _random_timestamp(rng, nullable=True):
    """Return a timestamp from a non-contiguous set of days around 1970-01-01, often near midnight."""
    if nullable and rng.random() < 0.1:
        return None
    day = rng.choice([-2, -1, 0, 1, 4, 5])
    second = rng.choice([0, 1, 3599, 43200, 86399])
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(day, second)


def _format_randomly(rng, number):
    return rng.choice(["{}", "{}", " {} ", "\t{:+}", "{:030}"]).format(number)


def _edge_lines(rng, edges):
    def make_valid_lines(pairs):
        suffixes = ["", "", ",", ',"a,b', ",1.5,ünï"]
        return [
            f"{_format_randomly(rng, u)},{_format_randomly(rng, v)}{rng.choice(suffixes)}"
            for u, v in pairs
        ]

    files = {
        "big": make_valid_lines(edges),
        "Big": make_valid_lines(edges[:60]),
        "big ": make_valid_lines(edges[20:90]),
        "": make_valid_lines([(1, 2), (2, 3), (3, 1)]),
        "007": make_valid_lines([(4, 4)]),
        "a/b=%2F*.ü": make_valid_lines([(1, 2), (2, 3)]),
        "long\0" * 80: make_valid_lines([(5, 6)]),
        "with a mark": ["\ufeff1,2"],
        "one blank": [*make_valid_lines(edges[:50]), ""],
        "junk": [
            "src,dst",
            "1",
            "1\t2",
            "1;2",
            '"1","2"',
            ",",
            "1,2\r",
            f"x,{OVERFLOW_INTEGERS[0]}",
        ]
        + [f"1,{field}" for field in BAD_INTEGERS + OVERFLOW_INTEGERS]
        + BAD_INTEGERS,
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(3 * i - 100, name, line) for i, (name, line) in enumerate(lines)]


def _random_item(rng):
    if rng.random() < 0.33:
        return 7
    return rng.choice(
        [*EDGE_CASE_IDS, None, 1, 10**12, 10**12 + 1, *[rng.randrange(150)] * 25]
    )


def _item_lines(rng):
    batches = {-3: BAD_INTEGERS, 0: ["0", "-5"], 4: OVERFLOW_INTEGERS}
    for batch_no, size in [(1, 40), (2, 60), (5, 250), (6, 30), (9, 90)]:
        items = [_random_item(rng) for _ in range(size)]
        batches[batch_no] = [
            "1,2" if item is None else _format_randomly(rng, item) for item in items
        ]
    lines = [
        (batch_no, line) for batch_no in sorted(batches) for line in batches[batch_no]
    ]
    return [(2 * i, *line) for i, line in enumerate(lines)]


def _item_feed(rng):
    random_rows = [
        (rng.choice(["a", "a", "A", "a ", "", "é"]), _random_item(rng))
        for _ in range(700)
    ]
    edge_cases = (
        [("lone", 555)] * 3 + [("nulls", None)] + [("flat", 900 + i) for i in range(30)]
    )
    feed = [
        (i, name, _random_timestamp(rng), item)
        for i, (name, item) in enumerate(edge_cases + random_rows)
    ]
    return feed[: len(edge_cases)] + _add_duplicates(rng, feed[len(edge_cases) :])


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)
