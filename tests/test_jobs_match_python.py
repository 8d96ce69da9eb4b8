"""Compare jobs with pure-Python reference implementations on the edge-case tables."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from hashlib import md5
from itertools import accumulate, combinations, product
from statistics import linear_regression, mean, median

import pytest

from tests import brute_force
from tests.helpers import sort_nulls_last, read_table_rows
from trisketch.plans.catalog import JOBS
from trisketch.plans.defaults import BUCKET_COEFFICIENTS, SIGN_COEFFICIENTS

REFERENCE_IMPLEMENTATIONS = {}


def definition(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


class Tables:
    def __init__(self, folder):
        edge_rows = read_table_rows(folder, "graph_edges", "src", "dst", "added_at")
        self.edges = brute_force.normalize_edges(row[:2] for row in edge_rows)
        self.around = brute_force.build_adjacency(self.edges)
        self.triangles = brute_force.triangles(self.edges)
        self.at_vertex = Counter(vertex for tri in self.triangles for vertex in tri)
        self.first_seen = {}
        for *endpoints, added_at in sorted(
            (row for row in edge_rows if row[2]), key=lambda row: row[2]
        ):
            for edge in brute_force.normalize_edges([endpoints]):
                self.first_seen.setdefault(edge, added_at)
        columns = "changed_at", "change_id", "src", "dst", "removed"
        self.changes = read_table_rows(folder, "edge_changes", *columns)
        self.items = Counter()
        self.by_feed, self.by_day, self.by_hour = (
            defaultdict(Counter) for _ in range(3)
        )
        for feed, sent_at, item in read_table_rows(
            folder, "item_feed", "feed", "sent_at", "item"
        ):
            if item is not None:
                self.items[item] += 1
                self.by_feed[feed][item] += 1
            if item is not None and sent_at:
                self.by_day[sent_at.date()][item] += 1
                self.by_hour[sent_at.replace(minute=0, second=0)][item] += 1


def color(x, run, n_colors):
    a, b = BUCKET_COEFFICIENTS[run]
    return (a * x + b) % 8191 % n_colors


def sign(x, row):
    c, d = SIGN_COEFFICIENTS[row]
    return 1 if (c * x + d) % 8191 % 2 else -1


def node_coloring_estimates(triangles, n_colors, n_runs=5):
    return [
        n_colors**2
        * sum(len({color(x, run, n_colors) for x in tri}) == 1 for tri in triangles)
        for run in range(n_runs)
    ]


def digest(*numbers):
    return md5(",".join(map(str, (42, *numbers))).encode()).hexdigest()


def sketch(freqs, depth=5, width=1024):
    counters = [[0] * width for _ in range(depth)]
    for row, (item, freq) in product(range(depth), freqs.items()):
        counters[row][color(item, row, width)] += sign(item, row) * freq
    return counters


def estimate(counters, item):
    return median(
        sign(item, i) * row[color(item, i, len(row))] for i, row in enumerate(counters)
    )


def inner_product(left, right):
    return median(
        sum(x * y for x, y in zip(*row_pair)) for row_pair in zip(left, right)
    )


def top_with_ties(values, k):
    cutoff = sorted(values.values(), reverse=True)[:k][-1]
    return [key for key, value in values.items() if value >= cutoff]


@definition
def vertex_triangles(t):
    for vertex, neighbors in t.around.items():
        n_triangles = t.at_vertex[vertex]
        n_wedges = math.comb(len(neighbors), 2)
        yield vertex, len(neighbors), n_triangles, (
            n_triangles / n_wedges if n_wedges else None
        )


@definition
def clustering_summary(t):
    n_wedges = sum(math.comb(len(n), 2) for n in t.around.values())
    n_triangles = len(t.triangles)
    coefficients = 3 * n_triangles / n_wedges, brute_force.mean_clustering(t.edges)[1]
    yield len(t.around), len(t.edges), n_triangles, n_wedges, *coefficients


@definition
def color_subgraph_sizes(t):
    for n_colors in (2, 4, 8, 16):
        pairs = [(color(u, 0, n_colors), color(v, 0, n_colors)) for u, v in t.edges]
        monochromatic = Counter(x for x, y in pairs if x == y)
        triples = Counter(
            tuple(sorted((*pair, z))) for pair in pairs for z in range(n_colors)
        )
        yield n_colors, monochromatic.total(), max(monochromatic.values()), len(
            triples
        ), max(triples.values())


@definition
def triangle_growth_by_day(t):
    edge_days = {edge: added_at.date() for edge, added_at in t.first_seen.items()}
    closed = Counter(
        max(map(edge_days.get, combinations(tri, 2)))
        for tri in brute_force.triangles(edge_days)
    )
    days, edge_counts = zip(*sorted(Counter(edge_days.values()).items()))
    return zip(
        days,
        edge_counts,
        [closed[d] for d in days],
        accumulate(closed[d] for d in days),
    )


@definition
def triangle_delta_after_changes(t):
    graph = set(t.edges)
    for _, _, *endpoints, removed in sorted(t.changes, key=lambda change: change[:2]):
        (graph.difference_update if removed else graph.update)(
            brute_force.normalize_edges([endpoints])
        )
    after = brute_force.triangles(graph)
    yield len(t.triangles), len(after - t.triangles), len(t.triangles - after), len(
        after
    )


@definition
def triangle_estimate_until_stable(t):
    for n_colors in (32, 16, 8, 4, 2, 1):
        min_est, _, median_est, _, max_est = sorted(
            node_coloring_estimates(t.triangles, n_colors)
        )
        is_final = n_colors == 1 or (
            median_est > 0 and 10 * (max_est - min_est) <= median_est
        )
        yield n_colors, median_est, min_est, max_est, is_final
        if is_final:
            return


@definition
def triangle_accuracy_sweep(t):
    exact = len(t.triangles)
    for n_colors, n_runs in [(1, 1), (2, 5), (4, 5), (8, 5)]:
        partition_ids = {
            edge: int(digest(*edge)[:8], 16) % n_colors for edge in t.edges
        }
        n_local = sum(
            len(set(map(partition_ids.get, combinations(tri, 2)))) == 1
            for tri in t.triangles
        )
        estimates = (
            median(node_coloring_estimates(t.triangles, n_colors, n_runs)),
            n_colors**2 * n_local,
        )
        yield n_colors, n_runs, exact, *estimates, *(
            (value - exact) / exact for value in estimates
        )


@definition
def triangle_scaling_study(t):
    sorted_edges = [
        edge
        for _, edge in sort_nulls_last(
            (t.first_seen.get(edge), edge) for edge in t.edges
        )
    ]
    for step in (1, 4, 16, 64, 117):
        size = math.ceil(len(sorted_edges) * step / 117)
        yield step, size, median(
            node_coloring_estimates(brute_force.triangles(sorted_edges[:size]), 8, 3)
        )


@definition
def top_triangle_vertices(t):
    for vertex in top_with_ties(t.at_vertex, 100):
        incident = [tri for tri in t.triangles if vertex in tri]
        median_est = median(node_coloring_estimates(incident, 4))
        yield vertex, len(incident), median_est, abs(median_est - len(incident)) / len(
            incident
        )


@definition
def triangle_outliers(t):
    egonets = [
        (v, len(n), len(n) + t.at_vertex[v]) for v, n in t.around.items() if len(n) > 1
    ]
    slope, intercept = linear_regression(
        *([math.log(ego[i]) for ego in egonets] for i in (1, 2))
    )
    for vertex, degree, n_edges in egonets:
        ratio = n_edges / math.exp(intercept + slope * math.log(degree))
        kind = "dense" if ratio > 2 else "sparse" if ratio < 0.5 else "usual"
        yield vertex, degree, n_edges, n_edges / ratio, ratio, kind


@definition
def triangles_against_chance(t):
    run_stats = []
    for run in range(3):
        stubs = sorted(
            (digest(run, x, y), x)
            for x, neighbors in t.around.items()
            for y in neighbors
        )
        graph = brute_force.normalize_edges(
            (a[1], b[1]) for a, b in zip(stubs[::2], stubs[1::2])
        )
        run_stats.append((run, len(graph), len(brute_force.triangles(graph))))
    lift = len(t.triangles) / mean(n_triangles for *_, n_triangles in run_stats)
    return [(*stats, len(t.triangles), lift) for stats in run_stats]


@definition
def four_vertex_motifs(t):
    motif_by_degrees = {
        (1, 1, 2, 2): "path",
        (1, 1, 1, 3): "star",
        (2, 2, 2, 2): "cycle",
        (1, 2, 2, 3): "tailed_triangle",
        (2, 2, 3, 3): "diamond",
        (3, 3, 3, 3): "clique",
    }
    connected = set(map(frozenset, t.edges))
    for _ in range(2):
        connected = {
            group | {w}
            for group in connected
            for v in group
            for w in t.around[v] - group
        }
    counts = Counter(
        tuple(sorted(len(t.around[v] & group) for v in group)) for group in connected
    )
    return [(name, counts[degrees]) for degrees, name in motif_by_degrees.items()]


@definition
def heavy_intervals(t):
    for feed, freqs in t.by_feed.items():
        remaining = dict(freqs)
        for level in range(64):
            for prefix in {item >> level for item in remaining}:
                residual = sum(
                    freq for item, freq in remaining.items() if item >> level == prefix
                )
                if 100 * residual >= freqs.total():
                    total = sum(
                        freq for item, freq in freqs.items() if item >> level == prefix
                    )
                    yield feed, prefix << level, (
                        prefix + 1 << level
                    ) - 1, total, residual
                    remaining = {
                        item: freq
                        for item, freq in remaining.items()
                        if item >> level != prefix
                    }


@definition
def frequency_skew_fit(t):
    for feed, freqs in t.by_feed.items():
        log_freqs = sorted(map(math.log, freqs.values()), reverse=True)
        if len(log_freqs) == 1:
            yield feed, 1, None, None
        else:
            fit = linear_regression(
                [math.log(rank + 1) for rank in range(len(log_freqs))], log_freqs
            )
            yield feed, len(log_freqs), -fit.slope, fit.intercept


@definition
def learned_frequency_sketch(t):
    first_day, *later_days = (t.by_day[day] for day in sorted(t.by_day))
    heavy_hitters = sorted(first_day, key=lambda item: (-first_day[item], item))[:100]
    later_freqs = sum(later_days, Counter())
    counters = sketch(
        {item: freq for item, freq in later_freqs.items() if item not in heavy_hitters}
    )
    for item, freq in later_freqs.items():
        yield item, item in heavy_hitters, freq, (
            freq if item in heavy_hitters else estimate(counters, item)
        )


@definition
def top_frequency_changes(t):
    for day, freqs in t.by_day.items():
        if prev_freqs := t.by_day.get(day - timedelta(1)):
            deltas = {
                item: freqs[item] - prev_freqs[item] for item in freqs | prev_freqs
            }
            for item in top_with_ties(
                {x: abs(delta) for x, delta in deltas.items() if delta}, 10
            ):
                yield day, item, deltas[item], estimate(sketch(deltas), item)


@definition
def feed_join_size_estimates(t):
    for (feed_a, freqs_a), (feed_b, freqs_b) in combinations(
        sorted(t.by_feed.items()), 2
    ):
        exact = sum(freq * freqs_b[item] for item, freq in freqs_a.items())
        yield feed_a, feed_b, exact, inner_product(sketch(freqs_a), sketch(freqs_b))


@definition
def sketch_size_sweep(t):
    top_items = top_with_ties(t.items, 10)
    scale = t.items.total() ** 2
    for depth, width in product(range(1, 6), (32, 256, 1024, 4096)):
        counters = sketch(t.items, depth, width)
        error = mean(
            abs(estimate(counters, item) / t.items[item] - 1) for item in top_items
        )
        exact_f2 = sum(freq**2 for freq in t.items.values())
        yield depth, width, error, exact_f2 / scale, inner_product(
            counters, counters
        ) / scale


@definition
def sketch_error_by_frequency(t):
    counters = sketch(t.items)
    by_digits = defaultdict(list)
    for item, freq in t.items.items():
        error = estimate(counters, item) - freq
        by_digits[len(str(freq))].append((error < -freq, abs(error), abs(error) / freq))
    for digits, group in by_digits.items():
        is_negative, abs_errors, rel_errors = zip(*group)
        yield digits, len(group), sum(is_negative), mean(abs_errors), max(
            abs_errors
        ), mean(rel_errors)


@definition
def stream_hourly_second_moment(t):
    for hour, freqs in t.by_hour.items():
        yield hour, freqs.total(), inner_product(
            sketch(freqs), sketch(freqs)
        ) / freqs.total() ** 2


@definition
def stream_burst_alerts(t):
    for hour, freqs in t.by_hour.items():
        lookback = [
            t.by_hour.get(hour - timedelta(hours=h), Counter()) for h in range(1, 25)
        ]
        baseline = sum(lookback, Counter())
        has_full_window = hour >= min(t.by_hour) + timedelta(1)
        for item, freq in freqs.items():
            if has_full_window and freq >= 10 and 24 * freq >= 5 * baseline[item]:
                yield hour, item, freq, baseline[item]


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_edge_case_tables(spark, odd_dir, name):
    expected = sort_nulls_last(REFERENCE_IMPLEMENTATIONS[name](Tables(odd_dir)))
    actual = sort_nulls_last(
        tuple(r.values()) for r in JOBS[name](spark, odd_dir).toArrow().to_pylist()
    )
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(x) if isinstance(x, float) else x for x in expected_row
        )


@pytest.mark.parametrize(
    "name, values",
    [
        ("heavy_intervals", []),
        ("stream_burst_alerts", []),
        ("ingest_edge_files", []),
    ],
)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name, values):
    assert [row[1:] for row in JOBS[name](spark, empty_dir).collect()] == values
