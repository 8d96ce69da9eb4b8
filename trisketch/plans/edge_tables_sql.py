"""DuckDB reference queries for the jobs in :mod:`trisketch.plans.edge_tables`."""

from trisketch.plans.shared_sql import (
    CHANGED_EDGES_CTES,
    EDGES_CTE,
    GRAPH_CTES,
    color,
    part,
)

SIMPLE_EDGES = f"WITH {EDGES_CTE} SELECT u, v FROM edges"

EDGE_COUNT = f"""
WITH {GRAPH_CTES}
SELECT count(*) FILTER (src IS NOT NULL AND dst IS NOT NULL) AS n_edges,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS n_null_rows,
       count(*) FILTER (src = dst) AS n_loops,
       (SELECT count(*) FROM edges) AS n_simple,
       (SELECT count(*) FROM degrees) AS n_vertices,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree
FROM graph_edges"""

SPLIT_EDGES = f"WITH {EDGES_CTE} SELECT {part('u', 'v')} AS part, u, v FROM edges"

COLOR_EDGES = (
    f"WITH {EDGES_CTE} SELECT u, v, {color('u')} AS cu, {color('v')} AS cv FROM edges"
)

MONOCHROME_EDGES = f"SELECT cu AS color, u, v FROM ({COLOR_EDGES}) WHERE cu = cv"

REPLICATE_BY_COLOR_TRIPLE = f"""
SELECT triple[1] AS c1, triple[2] AS c2, triple[3] AS c3, u, v
FROM (SELECT u, v, list_sort([cu, cv, i::INT]) AS triple FROM ({COLOR_EDGES}), range(4) r(i))"""

COLOR_SUBGRAPH_SIZES = f"""
WITH {EDGES_CTE}, choices(colors) AS (VALUES (2), (4), (8), (16)),
colored AS (
    SELECT colors, {color("u", "colors")} AS cu, {color("v", "colors")} AS cv FROM edges, choices),
singles AS (SELECT colors, count(*) AS n FROM colored WHERE cu = cv GROUP BY colors, cu),
triples AS (
    SELECT colors, count(*) AS n FROM colored JOIN range(16) r(i) ON i < colors
    GROUP BY colors, list_sort([cu, cv, i]))
SELECT colors,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM singles WHERE colors = c.colors) AS n_monochrome,
       (SELECT coalesce(max(n), 0) FROM singles WHERE colors = c.colors) AS max_color_edges,
       (SELECT count(*) FROM triples WHERE colors = c.colors) AS n_triples,
       (SELECT coalesce(max(n), 0) FROM triples WHERE colors = c.colors) AS max_triple_edges
FROM choices c"""

MERGE_EDGE_CHANGES = (
    f"WITH {EDGES_CTE}, {CHANGED_EDGES_CTES} SELECT u, v, is_new FROM changed_edges"
)
