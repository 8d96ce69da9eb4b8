"""DuckDB reference queries for the jobs in :mod:`trisketch.plans.triangle_counts`."""

from trisketch.plans.edge_tables_sql import MONOCHROME_EDGES, REPLICATE_BY_COLOR_TRIPLE
from trisketch.plans.shared_sql import (
    CHANGED_EDGES_CTES,
    EDGES_CTE,
    GRAPH_CTES,
    HASHES_CTE,
    color,
    is_monochrome,
    triangles_cte,
    to_utc,
)

TRIANGLE_COUNT = f"WITH {GRAPH_CTES} SELECT count(*) AS triangles FROM triangles"

TRIANGLE_COUNT_BY_COLOR_TRIPLE = TRIANGLE_COUNT

TRIANGLE_REPORT = f"""
SELECT count(*) AS n_edges, 4 AS colors, 5 AS repetitions, 'exact' AS mode,
       ({TRIANGLE_COUNT}) AS triangles
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""

LIST_TRIANGLES = f"WITH {GRAPH_CTES} SELECT u, v, w FROM triangles"

VERTEX_TRIANGLES = f"""
WITH {GRAPH_CTES}, corners AS (SELECT unnest([u, v, w]) AS vertex FROM triangles)
SELECT vertex, degree, count(corners.vertex) AS triangles,
       2 * count(corners.vertex) / nullif(degree * (degree - 1), 0) AS clustering
FROM degrees LEFT JOIN corners USING (vertex) GROUP BY vertex, degree"""

EDGE_TRIANGLES = f"""
WITH {GRAPH_CTES}, sides AS (SELECT unnest([u, u, v]) AS u, unnest([v, w, w]) AS v FROM triangles)
SELECT u, v, count(sides.u) AS triangles FROM edges LEFT JOIN sides USING (u, v) GROUP BY u, v"""

CLUSTERING_SUMMARY = f"""
WITH {GRAPH_CTES}
SELECT count(*) AS n_vertices, (SELECT count(*) FROM edges) AS n_simple,
       (SELECT count(*) FROM triangles) AS triangles,
       coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges,
       3 * (SELECT count(*) FROM triangles) / nullif(wedges, 0) AS transitivity,
       avg(clustering) AS mean_clustering
FROM ({VERTEX_TRIANGLES})"""

TRIANGLE_GROWTH_BY_DAY = f"""
WITH {EDGES_CTE},
dated AS (SELECT u, v, {to_utc("added_at")}::DATE AS day FROM edges WHERE added_at IS NOT NULL),
{triangles_cte("dated", extra=", greatest(x.day, y.day, z.day) AS day")}
SELECT day AS added_on, count(*) AS new_edges,
       (SELECT count(*) FROM triangles t WHERE t.day = dated.day) AS new_triangles,
       (SELECT count(*) FROM triangles t WHERE t.day <= dated.day) AS total_triangles
FROM dated GROUP BY day"""

TRIANGLE_DELTA_AFTER_CHANGES = f"""
WITH {GRAPH_CTES}, {CHANGED_EDGES_CTES}, {triangles_cte("changed_edges", "later")}
SELECT (SELECT count(*) FROM triangles) AS triangles_before,
       (SELECT count(*) FROM (FROM later EXCEPT FROM triangles)) AS gained,
       (SELECT count(*) FROM (FROM triangles EXCEPT FROM later)) AS lost,
       (SELECT count(*) FROM later) AS triangles_after"""

_COLORED_TRIANGLES_CTES = f"""{GRAPH_CTES},
colored AS (
    SELECT list_sort([{color("u")}, {color("v")}, {color("w")}]) AS triple FROM triangles)"""

TRIANGLES_PER_COLOR = f"""
WITH {_COLORED_TRIANGLES_CTES}
SELECT color, (SELECT count(*) FROM colored WHERE triple = [color, color, color]) AS triangles
FROM (SELECT DISTINCT color FROM ({MONOCHROME_EDGES}))"""

TRIANGLES_PER_COLOR_TRIPLE = f"""
WITH {_COLORED_TRIANGLES_CTES}
SELECT c1, c2, c3, (SELECT count(*) FROM colored WHERE triple = [c1, c2, c3]) AS triangles
FROM (SELECT DISTINCT c1, c2, c3 FROM ({REPLICATE_BY_COLOR_TRIPLE}))"""

CO_ORDERED_PART_TRIANGLES = f"""
WITH {HASHES_CTE},
pairs AS (
    SELECT x.l_partkey AS u, y.l_partkey AS v
    FROM lineitem x JOIN lineitem y ON x.l_orderkey = y.l_orderkey AND x.l_partkey < y.l_partkey),
edges AS (SELECT DISTINCT u, v FROM pairs), {triangles_cte("edges")},
runs AS (SELECT 16 * (SELECT count(*) FROM triangles WHERE {is_monochrome(4)}) AS estimate FROM hashes)
SELECT (SELECT count(*) FROM pairs) AS n_edges, (SELECT count(*) FROM edges) AS n_simple,
       (SELECT count(*) FROM triangles) AS triangles, median(estimate)::BIGINT AS color_estimate
FROM runs"""
