"""DuckDB reference queries for the jobs in :mod:`trisketch.plans.graph_structure`.

Iterative fixed-point jobs have no query here; they are tested against brute-force implementations.
"""

from trisketch.plans.shared_sql import GRAPH_CTES

PAIR_COMMON_NEIGHBORS = f"""
WITH {GRAPH_CTES},
reached AS (
    SELECT pair_id, neighbor, count(*) AS ways, bool_or(neighbor IN (src, dst)) AS is_end
    FROM (SELECT *, unnest([src, dst]) AS vertex FROM vertex_pairs) JOIN neighbors USING (vertex)
    GROUP BY ALL),
answers AS (
    SELECT pair_id, coalesce(bool_or(is_end), false) AS adjacent,
           count(*) FILTER (ways = 2) AS common_neighbors,
           coalesce(common_neighbors / nullif(count(neighbor), 0), 0) AS jaccard
    FROM vertex_pairs LEFT JOIN reached USING (pair_id) WHERE src <> dst GROUP BY pair_id)
SELECT pair_id, adjacent, common_neighbors, jaccard
FROM vertex_pairs LEFT JOIN answers USING (pair_id)"""

RECOMMEND_LINKS = f"""
WITH {GRAPH_CTES},
paths AS (
    SELECT a.vertex, b.vertex AS neighbor, count(*) AS common_neighbors
    FROM neighbors a JOIN neighbors b ON a.neighbor = b.neighbor AND a.vertex <> b.vertex
    GROUP BY ALL)
SELECT vertex,
       row_number() OVER (PARTITION BY vertex ORDER BY common_neighbors DESC, neighbor)::INT
           AS position,
       neighbor AS candidate, common_neighbors
FROM paths ANTI JOIN neighbors USING (vertex, neighbor)
QUALIFY position <= 10"""
