"""DuckDB SQL equivalents of the queries in :mod:`trisketch.plans.triangle_estimates`."""

from trisketch.plans.shared_sql import (
    EDGES_CTE,
    GRAPH_CTES,
    HASHES_CTE,
    is_monochrome,
    is_same_part,
    part,
    sketch_ctes,
    triangles_cte,
)


def _estimate_sql(colors: int | str, condition: str = "true") -> str:
    count_sql = (
        f"SELECT count(*) FROM triangles WHERE {is_monochrome(colors)} AND {condition}"
    )
    return f"{colors} * {colors} * ({count_sql})"


TRIANGLE_ESTIMATE_BY_COLOR = f"""
WITH {GRAPH_CTES}
SELECT run, estimate, floor(median(estimate) OVER (ORDER BY run))::BIGINT AS median_estimate
FROM (SELECT run, {_estimate_sql(4)} AS estimate FROM hashes)"""

TRIANGLE_ESTIMATE_MEDIAN = f"""
SELECT median(estimate)::BIGINT AS estimate FROM ({TRIANGLE_ESTIMATE_BY_COLOR})"""

TRIANGLE_ESTIMATE_BY_PARTITION = f"""
WITH {GRAPH_CTES} SELECT 16 * count(*) AS estimate FROM triangles WHERE {is_same_part()}"""

TRIANGLES_PER_PART = f"""
WITH {GRAPH_CTES}, within AS (SELECT {part("u", "v")} AS part FROM triangles WHERE {is_same_part()})
SELECT part, (SELECT count(*) FROM within WHERE part = p.part) AS triangles,
       (SELECT 16 * count(*) FROM within) AS estimate
FROM (SELECT DISTINCT {part("u", "v")} AS part FROM edges) p"""

TRIANGLE_ESTIMATE_UNTIL_STABLE = f"""
WITH {GRAPH_CTES}, choices(colors) AS (VALUES (32), (16), (8), (4), (2), (1)),
attempts AS (
    SELECT colors, median(n)::BIGINT AS estimate, min(n) AS min_estimate, max(n) AS max_estimate,
           colors = 1 OR (median(n) > 0 AND 10 * (max(n) - min(n)) <= median(n)) AS is_final
    FROM (SELECT colors, {_estimate_sql("colors")} AS n FROM choices, hashes) GROUP BY colors)
FROM attempts WHERE colors >= (SELECT max(colors) FROM attempts WHERE is_final)"""

TRIANGLE_ACCURACY_SWEEP = f"""
WITH {GRAPH_CTES}, choices(colors, repetitions) AS (VALUES (1, 1), (2, 5), (4, 5), (8, 5)),
runs AS (
    SELECT choices.*, {_estimate_sql("colors")} AS n FROM choices JOIN hashes ON run < repetitions),
counted AS (
    SELECT colors, repetitions, (SELECT count(*) FROM triangles) AS triangles,
           median(n)::BIGINT AS color_estimate,
           colors * colors * (SELECT count(*) FROM triangles WHERE {is_same_part("colors")})
               AS partition_estimate
    FROM runs GROUP BY colors, repetitions)
SELECT *, (color_estimate - triangles) / nullif(triangles, 0) AS color_err,
       (partition_estimate - triangles) / nullif(triangles, 0) AS partition_err
FROM counted"""

TRIANGLE_SCALING_STUDY = f"""
WITH {HASHES_CTE}, {EDGES_CTE},
ordered AS (SELECT u, v, row_number() OVER (ORDER BY added_at NULLS LAST, u, v) AS age FROM edges),
{triangles_cte("ordered", extra=", greatest(x.age, y.age, z.age) AS age")},
steps AS (
    SELECT size_step, ((SELECT count(*) FROM edges) * size_step + 116) // 117 AS n_edges
    FROM (VALUES (1), (4), (16), (64), (117)) s(size_step))
SELECT size_step, n_edges, median(n)::BIGINT AS estimate
FROM (SELECT steps.*, {_estimate_sql(8, "age <= n_edges")} AS n FROM steps, hashes WHERE run < 3)
GROUP BY ALL"""

TOP_TRIANGLE_VERTICES = f"""
WITH {GRAPH_CTES}, corners AS (SELECT unnest([u, v, w]) AS vertex, u, v, w FROM triangles),
top AS (
    SELECT vertex, count(*) AS triangles FROM corners GROUP BY vertex
    QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 100),
runs AS (
    SELECT vertex, triangles, 16 * count(*) FILTER ({is_monochrome(4)}) AS n
    FROM top JOIN corners USING (vertex), hashes GROUP BY vertex, triangles, run)
SELECT vertex, triangles, median(n)::BIGINT AS estimate,
       abs(estimate - triangles) / triangles AS rel_err
FROM runs GROUP BY vertex, triangles"""

TRANSITIVITY_FROM_ESTIMATES = f"""
WITH {EDGES_CTE}, ends AS (SELECT unnest([u, v]) AS item FROM edges), {sketch_ctes("ends")}
SELECT *, if(wedge_estimate > 0, 3 * triangle_estimate / wedge_estimate, NULL)
              AS transitivity_estimate
FROM (
    SELECT count(*) AS n_simple, ({TRIANGLE_ESTIMATE_MEDIAN}) AS triangle_estimate,
           (SELECT coalesce(median(squares::DOUBLE), 0) FROM row_squares) / 2 - count(*)
               AS wedge_estimate
    FROM edges)"""
