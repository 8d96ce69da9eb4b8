"""DuckDB reference queries for :mod:`trisketch.plans.edge_files`."""

from trisketch.plans.shared_sql import (
    HASHES_CTE,
    try_cast_bigint,
    is_integer,
    is_monochrome,
    is_same_part,
)

_FIRST = "split_part(line, ',', 1)"
_SECOND = "split_part(line, ',', 2)"

_FILES_CTES = f"""{HASHES_CTE},
parsed AS (SELECT *, {try_cast_bigint(_FIRST)} AS src, {try_cast_bigint(_SECOND)} AS dst FROM edge_lines),
files AS (
    SELECT dataset, bool_and(src IS NOT NULL AND dst IS NOT NULL) AS accepted, count(*) AS n_lines
    FROM parsed GROUP BY 1),
edges AS (
    SELECT DISTINCT dataset, least(src, dst) AS u, greatest(src, dst) AS v
    FROM parsed WHERE src <> dst),
triangles AS (
    SELECT x.dataset, x.u, x.v, y.v AS w
    FROM edges x JOIN edges y ON y.dataset = x.dataset AND y.u = x.v
    JOIN edges z ON z.dataset = x.dataset AND z.u = x.u AND z.v = y.v)"""


def _triangle_count_sql(condition: str = "true") -> str:
    return f"(SELECT count(*) FROM triangles t WHERE t.dataset = files.dataset AND {condition})"


def _median_estimate_sql(colors: int, n_runs: int) -> str:
    estimate_sql = f"{colors**2} * {_triangle_count_sql(is_monochrome(colors))}"
    per_run_sql = f"SELECT {estimate_sql} AS n FROM hashes WHERE run < {n_runs}"
    return f"(SELECT median(n)::BIGINT FROM ({per_run_sql}))"


_REPORT_HEADER_SQL = f"WITH {_FILES_CTES} SELECT dataset, accepted, if(accepted, n_lines, NULL) AS n_edges"

READ_EDGES = f"""
WITH {_FILES_CTES} SELECT dataset, src, dst FROM parsed JOIN files USING (dataset) WHERE accepted"""

VALIDATE_EDGE_FILES = f"""
WITH {_FILES_CTES}
SELECT line_id, dataset, line,
       CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN NOT contains(line, ',') THEN 'short'
            WHEN NOT ({is_integer(_FIRST)} AND {is_integer(_SECOND)}) THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM parsed WHERE src IS NULL OR dst IS NULL"""

WRITE_EDGES = """
SELECT src || ',' || dst AS line, src, dst
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""

COMPARE_TRIANGLE_ESTIMATORS = f"""
{_REPORT_HEADER_SQL}, 4 AS colors, 5 AS repetitions,
    if(accepted, {_median_estimate_sql(4, 5)}, NULL) AS color_estimate,
    if(accepted, 16 * {_triangle_count_sql(is_same_part())}, NULL) AS partition_estimate
FROM files"""

TRIANGLE_REPORT_APPROX = f"""
{_REPORT_HEADER_SQL}, 16 AS colors, 3 AS repetitions, 'approx' AS mode,
    if(accepted, {_median_estimate_sql(16, 3)}, NULL) AS triangles
FROM files"""

TRIANGLE_REPORT_EXACT = f"""
{_REPORT_HEADER_SQL}, 8 AS colors, 3 AS repetitions, 'exact' AS mode,
    if(accepted, {_triangle_count_sql()}, NULL) AS triangles
FROM files"""
