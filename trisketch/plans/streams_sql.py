"""DuckDB reference queries for the jobs in :mod:`trisketch.plans.streams`."""

from trisketch.plans.frequencies_sql import ITEM_COUNTS, ITEM_FREQUENCIES
from trisketch.plans.shared_sql import (
    CHANGED_EDGES_CTES,
    DATED_ITEMS_CTE,
    EDGES_CTE,
    GRAPH_CTES,
    HASHES_CTE,
    IN_RANGE,
    bucket,
    try_cast_bigint,
    top_k_listing_sql,
    is_monochrome,
    frequency_report_sql,
    sketch_ctes,
    triangles_cte,
    to_utc,
)

READ_ITEM_STREAM = f"""
SELECT line_id, batch_no, {try_cast_bigint("line")} AS item FROM item_lines WHERE item IS NOT NULL"""


def _admitted_items_sql(threshold: str = "10000000") -> str:
    return f"FROM ({READ_ITEM_STREAM}) QUALIFY rank() OVER (ORDER BY batch_no) <= {threshold}"


STREAM_PREFIX = f"""
SELECT batch_no, item, count(*) AS freq
FROM ({_admitted_items_sql("(SELECT (count(*) + 1) // 2 FROM item_lines)")}) GROUP BY ALL"""

STREAM_FREQUENCY_REPORT = frequency_report_sql(_admitted_items_sql())

STREAM_TOP_K_LISTING = top_k_listing_sql(
    f"FROM ({_admitted_items_sql()}) WHERE {IN_RANGE}", 20
)

STREAM_PROGRESS_AFTER_RESTART = f"""
WITH batches AS (SELECT DISTINCT batch_no AS upto FROM item_lines),
so_far AS (FROM ({READ_ITEM_STREAM}) JOIN batches ON batch_no <= upto),
{sketch_ctes(f"so_far WHERE {IN_RANGE}", key="upto")}
SELECT upto AS batch_no, (SELECT count(*) FROM so_far WHERE upto = batches.upto) AS n_items,
       coalesce(n, 0) AS n_in_range, coalesce(n_distinct, 0) AS n_distinct, f2, f2_est
FROM batches LEFT JOIN moments ON key = upto"""

STREAM_ITEM_COUNTS = ITEM_COUNTS

STREAM_FREQUENCIES = f"FROM ({ITEM_FREQUENCIES}) WHERE {IN_RANGE}"

STREAM_FREQUENCIES_WITHOUT_REDELIVERIES = """
SELECT item, count(DISTINCT seq_no) AS freq FROM item_feed WHERE item IS NOT NULL GROUP BY item"""

STREAM_COUNT_SKETCH = f"""
WITH {sketch_ctes(f"item_feed WHERE {IN_RANGE}")}
SELECT row_id, bucket, counter::BIGINT AS counter FROM cells"""

_HOUR = f"date_trunc('hour', {to_utc('sent_at')})"

STREAM_HOURLY_SECOND_MOMENT = f"""
WITH {DATED_ITEMS_CTE}, {sketch_ctes("dated", key=_HOUR)}
SELECT key AS hour_start, n AS n_items, f2_est FROM moments"""

STREAM_TRIANGLE_COUNT = f"""
WITH {GRAPH_CTES}
SELECT (SELECT count(*) FROM edges) AS n_simple, count(*) AS triangles FROM triangles"""

STREAM_TRIANGLE_ESTIMATE = f"""
WITH {HASHES_CTE}, {EDGES_CTE}, {CHANGED_EDGES_CTES}, {triangles_cte("changed_edges")}
SELECT *, median(estimate) OVER ()::BIGINT AS median_estimate
FROM (
    SELECT run,
           (SELECT count(*) FROM changed_edges WHERE {bucket("u", 8)} = {bucket("v", 8)})
               AS n_monochrome,
           (SELECT 64 * count(*) FROM triangles WHERE {is_monochrome(8)}) AS estimate
    FROM hashes WHERE run < 3)"""
