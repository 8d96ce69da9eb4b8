"""DuckDB reference queries for the jobs in :mod:`trisketch.plans.sketches`."""

from trisketch.plans.frequencies_sql import ITEM_FREQUENCIES
from trisketch.plans.shared_sql import (
    DATED_ITEMS_CTE,
    HASHES_CTE,
    SIGN_EXPR,
    bucket,
    top_k_listing_sql,
    frequency_report_sql,
    sketch_ctes,
)

SKETCH_UPDATES = f"""
WITH {HASHES_CTE}
SELECT seq_no, item, run AS row_id, {bucket("item", 1024)} AS bucket, {SIGN_EXPR} AS sign
FROM item_feed, hashes WHERE item IS NOT NULL"""

COUNT_SKETCH = f"""
WITH {sketch_ctes("item_feed")} SELECT row_id, bucket, counter::BIGINT AS counter FROM cells"""

MERGE_DAILY_SKETCHES = f"""
WITH {DATED_ITEMS_CTE},
spans AS (
    FROM dated JOIN (SELECT DISTINCT sent_on AS last_day FROM dated)
        ON sent_on BETWEEN last_day - 2 AND last_day),
{sketch_ctes("spans", key="last_day")}
SELECT key AS last_day, row_id, bucket, counter::BIGINT AS counter FROM cells"""

ESTIMATE_FREQUENCIES = f"""
WITH {sketch_ctes("item_feed")},
asked AS (
    SELECT probe_id, item, run AS row_id, {bucket("item", 1024)} AS bucket, {SIGN_EXPR} AS sign
    FROM item_probes, hashes)
SELECT probe_id, item,
       if(item IS NULL, NULL, median((sign * coalesce(counter, 0))::DOUBLE)) AS est_freq
FROM asked LEFT JOIN cells USING (row_id, bucket) GROUP BY probe_id, item"""

SKETCH_WITH_RETRACTIONS = f"""
WITH {sketch_ctes("item_tallies WHERE weight IS NOT NULL", weight="weight")}
SELECT item, freq AS net_freq, est_freq FROM estimates"""

LEARNED_FREQUENCY_SKETCH = f"""
WITH {DATED_ITEMS_CTE},
heavy AS (
    SELECT item FROM dated WHERE sent_on = (SELECT min(sent_on) FROM dated)
    GROUP BY item ORDER BY count(*) DESC, item LIMIT 100),
later AS (FROM dated WHERE sent_on > (SELECT min(sent_on) FROM dated)),
{sketch_ctes("later ANTI JOIN heavy USING (item)")}
SELECT item, false AS is_heavy, freq, est_freq FROM estimates
UNION ALL
SELECT item, true, count(*), count(*) FROM later JOIN heavy USING (item) GROUP BY item"""

TOP_K_ERRORS = f"""
WITH {sketch_ctes("item_feed")}
SELECT item, freq, est_freq, rel_err, avg(rel_err) OVER () AS avg_rel_err
FROM estimates WHERE freq_rank <= 100"""

TOP_K_MEAN_ERROR = f"""
WITH {sketch_ctes("item_feed")}
SELECT avg(rel_err) AS avg_rel_err FROM estimates WHERE freq_rank <= 10"""

TOP_K_LISTING = top_k_listing_sql("FROM item_feed", 10)

FREQUENCY_REPORT = frequency_report_sql("FROM item_feed")

F2_ESTIMATE = f"SELECT f2_est FROM ({FREQUENCY_REPORT})"

WEIGHTED_FREQUENCY_REPORT = frequency_report_sql(
    "FROM item_tallies WHERE weight > 0", weight="weight"
)

EVENT_VALUE_FREQUENCY_REPORT = frequency_report_sql(
    "SELECT try_cast(floor(value) AS BIGINT) AS item FROM events",
    in_range="item BETWEEN 5 AND 150",
    width=32,
)

INTERVAL_FREQUENCY_REPORTS = f"""
WITH {sketch_ctes("item_feed JOIN item_ranges ON item BETWEEN lo AND hi", key="range_id")}
SELECT range_id, coalesce(n, 0) AS n_in_range, coalesce(n_distinct, 0) AS n_distinct, f2, f2_est
FROM item_ranges LEFT JOIN moments ON key = range_id"""

SECOND_MOMENT_BY_FEED = f"""
WITH {sketch_ctes("item_feed", key="feed")}
SELECT key AS feed, n AS n_items, n_distinct, f2, f2_est FROM moments"""

SKETCH_SIZE_SWEEP = f"""
WITH {HASHES_CTE},
sizes AS (SELECT run + 1 AS depth, unnest([32, 256, 1024, 4096]) AS width FROM hashes),
freqs AS (SELECT *, rank() OVER (ORDER BY freq DESC) AS freq_rank FROM ({ITEM_FREQUENCIES})),
updates AS (
    SELECT depth, width, freqs.*, run, {bucket("item", "width")} AS bucket, {SIGN_EXPR} AS sign
    FROM freqs, sizes JOIN hashes ON run < depth),
cells AS (SELECT depth, width, run, bucket, sum(sign * freq) AS counter FROM updates GROUP BY ALL),
errors AS (
    SELECT depth, width, abs(median((sign * counter)::DOUBLE) - freq) / freq AS rel_err
    FROM updates JOIN cells USING (depth, width, run, bucket) WHERE freq_rank <= 10
    GROUP BY depth, width, item, freq),
squares AS (
    SELECT depth, width, sum(counter * counter)::DOUBLE AS n FROM cells GROUP BY depth, width, run)
SELECT depth, width,
       (SELECT avg(rel_err) FROM errors WHERE depth = s.depth AND width = s.width) AS avg_rel_err,
       (SELECT sum(freq * freq) / (sum(freq) * sum(freq)) FROM freqs) AS f2,
       (SELECT median(n) FROM squares WHERE depth = s.depth AND width = s.width)
           / (SELECT sum(freq) * sum(freq) FROM freqs) AS f2_est
FROM sizes s"""

SKETCH_ERROR_BY_FREQUENCY = f"""
WITH {sketch_ctes("item_feed")}
SELECT length(freq::VARCHAR)::INT AS digits, count(*) AS n_distinct,
       count(*) FILTER (est_freq < 0) AS n_negative, avg(abs(est_freq - freq)) AS mean_abs_err,
       max(abs(est_freq - freq)) AS max_abs_err, avg(rel_err) AS avg_rel_err
FROM estimates GROUP BY 1"""

FEED_JOIN_SIZE_ESTIMATES = f"""
WITH {sketch_ctes("item_feed", key="feed")},
pairs AS (SELECT x.key AS feed_a, y.key AS feed_b FROM moments x JOIN moments y ON x.key < y.key),
products AS (
    SELECT feed_a, feed_b,
           (SELECT coalesce(sum(x.counter * y.counter), 0)::DOUBLE
            FROM cells x JOIN cells y USING (row_id, bucket)
            WHERE x.key = feed_a AND y.key = feed_b AND row_id = run) AS product
    FROM pairs, hashes)
SELECT feed_a, feed_b,
       (SELECT coalesce(sum(x.freq * y.freq), 0)::DOUBLE FROM freqs x JOIN freqs y USING (item)
        WHERE x.key = feed_a AND y.key = feed_b) AS join_size,
       median(product) AS join_size_est
FROM products GROUP BY feed_a, feed_b"""

TOP_FREQUENCY_CHANGES = f"""
WITH {DATED_ITEMS_CTE},
days AS (SELECT sent_on AS day FROM dated INTERSECT SELECT sent_on + 1 FROM dated),
signed AS (
    SELECT day, item, if(sent_on = day, 1, -1) AS weight
    FROM dated JOIN days ON sent_on BETWEEN day - 1 AND day),
{sketch_ctes("signed", key="day", weight="weight")}
SELECT key AS sent_on, item, freq AS freq_change, est_freq AS est_change
FROM estimates WHERE freq <> 0
QUALIFY rank() OVER (PARTITION BY key ORDER BY abs(freq) DESC) <= 10"""
