"""DuckDB reference queries for the jobs in :mod:`trisketch.plans.frequencies`."""

from trisketch.plans.shared_sql import DATED_ITEMS_CTE, IN_RANGE

FILTER_INTERVAL = f"SELECT seq_no, item FROM item_feed WHERE {IN_RANGE}"

ITEM_COUNTS = f"""
SELECT count(item) AS n_items, count(*) FILTER ({IN_RANGE}) AS n_in_range FROM item_feed"""

ITEM_FREQUENCIES = (
    "SELECT item, count(*) AS freq FROM item_feed WHERE item IS NOT NULL GROUP BY 1"
)

DISTINCT_ITEMS = (
    f"SELECT count(DISTINCT item) AS n_distinct FROM item_feed WHERE {IN_RANGE}"
)

F2_EXACT = f"""
SELECT sum(freq * freq) / (sum(freq) * sum(freq)) AS f2
FROM ({ITEM_FREQUENCIES}) WHERE {IN_RANGE}"""

TOP_K_WITH_TIES = f"""
SELECT *, min(freq) OVER () AS kth_freq
FROM (FROM ({ITEM_FREQUENCIES}) QUALIFY rank() OVER (ORDER BY freq DESC) <= 10)"""

KTH_FREQUENCY = f"SELECT min(freq) AS kth_freq FROM ({TOP_K_WITH_TIES})"

TOP_ITEMS_BY_FEED_AND_DAY = f"""
WITH {DATED_ITEMS_CTE}
SELECT feed, sent_on, item, count(*) AS freq,
       rank() OVER (PARTITION BY feed, sent_on ORDER BY count(*) DESC)::INT AS freq_rank
FROM dated GROUP BY feed, sent_on, item QUALIFY freq_rank <= 10"""

FREQUENCY_SKEW_FIT = """
WITH points AS (
    SELECT feed, ln(count(*)) AS y,
           ln(row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC)) AS x
    FROM item_feed WHERE item IS NOT NULL GROUP BY feed, item)
SELECT feed, count(*) AS n_distinct,
       if(count(*) > 1, -regr_slope(y, x), NULL) AS exponent,
       if(count(*) > 1, regr_intercept(y, x), NULL) AS intercept
FROM points GROUP BY feed"""
