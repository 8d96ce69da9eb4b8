"""Shared CTEs and SQL expressions for the DuckDB reference queries.

These are deliberately naive and differ from the Spark plans: a three-way self-join for triangles,
``rank()`` for top-k and 128-bit arithmetic for hashes. They are only suitable for small tables.
"""

from trisketch.plans.defaults import BUCKET_COEFFICIENTS, SIGN_COEFFICIENTS

_HASH_ROWS = ", ".join(
    str((run, *bucket_coeffs, *sign_coeffs))
    for run, (bucket_coeffs, sign_coeffs) in enumerate(
        zip(BUCKET_COEFFICIENTS, SIGN_COEFFICIENTS)
    )
)
HASHES_CTE = f"hashes(run, a, b, c, d) AS (VALUES {_HASH_ROWS})"

IN_RANGE = "item BETWEEN 1 AND 1000000000000"


def bucket(value: str, num_buckets: int | str, a: str = "a", b: str = "b") -> str:
    """Build an expression that hashes ``value`` to a bucket or color."""
    return f"((({a} * ({value})::HUGEINT + {b}) % 8191 + 8191) % 8191 % {num_buckets})::INT"


def color(vertex: str, num_colors: int | str = 4) -> str:
    """Build an expression for the color of ``vertex`` using the first hash function."""
    return bucket(vertex, num_colors, *map(str, BUCKET_COEFFICIENTS[0]))


def is_monochrome(num_colors: int | str) -> str:
    """Build a predicate that checks if triangle ``u, v, w`` is monochrome under hash ``a, b``."""
    u, v, w = (bucket(vertex, num_colors) for vertex in "uvw")
    return f"({u} = {v} AND {v} = {w})"


def part(u: str, v: str, parts: int | str = 4) -> str:
    """Build an expression that hashes an edge to a pseudorandom partition."""
    return f"(('0x' || md5('42,' || {u} || ',' || {v})[:8])::BIGINT % {parts})::INT"


def is_same_part(parts: int | str = 4) -> str:
    """Build a predicate that checks if all edges of triangle ``u, v, w`` share a partition."""
    uv, uw, vw = (part(x, y, parts) for x, y in ("uv", "uw", "vw"))
    return f"({uv} = {uw} AND {uv} = {vw})"


def to_utc(timestamp: str) -> str:
    """Build an expression that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def is_integer(text: str) -> str:
    """Build a predicate that checks if ``text`` is formatted as an integer."""
    return rf"regexp_full_match({text}, '[ \t]*[+-]?[0-9]+[ \t]*')"


def try_cast_bigint(text: str) -> str:
    """Build an expression that casts ``text`` to a 64-bit integer, or null if it is invalid."""
    return f"CASE WHEN {is_integer(text)} THEN try_cast(trim({text}, ' ' || chr(9)) AS BIGINT) END"


def triangles_cte(edge_table: str, cte_name: str = "triangles", extra: str = "") -> str:
    """Build a CTE that lists the triangles ``(u, v, w)`` in a table of simple edges.

    ``extra`` is appended to the select list and can reference the three edges as x, y and z.
    """
    return f"""{cte_name} AS (
        SELECT x.u, x.v, y.v AS w {extra}
        FROM {edge_table} x JOIN {edge_table} y ON x.v = y.u JOIN {edge_table} z ON z.u = x.u AND z.v = y.v)"""


EDGES_CTE = """edges AS (
    SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(added_at) AS added_at
    FROM graph_edges WHERE src <> dst GROUP BY 1, 2)"""

GRAPH_CTES = f"""{HASHES_CTE}, {EDGES_CTE}, {triangles_cte("edges")},
neighbors AS (SELECT u AS vertex, v AS neighbor FROM edges UNION ALL SELECT v, u FROM edges),
degrees AS (SELECT vertex, count(*) AS degree FROM neighbors GROUP BY 1)"""

CHANGED_EDGES_CTES = """last_changes AS (
    SELECT least(src, dst) AS u, greatest(src, dst) AS v, removed FROM edge_changes WHERE src <> dst
    QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY changed_at DESC, change_id DESC) = 1),
changed_edges AS (
    SELECT u, v, edges.u IS NULL AS is_new
    FROM edges FULL JOIN last_changes USING (u, v) WHERE removed IS NOT TRUE)"""

SIGN_EXPR = f"(CASE {bucket('item', 2, 'c', 'd')} WHEN 0 THEN -1 ELSE 1 END)"

DATED_ITEMS_CTE = f"""dated AS (
    SELECT *, {to_utc("sent_at")}::DATE AS sent_on
    FROM item_feed WHERE item IS NOT NULL AND sent_at IS NOT NULL)"""


def sketch_ctes(
    source: str, key: str = "0", weight: str = "1", width: int = 1024
) -> str:
    """Build the count sketch CTEs for ``source``, grouped by ``key``.

    Callers can select from ``freqs``, ``cells``, ``estimates`` and ``moments``.
    """
    return f"""{HASHES_CTE},
    freqs AS (
        SELECT {key} AS key, item, sum({weight}) AS freq
        FROM (FROM {source}) WHERE item IS NOT NULL GROUP BY 1, 2),
    updates AS (
        SELECT key, item, freq, run AS row_id, {bucket("item", width)} AS bucket, {SIGN_EXPR} AS sign
        FROM freqs, hashes),
    cells AS (SELECT key, row_id, bucket, sum(sign * freq) AS counter FROM updates GROUP BY ALL),
    estimates AS (
        SELECT key, item, freq::BIGINT AS freq, median((sign * counter)::DOUBLE) AS est_freq,
               abs(est_freq - freq) / freq AS rel_err,
               rank() OVER (PARTITION BY key ORDER BY freq DESC) AS freq_rank
        FROM updates JOIN cells USING (key, row_id, bucket) GROUP BY key, item, freq),
    row_squares AS (SELECT key, sum(counter * counter) AS squares FROM cells GROUP BY key, row_id),
    moments AS (
        SELECT key, sum(freq)::BIGINT AS n, count(*) AS n_distinct,
               sum(freq * freq) / (sum(freq) * sum(freq)) AS f2,
               (SELECT median(squares::DOUBLE) FROM row_squares r WHERE r.key = freqs.key)
                   / (sum(freq) * sum(freq)) AS f2_est
        FROM freqs GROUP BY key)"""


def frequency_report_sql(
    items_sql: str, in_range: str = IN_RANGE, weight: str = "1", width: int = 1024
) -> str:
    """Build the frequency report query over the rows of ``items_sql``."""
    return f"""
    WITH items AS ({items_sql}), {sketch_ctes(f"items WHERE {in_range}", weight=weight, width=width)}
    SELECT (SELECT coalesce(sum({weight}), 0)::BIGINT FROM items WHERE item IS NOT NULL) AS n_items,
           coalesce(max(n), 0) AS n_in_range, coalesce(max(n_distinct), 0) AS n_distinct,
           (SELECT avg(rel_err) FROM estimates WHERE freq_rank <= 10) AS avg_rel_err,
           max(f2) AS f2, max(f2_est) AS f2_est
    FROM moments"""


def top_k_listing_sql(items_sql: str, k: int) -> str:
    """Build a query that ranks the top ``k`` items of ``items_sql``, including ties."""
    return f"""
    WITH items AS ({items_sql}), {sketch_ctes("items")}
    SELECT row_number() OVER (ORDER BY freq DESC, item) AS position, item, freq, est_freq
    FROM estimates WHERE freq_rank <= {k}"""
