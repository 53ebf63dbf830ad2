"""Common table expressions shared by the queries' DuckDB statements."""

from __future__ import annotations


def parse_id_sql(field: str) -> str:
    """Build a SQL expression that parses a text field as a 64-bit id, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


# Each of the next four fragments defines edges(src, dst).
FOLLOWS = """edges AS (
    SELECT follower_id AS src, user_id AS dst FROM follow_edges
    WHERE follower_id IS NOT NULL AND user_id IS NOT NULL)"""

SIMPLE_FOLLOWS = """edges AS (
    SELECT DISTINCT follower_id AS src, user_id AS dst FROM follow_edges WHERE follower_id <> user_id)"""

LINKS = """edges AS (
    SELECT from_page AS src, to_page AS dst FROM page_links WHERE from_page <> 0 AND to_page IS NOT NULL)"""

LATER_FOLLOWS = f"""parsed AS (
    SELECT line_no, line_text,
           {parse_id_sql("split_part(line_text, ',', 1)")} AS src,
           {parse_id_sql("split_part(line_text, ',', 2)")} AS dst
    FROM edge_lines),
edges AS (SELECT src, dst FROM parsed WHERE src IS NOT NULL AND dst IS NOT NULL)"""

DEGREES = """degrees AS (
    SELECT id, sum(ins)::BIGINT AS in_degree, sum(outs)::BIGINT AS out_degree
    FROM (SELECT dst AS id, 1 AS ins, 0 AS outs FROM edges UNION ALL SELECT src, 0, 1 FROM edges)
    GROUP BY id)"""

WEIGHTED = "weighted AS (SELECT src, dst, count(*) AS weight FROM edges GROUP BY ALL)"

# Each three-edge cycle appears once per rotation.
CLOSED_WALKS = f"""{WEIGHTED},
closed_walks AS (
    SELECT x.src AS a, y.src AS b, z.src AS c, x.weight AS ab, y.weight AS bc, z.weight AS ca
    FROM weighted x JOIN weighted y ON y.src = x.dst JOIN weighted z ON z.src = y.dst AND z.dst = x.src)"""

VALID_EVENTS = """valid AS (
    SELECT DISTINCT event_id, follower_id AS src, user_id AS dst, event_kind = 'follow' AS is_follow,
           event_time, logged_at
    FROM follow_events
    WHERE follower_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
      AND event_kind IN ('follow', 'unfollow'))"""

LATEST_EVENTS = f"""{VALID_EVENTS},
deciding AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1)"""

EDGE_CHANGES = f"""{FOLLOWS}, {LATEST_EVENTS},
changes AS (
    SELECT src, dst, crawled IS NOT NULL AS is_old, coalesce(is_follow, true) AS is_new, event_time
    FROM (SELECT DISTINCT src, dst, true AS crawled FROM edges) FULL JOIN deciding USING (src, dst))"""


def rank_iterations(
    count: int,
    alpha: float = 0.15,
    sink: int | None = None,
    start: str | None = None,
    graph: str = "edges",
) -> str:
    """Build CTEs for ``count`` unrolled PageRank iterations on ``graph``.

    Defines ``<graph>_pages(id, n)``, ``<graph>_rank<i>(id, rank, received)`` and
    ``<graph>_dangling<i>(mass)``. ``start`` is a query for the initial ranks, which are uniform by default.
    """
    sink_id = "NULL" if sink is None else sink
    ctes = [
        f"""{graph}_pages AS MATERIALIZED (
            SELECT id, count(*) OVER () AS n FROM (SELECT src AS id FROM {graph} UNION SELECT dst FROM {graph})
            WHERE id IS DISTINCT FROM {sink_id})""",
        f"""{graph}_shares AS MATERIALIZED (
            SELECT id AS src, nullif(dst, {sink_id}) AS dst, 1 / count(*) OVER (PARTITION BY id) AS share
            FROM {graph}_pages LEFT JOIN {graph} ON id = src)""",
        f"{graph}_rank0 AS MATERIALIZED ({start or f'SELECT id, 1 / n AS rank FROM {graph}_pages'})",
    ]
    for i in range(1, count + 1):
        ctes += [
            f"""{graph}_sent{i} AS MATERIALIZED (
                SELECT dst, sum(rank * share) AS amount
                FROM {graph}_shares JOIN {graph}_rank{i - 1} ON id = src GROUP BY dst)""",
            f"""{graph}_dangling{i} AS MATERIALIZED (
                SELECT coalesce(sum(amount), 0) AS mass FROM {graph}_sent{i} WHERE dst IS NULL)""",
            f"""{graph}_rank{i} AS MATERIALIZED (
                SELECT id, coalesce(amount, 0) AS received,
                       {alpha} / n + (1 - {alpha}) * (received + (SELECT mass FROM {graph}_dangling{i}) / n) AS rank
                FROM {graph}_pages LEFT JOIN {graph}_sent{i} ON dst = id)""",
        ]
    return ",\n".join(ctes)
