"""Data quality checks for raw edge lines and rank files, to run before downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from edgeloom.functions.fields import first_field, parse_id, second_field
from edgeloom.operators.pagerank import VALID_RANK_CONDITION, page_ids, without_sink

FATAL_FINDINGS = ("empty", "one_field", "bad_id")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst`` and ``reject_reason`` columns; each line gets either both ids or a reason.

    The reason is the first match among ``empty``, ``one_field``, ``bad_follower`` and ``bad_user``.
    """
    line = col("line_text")
    reason = expr("""CASE WHEN line_text = '' THEN 'empty'
                WHEN NOT contains(line_text, ',') THEN 'one_field'
                WHEN src IS NULL THEN 'bad_follower'
                WHEN dst IS NULL THEN 'bad_user' END""")
    return (
        lines.withColumns(
            {"src": parse_id(first_field(line)), "dst": parse_id(second_field(line))}
        )
        .withColumn("reject_reason", reason)
        .withColumns(
            {
                endpoint: expr(f"if(reject_reason IS NULL, {endpoint}, NULL)")
                for endpoint in ("src", "dst")
            }
        )
    )


def audit_edge_lines(lines: DataFrame) -> DataFrame:
    """Summarize ``(line_no, line_text)`` rows as ``(finding, line_count, first_line_no, fatal)``.

    Each line gets the first matching finding: one of the ``FATAL_FINDINGS``, ``extra_fields``,
    ``odd_spelling`` (such as +7 or 07), ``self_follow``, ``repeat`` (duplicate of an earlier edge), or ``clean``.
    """
    parsed = classify_lines(lines)
    # Join back on the line number rather than (src, dst), so a heavily duplicated edge does not become a hot key.
    first_occurrences = parsed.groupBy("src", "dst").agg(
        F.min("line_no").alias("line_no")
    )
    line_findings = parsed.selectExpr(
        "line_no",
        """CASE WHEN reject_reason IN ('empty', 'one_field') THEN reject_reason
                WHEN reject_reason IS NOT NULL THEN 'bad_id'
                WHEN line_text <> substring_index(line_text, ',', 2) THEN 'extra_fields'
                WHEN line_text <> concat(src, ',', dst) THEN 'odd_spelling'
                WHEN src = dst THEN 'self_follow' END AS finding""",
    )
    return (
        line_findings.join(
            first_occurrences.selectExpr("line_no", "'clean' AS if_first"),
            "line_no",
            "left",
        )
        .groupBy(expr("coalesce(finding, if_first, 'repeat') AS finding"))
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
        .withColumn("fatal", col("finding").isin(*FATAL_FINDINGS))
    )


def audit_ranks(
    links: DataFrame, ranks: DataFrame, sink: int | None = None
) -> DataFrame:
    """Check that ``ranks`` has exactly one valid rank per page, returning violations as ``(id, problem, rank_rows)``.

    The problem is the first match among ``missing``, ``unknown_page``, ``bad_rank``,
    ``conflict`` and ``repeated``. Rows for the sink or with a null id are skipped.
    """
    filtered_ranks = without_sink(ranks.filter("id IS NOT NULL"), sink)
    rank_stats = filtered_ranks.groupBy("id").agg(
        count("*").alias("rank_rows"),
        expr(f"bool_and(({VALID_RANK_CONDITION}) IS TRUE) AS usable"),
        expr("min(rank) < max(rank) AS conflicting"),
    )
    pages = page_ids(links, sink).withColumn("is_page", lit(True))
    problems = pages.join(rank_stats, "id", "full").selectExpr(
        "id",
        """CASE WHEN rank_rows IS NULL THEN 'missing'
                WHEN is_page IS NULL THEN 'unknown_page'
                WHEN NOT usable THEN 'bad_rank'
                WHEN conflicting THEN 'conflict'
                WHEN rank_rows > 1 THEN 'repeated' END AS problem""",
        "coalesce(rank_rows, 0) AS rank_rows",
    )
    return problems.filter("problem IS NOT NULL")
