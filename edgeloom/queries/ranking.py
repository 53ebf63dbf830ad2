"""PageRank and related ranking queries on the follow graph and the link graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs import ranking
from edgeloom.jobs.errors import ValidationError
from edgeloom.operators import influence, pagerank, rank_reports, traps
from edgeloom.operators.edges import weighted_edges
from edgeloom.plans.skew import find_hot_keys
from edgeloom.queries.folders import export_rank_input, output_folder
from edgeloom.queries.sql import (
    CLOSED_WALKS,
    DEGREES,
    FOLLOWS,
    LINKS,
    SIMPLE_FOLLOWS,
    rank_iterations,
)
from edgeloom.sources import tables
from edgeloom.sources.edge_files import read_edges, read_ranks
from edgeloom.sources.tables import SINK

logger = logging.getLogger(__name__)

ACCOUNT_RANKS_SQL = (
    f"WITH {FOLLOWS}, {rank_iterations(10)} SELECT id, rank FROM edges_rank10"
)


def pagerank_graph(
    spark: SparkSession, data_dir: str, alpha: float = 0.15, iterations: int = 10
) -> DataFrame:
    """Compute PageRank for every account and publish it as a table."""
    table = ranking.RankTable(spark, output_folder(spark))
    return table.publish(tables.follows(spark, data_dir), alpha, iterations)


TOP_RANKS_SQL = f"""
WITH {FOLLOWS}, {rank_iterations(10)}
SELECT (row_number() OVER (ORDER BY round(rank * n, 6) DESC, id))::INTEGER AS position, id, rank
FROM edges_rank10 JOIN edges_pages USING (id) ORDER BY 1 LIMIT 100"""


def pagerank_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by PageRank."""
    return rank_reports.top_ranks(
        pagerank.pagerank(tables.follows(spark, data_dir)), k=100
    )


RANK_VS_FOLLOWERS_SQL = f"""
WITH {FOLLOWS}, {DEGREES}, {rank_iterations(10)}
SELECT id, rank, in_degree AS followers, rank() OVER (ORDER BY in_degree DESC) AS follower_position,
       rank() OVER (ORDER BY round(rank * n, 6) DESC) AS rank_position
FROM edges_rank10 JOIN edges_pages USING (id) JOIN degrees USING (id)"""


def rank_vs_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by both PageRank and follower count, to find influence that follower counts alone miss."""
    follows = tables.follows(spark, data_dir)
    return rank_reports.rank_vs_followers(follows, pagerank.pagerank(follows))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence and return the ranks with the iteration count."""
    ranks = pagerank.pagerank_converged(
        tables.follows(spark, data_dir), tolerance=1e-4, max_iterations=100
    )
    return ranks.withColumnRenamed("iterations", "rounds")


RESUMED_RANKS_SQL = f"""
WITH {FOLLOWS}, {rank_iterations(10)}
SELECT id, half.rank AS rank_at_stop, whole.rank FROM edges_rank5 half JOIN edges_rank10 whole USING (id)"""


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop PageRank after five iterations, resume from the saved state, and return the ranks from both runs."""
    follows = tables.follows(spark, data_dir)
    output_dir = output_folder(spark)
    checkpoint_ranks = ranking.ResumableRanking(spark, output_dir).run(
        follows, iterations=5
    )
    resumed_ranks = ranking.ResumableRanking(spark, output_dir).run(
        follows, iterations=10
    )
    return checkpoint_ranks.toDF("id", "rank_at_stop").join(resumed_ranks, "id")


ACCOUNT_SUMMARY_SQL = f"""
WITH {SIMPLE_FOLLOWS}, {DEGREES}, {CLOSED_WALKS}, {rank_iterations(10)}
SELECT id, in_degree AS followers, out_degree AS followees,
       (SELECT count(*) FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src WHERE x.src = id) AS mutuals,
       (SELECT count(*) FROM closed_walks WHERE a = id) AS triangles, rank
FROM degrees JOIN edges_rank10 USING (id)"""


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of each account's follow counts, triangle count and PageRank on the cleaned graph."""
    return ranking.publish_account_summary(
        tables.follows(spark, data_dir), output_folder(spark)
    )


UNIFORM_RANKS_SQL = f"WITH {LINKS}, {rank_iterations(0, sink=SINK)} FROM edges_rank0 UNION ALL SELECT {SINK}, 0"


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uniform initial ranks for the link graph's pages, with rank 0 for the sink."""
    return pagerank.uniform_ranks(tables.page_links(spark, data_dir), SINK)


FIRST_PAGE_RANKS_SQL = f"""
WITH {LINKS}, {rank_iterations(10, sink=SINK)}
SELECT id, rank FROM edges_rank10 UNION ALL SELECT {SINK}, mass FROM edges_dangling10 ORDER BY id LIMIT 101"""


def pagerank_first_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks of the lowest page ids, including the sink with the final iteration's dangling mass."""
    ranks = pagerank.pagerank(
        tables.page_links(spark, data_dir), sink=SINK, keep_sink=True
    )
    return rank_reports.first_ranks(ranks, n=101)


NO_JUMP_RANKS_SQL = f"WITH {LINKS}, {rank_iterations(10, alpha=0, sink=SINK)} SELECT id, rank FROM edges_rank10"


def pagerank_no_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank without teleportation, to show how the link structure alone distributes rank."""
    return pagerank.pagerank(tables.page_links(spark, data_dir), alpha=0.0, sink=SINK)


RANK_HISTORY_SQL = f"WITH {LINKS}, {rank_iterations(10, sink=SINK)} " + " UNION ALL ".join(
    f"""SELECT {i} AS iteration, sum(rank) AS total_rank, (FROM edges_dangling{i}) AS dangling_mass
        FROM edges_rank{i} HAVING count(*) > 0"""
    for i in range(1, 11)
)


def pagerank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total rank and the dangling mass in each iteration on the link graph."""
    return pagerank.pagerank_history(tables.page_links(spark, data_dir), sink=SINK)


_INITIAL_RANKS = """
SELECT id, coalesce(sum(DISTINCT start_rank), 0) AS rank
FROM edges_pages LEFT JOIN start_ranks ON page_id = id AND isfinite(start_rank) AND start_rank >= 0
GROUP BY id"""

ONE_STEP_SQL = f"""
WITH {LINKS}, {rank_iterations(1, sink=SINK, start=_INITIAL_RANKS)}
SELECT id, given.rank AS start_rank, received, updated.rank
FROM edges_rank0 given JOIN edges_rank1 updated USING (id)"""


def pagerank_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration from the initial ranks, reporting each page's total incoming contribution."""
    return pagerank.pagerank_step(
        tables.page_links(spark, data_dir),
        tables.start_ranks(spark, data_dir),
        sink=SINK,
    )


RANKS_FROM_FILE_SQL = f"""
WITH {LINKS}, {rank_iterations(10, alpha=0, sink=SINK, start=_INITIAL_RANKS)} SELECT id, rank FROM edges_rank10"""


def pagerank_rank_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations without teleportation from link and rank files, writing a rank file per iteration."""
    return ranking.rank_from_files(
        spark, export_rank_input(spark, data_dir), output_folder(spark), on_error="drop"
    )


RANK_TRAPS_SQL = f"""
WITH RECURSIVE {LINKS}, {rank_iterations(10, alpha=0, sink=SINK, start=_INITIAL_RANKS)},
draining(id) AS (
    SELECT dst FROM edges WHERE dst NOT IN (SELECT src FROM edges)
    UNION SELECT src FROM edges JOIN draining ON dst = id),
reach(src, dst) AS (
    SELECT src, dst FROM edges WHERE src NOT IN (FROM draining)
    UNION SELECT reach.src, edges.dst FROM reach JOIN edges ON edges.src = reach.dst),
trapped AS (
    SELECT x.src AS id, min(x.dst) AS trap_id FROM reach x LEFT JOIN reach y ON y.src = x.dst AND y.dst = x.src
    GROUP BY x.src HAVING count(y.src) = count(*)),
entries AS (SELECT dst AS id, count(*) AS links FROM edges WHERE src NOT IN (SELECT id FROM trapped) GROUP BY dst)
SELECT trap_id, count(*) AS pages, coalesce(sum(links), 0)::BIGINT AS entry_links,
       sum(given.rank) AS start_mass, sum(ranked.rank) AS end_mass
FROM trapped JOIN edges_rank0 given USING (id) JOIN edges_rank10 ranked USING (id) LEFT JOIN entries USING (id)
GROUP BY trap_id"""


def rank_trap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spider traps and their rank mass after ten iterations from the initial ranks, without teleportation."""
    return traps.audit_traps(
        tables.page_links(spark, data_dir),
        tables.start_ranks(spark, data_dir),
        sink=SINK,
    )


RANK_INPUT_SQL = f"""
WITH {FOLLOWS},
pages AS (
    SELECT id, row_number() OVER (ORDER BY id) AS page, 1 / count(*) OVER () AS start_rank
    FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges))
SELECT x.page AS from_page, coalesce(y.page, {SINK}) AS to_page, x.id AS src, y.id AS dst, count(*) AS copies,
       x.start_rank
FROM pages x LEFT JOIN edges ON edges.src = x.id LEFT JOIN pages y ON y.id = edges.dst GROUP BY ALL"""


def ranking_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawl as PageRank input files and return each link with its account ids and initial rank."""
    output_dir = output_folder(spark)
    pages = ranking.write_rank_input(tables.follows(spark, data_dir), output_dir)
    edges = read_edges(spark, f"{output_dir}/{ranking.LINK_FILE}")
    ranks = read_ranks(spark, f"{output_dir}/{ranking.RANK_FILE}").toDF(
        "page", "start_rank"
    )
    hot_keys = find_hot_keys(edges, "src", "dst")
    links = weighted_edges(edges).toDF("from_page", "to_page", "copies")
    links = hot_keys.lookup(
        links,
        pages.join(ranks, "page").toDF("from_page", "src", "start_rank"),
        "from_page",
    )
    links = hot_keys.lookup(links, pages.toDF("to_page", "dst"), "to_page", "left")
    return links.select("from_page", "to_page", "src", "dst", "copies", "start_rank")


RANK_PROBLEMS_SQL = f"""
WITH {LINKS}, {rank_iterations(0, sink=SINK)}
SELECT coalesce(id, page_id) AS id,
       CASE WHEN count(page_id) = 0 THEN 'missing'
            WHEN count(n) = 0 THEN 'unknown_page'
            WHEN bool_or(start_rank IS NULL OR start_rank < 0 OR NOT isfinite(start_rank)) THEN 'bad_rank'
            WHEN count(DISTINCT start_rank) > 1 THEN 'conflict'
            WHEN count(*) > 1 THEN 'repeated' END AS problem,
       count(page_id) AS rank_rows
FROM edges_pages FULL JOIN (FROM start_ranks WHERE page_id <> {SINK}) ON page_id = id
GROUP BY 1 HAVING problem IS NOT NULL"""


def rank_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt PageRank with strict validation of the initial ranks and return the validation report."""
    output_dir = output_folder(spark)
    try:
        ranking.validate_and_rank(
            tables.page_links(spark, data_dir),
            tables.start_ranks(spark, data_dir),
            output_dir,
        )
    except ValidationError as error:
        logger.warning("%s", error)
    return ranking.get_rank_report_table(spark, output_dir).read()


TOPIC_RANKS_SQL = f"""
WITH RECURSIVE {FOLLOWS}, {DEGREES},
jumps AS (
    SELECT topic, id, 1 / count(*) OVER (PARTITION BY topic) AS share
    FROM (SELECT DISTINCT topic, id FROM watch_list JOIN degrees ON id = user_id)),
ranks(iteration, topic, id, rank) AS (
    SELECT 0, * FROM jumps
    UNION ALL
    SELECT iteration + 1, topic, target, sum(amount)
    FROM (SELECT iteration, topic, dst AS target, 0.85 * rank / out_degree AS amount
          FROM ranks JOIN degrees USING (id) JOIN edges ON src = id
          UNION ALL
          SELECT iteration, topic, jumps.id, if(out_degree = 0, 1, 0.15) * rank * share
          FROM ranks JOIN degrees USING (id) JOIN jumps USING (topic))
    WHERE iteration < 10 GROUP BY iteration, topic, target)
SELECT topic, id, rank FROM ranks WHERE iteration = 10"""


def pagerank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for each topic, seeded from its watch list accounts."""
    return influence.topic_pagerank(
        tables.follows(spark, data_dir), tables.watch_list(spark, data_dir)
    )


_HUB_ITERATIONS = ", ".join(
    f"""authorities{i} AS MATERIALIZED (
            SELECT dst AS id, sum(hub) / sum(sum(hub)) OVER () AS authority
            FROM edges JOIN hubs{i - 1} h ON h.id = src GROUP BY dst),
        hubs{i} AS MATERIALIZED (
            SELECT src AS id, sum(authority) / sum(sum(authority)) OVER () AS hub
            FROM edges JOIN authorities{i} a ON a.id = dst GROUP BY src)"""
    for i in range(1, 11)
)

HUBS_AND_AUTHORITIES_SQL = f"""
WITH {SIMPLE_FOLLOWS}, hubs0 AS (SELECT DISTINCT src AS id, 1::DOUBLE AS hub FROM edges), {_HUB_ITERATIONS}
SELECT id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM hubs10 FULL JOIN authorities10 USING (id)"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each account."""
    return influence.hubs_and_authorities(tables.follows(spark, data_dir))
