"""PageRank jobs that read and write rank files and rank tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from edgeloom.jobs.errors import ValidationError
from edgeloom.jobs.restarts import register_or_validate_run
from edgeloom.operators.degrees import degrees
from edgeloom.operators.pagerank import (
    ITERATIONS,
    JUMP_PROBABILITY,
    RankGraph,
    pagerank,
    validate_iterations,
    uniform_ranks,
    without_sink,
)
from edgeloom.operators.rank_reports import account_summary, first_ranks, top_ranks
from edgeloom.operators.validation import audit_ranks
from edgeloom.plans.ordering import with_row_number
from edgeloom.plans.skew import find_hot_keys
from edgeloom.plans.workspace import Workspace
from edgeloom.sources.edge_files import (
    RANK_SCHEMA,
    read_edges,
    read_ranks,
    write_edges,
    write_ranks,
)
from edgeloom.sources.filesystem import Folder, write_folder
from edgeloom.sources.generators import generate_chain_graph
from edgeloom.sources.stored_table import VersionedTable
from edgeloom.sources.tables import SINK

logger = logging.getLogger(__name__)

# Input names for the rank-files job. Each may be a file or a folder of files.
LINK_FILE = "edges.txt"
RANK_FILE = "pagerank.txt"
PAGE_TABLE = "pages"


def rank_from_files(
    spark: SparkSession,
    input_dir: str,
    output_prefix: str,
    iterations: int = ITERATIONS,
    alpha: float = 0.0,
    on_error: str = "fail",
) -> DataFrame:
    """Rank pages from edges.txt and pagerank.txt, writing iteration i to the folder <prefix><i>.

    Id 0 is the sink. A page starts with the sum of its distinct usable ranks, and nothing is
    rescaled, so any stored iteration can start another run. ``on_error`` says whether an unreadable
    link fails the run before anything is written, or is dropped.
    """
    validate_iterations(iterations)
    outputs = [
        Folder(spark, f"{output_prefix}{iteration}")
        for iteration in range(1, iterations + 1)
    ]
    for output in outputs:
        output.require_absent()

    def checkpoint_ranks(output: Folder, ranks: DataFrame) -> DataFrame:
        write_ranks(ranks, output.path)
        return read_ranks(spark, output.path)

    with Workspace(spark, "rank-files") as workspace:
        graph = RankGraph(
            read_edges(spark, f"{input_dir}/{LINK_FILE}", on_error),
            workspace,
            alpha,
            SINK,
        )
        ranking = graph.start_from(
            workspace.checkpoint(
                graph.clean(read_ranks(spark, f"{input_dir}/{RANK_FILE}"))
            )
        )
        for output in outputs:
            ranking = graph.advance(ranking, partial(checkpoint_ranks, output))
    return ranking.ranks


def write_chain_files(spark: SparkSession, k: int, output_dir: str) -> None:
    """Write edges.txt and pagerank.txt for k chains of k pages, as input for a rank file run."""
    Folder(spark, output_dir).require_absent()
    links = generate_chain_graph(spark, k)
    write_edges(links, f"{output_dir}/{LINK_FILE}")
    write_ranks(
        without_sink(uniform_ranks(links, SINK), SINK), f"{output_dir}/{RANK_FILE}"
    )


def write_rank_input(edges: DataFrame, output_dir: str) -> DataFrame:
    """Write a graph as edges.txt and pagerank.txt for a rank file run, and return the table 'pages' beside them.

    That table has ``(page, id)``: accounts become the pages 1 to N in the order of their ids, which
    frees 0 for the sink. An account that follows nobody links to the sink, and every page starts at 1/N.
    """
    spark = edges.sparkSession
    Folder(spark, output_dir).require_absent()
    with Workspace(spark, "rank-input") as workspace:
        pages, count = workspace.store_counted(
            with_row_number(workspace.store(degrees(edges)), "page", "id")
        )
        links = find_hot_keys(edges, "src", "dst").attach(
            edges, pages.select("id", "page"), "src", "dst"
        )
        sink_links = pages.filter("out_degree = 0").selectExpr(
            "page AS src", f"{SINK}L AS dst"
        )
        write_edges(
            sink_links.union(links.select("src_page", "dst_page")),
            f"{output_dir}/{LINK_FILE}",
        )
        write_ranks(
            pages.select("page", lit(1 / max(count, 1))).toDF("id", "rank"),
            f"{output_dir}/{RANK_FILE}",
        )
        write_folder(
            pages.select("page", "id"), f"{output_dir}/{PAGE_TABLE}", "parquet"
        )
    return spark.read.parquet(f"{output_dir}/{PAGE_TABLE}")


def rank_chains(
    spark: SparkSession,
    k: int,
    iterations: int = ITERATIONS,
    alpha: float = JUMP_PROBABILITY,
) -> None:
    """Run PageRank on k chains of k pages, and print the top k ranks and those of the sink and the first chain."""
    ranks = pagerank(
        generate_chain_graph(spark, k), alpha, iterations, SINK, keep_sink=True
    )
    top_ranks(ranks, k, SINK).show(k, truncate=False)
    first_ranks(ranks, k + 1).show(k + 1, truncate=False)


def validate_and_rank(
    links: DataFrame, ranks: DataFrame, report_dir: str, sink: int | None = SINK
) -> DataFrame:
    """Validate the initial ranks, write a report to ``report_dir``, and run PageRank only if validation passes."""
    report = get_rank_report_table(links.sparkSession, report_dir)
    report.replace(audit_ranks(links, ranks, sink))
    problem_count = report.read().count()
    null_id_count = ranks.filter("id IS NULL").count()
    summary = f"{problem_count} ids with a problem, {null_id_count} rank rows without a page id"
    logger.info("Starting ranks: %s", summary)
    if problem_count:
        raise ValidationError(f"The ranking was not started: {summary}", report.read())
    return pagerank(
        links, sink=sink, initial=without_sink(ranks.filter("id IS NOT NULL"), sink)
    )


def get_rank_report_table(spark: SparkSession, report_dir: str) -> VersionedTable:
    """Return the validation report table written by ``validate_and_rank``."""
    return VersionedTable(
        spark, report_dir, "id bigint, problem string, rank_rows bigint"
    )


def publish_account_summary(edges: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with the result of ``account_summary``."""
    schema = "id bigint, followers bigint, followees bigint, mutuals bigint, triangles bigint, rank double"
    return VersionedTable(edges.sparkSession, folder, schema).replace(
        account_summary(edges)
    )


class ResumableRanking:
    """A PageRank run that checkpoints every iteration to a folder and resumes from the last complete one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def finished_iterations(self) -> int:
        """Return the number of completed iterations found in storage, ignoring partial writes."""
        finished = 0
        while self._table(finished + 1).exists():
            finished += 1
        return finished

    def run(
        self,
        edges: DataFrame,
        iterations: int = ITERATIONS,
        alpha: float = JUMP_PROBABILITY,
        sink: int | None = None,
    ) -> DataFrame:
        """Return the ranks after ``iterations`` in total. Reject checkpoints from different edges or settings."""
        validate_iterations(iterations)
        finished = min(self.finished_iterations(), iterations)
        with Workspace(self._spark, "resumable-ranking") as workspace:
            graph = RankGraph(edges, workspace, alpha, sink)
            ranking = (
                graph.start_from(self._table(finished).read(), finished)
                if finished
                else graph.uniform_start()
            )
            register_or_validate_run(
                Folder(self._spark, self._folder), edges, alpha=float(alpha), sink=sink
            )
            for iteration in range(finished + 1, iterations + 1):
                ranking = graph.advance(ranking)
                self._table(iteration).replace(ranking.ranks)
        return self._table(iterations).read()

    def _table(self, iteration: int) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._folder}/iteration-{iteration}", RANK_SCHEMA
        )


class RankTable:
    """The published ranks of a graph that changes over time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(spark, folder, RANK_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def publish(
        self,
        edges: DataFrame,
        alpha: float = JUMP_PROBABILITY,
        iterations: int = ITERATIONS,
    ) -> DataFrame:
        """Run PageRank from scratch and overwrite the table."""
        return self._table.replace(pagerank(edges, alpha, iterations))

    def refresh(
        self, edges: DataFrame, alpha: float = JUMP_PROBABILITY, iterations: int = 5
    ) -> DataFrame:
        """Warm-start PageRank on the updated graph, overwrite the table, and return ``(id, old_rank, rank)``.

        New accounts start at 1/N and have a null ``old_rank``; accounts with no remaining edges are removed.
        """
        old_ranks = self.read().toDF("id", "old_rank")
        with Workspace(edges.sparkSession, "rank-refresh") as workspace:
            graph = RankGraph(edges, workspace, alpha)
            rank_or_default = coalesce("old_rank", lit(1 / max(graph.size, 1))).alias(
                "rank"
            )
            unnormalized = graph.pages.join(old_ranks, "id", "left").select(
                "id", rank_or_default
            )
            initial_ranks, metrics = workspace.measure(
                unnormalized, total=F.sum("rank")
            )
            ranking = graph.start_from(
                initial_ranks.withColumn(
                    "rank", col("rank") / (metrics["total"] or 1.0)
                )
            )
            for _ in range(iterations):
                ranking = graph.advance(ranking)
            return (
                self._table.replace(ranking.ranks)
                .join(old_ranks, "id", "left")
                .select("id", "old_rank", "rank")
            )
