"""PageRank (Page, Brin, Motwani and Winograd, 1999).

In each iteration every page divides its rank equally over its outgoing edges, with duplicate edges
counted separately. With N pages and the jump probability alpha, the new rank is

    alpha / N + (1 - alpha) * (received + D / N)

D, the dangling mass, is the rank of pages without outgoing edges plus any rank sent to the
``sink``, an optional dummy id that is not counted as a page.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    expr,
    lit,
    size,
    sum_distinct,
    try_divide,
)

from edgeloom.operators.edges import accounts, as_edges
from edgeloom.plans.introspection import is_table_scan
from edgeloom.plans.link_blocks import (
    LinkBlocks,
    compute_id_ranges,
    total,
    explode_blocks,
)
from edgeloom.plans.partitioning import aggregate_evenly
from edgeloom.plans.workspace import Workspace, materialize, save_with_metrics
from edgeloom.sources.edge_files import RANK_SCHEMA
from edgeloom.sources.literals import create_dataframe

logger = logging.getLogger(__name__)

JUMP_PROBABILITY = 0.15
ITERATIONS = 10

# Spark orders NaN above infinity, so this also rejects NaN.
VALID_RANK_CONDITION = "rank >= 0 AND rank < double('infinity')"
# For each page in a block, the fraction of its rank that becomes dangling mass.
LEAK_FRACTIONS_EXPR = (
    "zip_with(lost, out_degree, (gone, sent) -> if(sent = 0, 1D, gone / sent))"
)


@dataclass(frozen=True)
class Ranking:
    """The ``(id, rank)`` rows after an iteration, with the metrics collected while writing them.

    ``dangling_mass`` is the D used by this iteration, and ``next_dangling_mass`` is the D for the next
    one. ``change`` is the sum of the absolute rank changes, if it was tracked. ``vector`` holds the
    same ranks in the graph's block layout.
    """

    ranks: DataFrame
    vector: DataFrame
    iteration: int
    total_rank: float
    next_dangling_mass: float
    dangling_mass: float = 0.0
    change: float | None = None


class RankGraph:
    """A graph prepared for PageRank. Edges are partitioned into blocks once; iterations shuffle only rank arrays."""

    def __init__(
        self,
        edges: DataFrame,
        workspace: Workspace,
        alpha: float = JUMP_PROBABILITY,
        sink: int | None = None,
    ) -> None:
        if not 0 <= alpha <= 1:
            raise ValueError(f"alpha is a probability, not {alpha}")
        self._work = workspace
        self._alpha = alpha
        links = without_sink(as_edges(edges), sink, "src")
        if not is_table_scan(links):
            links = workspace.store(links)
        self._links = LinkBlocks(links, compute_id_ranges(links), workspace, sink)
        workspace.release(links)
        self.pages = explode_blocks(self._links.blocks, leak=LEAK_FRACTIONS_EXPR)
        self.size, leak_sum = self._links.blocks.selectExpr(
            "coalesce(sum(size(ids)), 0)", total(LEAK_FRACTIONS_EXPR)
        ).first()
        self._mean_leak = leak_sum / max(self.size, 1)

    def uniform_start(self) -> Ranking:
        """Return the initial ranking with every page at 1/N."""
        vector = self._links.blocks.withColumn(
            "values", array_repeat(lit(1 / max(self.size, 1)), size("ids"))
        )
        return Ranking(
            explode_blocks(vector, rank="values"), vector, 0, 1.0, self._mean_leak
        )

    def start_from(self, ranks: DataFrame, iteration: int = 0) -> Ranking:
        """Build a ranking from ``ranks``, which must have exactly one finite, non-negative rank per page."""
        ranks = ranks.select("id", "rank")
        combined = ranks.withColumn("copies", lit(1)).unionByName(
            self.pages, allowMissingColumns=True
        )
        agg_exprs = (
            expr("sum(copies) AS copies"),
            expr("max(rank) AS rank"),
            expr("max(leak) AS leak"),
        )
        is_valid = f"leak IS NOT NULL AND copies = 1 AND {VALID_RANK_CONDITION}"
        invalid_count, total_rank, dangling_mass = (
            aggregate_evenly(combined, ["id"], *agg_exprs, count=2 * self.size)
            .selectExpr(
                f"count_if(({is_valid}) IS NOT TRUE)", "sum(rank)", "sum(rank * leak)"
            )
            .first()
        )
        if invalid_count:
            raise ValueError(
                f"Expected exactly one usable rank per page; this fails for {invalid_count} ids"
            )
        return Ranking(
            ranks,
            self._links.pack(ranks),
            iteration,
            total_rank or 0.0,
            dangling_mass or 0.0,
        )

    def clean(self, ranks: DataFrame) -> DataFrame:
        """Return one rank per page from unvalidated ranks: the sum of its distinct valid values, or 0."""
        valid_ranks = (
            ranks.filter(VALID_RANK_CONDITION)
            .groupBy("id")
            .agg(sum_distinct("rank").alias("rank"))
        )
        return self.pages.join(valid_ranks, "id", "left").selectExpr(
            "id", "coalesce(rank, 0D) AS rank"
        )

    def update(self, ranking: Ranking) -> DataFrame:
        """Build the query plan for one iteration, with columns ``(id, leak, received, rank)``."""
        return explode_blocks(
            self._updated_blocks(ranking),
            leak="leaks",
            received="received",
            rank="values",
        )

    def advance(
        self,
        ranking: Ranking,
        save: Callable[[DataFrame], DataFrame] | None = None,
        track_change: bool = False,
    ) -> Ranking:
        """Run one iteration, whose write also measures the next dangling mass.

        The new ranks replace those of ``ranking`` in the workspace. ``save`` writes ``(id, rank)`` rows
        and returns them as read back; if it is given, the run goes on from those.
        """
        metrics = {
            "total": total("values"),
            "dangling": total("zip_with(values, leaks, (rank, leak) -> rank * leak)"),
        }
        if track_change:
            metrics["change"] = total(
                "zip_with(values, previous, (rank, earlier) -> abs(rank - earlier))"
            )
        vector, metric_values = save_with_metrics(
            self._updated_blocks(ranking),
            lambda blocks: self._work.checkpoint(
                blocks.select("block", "ids", "values")
            ),
            **{name: expr(metric) for name, metric in metrics.items()},
        )
        self._work.release(ranking.vector)
        ranks = explode_blocks(vector, rank="values")
        if save is not None:
            ranks = save(ranks)
            self._work.release(vector)
            vector = self._links.pack(ranks)
        result = Ranking(
            ranks,
            vector,
            iteration=ranking.iteration + 1,
            total_rank=metric_values["total"],
            next_dangling_mass=metric_values["dangling"],
            dangling_mass=ranking.next_dangling_mass,
            change=metric_values.get("change"),
        )
        logger.info(
            "Iteration %d: total rank %r, dangling mass %r",
            result.iteration,
            result.total_rank,
            result.dangling_mass,
        )
        return result

    def _updated_blocks(self, ranking: Ranking) -> DataFrame:
        damping = 1 - self._alpha
        base_rank = (self._alpha + damping * ranking.next_dangling_mass) / max(
            self.size, 1
        )
        ranks_expr = f"transform(received, amount -> amount * {damping}D + {base_rank}D) AS values"
        contribs = self._links.spread(ranking.vector, divide=True)
        return contribs.selectExpr(
            "block",
            "ids",
            f"{LEAK_FRACTIONS_EXPR} AS leaks",
            "values AS previous",
            "received",
            ranks_expr,
        )


def pagerank(
    edges: DataFrame,
    alpha: float = JUMP_PROBABILITY,
    iterations: int = ITERATIONS,
    sink: int | None = None,
    keep_sink: bool = False,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, rank)`` after a fixed number of iterations, starting from 1/N or from ``initial``.

    ``keep_sink`` adds a row for the sink, whose rank is the last iteration's dangling mass.
    """
    validate_iterations(iterations)
    if keep_sink and sink is None:
        raise ValueError("keep_sink needs a sink")
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        graph = RankGraph(edges, workspace, alpha, sink)
        ranking = (
            graph.uniform_start() if initial is None else graph.start_from(initial)
        )
        for _ in range(iterations):
            ranking = graph.advance(ranking)
        workspace.keep(ranking.vector)
    if keep_sink:
        return ranking.ranks.union(
            create_dataframe(
                workspace.spark, [(sink, ranking.dangling_mass)], RANK_SCHEMA
            )
        )
    return ranking.ranks


def pagerank_converged(
    edges: DataFrame,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
    alpha: float = JUMP_PROBABILITY,
    sink: int | None = None,
) -> DataFrame:
    """Return ``(id, rank, iterations)`` once the L1 rank change is below ``tolerance``, or at ``max_iterations``."""
    validate_iterations(max_iterations)
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        graph = RankGraph(edges, workspace, alpha, sink)
        ranking = graph.advance(graph.uniform_start(), track_change=True)
        while ranking.change >= tolerance and ranking.iteration < max_iterations:
            ranking = graph.advance(ranking, track_change=True)
        workspace.keep(ranking.vector)
    return ranking.ranks.withColumn("iterations", lit(ranking.iteration))


def pagerank_history(
    edges: DataFrame,
    alpha: float = JUMP_PROBABILITY,
    iterations: int = ITERATIONS,
    sink: int | None = None,
) -> DataFrame:
    """Return ``(iteration, total_rank, dangling_mass)`` per iteration, to show that total rank is conserved."""
    history = []
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        graph = RankGraph(edges, workspace, alpha, sink)
        ranking = graph.uniform_start()
        for _ in range(iterations if graph.size else 0):
            ranking = graph.advance(ranking)
            history.append(
                (ranking.iteration, ranking.total_rank, ranking.dangling_mass)
            )
    return create_dataframe(
        workspace.spark,
        history,
        "iteration int, total_rank double, dangling_mass double",
    )


def pagerank_step(
    edges: DataFrame,
    ranks: DataFrame,
    alpha: float = JUMP_PROBABILITY,
    sink: int | None = None,
) -> DataFrame:
    """Clean ``ranks``, run one iteration and return ``(id, start_rank, received, rank)``."""
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        graph = RankGraph(edges, workspace, alpha, sink)
        initial = graph.start_from(workspace.checkpoint(graph.clean(ranks)))
        updated = (
            initial.ranks.toDF("id", "start_rank")
            .join(graph.update(initial), "id")
            .drop("leak")
        )
        return materialize(updated, "pagerank-step")


def page_ids(edges: DataFrame, sink: int | None = None) -> DataFrame:
    """Return the ids to rank: all edge endpoints, excluding the sink and ignoring its outgoing edges."""
    return without_sink(accounts(without_sink(edges, sink, "src")), sink)


def uniform_ranks(edges: DataFrame, sink: int | None = None) -> DataFrame:
    """Return the initial ranks: 1/N for each page, and 0 for the sink if there is one."""
    pages = page_ids(edges, sink)
    ranks = pages.withColumn(
        "rank", try_divide(lit(1.0), pages.select(count("*")).scalar())
    )
    if sink is None:
        return ranks
    return ranks.union(create_dataframe(edges.sparkSession, [(sink, 0.0)], RANK_SCHEMA))


def validate_iterations(iterations: int) -> None:
    if iterations < 1:
        raise ValueError(f"At least one iteration is needed, not {iterations}")


def without_sink(df: DataFrame, sink: int | None, column: str = "id") -> DataFrame:
    """Filter out the rows whose ``column`` equals the sink id."""
    return df if sink is None else df.filter(col(column) != sink)
