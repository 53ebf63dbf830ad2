"""Rank traps (spider traps): groups of pages that accumulate rank because no link leaves the group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.chains import Chains
from edgeloom.operators.components import relabel_by_min_id
from edgeloom.operators.edges import weighted_edges
from edgeloom.operators.pagerank import ITERATIONS, RankGraph, without_sink
from edgeloom.operators.strong_components import terminal_candidates
from edgeloom.plans.skew import find_hot_keys, lookup
from edgeloom.plans.workspace import ShuffleCleanupWorkspace, Workspace

# Most pages are within this many hops of a dead end. The component search uses pointer jumping and handles the rest.
DEAD_END_PRUNING_STEPS = 24


def trapped_pages(links: DataFrame, sink: int | None = None) -> DataFrame:
    """Return ``(id, trap_id)`` for every page in a trap, with each trap identified by its lowest id.

    A trap is a strongly connected component with at least one link, and no links to the sink or to
    outside pages. A page that links only to itself is a trap; a dead end is not.

    Chains of pages with one link each are contracted rather than traversed. Those that form a cycle are traps.
    A link into any other chain is redirected to its end, and the chain is in a trap if that link's source is.
    """
    links = without_sink(links, sink, "src").select("src", "dst")
    with ShuffleCleanupWorkspace(links.sparkSession, "traps") as workspace:
        hot_keys = find_hot_keys(links, "src", "dst")
        chains = Chains(links, workspace)
        branch_links = workspace.store(
            hot_keys.lookup(links, chains.pages.toDF("src"), "src", "left_anti")
        )
        with_chain_ends = hot_keys.lookup(
            branch_links, chains.ends().toDF("dst", "end"), "dst", "left"
        )
        components = _find_terminal_components(
            _prune_dead_ends(
                with_chain_ends.selectExpr("src", "coalesce(end, dst) AS dst"),
                workspace,
            ),
            workspace,
        )
        # Every page in a trap is linked from within it, so these targets also recover the component's own pages.
        targets = hot_keys.lookup(
            branch_links, components.toDF("src", "label"), "src"
        ).selectExpr("dst AS id", "label")
        return relabel_by_min_id(
            chains.downstream(targets).union(chains.rings()), "trap_id"
        ).select("id", "trap_id")


def _prune_dead_ends(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Iteratively drop all links from pages that link to a dead end; they cannot be in a trap and become dead ends."""
    links, count = workspace.store_counted(links.distinct())
    for _ in range(DEAD_END_PRUNING_STEPS):
        previous_links = links
        previous_count = count
        hot_keys = find_hot_keys(links, "src", "dst", at_most=count)
        dead_end_links = hot_keys.lookup(
            links, links.selectExpr("src AS dst").distinct(), "dst", "left_anti"
        )
        links, count = workspace.store_counted(
            hot_keys.lookup(
                links, dead_end_links.select("src").distinct(), "src", "left_anti"
            )
        )
        workspace.release(previous_links)
        if count in (0, previous_count):
            break
    return links


def _find_terminal_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(id, label)`` for strongly connected components with an internal link and no outgoing links."""
    candidates = terminal_candidates(links, workspace)
    self_loops = (
        links.filter("src = dst").selectExpr("src AS id", "src AS label").distinct()
    )
    labels = workspace.store(
        candidates.unionByName(self_loops.join(candidates, "id", "left_anti"))
    )
    hot_keys = find_hot_keys(links, "src", "dst")
    candidate_links = hot_keys.lookup(links, labels.toDF("src", "label"), "src")
    labelled_links = hot_keys.lookup(
        candidate_links, labels.toDF("dst", "to"), "dst", "left"
    )
    non_terminal_labels = (
        labelled_links.filter("NOT label <=> to").select("label").distinct()
    )
    return workspace.store(
        lookup(labels, non_terminal_labels, "label", "left_anti").select("id", "label")
    )


def audit_traps(
    links: DataFrame,
    ranks: DataFrame,
    iterations: int = ITERATIONS,
    sink: int | None = None,
) -> DataFrame:
    """Run PageRank without random jumps and return ``(trap_id, pages, entry_links, start_mass, end_mass)`` per trap.

    The run starts from the ``(id, rank)`` rows in ``ranks``, cleaned with ``RankGraph.clean``.
    ``entry_links`` counts the links into the trap from outside, including duplicates.
    """
    with Workspace(links.sparkSession, "trap-audit") as workspace:
        trapped = workspace.store(trapped_pages(links, sink))
        hot_keys = find_hot_keys(links, "src", "dst")
        weighted = weighted_edges(without_sink(links, sink, "src"))
        # No link leaves a trap, so the source of an entry link cannot be in any trap.
        entry_links = hot_keys.lookup(weighted, trapped.toDF("dst", "trap_id"), "dst")
        entry_links = hot_keys.lookup(
            entry_links, trapped.selectExpr("id AS src"), "src", "left_anti"
        )
        entry_counts = entry_links.groupBy("trap_id").agg(
            F.sum("weight").alias("entry_links")
        )

        graph = RankGraph(links, workspace, alpha=0.0, sink=sink)
        initial_ranks = workspace.store(graph.clean(ranks))
        ranking = graph.start_from(initial_ranks)
        for _ in range(iterations):
            ranking = graph.advance(ranking)
        ranks_by_trap = (
            trapped.join(initial_ranks.toDF("id", "start"), "id")
            .join(ranking.ranks, "id")
            .groupBy("trap_id")
        )
        masses = ranks_by_trap.agg(
            F.count("*").alias("pages"),
            F.sum("start").alias("start"),
            F.sum("rank").alias("end"),
        )
        audit = masses.join(entry_counts, "trap_id", "left").selectExpr(
            "trap_id",
            "pages",
            "coalesce(entry_links, 0) AS entry_links",
            "start AS start_mass",
            "end AS end_mass",
        )
        return workspace.keep(workspace.store(audit))
