"""Strongly connected components: maximal groups of mutually reachable accounts."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, max_by, when

from edgeloom.functions.hashing import hash_columns
from edgeloom.operators.components import relabel_by_min_id
from edgeloom.operators.degrees import degrees
from edgeloom.operators.edges import accounts, as_edges, reverse_edges, simple_edges
from edgeloom.plans.link_blocks import (
    LinkBlocks,
    compute_id_ranges,
    total,
    explode_blocks,
)
from edgeloom.plans.routing import EdgeRouter
from edgeloom.plans.skew import find_hot_keys, lookup
from edgeloom.plans.workspace import Workspace
from edgeloom.session import max_rows_per_task

SIDES = ("ancestor", "descendant")
LOWEST_LABEL = -(2**63)
# Labels reach most of a social graph within this many steps; shortcuts (pointer jumping) only pay off on the rest.
STEPS_BEFORE_SHORTCUTS = 8
# The core search stops after this many steps, or once a step grows the reached set by at most this fraction.
# Any accounts not reached by then are handled by the general search.
MAX_CORE_STEPS = 24
MIN_CORE_GROWTH = 0.001


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)``, with each component identified by its lowest id.

    Accounts get random labels, and each finds the minimum label among its ancestors and among its
    descendants. If the two match, it is in the same component as that label's owner. Otherwise its
    component lies within the accounts with the same label pair, so all other edges are dropped and
    the search is repeated on all remaining subgraphs in parallel.

    In a large graph, the core of the best-connected account's component is first contracted into that account.
    """
    with Workspace(edges.sparkSession, "strong-components") as workspace:
        links, edge_count = workspace.store_counted(as_edges(edges))
        if 2 * edge_count <= max_rows_per_task(workspace.spark):
            all_accounts = accounts(edges).join(
                _members(links, workspace), "id", "left"
            )
            return relabel_by_min_id(
                all_accounts.selectExpr("id", "coalesce(member, id) AS label"),
                "component",
            )
        account_flags, pivot = _find_core(links, workspace)
        id_mapping = account_flags.filter("relays").selectExpr(
            "id", f"if(in_core, {pivot}L, id) AS name"
        )
        mapped_edges = find_hot_keys(links, "src", "dst").attach(
            links, id_mapping, "src", "dst"
        )
        members = workspace.store(
            _members(
                mapped_edges.selectExpr("src_name AS src", "dst_name AS dst"), workspace
            )
        )
        core_label = (
            members.filter(col("id") == pivot)
            .selectExpr(f"coalesce(min(member), {pivot}L)")
            .first()[0]
        )
        core = account_flags.filter("in_core").selectExpr(
            "id", f"{core_label}L AS label"
        )
        non_core = account_flags.filter("NOT in_core").join(members, "id", "left")
        return relabel_by_min_id(
            core.union(non_core.selectExpr("id", "coalesce(member, id) AS label")),
            "component",
        )


def _members(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``id`` to a representative ``member`` of its component. Accounts not on a cycle may be omitted."""
    unresolved_edges = workspace.store(simple_edges(edges))
    resolved_dfs = []
    for seed in itertools.count():
        labels = _first_in_reach(unresolved_edges, seed, workspace)
        resolved_dfs.append(_get_resolved_accounts(labels))

        hot_keys = find_hot_keys(unresolved_edges, "src", "dst")
        labelled_edges = hot_keys.attach(
            unresolved_edges, labels.filter("ancestor <> descendant"), "src", "dst"
        )
        internal_edges = labelled_edges.filter(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        )
        unresolved_edges, remaining_count = workspace.store_counted(
            internal_edges.select("src", "dst")
        )
        if not remaining_count:
            return reduce(DataFrame.unionByName, resolved_dfs)


def _find_core(links: DataFrame, outer: Workspace) -> tuple[DataFrame, int]:
    """Return ``(id, relays, in_core)`` for every account, and the pivot (the best-connected account).

    ``relays`` flags accounts with both in- and out-edges. Core accounts reach the pivot and are reachable from it.
    """
    with Workspace(outer.spark, "core") as workspace:
        ranges = compute_id_ranges(links)
        forward, backward = (
            LinkBlocks(df, ranges, workspace, repeats=False)
            for df in (links, reverse_edges(links))
        )
        joined = forward.blocks.join(
            backward.blocks.selectExpr("block", "out_degree AS in_degree").hint(
                "merge"
            ),
            "block",
        )
        min_degree_expr = "zip_with(in_degree, out_degree, (one, other) -> least(one, other)) AS degrees"
        blocks = workspace.checkpoint(
            joined.selectExpr("block", "ids", min_degree_expr)
        )
        pivot = (
            explode_blocks(blocks, degree="degrees")
            .orderBy(desc("degree"), "id")
            .first()
            .id
        )
        for direction, layout in (("downstream", forward), ("upstream", backward)):
            reached = _mark_reachable(pivot, layout, workspace).selectExpr(
                "block", f"values AS {direction}"
            )
            blocks = blocks.join(reached.hint("merge"), "block")
        reachability = explode_blocks(
            blocks, degree="degrees", down="downstream", up="upstream"
        )
        return (
            outer.store(
                reachability.selectExpr(
                    "id", "degree > 0 AS relays", "down * up > 0 AS in_core"
                )
            ),
            pivot,
        )


def _mark_reachable(pivot: int, layout: LinkBlocks, workspace: Workspace) -> DataFrame:
    """Run a bounded breadth-first search from the pivot and return a vector with 1 for reached accounts, else 0."""
    reached = layout.blocks.selectExpr(
        "block", f"transform(ids, id -> double(id = {pivot}L)) AS values"
    )
    count = 1
    update_expr = (
        "zip_with(values, received, (held, offered) -> sign(held + offered)) AS values"
    )
    for _ in range(MAX_CORE_STEPS):
        next_reached = layout.spread(reached).selectExpr("block", update_expr)
        reached, metrics = workspace.advance(
            reached, next_reached, count=expr(total("values"))
        )
        if metrics["count"] <= count * (1 + MIN_CORE_GROWTH):
            break
        count = metrics["count"]
    return reached


def terminal_candidates(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(id, label)`` for candidate components, including every multi-account one with no outgoing edges.

    A terminal component's minimum label is its members' ``descendant`` label, and so also the minimum among
    all accounts with that ``descendant``. One more search within that group finds it, regardless of topology.
    """
    edges = workspace.store(simple_edges(edges))
    labels = _first_in_reach(edges, 0, workspace, favour_pivot=False).select(
        "id", "descendant"
    )
    labelled_edges = find_hot_keys(edges, "src", "dst").attach(
        edges, labels, "src", "dst"
    )
    internal_edges = workspace.store(
        labelled_edges.filter("src_descendant = dst_descendant").select("src", "dst")
    )
    return _get_resolved_accounts(
        _first_in_reach(internal_edges, 0, workspace, favour_pivot=False)
    ).toDF("id", "label")


def _get_resolved_accounts(labels: DataFrame) -> DataFrame:
    """Return ``(id, member)`` for the accounts whose ancestor and descendant labels match."""
    resolved = labels.filter("ancestor = descendant")
    representatives = resolved.groupBy("ancestor").agg(F.min("id").alias("member"))
    return lookup(resolved, representatives, "ancestor").select("id", "member")


def _first_in_reach(
    edges: DataFrame, seed: int, outer: Workspace, favour_pivot: bool = True
) -> DataFrame:
    """Return ``(id, ancestor, descendant)``, the minimum labels upstream and downstream of each account.

    Accounts that lack incoming or outgoing edges cannot be on a cycle and are excluded. ``favour_pivot``
    gives the best-connected account the lowest label, so that the largest component is found first.
    """
    with Workspace(outer.spark, "reach-labels") as workspace:
        candidates, stats = workspace.measure(
            degrees(edges).filter("in_degree > 0 AND out_degree > 0"),
            count=F.count("*"),
            pivot=max_by("id", least("in_degree", "out_degree")),
        )
        initial_label = hash_columns("id", seed=seed)
        if favour_pivot:
            initial_label = when(col("id") == stats["pivot"], LOWEST_LABEL).otherwise(
                initial_label
            )
        bidirectional_edges = edges.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, downstream)"
        )
        router = EdgeRouter(bidirectional_edges, workspace)
        labels = candidates.select(
            "id",
            *(initial_label.alias(side) for side in SIDES),
            *(lit(True).alias(f"new_{side}") for side in SIDES),
        )
        for step in itertools.count(1):
            messages = [_propagate_to_neighbours(labels, router)]
            if step > STEPS_BEFORE_SHORTCUTS:
                messages += [
                    _propagate_via_shortcuts(
                        labels, side, initial_label, stats["count"]
                    )
                    for side in SIDES
                ]
            changed_count = expr("count_if(new_ancestor OR new_descendant)")
            labels, metrics = workspace.advance(
                labels, _lowest(labels, messages), changed=changed_count
            )
            if not metrics["changed"]:
                return outer.store(labels.select("id", *SIDES))


def _propagate_to_neighbours(labels: DataFrame, router: EdgeRouter) -> DataFrame:
    """Send updated ancestor labels forward along the edges and updated descendant labels backward."""
    messages = router.send(labels.filter("new_ancestor OR new_descendant"))
    return messages.filter("if(downstream, new_ancestor, new_descendant)").selectExpr(
        "dst AS id",
        "if(downstream, ancestor, NULL) AS ancestor",
        "if(downstream, NULL, descendant) AS descendant",
    )


def _propagate_via_shortcuts(
    labels: DataFrame, side: str, initial_label: Column, count: int
) -> DataFrame:
    """Propagate labels by pointer jumping. Reachability is transitive, so they can cross long chains in few steps."""
    pointers = labels.filter(col(side) != LOWEST_LABEL).selectExpr(
        "id", f"{side} AS named"
    )
    target_labels = labels.select(initial_label.alias("named"), side).filter(
        f"{side} < named"
    )
    return lookup(pointers, target_labels, "named", at_most=count).drop("named")


def _lowest(labels: DataFrame, offers: list[DataFrame]) -> DataFrame:
    """Return the minimum of each account's current and incoming labels, flagging those that changed."""
    combined = labels.selectExpr(
        "id", *SIDES, *(f"{side} AS held_{side}" for side in SIDES)
    )
    for messages in offers:
        combined = combined.unionByName(messages, allowMissingColumns=True)
    min_labels = (F.min(side).alias(side) for side in SIDES)
    changed_flags = (
        expr(f"min({side}) < min(held_{side}) AS new_{side}") for side in SIDES
    )
    return (
        combined.groupBy("id")
        .agg(*min_labels, *changed_flags)
        .filter("new_ancestor IS NOT NULL")
    )
