"""Betweenness centrality: the fraction of shortest follow paths that pass through each account."""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, length, lit

from edgeloom.functions.hashing import hash_columns
from edgeloom.operators.edges import accounts, reverse_edges, simple_edges
from edgeloom.operators.pivot_values import (
    KEY,
    SCHEMA,
    GroupedBatch,
    pack_bitmasks,
    pack_batch,
    summed,
)
from edgeloom.plans.grouping import Reduce, combine_hot, reduce_groups
from edgeloom.plans.ordering import top_rows
from edgeloom.plans.routing import EdgeRouter
from edgeloom.plans.workspace import (
    ShuffleCleanupWorkspace,
    Workspace,
    save_with_metrics,
)

# Pivots are processed in batches to bound the size of each account's row.
BATCH_PIVOTS = 128


def approx_betweenness(
    edges: DataFrame, error: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate betweenness centrality as ``(id, betweenness)``, normalized by the number of connected ordered pairs.

    Shortest paths are counted from and to a random sample of ``1 / error**2`` pivot accounts, so a
    score b has a standard error of about ``error`` * sqrt(b) or less. Pivots in a batch share the same
    BFS passes, with one slot each (Brandes, 2001). A path's contribution to an account is scaled by the
    account's distance from the pivot to avoid overestimating the pivot's neighbours; the weights of the
    two directions sum to 1 (Geisberger, Sanders and Schultes, 2008). The result is exact when every
    account is a pivot. Duplicate edges and self-follows are ignored.
    """
    if error <= 0:
        raise ValueError(f"error must be positive, not {error}")
    with ShuffleCleanupWorkspace(edges.sparkSession, "betweenness") as work:
        follows = work.store(simple_edges(edges))
        scores = work.store(accounts(follows).selectExpr("id", "0D AS credit"))
        pivots, num_pivots = work.store_counted(
            top_rows(scores, max(round(error**-2), 1), hash_columns("id", seed=seed))
        )
        routers = EdgeRouter(follows, work), EdgeRouter(reverse_edges(follows), work)
        num_batches, connected_pairs = math.ceil(num_pivots / BATCH_PIVOTS), 0
        for batch in range(num_batches):
            batch_pivots = pivots.filter(f"position % {num_batches} = {batch}")
            with ShuffleCleanupWorkspace(work.spark, "pivots") as batch_work:
                bfs = _MultiSourceBFS(
                    *routers, math.ceil(num_pivots / num_batches), batch_work
                )
                levels, num_reached = bfs.outward(
                    batch_pivots.selectExpr(
                        "id", f"int((position - 1) div {num_batches}) AS slot"
                    )
                )
                contributions = reduce(
                    DataFrame.unionByName, bfs.inward(levels), scores
                )
                scores, _ = work.advance(
                    scores,
                    contributions.groupBy("id").agg(F.sum("credit").alias("credit")),
                )
                connected_pairs += num_reached
        normalized_score = least(col("credit") * 2 / max(connected_pairs, 1), lit(1.0))
        return work.keep(scores).select("id", normalized_score.alias("betweenness"))


class _MultiSourceBFS:
    """Breadth-first search from several pivots at once, over both forward and reversed edges."""

    def __init__(
        self,
        forward_router: EdgeRouter,
        reverse_router: EdgeRouter,
        num_slots: int,
        work: Workspace,
    ) -> None:
        self._along = forward_router
        self._against = reverse_router
        self._slot_bytes = math.ceil(num_slots / 8)
        self._work = work

    def outward(self, pivots: DataFrame) -> tuple[list[DataFrame], int]:
        """Return the BFS levels from depth 1 and the number of (search, account) pairs reached.

        Each level holds its accounts' shortest-path counts per pivot ``slot``. A pivot's count is sent
        over each edge once, at the depth where its search reaches that edge.
        """
        slot_byte_sql = "lpad(hex(shiftright(128, slot % 8)), 2, '0')"
        slot_mask_sql = f"unhex(rpad(repeat('00', int(slot div 8)) || {slot_byte_sql}, {2 * self._slot_bytes}, '0'))"
        level = pivots.selectExpr(
            "id", "explode(array(true, false)) AS forward", f"{slot_mask_sql} AS slots"
        )
        level = level.withColumns(
            {"numbers": lit(np.float64(1).tobytes()), "seen": col("slots")}
        )
        levels, num_reached = [], 0
        while True:
            visited = level.select(
                *KEY, col("seen").alias("slots"), lit(b"").alias("numbers")
            )
            next_level = self._meet(
                visited, level, True, _visit_frontier, "seen binary"
            )
            level, metrics = save_with_metrics(
                next_level, self._work.store, new=expr("sum(length(numbers) div 8)")
            )
            if not metrics["new"]:
                return levels, num_reached
            levels.append(level)
            num_reached += metrics["new"]

    def inward(self, levels: list[DataFrame]) -> list[DataFrame]:
        """Accumulate dependencies into ``(id, credit)`` per level, deepest first. Releases each level after use."""
        level_scores = []
        successors = None
        for hops, level in reversed(list(enumerate(levels, 1))):
            state = level.filter(_has_numbers()).drop("seen")
            dependencies = self._work.store(
                self._meet(
                    state,
                    successors,
                    False,
                    partial(_compute_dependencies, hops=hops),
                    "credit double",
                )
            )
            level_scores.append(
                self._work.store(
                    dependencies.filter("credit > 0").select("id", "credit")
                )
            )
            self._work.release(level, successors)
            successors = dependencies
        return level_scores

    def _meet(
        self,
        state: DataFrame,
        senders: DataFrame | None,
        away_from_pivot: bool,
        reducer: Reduce,
        extra_schema: str,
    ) -> DataFrame:
        """Send messages one hop, then apply ``reducer`` to each account's ``state`` row and incoming messages."""
        rows = state.withColumn("own", lit(True))
        directions = (self._along, self._against, away_from_pivot), (
            self._against,
            self._along,
            not away_from_pivot,
        )
        for router, opposite_router, forward in (
            directions if senders is not None else ()
        ):
            sent = router.send(
                senders.filter(_has_numbers() & (col("forward") == forward))
            )
            messages = sent.selectExpr("dst AS id", "forward", "slots", "numbers")
            rows = rows.unionByName(
                combine_hot(messages, KEY, opposite_router.hot, summed).withColumn(
                    "own", lit(False)
                )
            )
        return reduce_groups(rows, KEY, reducer, f"{SCHEMA}, {extra_schema}")


def _has_numbers() -> Column:
    return length("numbers") > 0


def _visit_frontier(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return path counts from pivots reaching each account for the first time, and the updated ``seen`` bitmask."""
    groups = GroupedBatch(batch)
    is_state = np.asarray(batch["own"])
    visited = groups.slots(is_state)
    path_counts = groups.sums(~is_state)
    is_new = (path_counts > 0) & ~visited
    return pack_batch(groups.keys, is_new, path_counts[is_new]).append_column(
        "seen", pack_bitmasks(visited | is_new)
    )


def _compute_dependencies(batch: pa.RecordBatch, hops: int) -> pa.RecordBatch:
    """Compute the scaled dependency and ``credit`` of accounts at distance ``hops`` from their pivots.

    The scaled dependency is the contribution of one shortest path to the account, per hop from the pivot:
    a term for the (pivot, account) pair itself, plus the scaled dependencies of the account's successors.
    """
    groups = GroupedBatch(batch)
    is_state = np.asarray(batch["own"])
    slot_mask = groups.slots(is_state)
    indices = np.flatnonzero(slot_mask)
    path_counts = groups.sums(is_state).take(indices)
    successor_deps = groups.sums(~is_state).take(indices)
    scores = pa.array(
        np.bincount(
            indices // slot_mask.shape[1],
            hops * path_counts * successor_deps,
            len(slot_mask),
        ),
        pa.float64(),
    )
    dependencies = pack_batch(
        groups.keys, slot_mask, 1 / (path_counts * hops) + successor_deps
    )
    return dependencies.append_column("credit", scores).filter(slot_mask.any(axis=1))
