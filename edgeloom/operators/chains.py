"""Resolve chains of single-successor pages by pointer jumping, in O(log n) iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from edgeloom.plans.skew import lookup
from edgeloom.plans.workspace import Workspace, save_with_metrics


class Chains:
    """Chains of pages that link to exactly one other page. Each chain ends at a non-chain page or enters a cycle.

    Every page has a pointer, ``far``, to a later page in its chain, and each iteration doubles the
    distance it spans (Wyllie, 1979). ``label`` is the minimum id in that span.
    """

    def __init__(self, links: DataFrame, work: Workspace) -> None:
        self._work = work
        successors = (
            links.filter("src <> dst")
            .groupBy("src")
            .agg(expr("min(dst) AS far"), expr("max(dst) AS last"))
        )
        chain_pages = successors.filter("far = last").selectExpr(
            "src AS id", "far", "src AS label", "false AS ended"
        )
        pointers, num_pages = work.store_counted(chain_pages)
        self.pages = pointers.select("id")
        self._jumps = [pointers]
        prev_num_ended = -1
        num_ended = 0
        # If an iteration resolves no new pages, no longer chains exist and the remaining pages lead into cycles.
        while prev_num_ended < num_ended < num_pages:
            next_pointers = pointers.filter("ended").unionByName(
                _jump_pointers(pointers.filter("NOT ended"), pointers).drop("differs")
            )
            pointers, metrics = save_with_metrics(
                next_pointers, work.store, ended=count_if("ended")
            )
            self._jumps.append(pointers)
            prev_num_ended = num_ended
            num_ended = metrics["ended"]

    def ends(self) -> DataFrame:
        """Return ``(id, end)`` with the first non-chain page reached, for the pages that reach one."""
        return self._jumps[-1].filter("ended").selectExpr("id", "far AS end")

    def rings(self) -> DataFrame:
        """Return ``(id, label)`` for pages on cycles, labelled with the minimum id in each cycle.

        Pages with no incoming pointer are pruned until the pointers form a permutation of the remaining pages.
        """
        pointers, num_pages = self._work.store_counted(
            self._jumps[-1].filter("NOT ended")
        )
        metric_exprs = {"count": F.count("*"), "differing": count_if("differs")}
        while num_pages:
            targets = pointers.join(
                pointers.selectExpr("far AS id").distinct(), "id", "left_semi"
            )
            prev_pointers, (pointers, metrics) = pointers, save_with_metrics(
                _jump_pointers(targets, pointers), self._work.store, **metric_exprs
            )
            self._work.release(prev_pointers)
            if metrics["count"] == num_pages and not metrics["differing"]:
                break
            num_pages = metrics["count"]
        return pointers.select("id", "label")

    def downstream(self, labels: DataFrame) -> DataFrame:
        """Propagate labels down each chain and return the distinct ``(id, label)`` rows, including the input."""
        labels, count = self._work.store_counted(labels.distinct())
        for pointers in self._jumps:
            prev_labels, prev_count = labels, count
            propagated = labels.join(pointers.select("id", "far"), "id").select(
                "far", "label"
            )
            labels, count = self._work.store_counted(
                labels.union(propagated).distinct()
            )
            self._work.release(prev_labels)
            if count == prev_count:
                break
        return labels


def _jump_pointers(active_pointers: DataFrame, pointers: DataFrame) -> DataFrame:
    target_pointers = pointers.selectExpr(
        "id AS far", "far AS next_far", "label AS next_label", "ended AS next_ended"
    )
    return lookup(active_pointers, target_pointers, "far", "left").selectExpr(
        "id",
        "coalesce(next_far, far) AS far",
        "least(label, next_label) AS label",
        "coalesce(next_ended, true) AS ended",
        "label <> next_label AS differs",
    )
