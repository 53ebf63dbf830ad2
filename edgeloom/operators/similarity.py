"""Jaccard similarity between accounts' follower sets. Duplicate edges and self-follows are ignored."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from edgeloom.operators.cohorts import find_hubs, name_alike, shared_hubs
from edgeloom.operators.edges import simple_edges
from edgeloom.operators.hub_index import Scoring, best_partners
from edgeloom.plans.ordering import top_rows_per_key
from edgeloom.plans.skew import HotKeys, find_fan_out, find_hot_keys, lookup
from edgeloom.plans.workspace import Workspace, materialize


def similar_accounts(
    edges: DataFrame, k: int = 5, min_common: int = 2, mass_following: int = 1500
) -> DataFrame:
    """Return each account's exact top ``k`` matches by Jaccard similarity of their followers.

    The columns are ``(id, position, similar_id, common, jaccard)``; only pairs with at least
    ``min_common`` common followers qualify, and ties are broken by lowest id.

    Candidate pairs come from a self-join on the follower, which is cheap for regular followers. Mass
    followers, the heaviest of those following more than ``mass_following`` accounts, are excluded from the
    join and searched through a ``HubIndex`` instead. A follower set is never collected into a single row.
    """
    with Workspace(edges.sparkSession, "similarity") as workspace:
        follows = workspace.store(simple_edges(edges).toDF("src", "id"))
        hot_keys = find_hot_keys(follows, "id")
        follower_counts = (
            follows.groupBy("id")
            .agg(count("*").alias("size"))
            .filter(f"size >= {min_common}")
        )
        followed = materialize(
            hot_keys.lookup(follows, workspace.store(follower_counts), "id").select(
                "src", "id", "size"
            ),
            "followed",
        )

    regular_follows = followed
    mass_followers = None
    fan_out = find_fan_out(followed.select("src"), followed.select("src"))
    if fan_out.may_have_hubs(more_than=mass_following):
        join_side_counts = (
            followed.groupBy("src").count().select("src", "count", "count")
        )
        mass_followers = find_hubs(
            join_side_counts, mass_following, find_hot_keys(followed, "src")
        )
    if mass_followers:
        regular_follows = mass_followers.others(followed, "src")
        fan_out = find_fan_out(
            regular_follows.select("src"), regular_follows.select("src")
        )
    joined = fan_out.join(
        regular_follows, regular_follows.toDF("src", "other", "other_size"), "src"
    ).filter("id < other")
    pairs = joined.groupBy("id", "other", expr("size + other_size AS sizes")).agg(
        count("*").alias("common")
    )
    pairs = pairs.selectExpr(
        "stack(2, id, other, other, id) AS (id, other)", "sizes", "common"
    )
    if mass_followers:
        cohorts = mass_followers.cohorts(followed.withColumnRenamed("src", "hub"))
        candidates = _add_common_mass_followers(pairs, cohorts, hot_keys).unionByName(
            _top_matches_by_cohort(cohorts, k, min_common)
        )
        pairs = candidates.filter(f"common >= {min_common}").groupBy(
            "id", "other", "sizes"
        )
        pairs = pairs.agg(F.max("common").alias("common"))

    scored = pairs.filter(f"common >= {min_common}").withColumn(
        "jaccard", expr("common / (sizes - common)")
    )
    top_matches = top_rows_per_key(scored, "id", k, desc("jaccard"), "other")
    return top_matches.selectExpr(
        "id", "position", "other AS similar_id", "common", "jaccard"
    )


def _add_common_mass_followers(
    pairs: DataFrame, cohorts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add shared mass followers to the ``common`` count of each pair found through regular followers."""
    enriched = hot_keys.lookup(pairs, cohorts.select("id", "marks"), "id", "left")
    enriched = hot_keys.lookup(
        enriched,
        cohorts.selectExpr("id AS other", "marks AS other_marks"),
        "other",
        "left",
    )
    common = col("common") + shared_hubs("marks", "other_marks")
    return enriched.select("id", "other", "sizes", common.alias("common"))


def _top_matches_by_cohort(cohorts: DataFrame, k: int, min_common: int) -> DataFrame:
    """Return each account's top matches by mass followers alone. Other common followers can only raise a score."""

    def jaccard(queries: pa.Table, entries: pa.Table, common: np.ndarray) -> np.ndarray:
        return common / (
            queries["size"].to_numpy()[:, None]
            + np.maximum(entries["size"].to_numpy() - common, 0)
        )

    # Accounts with the same cohort and size have the same matches, so query one representative per group.
    eligible = name_alike(
        cohorts.filter(f"size(marks) >= {min_common}"), "asker", "cohort", "size"
    )
    queries = eligible.filter("id = asker").selectExpr(
        "asker", "marks", "size", f"{k + 1}L AS depth", "0L AS spare"
    )
    scoring = Scoring(jaccard, {"size": F.min}, min_common)
    matches = best_partners(queries, eligible.withColumnRenamed("id", "other"), scoring)
    matches = lookup(
        matches, eligible.selectExpr("id AS other", "size AS other_size"), "other"
    )
    account_matches = lookup(
        eligible.select("id", "size", "asker"), matches, "asker"
    ).filter("id <> other")
    return account_matches.selectExpr(
        "id", "other", "size + other_size AS sizes", "common"
    )
