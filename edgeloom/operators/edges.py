"""Edge table transformations: cleaning, filtering, reversing, weighting, diffing and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
)

from edgeloom.functions.hashing import hash_columns, uniform
from edgeloom.plans.partitioning import aggregate_evenly
from edgeloom.plans.skew import find_hot_keys


def as_edges(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Cast two id columns to bigint ``(src, dst)`` edges, dropping rows where either id is null."""
    return df.select(
        df[src].cast("bigint").alias("src"), df[dst].cast("bigint").alias("dst")
    ).dropna()


def distinct_edges(
    edges: DataFrame, count: int | None = None, bucket: Column | None = None
) -> DataFrame:
    """Deduplicate edges, keeping task size bounded regardless of table size.

    ``count`` and ``bucket`` are passed to ``aggregate_evenly``.
    """
    return aggregate_evenly(edges, ["src", "dst"], count=count, bucket=bucket)


def simple_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-follows."""
    return edges.filter("src <> dst").select("src", "dst").distinct()


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge with its row count as ``weight``."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving all other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(col("dst").alias("src"), col("src").alias("dst"), *other_cols)


def cap_ids(edges: DataFrame, max_id: int | None) -> DataFrame:
    """Keep edges whose ids are both strictly below ``max_id``, or all edges if it is ``None``."""
    if max_id is None:
        return edges
    return edges.filter((col("src") < max_id) & (col("dst") < max_id))


def accounts(edges: DataFrame) -> DataFrame:
    """Return the distinct ids that appear in ``src`` or ``dst``."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def ties(edges: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate edges into one ``(low, high, up, down)`` row per unordered pair, excluding self-follows.

    ``up`` sums the SQL expression ``weight`` over the edges from the lower id to the higher, and
    ``down`` over those in the other direction. Either may be 0.
    """
    return (
        edges.filter("src <> dst")
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg(
            expr(f"sum(if(src < dst, {weight}, 0)) AS up"),
            expr(f"sum(if(src > dst, {weight}, 0)) AS down"),
        )
    )


def to_bidirectional_edges(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand ``(low, high)`` pairs into edges in both directions, preserving ``extra_cols``."""
    return pairs.selectExpr("stack(2, low, high, high, low) AS (src, dst)", *extra_cols)


def neighbour_counts(pairs: DataFrame) -> DataFrame:
    """Return ``(id, degree)``, counting the ``(low, high)`` pairs that contain each account."""
    return (
        pairs.selectExpr("explode(array(low, high)) AS id")
        .groupBy("id")
        .agg(F.count("*").alias("degree"))
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Return ``(low_id, high_id)`` for pairs of different accounts that follow each other."""
    return (
        ties(edges)
        .filter("up > 0 AND down > 0")
        .selectExpr("low AS low_id", "high AS high_id")
    )


def follower_lists(edges: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Collect each account's followers into one ascending array: ``(id, neighbors)``.

    Arrays are partially aggregated before the shuffle, but each ends up as a single value, which Spark
    limits to 2 GB (about 250 million followers). ``follower_pages`` has no such limit.
    """
    followers = edges if keep_repeats else edges.select("src", "dst").distinct()
    grouped = followers.groupBy(col("dst").alias("id"))
    return grouped.agg(sort_array(collect_list("src")).alias("neighbors"))


def follower_pages(edges: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Split each account's distinct followers into pages of about ``page_size``: ``(id, page, neighbors)``.

    Followers are hash-partitioned into pages, so no task has to hold a popular account's entire list.
    """
    deduplicated = edges.select("src", "dst").distinct()
    page_counts = deduplicated.groupBy("dst").agg(
        ceil(F.count("*") / page_size).alias("pages")
    )
    with_page_counts = find_hot_keys(edges, "dst").lookup(
        deduplicated, page_counts.filter("pages > 1"), "dst", "left"
    )
    page = coalesce(pmod(hash_columns("src", seed=0), "pages"), lit(0))
    pages = with_page_counts.groupBy(col("dst").alias("id"), page.alias("page"))
    return pages.agg(sort_array(collect_list("src")).alias("neighbors"))


def sample_edges(edges: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of the distinct edges, each with its full ``weight``.

    Sampling hashes ``(src, dst)``, so duplicates are kept or dropped together, before the shuffle.
    """
    return weighted_edges(edges.filter(uniform("src", "dst", seed=seed) < fraction))


def crawl_diff(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, change)`` for follows ``added`` or ``removed`` between two crawls.

    A crawl may be incomplete, so only followers with an edge in both crawls are compared.
    """
    # ``crawls`` is a bitmask: 1 = old crawl, 2 = new crawl.
    tagged_edges = old_edges.withColumn("crawls", lit(1)).unionByName(
        new_edges.withColumn("crawls", lit(2))
    )
    crawl_mask = bit_or("crawls").alias("crawls")
    changed_edges = (
        tagged_edges.groupBy("src", "dst").agg(crawl_mask).filter("crawls <> 3")
    )
    common_sources = (
        tagged_edges.groupBy("src").agg(crawl_mask).filter("crawls = 3").select("src")
    )
    changes = find_hot_keys(tagged_edges, "src").lookup(
        changed_edges, common_sources, "src"
    )
    return changes.selectExpr(
        "src", "dst", "if(crawls = 1, 'removed', 'added') AS change"
    )
