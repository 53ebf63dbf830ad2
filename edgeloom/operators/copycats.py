"""Find accounts with near-duplicate followee sets. Duplicate edges and self-follows are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, xxhash64

from edgeloom.functions.vectors import vector
from edgeloom.operators.edges import simple_edges
from edgeloom.plans.skew import fan_out_join, lookup
from edgeloom.plans.workspace import Workspace


def copycat_accounts(
    edges: DataFrame,
    threshold: float = 0.8,
    min_followees: int = 10,
    bands: int = 18,
    bins: int = 5,
) -> DataFrame:
    """Return ``(low_id, high_id, jaccard)`` for pairs whose followee sets have Jaccard similarity >= ``threshold``.

    Identical sets are deduplicated first, so those pairs are never missed and a large group of duplicates
    is searched only once. Other candidates come from MinHash LSH and are verified exactly: there are no
    false positives, and with the defaults the false negative rate at a similarity of 0.8 is below 1%.
    Followee sets are never collected into a single row.
    """
    with Workspace(edges.sparkSession, "copycats") as work:
        follows = work.store(simple_edges(edges))
        members = work.keep(
            work.store(_group_identical_sets(follows, min_followees, work))
        )
        leader_edges = work.store(
            lookup(
                follows,
                members.filter("id = leader").selectExpr("id AS src", "size"),
                "src",
            )
        )
        buckets = work.checkpoint(_assign_lsh_buckets(leader_edges, bands, bins))
        candidates = work.store(_find_candidate_pairs(buckets, threshold))
        near_matches = _compute_jaccard(candidates, leader_edges).filter(
            col("jaccard") >= threshold
        )
        exact_matches = members.filter("id <> leader").selectExpr(
            "leader AS src", "leader AS other", "1D AS jaccard"
        )
        matches = work.keep(
            work.store(near_matches.unionByName(exact_matches.distinct()))
        )

    src_expanded = fan_out_join(
        matches, members.selectExpr("leader AS src", "id AS one_id"), "src"
    )
    pairs = fan_out_join(
        src_expanded, members.selectExpr("leader AS other", "id AS other_id"), "other"
    )
    return pairs.filter("src <> other OR one_id < other_id").selectExpr(
        "least(one_id, other_id) AS low_id",
        "greatest(one_id, other_id) AS high_id",
        "jaccard",
    )


def _group_identical_sets(
    follows: DataFrame, min_followees: int, work: Workspace
) -> DataFrame:
    """Return ``(id, leader, size)``, where ``leader`` is the minimum id with the same 128-bit set fingerprint."""
    fingerprints = follows.groupBy(col("src").alias("id")).agg(
        count("*").alias("size"),
        expr("bit_xor(xxhash64(1, dst)) AS fingerprint"),
        expr("bit_xor(xxhash64(2, dst)) AS checksum"),
    )
    fingerprints = work.store(fingerprints.filter(f"size >= {min_followees}"))
    leaders = fingerprints.groupBy(
        "fingerprint", col("checksum").alias("expected")
    ).agg(F.min("id").alias("leader"))
    return (
        lookup(fingerprints, leaders, "fingerprint")
        .filter("checksum = expected")
        .select("id", "leader", "size")
    )


def _assign_lsh_buckets(follows: DataFrame, bands: int, bins: int) -> DataFrame:
    """Return one ``(bucket, src, size)`` row per account and band.

    For each band, a single hash function partitions the followees into bins and the minimum hash per
    bin is kept (one-permutation hashing; Li, Owen and Zhang, 2012). A followee falls into only one bin,
    so sharing one popular followee is not enough to cause a bucket collision.
    """
    hashed = follows.selectExpr(
        "src",
        "size",
        *(f"xxhash64({band}, dst) AS hash_{band}" for band in range(bands)),
    )
    minhash_exprs = (
        vector(f"min(if(pmod(hash_{band}, {bins}) = {{i}}, hash_{band}, NULL))", bins)
        for band in range(bands)
    )
    signatures = hashed.groupBy("src", "size").agg(
        array(*(xxhash64(expr(sql)) for sql in minhash_exprs)).alias("bands")
    )
    return signatures.selectExpr("explode(bands) AS bucket", "src", "size")


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(src, other, sizes)`` for pairs that share a bucket and have a set size ratio >= ``threshold``."""
    collisions = fan_out_join(
        buckets, buckets.toDF("bucket", "other", "other_size"), "bucket"
    ).filter("src < other")
    candidates = collisions.filter(
        expr("least(size, other_size) / greatest(size, other_size)") >= threshold
    )
    return candidates.selectExpr(
        "src", "other", "size + other_size AS sizes"
    ).distinct()


def _compute_jaccard(candidates: DataFrame, follows: DataFrame) -> DataFrame:
    """Return ``(src, other, jaccard)``, using a semi join to intersect the two followee sets."""
    src_followees = fan_out_join(candidates, follows.select("src", "dst"), "src")
    intersection = src_followees.join(
        follows.selectExpr("src AS other", "dst"), ["other", "dst"], "left_semi"
    )
    return (
        intersection.groupBy("src", "other", "sizes")
        .agg(expr("count(*) / (sizes - count(*)) AS jaccard"))
        .drop("sizes")
    )
