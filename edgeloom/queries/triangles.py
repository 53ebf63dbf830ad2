"""Triangle queries on the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import triangles
from edgeloom.queries.sql import CLOSED_WALKS, DEGREES, FOLLOWS, SIMPLE_FOLLOWS
from edgeloom.sources import tables

# The three triangle counting modes, as aggregates over closed_walks.
AS_WALKS = "(coalesce(sum(ab * bc * ca), 0) // 3)::BIGINT"
WITHOUT_RETURNS = "(coalesce(sum(ab * bc * ca) FILTER (a <> c), 0) // 3)::BIGINT"
BY_SET_LOOKUP = "(coalesce(sum(ab), 0) // 3)::BIGINT"

WALK_TRIANGLES_SQL = (
    f"WITH {FOLLOWS}, {CLOSED_WALKS} SELECT {AS_WALKS} AS triangles FROM closed_walks"
)


def triangles_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles as closed walks, letting Spark choose the join strategy."""
    return triangles.triangle_count(
        tables.follows(spark, data_dir), mode="walks", strategy="auto"
    )


def triangles_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles as closed walks, broadcasting the degree table if it is within the broadcast limit."""
    return triangles.triangle_count(
        tables.follows(spark, data_dir), mode="walks", strategy="broadcast"
    )


def triangles_adjacency_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles as closed walks, broadcasting the adjacency lists if they are within the broadcast limit."""
    return triangles.triangle_count(
        tables.follows(spark, data_dir), mode="walks", strategy="adjacency"
    )


NO_RETURN_TRIANGLES_SQL = f"WITH {FOLLOWS}, {CLOSED_WALKS} SELECT {WITHOUT_RETURNS} AS triangles FROM closed_walks"


def triangles_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles using sort-merge joins, excluding two-hop paths that return to their source."""
    return triangles.triangle_count(
        tables.follows(spark, data_dir), mode="no_return", strategy="merge"
    )


def triangles_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles using shuffle hash joins, excluding two-hop paths that return to their source."""
    return triangles.triangle_count(
        tables.follows(spark, data_dir), mode="no_return", strategy="shuffle_hash"
    )


SET_LOOKUP_TRIANGLES_SQL = f"WITH {FOLLOWS}, {CLOSED_WALKS} SELECT {BY_SET_LOOKUP} AS triangles FROM closed_walks"


def triangles_adjacency_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by set lookup, broadcasting the adjacency lists if they are within the broadcast limit."""
    return triangles.triangle_count(
        tables.follows(spark, data_dir), mode="set_lookup", strategy="adjacency"
    )


ID_CAP_SWEEP_SQL = f"""
WITH {FOLLOWS}, {CLOSED_WALKS},
caps(cap, bound) AS (VALUES ('20000', 20000), ('50000', 50000), ('200000', 200000), ('none', 1::HUGEINT << 63))
SELECT cap,
       (SELECT count(*) FROM edges WHERE greatest(src, dst) < bound) AS edges,
       (SELECT count(*) FROM edges x JOIN edges y ON x.dst = y.src
        WHERE greatest(x.src, x.dst, y.dst) < bound) AS paths,
       {AS_WALKS} AS triangles_walks,
       {WITHOUT_RETURNS} AS triangles_no_return,
       {BY_SET_LOOKUP} AS triangles_set_lookup
FROM caps LEFT JOIN closed_walks ON greatest(a, b, c) < bound GROUP BY cap, bound"""


def id_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges, paths and triangles (in all three modes) at increasing id caps, up to the full graph."""
    return triangles.id_cap_sweep(tables.follows(spark, data_dir))


TRIANGLE_LIST_SQL = f"WITH {SIMPLE_FOLLOWS}, {CLOSED_WALKS} SELECT a, b, c FROM closed_walks WHERE a < b AND a < c"


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each directed triangle exactly once."""
    return triangles.triangle_list(tables.follows(spark, data_dir))


TRIANGLES_PER_ACCOUNT_SQL = f"""
WITH {SIMPLE_FOLLOWS}, {DEGREES},
through AS (
    SELECT x.dst AS id, count(*) AS open_or_closed, count(z.src) AS closed
    FROM edges x JOIN edges y ON x.dst = y.src AND x.src <> y.dst
    LEFT JOIN edges z ON z.src = y.dst AND z.dst = x.src GROUP BY 1)
SELECT id, coalesce(open_or_closed, 0) AS paths, coalesce(closed, 0) AS triangles, closed / open_or_closed AS closure
FROM degrees LEFT JOIN through USING (id)"""


def triangles_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's triangle count and the fraction of two-hop paths through it that form a triangle."""
    return triangles.triangles_per_account(tables.follows(spark, data_dir))


CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {SIMPLE_FOLLOWS}, links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
linked AS (
    SELECT x.src AS id, count(*) AS n
    FROM links x JOIN links y ON y.src = x.dst AND y.src < y.dst JOIN links z ON z.src = y.dst AND z.dst = x.src
    GROUP BY 1)
SELECT id, degree, coalesce(n, 0) AS linked_pairs, linked_pairs / nullif(degree * (degree - 1) / 2, 0) AS coefficient
FROM (SELECT src AS id, count(*) AS degree FROM links GROUP BY 1) LEFT JOIN linked USING (id)"""


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local clustering coefficient, treating the graph as undirected."""
    return triangles.clustering_coefficients(tables.follows(spark, data_dir))


# The flow column encodes edge direction: 1 from the lower id to the higher, -1 for the reverse and 0 if mutual.
CLOSED_TRIAD_CENSUS_SQL = f"""
WITH {SIMPLE_FOLLOWS},
links AS (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high, sum(if(src < dst, 1, -1)) AS flow
    FROM edges GROUP BY ALL),
triples AS (
    SELECT x.flow AS ab, y.flow AS bc, -z.flow AS ca, abs(ab) + abs(bc) + abs(ca) AS one_way,
           CASE 0 WHEN ab THEN ca WHEN bc THEN ab ELSE bc END AS from_third
    FROM links x JOIN links y ON y.low = x.high JOIN links z ON z.low = x.low AND z.high = y.high),
named AS (
    SELECT CASE WHEN one_way = 0 THEN 'all_mutual'
                WHEN one_way = 1 THEN 'two_mutual'
                WHEN one_way = 3 THEN if(abs(ab + bc + ca) = 3, 'cycle', 'transitive')
                WHEN ab + bc + ca <> 0 THEN 'relay'
                ELSE if(from_third = 1, 'follows_both', 'followed_by_both') END AS found
    FROM triples)
SELECT pattern, count(found) AS triads
FROM unnest({list(triangles.TRIAD_PATTERNS)}) patterns(pattern) LEFT JOIN named ON found = pattern
GROUP BY pattern"""


def closed_triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed triads by edge direction pattern, such as cyclic, transitive or mutual."""
    return triangles.closed_triad_census(tables.follows(spark, data_dir))
