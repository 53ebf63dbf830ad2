"""Triangle enumeration that avoids generating two-hop paths through high-degree accounts.

Accounts are ordered by ascending degree, and each undirected edge is stored only at its lower-degree
endpoint. This bounds each adjacency list at about sqrt(2M) entries for M edges. Each triangle is found
once, by intersecting the lists of its two lower-degree vertices (Suri and Vassilvitskii, "Counting
Triangles and the Curse of the Last Reducer", 2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    collect_list,
    explode,
    expr,
    sort_array,
)

from edgeloom.functions.hashing import uniform
from edgeloom.operators.degrees import edge_endpoints
from edgeloom.operators.edges import ties
from edgeloom.plans.skew import broadcast_if_small, find_hot_keys
from edgeloom.plans.workspace import Workspace
from edgeloom.session import max_broadcast_rows

# Join strategies. The choice never affects the result.
#   auto                 let Spark choose
#   merge, shuffle_hash  use that type of shuffle join for every join
#   broadcast            close wedges by joining with the broadcast edges
#   adjacency            close wedges by intersecting with the broadcast adjacency lists
# The last two broadcast only when the measured count is small enough, and otherwise fall back to auto.
STRATEGIES = ("auto", "merge", "shuffle_hash", "broadcast", "adjacency")

# Any ordering finds all triangles, and an approximate degree ordering keeps the lists short. Degrees are
# therefore estimated from this fraction of the edges; accounts with too few hits are ordered by id alone.
ORDERING_SHARE = 1 / 12
MIN_SAMPLE_HITS = 4


class TriangleSearch:
    """Triangle queries over a graph's materialized adjacency lists.

    Results have a column for each direction of each edge, such as ``ab`` and ``ba``. It holds the SQL
    expression ``weight`` summed over the edges in that direction, or 0 if there are none.

    The lists are released with ``workspace``. Use ``build_persistent_search`` to read results after that.
    """

    def __init__(
        self,
        edges: DataFrame,
        workspace: Workspace,
        weight: str = "1",
        strategy: str = "auto",
    ) -> None:
        if strategy not in STRATEGIES:
            raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
        self._strategy = strategy
        self._hot = find_hot_keys(edges, "src", "dst")
        sampled_degrees = (
            edge_endpoints(
                edges.filter(uniform("src", "dst", seed=-1) < ORDERING_SHARE)
            )
            .groupBy("id")
            .count()
        )
        hubs, hub_count = workspace.store_counted(
            sampled_degrees.filter(f"count >= {MIN_SAMPLE_HITS}")
        )
        if strategy in ("broadcast", "adjacency"):
            hubs = broadcast_if_small(hubs, hub_count)
        self.lists, metrics = workspace.measure(
            self._list(ties(edges, weight), hubs),
            ties=expr("coalesce(sum(size(others)), 0)"),
            wedges=expr("coalesce(sum(size(others) * (size(others) - 1L) div 2), 0)"),
        )
        self.tie_count: int = metrics["ties"]
        # Number of wedges: pairs of neighbours that the search checks for a closing edge.
        self.wedge_count: int = metrics["wedges"]

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join on an account id, using this search's hot keys and join strategy."""
        if self._strategy in ("merge", "shuffle_hash"):
            lookup_df = lookup_df.hint(self._strategy)
        return self._hot.lookup(df, lookup_df, key, how)

    def ties(self) -> DataFrame:
        """Return each undirected edge once, as ``(a, b, ab, ba)``."""
        return self.lists.selectExpr(
            "id AS a", "inline(arrays_zip(others, sent, received)) AS (b, ab, ba)"
        )

    def corners(self) -> DataFrame:
        """Return each edge a-b with ``a_others``, the neighbours of ``a`` after ``b``, omitting edges with none."""
        exploded = self.lists.selectExpr(
            "*", "posexplode(slice(others, 1, size(others) - 1)) AS (place, b)"
        )
        tail_exprs = (
            f"slice({name}, place + 2, size(others)) AS a_{name}"
            for name in ("others", "sent", "received")
        )
        return exploded.selectExpr(
            "id AS a", "b", "sent[place] AS ab", "received[place] AS ba", *tail_exprs
        )

    def close(self, candidates: DataFrame) -> DataFrame:
        """Close wedges into triangles, with one row for each ``c`` in ``a_others`` that is also adjacent to ``b``."""
        base_cols = [name for name in candidates.columns if not name.startswith("a_")]
        if self._strategy == "broadcast" and self.tie_count <= max_broadcast_rows(
            candidates.sparkSession
        ):
            wedges = candidates.selectExpr(
                *base_cols,
                "inline(arrays_zip(a_others, a_sent, a_received)) AS (c, ac, ca)",
            )
            triangles = wedges.join(
                broadcast(self.ties().toDF("b", "c", "bc", "cb")), ["b", "c"]
            )
            return triangles.select(*base_cols, "c", "bc", "cb", "ca", "ac")
        adjacency = self.lists.toDF("b", "b_others", "b_sent", "b_received")
        if self._strategy == "adjacency":
            adjacency = broadcast_if_small(adjacency, self.tie_count)
        weights = (
            "b_sent[at_b] AS bc",
            "b_received[at_b] AS cb",
            "a_received[at_a] AS ca",
            "a_sent[at_a] AS ac",
        )
        return (
            self.lookup(candidates, adjacency, "b")
            .withColumn("c", explode(array_intersect("a_others", "b_others")))
            .selectExpr(
                "*",
                "array_position(a_others, c) - 1 AS at_a",
                "array_position(b_others, c) - 1 AS at_b",
            )
            .selectExpr(*base_cols, "c", *weights)
        )

    def triples(self) -> DataFrame:
        """Return each undirected triangle ``(a, b, c)`` once."""
        return self.close(self.corners())

    def cycles(self) -> DataFrame:
        """Return each cycle a->b->c->a of three distinct accounts once, as ``(a, b, c, ab, bc, ca)``."""
        both_directions = (
            "stack(2, b, c, ab, bc, ca, c, b, ac, cb, ba) AS (b, c, ab, bc, ca)"
        )
        return (
            self.close(self._through_corners())
            .selectExpr("a", both_directions)
            .filter("least(ab, bc, ca) > 0")
        )

    def _through_corners(self) -> DataFrame:
        """Return ``corners`` with ``a_others`` filtered to accounts with a directed path via ``a`` to or from ``b``."""
        exploded = self.lists.selectExpr(
            "*", "posexplode(slice(others, 1, size(others) - 1)) AS (place, b)"
        )
        is_path = "(sent[place] > 0 AND received[later] > 0) OR (received[place] > 0 AND sent[later] > 0)"
        path_indices = expr(
            f"filter(sequence(place + 1, size(others) - 1), later -> {is_path})"
        )
        exploded = exploded.withColumn("joined", path_indices).filter(
            "size(joined) > 0"
        )
        tail_exprs = (
            f"transform(joined, later -> {name}[later]) AS a_{name}"
            for name in ("others", "sent", "received")
        )
        return exploded.selectExpr(
            "id AS a", "b", "sent[place] AS ab", "received[place] AS ba", *tail_exprs
        )

    def _list(self, pairs: DataFrame, hubs: DataFrame) -> DataFrame:
        """Build ``(id, others, sent, received)``: each account's sorted higher-degree neighbours and edge weights."""
        for endpoint in ("low", "high"):
            pairs = self.lookup(
                pairs, hubs.toDF(endpoint, f"{endpoint}_seen"), endpoint, "left"
            )
        is_low_first = "low_seen <= high_seen"
        oriented = pairs.fillna(0, ["low_seen", "high_seen"]).selectExpr(
            f"if({is_low_first}, low, high) AS id",
            f"""struct(greatest(low_seen, high_seen) AS seen, if({is_low_first}, high, low) AS other,
                       if({is_low_first}, up, down) AS sent, if({is_low_first}, down, up) AS received) AS link""",
        )
        # Repartition first, because partial aggregation into lists would not reduce the shuffle size.
        adjacency = (
            oriented.repartition("id")
            .groupBy("id")
            .agg(sort_array(collect_list("link")).alias("links"))
        )
        return adjacency.selectExpr(
            "id",
            "links.other AS others",
            "links.sent AS sent",
            "links.received AS received",
        )


def build_persistent_search(edges: DataFrame) -> TriangleSearch:
    """Build a search whose adjacency lists persist in the shared directory, so large results can be read later."""
    with Workspace(edges.sparkSession, "triangle-search") as workspace:
        search = TriangleSearch(edges, workspace)
        workspace.keep(search.lists)
        return search
