"""Edge and follower count tables, updated incrementally from batches of follow events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from edgeloom.operators.degrees import follower_count
from edgeloom.operators.edges import distinct_edges
from edgeloom.operators.events import PAIR_STATE_SCHEMA, pair_states, valid_events
from edgeloom.operators.history import follow_periods
from edgeloom.sources.stored_table import VersionedTable

CRAWL_BATCH = "crawl"
PERIOD_SCHEMA = (
    "src bigint, dst bigint, period_no int, valid_from timestamp, valid_to timestamp"
)


def publish_follow_history(
    edges: DataFrame, events: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the table in ``folder`` with the result of ``follow_periods``."""
    return VersionedTable(edges.sparkSession, folder, PERIOD_SCHEMA).replace(
        follow_periods(edges, events)
    )


class EdgeTable:
    """The distinct edges of a crawl with all later events merged in.

    Each pair stores its latest event, with unfollows kept as tombstones. A late-arriving older event
    therefore never overwrites a newer one, and batch order and boundaries do not affect the result.
    """

    SCHEMA = f"{PAIR_STATE_SCHEMA}, in_crawl boolean"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.pairs = VersionedTable(
            spark, folder, self.SCHEMA, key=["src", "dst"], bucket_by=["src", "dst"]
        )

    def create(self, edges: DataFrame) -> None:
        """Run the initial load if not already done. Deduplication and bucketing share one shuffle."""
        edge_count = edges.count()
        deduped = distinct_edges(edges, edge_count, self.pairs.bucket_for(edge_count))
        crawled = deduped.selectExpr(
            "src", "dst", "true AS in_crawl", "true AS is_following"
        )
        initial_state = crawled.withColumns(
            {"changed_at": lit(None), "last_event_id": lit(None)}
        )
        self.pairs.merge(initial_state, CRAWL_BATCH, edge_count, dealt=True)

    def updates(self, events: DataFrame) -> DataFrame:
        """Return the rows to upsert for ``events``, each with its previous state as ``was_following``."""
        incoming = pair_states(events)
        stored = self.pairs.lookup(valid_events(events)).selectExpr(
            "src",
            "dst",
            "in_crawl",
            "is_following AS was_following",
            "struct(changed_at, last_event_id) AS stored",
        )
        is_newer = (
            "stored.changed_at IS NULL OR struct(changed_at, last_event_id) > stored"
        )
        joined = incoming.join(stored, ["src", "dst"], "left").fillna(
            False, ["in_crawl", "was_following"]
        )
        return joined.filter(is_newer).drop("stored")

    def merge_events(self, events: DataFrame, batch: str) -> None:
        """Insert, update and delete edges in one table version. A replay under any batch label is a no-op."""
        self.pairs.merge(self.updates(events), batch)

    def read(self) -> DataFrame:
        """Return the current edges as ``(src, dst, changed_at)``, with a null timestamp if never updated."""
        return (
            self.pairs.read().filter("is_following").select("src", "dst", "changed_at")
        )


class FollowerCountTable:
    """Distinct follower counts per account, with gains and losses since the crawl.

    An internal ``EdgeTable`` ensures that only events that change an edge's state affect a count, and
    only affected accounts are written. A batch is committed by one write to a write-ahead journal, from
    which both tables are then updated; a partially applied batch is completed before the next.
    """

    SCHEMA = "id bigint, followers_before bigint, gained bigint, lost bigint, followers bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._edges = EdgeTable(spark, f"{folder}/edges")
        self._counts = VersionedTable(
            spark, f"{folder}/counts", self.SCHEMA, key=["id"], bucket_by=["id"]
        )
        self._journal = VersionedTable(
            spark, f"{folder}/journal", f"{EdgeTable.SCHEMA}, was_following boolean"
        )

    def create(self, edges: DataFrame) -> None:
        """Write the initial counts if not already written."""
        self._edges.create(edges)
        counts = follower_count(self._edges.read())
        initial_counts = counts.selectExpr(
            "*", "followers AS followers_before", "0L AS gained", "0L AS lost"
        )
        self._counts.merge(initial_counts, CRAWL_BATCH)

    def merge_events(self, events: DataFrame, batch: str) -> None:
        """Apply a batch of events. Idempotent under any batch label, even after an interruption."""
        self._apply_journal()
        if not self._edges.pairs.has_batch(batch):
            self._journal.replace(self._edges.updates(events), batch)
            self._apply_journal()

    def read(self) -> DataFrame:
        """Return the counts for accounts that had a follower in the crawl or have one now."""
        return self._counts.read().filter("followers_before > 0 OR followers > 0")

    def _apply_journal(self) -> None:
        """Apply the last committed batch to any table missing it, updating the edge table last."""
        batch = self._journal.last_batch()
        if batch is None or self._edges.pairs.has_batch(batch):
            return
        updates = self._journal.read()
        edge_deltas = updates.selectExpr(
            "dst AS id", "in_crawl", "int(is_following) - int(was_following) AS step"
        )
        account_deltas = (
            edge_deltas.filter("step <> 0")
            .groupBy("id")
            .agg(
                expr("sum(if(in_crawl, 0, step)) AS gains"),
                expr("sum(if(in_crawl, -step, 0)) AS losses"),
            )
        )
        joined = account_deltas.join(
            self._counts.lookup(account_deltas), "id", "left"
        ).fillna(0)
        counts = joined.selectExpr(
            "id",
            "followers_before",
            "gained + gains AS gained",
            "lost + losses AS lost",
            "followers + gains - losses AS followers",
        )
        self._counts.merge(counts, batch)
        self._edges.pairs.merge(updates, batch, updates.count())
