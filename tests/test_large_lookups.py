"""Tests for lookups whose key count exceeds the broadcast threshold."""

from __future__ import annotations

from edgeloom.session import BROADCAST_ROWS
from edgeloom.sources.stored_table import VersionedTable
from tests.support import count_shuffled_rows, collect_sorted_tuples


def test_unmatched_rows_are_not_shuffled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = VersionedTable(
        session, str(tmp_path), "src bigint, dst bigint", key=["src", "dst"]
    )
    actual = []
    table.merge(session.range(6000).selectExpr("id AS src", "id % 10 AS dst"), "crawl")
    keys_df = session.range(-20, 100).selectExpr(
        "int(nullif(id, -1)) AS src", "int(id % 10) AS dst"
    )
    assert (
        count_shuffled_rows(
            session,
            lambda: actual.extend(
                collect_sorted_tuples(table.lookup(keys_df.union(keys_df)))
            ),
        )
        < 1500
    )
    assert actual == [(src, src % 10) for src in range(100)]
