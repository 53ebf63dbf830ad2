"""Tests for when PageRank reads its input edges directly and when it materializes them first."""

from __future__ import annotations

from itertools import islice

import pytest

from edgeloom.jobs.ranking import RankTable
from edgeloom.operators.pagerank import RankGraph
from edgeloom.plans.workspace import Workspace
from tests import brute_force
from tests.support import (
    create_edges_df,
    collect_as_dict,
    random_edges,
    count_written_rows,
)

EDGES = random_edges(seed=7, accounts=40, count=500)


@pytest.fixture
def stored(spark, tmp_path):
    create_edges_df(spark, [*EDGES, (None, 1), (1, None)]).write.parquet(
        str(tmp_path / "edges")
    )
    return spark.read.parquet(str(tmp_path / "edges"))


def test_publishing_ranks_does_not_copy_source_table(spark, stored, tmp_path):
    table = RankTable(spark, str(tmp_path / "ranks"))
    expected = next(islice(brute_force.pagerank_iterations(EDGES), 2, None))
    assert count_written_rows(
        spark, lambda: table.publish(stored, iterations=2)
    ) == len(expected)
    assert collect_as_dict(table.read(), "id", "rank") == pytest.approx(expected)
    assert stored.count() == len(EDGES) + 2


def test_shuffled_or_nondeterministic_edges_are_materialized_once(spark, stored):
    with Workspace(spark, "test") as workspace:
        assert count_written_rows(
            spark, lambda: RankGraph(stored.distinct(), workspace)
        ) == len(set(EDGES))
        assert (
            count_written_rows(
                spark, lambda: RankGraph(stored.filter("rand() < 0.9"), workspace)
            )
            > 0
        )
