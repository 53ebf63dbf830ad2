"""Running counts over a stream of ``(src, dst)`` edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from edgeloom.operators.degrees import degrees, follower_count
from edgeloom.operators.edges import as_edges, simple_edges
from edgeloom.operators.events import triangle_changes
from edgeloom.plans.workspace import Workspace
from edgeloom.sources.edge_files import EDGE_SCHEMA
from edgeloom.sources.literals import create_dataframe
from edgeloom.sources.stored_table import VersionedTable
from edgeloom.streaming.job import StreamJob


class FollowerCountStream(StreamJob):
    """Maintains ``(id, followers)``. Each batch upserts only the accounts whose counts changed."""

    SCHEMA = "id bigint, followers bigint"
    KEY = ("id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return follower_count(as_edges(stream))


class RunningTotalStream(StreamJob):
    """Appends running totals of ``edges`` and ``MEASURE`` to the ``totals`` table after each batch."""

    MEASURE: str
    OUTPUT_MODE = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._totals_schema = f"edges bigint, {self.MEASURE} bigint"
        self.totals = VersionedTable(spark, f"{folder}/totals", self._totals_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return as_edges(stream)

    def result(self) -> DataFrame:
        """Return the latest totals. Edges are append-only, so each column's maximum is its latest value."""
        history = self.totals.read()
        return history.selectExpr(
            *(f"coalesce(max({name}), 0) AS {name}" for name in history.columns)
        )

    def add_to_totals(self, edge_delta: int, measure_delta: int, batch: str) -> None:
        previous_edges, previous_measure = self.result().first()
        totals = (previous_edges + edge_delta, previous_measure + measure_delta)
        self.totals.merge(
            create_dataframe(self.spark, [totals], self._totals_schema), batch
        )


class PathCountStream(RunningTotalStream):
    """Incrementally updates ``(edges, paths)`` from the degrees of the accounts affected by each batch."""

    SCHEMA = "id bigint, in_degree bigint, out_degree bigint"
    KEY = BUCKET_BY = ("id",)
    MEASURE = "paths"

    def write(self, batch_df: DataFrame, batch: str) -> None:
        with Workspace(self.spark, "path-stream") as workspace:
            degree_deltas = workspace.store(degrees(batch_df))
            previous_degrees = self.table.lookup(degree_deltas).toDF(
                "id", "in_before", "out_before"
            )
            joined_df = degree_deltas.join(previous_degrees, "id", "left").fillna(0)
            updated_degrees = joined_df.withColumns(
                {
                    "in_degree": expr("in_degree + in_before"),
                    "out_degree": expr("out_degree + out_before"),
                }
            )
            updates_df, metrics = workspace.measure(
                updated_degrees,
                edges=expr("coalesce(sum(out_degree - out_before), 0)"),
                paths=expr(
                    "coalesce(sum(in_degree * out_degree - in_before * out_before), 0)"
                ),
            )
            self.add_to_totals(metrics["edges"], metrics["paths"], batch)
            self.table.merge(updates_df, batch)


class TriangleCountStream(RunningTotalStream):
    """Maintains distinct ``(edges, triangles)`` counts, searching only the neighborhood of each batch's new edges.

    Edges are stored twice, bucketed by ``src`` and by ``dst``, so a batch reads only the buckets for its accounts.
    """

    SCHEMA = EDGE_SCHEMA
    BUCKET_BY = ("src",)
    MEASURE = "triangles"
    # A batch this large relative to the stored edges is adjacent to most of them, so lookups do not beat a full scan.
    WIDE_BATCH_SHARE = 1 / 4

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._incoming = VersionedTable(
            spark, f"{folder}/incoming", EDGE_SCHEMA, bucket_by=["dst"]
        )

    def write(self, batch_df: DataFrame, batch: str) -> None:
        with Workspace(self.spark, "triangle-stream") as workspace:
            edges = workspace.store(simple_edges(batch_df))
            new_df, new_count = workspace.store_counted(
                edges.join(self.table.lookup(edges), ["src", "dst"], "left_anti")
            )
            if new_count >= self.WIDE_BATCH_SHARE * self.result().first().edges:
                existing_df = self.table.read()
            else:
                outgoing_df = self.table.lookup(new_df.selectExpr("dst AS src"))
                existing_df = outgoing_df.union(
                    self._incoming.lookup(new_df.selectExpr("src AS dst"))
                ).distinct()
            changes = existing_df.withColumn("before", lit(True)).unionByName(
                new_df.withColumn("before", lit(False))
            )
            triangle_delta = triangle_changes(
                changes.withColumn("after", lit(True))
            ).first()
            self.add_to_totals(new_count, triangle_delta.created, batch)
            self._incoming.merge(new_df, batch)
            self.table.merge(new_df, batch)
