"""Triangle counting jobs that read edge files. ``max_id`` is an exclusive upper bound on the ids used."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from edgeloom.functions.fields import first_field, second_field
from edgeloom.jobs.restarts import register_or_validate_run
from edgeloom.operators.edges import cap_ids
from edgeloom.operators.hop_lists import HopLists
from edgeloom.operators.paths import closing_edges
from edgeloom.operators.triangles import triangle_count
from edgeloom.plans.workspace import Workspace
from edgeloom.sources.count_files import write_total
from edgeloom.sources.edge_files import (
    read_edges,
    read_edges_csv,
    read_lines,
    write_edges,
)
from edgeloom.sources.filesystem import Folder
from edgeloom.sources.literals import create_dataframe

logger = logging.getLogger(__name__)

REPORT_LINE = "Triangle: %d"
# Gzip the closing edges for inputs with at least this many edges, as they are many times the size of the input.
COMPRESS_FROM_EDGES = 100_000


def triangles_no_return(
    spark: SparkSession,
    input_dir: str,
    on_error: str = "fail",
    max_id: int | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Print the triangle count for raw edge files, excluding paths that return to their start."""
    return _count(
        read_edges(spark, input_dir, on_error),
        max_id,
        "no_return",
        strategy,
        report=print,
    )


def triangles_closed_walks(
    spark: SparkSession,
    input_dir: str,
    on_error: str = "fail",
    max_id: int | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Print the triangle count for CSV edge files, based on closed walks of length three."""
    return _count(
        read_edges_csv(spark, input_dir, on_error),
        max_id,
        "walks",
        strategy,
        report=print,
    )


def triangles_set_lookup(
    spark: SparkSession,
    input_dir: str,
    on_error: str = "fail",
    max_id: int | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Log the triangle count for raw edge files, counting duplicates only for the edge being tested."""
    return _count(
        read_edges(spark, input_dir, on_error),
        max_id,
        "set_lookup",
        strategy,
        report=logger.info,
    )


def triangles_two_stage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    on_error: str = "fail",
    max_id: int | None = None,
) -> DataFrame:
    """Write candidate closing edges for two-hop paths to 'temp', then write the triangle count to 'final'.

    Return one row, ``(closing_edges, triangles)``. A rerun with the same edges and ``max_id`` reuses a
    completed first stage; a mismatch raises ``RunMismatchError``. Output size grows with the
    number of paths, so prefer the other triangle jobs unless you need the closing edges themselves.
    """
    output = Folder(spark, output_dir)
    temp, final = output / "temp", output / "final"
    with Workspace(spark, "two-stage-triangles") as workspace:
        edges, count = workspace.store_counted(
            cap_ids(read_edges(spark, input_dir, on_error), max_id)
        )
        register_or_validate_run(output, edges, max_id=max_id)
        if _prepare_stage_for_write(temp):
            write_edges(
                closing_edges(edges),
                temp.path,
                compression="gzip" if count >= COMPRESS_FROM_EDGES else "none",
            )
        result = _match(read_lines(spark, temp.path), edges, workspace)
    if _prepare_stage_for_write(final):
        write_total(result.select("triangles"), final.path, "csv")
    return result


def _count(
    edges: DataFrame,
    max_id: int | None,
    mode: str,
    strategy: str,
    report: Callable[[str], None],
) -> DataFrame:
    with Workspace(edges.sparkSession, "parsed-edges") as workspace:
        parsed = workspace.store(cap_ids(edges, max_id))
        total = triangle_count(parsed, mode=mode, strategy=strategy).first().triangles
    report(REPORT_LINE % total)
    return create_dataframe(workspace.spark, [(total,)], "triangles bigint")


def _match(
    candidate_lines: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count the candidate closing edges and match them against ``edges`` to count triangles.

    The job wrote these lines itself, so a plain cast is enough to parse them.
    """

    def build_adjacency_lists(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by("src", use_threads=False)
                .aggregate([("dst", "list")])
            )
            yield from pa.table(
                {"src": grouped["src"], "ends": grouped["dst_list"]}
            ).to_batches()

    def count_by_edge(df: DataFrame) -> DataFrame:
        counts = expr("count_if(is_line) AS lines"), expr(
            "count_if(NOT is_line) AS copies"
        )
        return df.groupBy("src", "dst").agg(*counts)

    # Reverse the candidates and edges so that both follow the path direction and are keyed by its start vertex.
    ids = (
        get_field(col("line_text")).cast("bigint")
        for get_field in (second_field, first_field)
    )
    candidates = (
        candidate_lines.select(*ids)
        .toDF("src", "dst")
        .mapInArrow(build_adjacency_lists, "src bigint, ends array<bigint>")
    )
    combined = candidates.withColumn("is_line", lit(True)).union(
        edges.selectExpr("dst", "array(src)", "false")
    )
    line_count, match_count = (
        HopLists(edges, workspace)
        .gather(combined, count_by_edge)
        .selectExpr("sum(lines)", "sum(lines * copies)")
        .first()
    )
    return create_dataframe(
        edges.sparkSession,
        [(line_count or 0, (match_count or 0) // 3)],
        "closing_edges bigint, triangles bigint",
    )


def _prepare_stage_for_write(stage: Folder) -> bool:
    """Return whether the stage needs to run, moving any partial output to a sibling folder for inspection."""
    if stage.is_complete():
        logger.info("Reusing the complete stage in %s", stage.path)
        return False
    if stage.exists():
        stage.move_to(
            Folder(stage.spark, f"{stage.path}.incomplete-{uuid.uuid4().hex[:8]}")
        )
    return True
