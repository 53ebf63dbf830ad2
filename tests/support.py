"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
import random
import tempfile
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from edgeloom.plans.workspace import shared_folder
from edgeloom.sources.edge_files import EDGE_SCHEMA
from edgeloom.sources.literals import create_dataframe
from tests.awkward_tables import COLUMNS

Edge = tuple[int, int]


def create_edges_df(spark: SparkSession, edges: Iterable[Edge]) -> DataFrame:
    return create_dataframe(spark, list(edges), EDGE_SCHEMA)


def random_edges(seed: int, accounts: int, count: int) -> list[Edge]:
    """Generate a random multigraph with self-loops and in-degree skewed toward low ids."""
    rng = random.Random(seed)
    return [
        (rng.randrange(accounts), int(accounts * rng.random() ** 2))
        for _ in range(count)
    ]


def shuffled_chain(seed: int, first_id: int, length: int) -> list[Edge]:
    """Generate a path through ``length`` consecutive ids in random order."""
    ids = random.Random(seed).sample(range(first_id, first_id + length), length)
    return list(zip(ids, ids[1:]))


def read_crawled_edges(data_dir: str) -> list[Edge]:
    columns = pq.read_table(f"{data_dir}/follow_edges.parquet").drop_null().to_pydict()
    return list(zip(columns["follower_id"], columns["user_id"], strict=True))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict[Any, Any]:
    rows = df.select(key_col, value_col).collect()
    assert len(dict(rows)) == len(rows), f"{key_col} is not unique"
    return dict(rows)


def write_text_folder(folder: Path, lines: list[str]) -> str:
    """Write the lines across two part files in a new folder and return its path."""
    folder.mkdir(parents=True)
    for part in range(2):
        (folder / f"part-{part}.txt").write_text(
            "".join(f"{line}\n" for line in lines[part::2]), encoding="utf-8"
        )
    return str(folder)


def read_data_files(folder: Path) -> list[list[str]]:
    """Return the lines of each part file in a Spark output folder."""
    return [
        part.read_text(encoding="utf-8").split("\n")[:-1]
        for part in sorted(folder.glob("part-*"))
    ]


def read_output_lines(folder: Path) -> list[str]:
    return sorted(line for lines in read_data_files(folder) for line in lines)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """List the scratch tables and checkpoints in the shared folder."""
    return set(Path(shared_folder(spark).path).glob("*/*"))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle records its jobs write."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in collect_task_metrics(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its jobs read from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def count_written_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its jobs write to tables, including scratch tables."""
    return sum(
        task["Output Metrics"]["Records Written"]
        for task in collect_task_metrics(spark, action)
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its task metrics, captured in a temporary event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        metrics = (
            json.loads(line).get("Task Metrics")
            for line in Path(log_dir, "events").read_text().splitlines()
        )
        return list(filter(None, metrics))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in COLUMNS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats with ``rtol=1e-9``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    unsortable = pa.types.is_floating, pa.types.is_list
    order = [
        (field.name, "ascending")
        for field in actual.schema
        if not any(check(field.type) for check in unsortable)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for field in actual.schema:
        assert field.type.id == expected[field.name].type.id, field.name
        if pa.types.is_floating(field.type):
            assert (
                actual[field.name].null_count == expected[field.name].null_count
            ), field.name
            np.testing.assert_allclose(
                actual[field.name], expected[field.name], rtol=1e-9, err_msg=field.name
            )
        else:
            assert (
                actual[field.name].to_pylist() == expected[field.name].to_pylist()
            ), field.name
