"""Tests for versioned Parquet tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from edgeloom.session import BUCKET_ROWS
from edgeloom.sources.filesystem import Folder, UnusablePathError
from edgeloom.sources.literals import create_dataframe
from edgeloom.sources.stored_table import VersionedTable
from tests.support import collect_sorted_tuples

SCHEMA = "id bigint, name string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, SCHEMA)


def test_unwritten_table_is_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, key=["id"])
    assert not table.exists()
    assert table.read().collect() == []
    assert table.read().columns == ["id", "name"]


def test_unkeyed_table_appends_each_batch_once(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for batch_id in ("one", "two", "one"):
        table.merge(rows((1, batch_id)), batch_id)
    assert collect_sorted_tuples(table.read()) == [(1, "one"), (1, "two")]


def test_unkeyed_table_is_compacted_without_data_loss(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, max_changes=3)
    for i in range(1, 20):
        table.merge(rows((i, "row")), f"batch-{i}")
        table.merge(rows((0, "replayed")), "batch-1")
        assert collect_sorted_tuples(table.read()) == [
            (j, "row") for j in range(1, i + 1)
        ]
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 5


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(UnusablePathError):
        VersionedTable(spark, str(tmp_path / "crawl[1]"), SCHEMA)


def test_merge_replaces_all_rows_for_matching_keys_across_snapshots(
    spark, rows, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=["id"], max_changes=2)
    table.merge(rows((1, "a"), (1, "b"), (2, "c")), "start")
    for i in range(4):
        table.merge(rows((1, f"x{i}"), (1, f"y{i}"), (10 + i, "new")), f"batch-{i}")
        inserted_rows = [(10 + j, "new") for j in range(i + 1)]
        assert collect_sorted_tuples(table.read()) == [
            (1, f"x{i}"),
            (1, f"y{i}"),
            (2, "c"),
            *inserted_rows,
        ]
    assert len(list(tmp_path.glob("*.snapshot.*"))) == 1
    table.merge(rows((2, "replayed")), "start")
    assert collect_sorted_tuples(
        table.lookup(rows((1, None), (2, None), (3, None)))
    ) == [(1, "x3"), (1, "y3"), (2, "c")]


def test_replace_does_not_affect_existing_readers(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    old_snapshot = table.replace(rows((1, "old")))
    table.replace(rows((2, "new")))
    assert collect_sorted_tuples(table.read()) == [(2, "new")]
    assert collect_sorted_tuples(old_snapshot) == [(1, "old")]


def test_failed_and_partial_writes_are_not_visible(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=["id"])
    table.replace(rows((1, "old")))
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(
            spark.range(3).selectExpr("id", "string(raise_error('stopped')) AS name"),
            "next",
        )
    table.merge(rows((1, "half")), "next")
    next(tmp_path.glob("*.next.*/_SUCCESS")).unlink()
    assert collect_sorted_tuples(table.read()) == [(1, "old")]
    table.merge(rows((1, "whole")), "next")
    assert collect_sorted_tuples(table.read()) == [(1, "whole")]


def test_rejects_path_traversal_in_batch_label(spark, rows, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, str(tmp_path), SCHEMA).merge(
            rows((1, "a")), "../elsewhere"
        )


@pytest.fixture
def bucketing(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS, "100")
    return session


def test_lookup_prunes_buckets_in_versions_of_any_size(bucketing, tmp_path):
    table = VersionedTable(
        bucketing, str(tmp_path), SCHEMA, key=["id"], bucket_by=["id"]
    )
    for name, num_rows in {"old": 3000, "newer": 300, "newest": 3}.items():
        table.merge(
            bucketing.range(num_rows).selectExpr("id", f"'{name}' AS name"), name
        )
    matched_df = table.lookup(
        create_dataframe(bucketing, [(1,), (100,), (1000,), (-1,)], "id int")
    )
    assert collect_sorted_tuples(matched_df) == [
        (1, "newest"),
        (100, "newer"),
        (1000, "old"),
    ]
    assert bucketing.read.parquet(*matched_df.inputFiles()).count() < 800
    assert collect_sorted_tuples(table.read().groupBy("name").count()) == [
        ("newer", 297),
        ("newest", 3),
        ("old", 2700),
    ]


def test_lookup_handles_empty_buckets_caused_by_hot_key(bucketing, tmp_path):
    table = VersionedTable(bucketing, str(tmp_path), SCHEMA, bucket_by=["id"])
    table.merge(
        bucketing.range(500).selectExpr("7L AS id", "string(id) AS name"), "hot"
    )
    assert table.lookup(bucketing.range(50)).count() == 500
    assert collect_sorted_tuples(
        table.lookup(create_dataframe(bucketing, [("3",)], "name string"))
    ) == [(7, "3")]


def test_small_batches_do_not_rewrite_large_version_or_list_old_versions(
    spark, rows, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=["id"], max_changes=2)
    listed = []
    original = Folder._matches
    initial_files = table.replace(
        spark.range(1000).selectExpr("id", "'old' AS name")
    ).inputFiles()
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda *args: listed.extend(matches := original(*args)) or matches,
    )
    for i in range(6):
        table.merge(rows((i, "new")), f"batch-{i}")
    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, key=["id"])
    assert set(initial_files) <= set(reopened.read().inputFiles())
    assert collect_sorted_tuples(reopened.read().groupBy("name").count()) == [
        ("new", 6),
        ("old", 994),
    ]
    assert reopened.has_batch("batch-0") and len(listed) == 1


@pytest.mark.parametrize(
    "damage", [Path.unlink, lambda entry: entry.write_text('[{"folder": "00')]
)
def test_version_with_missing_or_truncated_manifest_entry_is_ignored(
    spark, rows, tmp_path, damage
):
    for batch_id in ("one", "two"):
        VersionedTable(spark, str(tmp_path), SCHEMA).merge(
            rows((1, batch_id)), batch_id
        )
    next(tmp_path.glob("_manifest/.*2.json.crc")).unlink()
    damage(next(tmp_path.glob("_manifest/*2.json")))
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.merge(rows((1, "three")), "three")
    assert collect_sorted_tuples(table.read()) == [
        (1, "one"),
        (1, "three"),
    ] and not table.has_batch("two")


@pytest.mark.parametrize(
    ("key", "kinds", "names"),
    [
        (["id"], ["changes", "snapshot", "changes"], ["b3"]),
        ([], ["changes", "snapshot", "changes"], ["b2", "b3"]),
        ([], ["changes", "changes", "since-0000000002"], ["b1", "b3"]),
    ],
)
def test_table_without_manifest_preserves_rows_and_batch_history(
    spark, rows, tmp_path, key, kinds, names
):
    for version, kind in enumerate(kinds, 1):
        rows((1, f"b{version}")).write.parquet(
            str(tmp_path / f"{version:010d}.{kind}.b{version}.0123abcd")
        )
    (tmp_path / "0000000004.snapshot.stopped.0123abcd").mkdir()
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key, bucket_by=["id"])
    initial_rows = [(1, name) for name in names]
    assert (
        collect_sorted_tuples(table.read()) == initial_rows
        and table.last_batch() == "b3"
    )
    for batch_id in ("b1", "stopped", "b2"):
        table.merge(rows((2, batch_id)), batch_id)
    assert collect_sorted_tuples(
        VersionedTable(spark, str(tmp_path), SCHEMA, key).read()
    ) == [*initial_rows, (2, "stopped")]


def test_first_version_without_manifest_entry_is_ignored(spark, rows, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).merge(rows((1, "one")), "one")
    next(tmp_path.glob("_manifest/*1.json")).unlink()
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and not table.has_batch("one")
