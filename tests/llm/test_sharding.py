"""Tests for virtual slots, the versioned slot map and shard assignment."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from edgeloom.llm import queries
from edgeloom.llm.sharding import (
    SlotMapStore,
    build_manifest,
    place,
    rebalance,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan

DOCS = assign_doc_ids(
    [
        *(generate_prose(seed % 2900, seed % 2900 % 50) for seed in range(3000)),
        *EDGE_CASE_TEXTS,
    ]
)


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def collect_sharded_rows(spark, docs, store, shard_count, **options):
    manifest_df = build_manifest(
        with_conflicting_columns(
            create_documents_df(spark, docs), "size", "shard", "lane"
        )
    )
    return place(
        manifest_df, rebalance(manifest_df, store, shard_count, **options)
    ).collect()


def get_shard_loads(rows):
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    return loads


def assert_balanced(rows, shard_count):
    loads = get_shard_loads(rows)
    assert sorted(loads) == list(range(shard_count))
    assert max(loads.values()) <= 1.01 * min(loads.values())


def assert_contiguous_positions(pairs):
    positions_by_shard = defaultdict(list)
    for shard, position in pairs:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalance_limits_data_movement_and_retains_old_versions(spark, store):
    eight_shard_rows = collect_sharded_rows(spark, DOCS, store, 8)
    initial_map = store.read(1)
    assert sorted(collect_sharded_rows(spark, DOCS, store, 8)) == sorted(
        eight_shard_rows
    )

    nine_shard_rows = collect_sharded_rows(spark, DOCS, store, 9)
    previous_shards = {row.doc_id: row.shard for row in eight_shard_rows}
    moved_rows = [
        row for row in nine_shard_rows if row.shard != previous_shards[row.doc_id]
    ]
    assert (
        sum(row.size for row in moved_rows) <= 1.1 * get_shard_loads(nine_shard_rows)[8]
    )

    five_shard_rows = collect_sharded_rows(spark, DOCS, store, 5)
    for rows, shard_count in (
        (eight_shard_rows, 8),
        (nine_shard_rows, 9),
        (five_shard_rows, 5),
    ):
        assert_balanced(rows, shard_count)
        assert_contiguous_positions((row.shard, row.position) for row in rows)
        assert len({(row.text_key, row.shard) for row in rows}) == len(
            {text or "" for _, text in DOCS}
        )
    assert store.versions() == [1, 2, 3, 4] and store.read(1) == initial_map


def test_hot_key_duplicates_are_colocated_unless_spread_copies_is_set(strained, store):
    docs = (
        DOCS
        + assign_doc_ids([generate_prose(1, 25)] * 1500, 10_000)
        + [(None, "no id"), (7, "twice"), (7, "twice")]
    )
    colocated_rows = collect_sharded_rows(strained, docs, store, 8)
    assert len({(row.text_key, row.shard) for row in colocated_rows}) == len(
        {row.text_key for row in colocated_rows}
    )

    rows = collect_sharded_rows(strained, docs, store, 8, spread_copies=True)
    shards_per_text = Counter(
        text_key for text_key, _ in {(row.text_key, row.shard) for row in rows}
    )
    assert {
        text_key for text_key, count in shards_per_text.items() if count > 1
    } == store.read(2).spread
    assert len(rows) == len(docs) and len(store.read(2).spread) == 1
    assert_balanced(rows, 8)
    assert_contiguous_positions((row.shard, row.position) for row in rows)
    assert not rebalance(
        build_manifest(create_documents_df(strained, DOCS)),
        store,
        8,
        spread_copies=True,
    ).spread


def test_initial_map_assigns_largest_slots_to_least_loaded_shards_with_lowest_id_tiebreak(
    spark, store
):
    docs = assign_doc_ids(f"text {number}" for number in range(10, 70))
    slot_by_doc = {
        doc_id: xxhash.xxh64_intdigest(text.encode(), seed=42) % 32
        for doc_id, text in docs
    }
    slot_sizes = Counter(slot_by_doc.values())
    shard_by_slot = {0: 0, 1: 1, 2: 2}
    for slot in sorted(
        slot_sizes.keys() - shard_by_slot.keys(),
        key=lambda slot: (-slot_sizes[slot], slot),
    ):
        shard_by_slot[slot] = min(
            range(3),
            key=lambda shard: sum(
                slot_sizes[assigned_slot]
                for assigned_slot in shard_by_slot
                if shard_by_slot[assigned_slot] == shard
            ),
        )
    rows = collect_sharded_rows(spark, docs, store, 3, slots=32, tolerance=1.0)
    expected = {
        doc_id: (slot, shard_by_slot[slot]) for doc_id, slot in slot_by_doc.items()
    }
    assert {row.doc_id: (row.virtual_slot, row.shard) for row in rows} == expected


def test_oversized_record_gets_dedicated_shard(spark, store):
    loads = sorted(
        get_shard_loads(
            collect_sharded_rows(spark, [*DOCS, (-1, "x" * 2_000_000)], store, 8)
        ).values()
    )
    assert loads[-1] < 2_002_000 and loads[-2] <= 1.01 * loads[0]


def test_skips_partially_written_version(spark, store, tmp_path):
    assert collect_sharded_rows(spark, [], store, 3) == []
    (tmp_path / "maps" / "version-2").mkdir()
    assert (
        rebalance(build_manifest(create_documents_df(spark, DOCS)), store, 3).version
        == 3
    )
    assert store.versions() == [1, 3]


def test_written_shards_match_placement(spark, store, tmp_path):
    rows = collect_sharded_rows(spark, DOCS, store, 4)
    write_shards(
        with_conflicting_columns(create_documents_df(spark, DOCS), "shard"),
        store.read(1),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert_same_rows(written_df, [(*DOCS[row.doc_id], row.shard) for row in rows])


def test_report_is_balanced_and_plan_has_no_python_operators(spark, medium_dir):
    report_df = queries.shard_placement(spark, medium_dir)
    assert not any(
        node in physical_plan(report_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        report_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_balanced(report_df.collect(), 8)
    assert_contiguous_positions(report_df.select("shard", "slot").collect())
