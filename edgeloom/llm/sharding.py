"""Partition documents into shards of near-equal byte size using a fixed set of virtual slots.

Each record's text hashes to one of thousands of virtual slots, and a persisted, versioned map assigns
each slot to a shard. Rebalancing updates the map, so only records in reassigned slots move.
Identical texts share a slot, and therefore a shard, regardless of their count. If a text's duplicates
exceed the target shard size, the shards will be skewed unless the caller opts to salt that text by id.

All per-record logic uses Spark column expressions. Only the map, which has one row per slot
regardless of corpus size, is modified in Python.

Null text is sized and hashed as an empty string, and texts are never truncated. Null ids and
duplicate rows get no special treatment. Empty input produces a map but no rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    get,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from edgeloom.plans.skew import broadcast_if_small
from edgeloom.sources.filesystem import Folder, write_folder

VIRTUAL_SLOTS = 4096
# Number of sub-partitions (lanes) per shard, each numbered independently when assigning positions.
LANES = 1024


@dataclass(frozen=True)
class SlotMap:
    """Maps each virtual slot to shard ``shards[slot]``. Records whose ``text_key`` is in ``spread`` are salted by id."""

    version: int
    shard_count: int
    shards: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    def virtual_slot(self, text_key: Column) -> Column:
        default_slot = pmod(text_key, len(self.shards))
        salted_slot = pmod(xxhash64(text_key, "doc_id"), len(self.shards))
        return (
            when(text_key.isin(sorted(self.spread)), salted_slot)
            .otherwise(default_slot)
            .cast("int")
        )

    def shard(self, virtual_slot: Column) -> Column:
        return get(_array_literal(self.shards, "int"), virtual_slot)


@dataclass(frozen=True)
class SlotMapStore:
    """Stores each slot map version as a small Parquet table under ``path``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the fully written versions, oldest first."""
        return sorted(
            map(_parse_version, Folder(self.spark, self.path).complete_children())
        )

    def read(self, version: int) -> SlotMap:
        rows = sorted(
            self.spark.read.parquet(f"{self.path}/version-{version}").collect()
        )
        salted_keys = frozenset(key for row in rows for key in row.spread)
        return SlotMap(
            version, rows[0].shard_count, tuple(row.shard for row in rows), salted_keys
        )

    def add(self, slot_map: SlotMap, slot_bytes: Sequence[int]) -> SlotMap:
        """Persist a map and the slot sizes it was balanced for, under a version number no earlier write has used."""
        version = 1 + max(
            map(_parse_version, Folder(self.spark, self.path).children("version-*")),
            default=0,
        )
        slots = posexplode(_array_literal(slot_map.shards, "int")).alias(
            "virtual_slot", "shard"
        )
        df = self.spark.range(1, numPartitions=1).select(slots)
        salted_keys = _array_literal(sorted(slot_map.spread), "bigint")
        df = df.withColumns(
            {
                "bytes": get(_array_literal(slot_bytes, "bigint"), "virtual_slot"),
                "spread": F.filter(
                    salted_keys,
                    lambda key: pmod(key, len(slot_map.shards)) == col("virtual_slot"),
                ),
                "shard_count": lit(slot_map.shard_count),
            }
        )
        write_folder(df, f"{self.path}/version-{version}", "parquet")
        return replace(slot_map, version=version)


def build_manifest(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, text_key)``, where size is the UTF-8 length plus one separator byte."""
    data = coalesce("text", lit("")).cast("binary")
    size = (length(data).cast("bigint") + 1).alias("size")
    return docs.select(
        "doc_id", size, crc32(data).alias("text_crc32"), _text_key().alias("text_key")
    )


def rebalance(
    records: DataFrame,
    store: SlotMapStore,
    shard_count: int,
    tolerance: float = 0.001,
    slots: int = VIRTUAL_SLOTS,
    spread_copies: bool = False,
) -> SlotMap:
    """Rebalance the latest map for ``records`` (from ``build_manifest``) and persist it as the next version.

    Slots are reassigned until shard sizes differ by at most ``tolerance`` times their mean, or no move
    improves the balance. Ties go to the lowest shard or slot index. ``slots`` applies only to the first
    version. With ``spread_copies``, texts whose duplicates exceed the mean shard size are salted across
    all slots. There are fewer than ``shard_count`` such texts, and no other text is affected.
    """
    versions = store.versions()
    latest = (
        store.read(versions[-1])
        if versions
        else SlotMap(0, shard_count, tuple(range(slots)))
    )
    if not 0 < shard_count <= len(latest.shards):
        raise ValueError(f"shard_count must be from 1 to {len(latest.shards)}")
    latest = replace(
        latest,
        spread=(
            _find_oversized_text_keys(records, shard_count)
            if spread_copies
            else frozenset()
        ),
    )
    slot_bytes = _slot_bytes(records, latest)
    shards = _rebalance_slots(latest.shards, slot_bytes, shard_count, tolerance)
    return store.add(
        replace(latest, shard_count=shard_count, shards=shards), slot_bytes
    )


def place(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` per shard to ``build_manifest`` rows.

    The order within a shard is pseudo-random but deterministic. To avoid processing a whole shard in one
    task, each lane (sub-partition) is numbered independently and offset by the row count of the
    preceding lanes. ``records`` is read twice.
    """
    with_slots = records.withColumn(
        "virtual_slot", slot_map.virtual_slot(col("text_key"))
    )
    lane = pmod(xxhash64("doc_id", "text_key"), LANES)
    assigned = with_slots.withColumns(
        {"shard": slot_map.shard(col("virtual_slot")), "lane": lane}
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets = (
        assigned.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", lane_offset.alias("before"))
    )
    lane_position = (
        row_number().over(
            Window.partitionBy("shard", "lane").orderBy("doc_id", "text_key")
        )
        - 1
    )
    with_offsets = assigned.join(
        broadcast_if_small(offsets, slot_map.shard_count * LANES), ["shard", "lane"]
    )
    return with_offsets.select(
        *records.columns,
        "virtual_slot",
        "shard",
        (col("before") + lane_position).alias("position"),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents as Parquet to a new directory, with one ``shard=N`` partition per shard."""
    sharded = docs.withColumn(
        "shard", slot_map.shard(slot_map.virtual_slot(_text_key()))
    )
    write_folder(
        sharded.hint("rebalance", "shard"), path, "parquet", partition_by=["shard"]
    )


def _text_key() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array as a single constant in the query plan instead of one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _parse_version(folder_name: str) -> int:
    return int(folder_name.removeprefix("version-"))


def _find_oversized_text_keys(records: DataFrame, shard_count: int) -> frozenset[int]:
    text_sizes = records.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    oversized = text_sizes.filter(
        col("bytes") > records.select(F.sum("size") / shard_count).scalar()
    )
    return frozenset(row.text_key for row in oversized.collect())


def _slot_bytes(records: DataFrame, slot_map: SlotMap) -> list[int]:
    bytes_by_slot = dict(
        records.groupBy(slot_map.virtual_slot(col("text_key")))
        .agg(F.sum("size"))
        .collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.shards))]


def _rebalance_slots(
    shards: Sequence[int], sizes: Sequence[int], shard_count: int, tolerance: float
) -> tuple[int, ...]:
    """Reassign slots from removed shards to the least-loaded ones, largest first, then balance the loads."""
    slots_by_shard: list[set[int]] = [set() for _ in range(shard_count)]
    loads = [0] * shard_count

    def find_least_loaded_shard() -> int:
        return min(range(shard_count), key=loads.__getitem__)

    for slot in sorted(
        range(len(shards)), key=lambda slot: (shards[slot] >= shard_count, -sizes[slot])
    ):
        shard = (
            shards[slot]
            if shards[slot] < shard_count
            else find_least_loaded_shard() if sizes[slot] else slot % shard_count
        )
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]

    mean_load = sum(loads) / shard_count
    while max(loads) - min(loads) > tolerance * mean_load:
        target = find_least_loaded_shard()
        for source in sorted(range(shard_count), key=loads.__getitem__, reverse=True):
            if candidates := [
                slot
                for slot in slots_by_shard[source]
                if 0 < sizes[slot] < loads[source] - loads[target]
            ]:
                break
        else:
            break
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        _, slot = min((abs(sizes[slot] - ideal_size), slot) for slot in candidates)
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return tuple(shard_by_slot[slot] for slot in range(len(shards)))
