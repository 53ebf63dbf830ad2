"""Semi join of a large table against a smaller key set that minimizes shuffling of unmatched rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from edgeloom.plans.partitioning import aggregate_evenly
from edgeloom.session import max_broadcast_rows

BITS_PER_KEY = 3
# Keys per 64-bit word. These give false positive rates of about 1% and one third, respectively.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 24


def matching_rows(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Semi join ``rows`` on all columns of ``keys``, which has ``count`` rows and may contain duplicates.

    If there are too many keys to broadcast but their Bloom filter is small enough, the filter is broadcast
    instead to drop most unmatched rows before the shuffle. An exact join follows.
    """
    broadcast_limit = max_broadcast_rows(rows.sparkSession)
    if count <= broadcast_limit:
        return rows.join(broadcast(keys.distinct()), keys.columns, "left_semi")
    keys = keys.select(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    if count <= broadcast_limit * MAX_KEYS_PER_WORD:
        key_hash = xxhash64(*keys.columns)
        word_index = pmod(key_hash, min(broadcast_limit, count // KEYS_PER_WORD + 1))
        bit_positions = (
            pmod(F.hash(key_hash, lit(seed)), 64) for seed in range(BITS_PER_KEY)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(key_mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(key_mask) == key_mask
        )
        rows = rows.join(broadcast(bloom_filter), might_contain, "left_semi")
    # An inner join on deduplicated keys replaces a semi join, which Spark would repeat for each branch of a union.
    return rows.join(
        aggregate_evenly(keys, keys.columns, count=count), keys.columns
    ).select(*rows.columns)
