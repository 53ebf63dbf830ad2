"""Salted joins for skewed data, where a few hot keys hold a large share of the rows.

A hot key's rows are distributed across several salts on one side of the join and replicated to
every salt on the other. Salts are hashes of row contents, so they are stable across task retries.
Hot key detection affects only the query plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from edgeloom.plans.introspection import estimated_bytes
from edgeloom.session import max_broadcast_rows, hot_key_rows, shuffle_partitions

SALT = "_salt"

# At most this many keys are salted, or one per partition if that is more. Any other key then has
# fewer rows than an average partition.
MAX_HOT_KEYS = 2000
# The smallest hot key gets this many salts, and no key gets more than this many per partition.
SALT_FACTOR = 8
# Keys are counted on a sample sized so that the smallest hot key is expected to appear this many times.
HOT_KEY_SAMPLE_HITS = 500
# Expected sample count for the larger side of the smallest hot key in a many-to-many join.
LARGER_SIDE_SAMPLE_HITS = 25
# A key with fewer rows than this is not salted, however small the partitions are.
MIN_SKEWED_ROWS = 100
# Bytes per row of two ids, used to convert Spark's size estimates to row counts.
EDGE_BYTES = 16


@dataclass(frozen=True)
class HotKeys:
    """A bounded set of hot bigint keys, each mapped to its salt count."""

    salts: Mapping[int, int] = field(default_factory=dict)

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``lookup_df``, which has few rows per key, salting the hot keys.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        joined_df = self.deal(rows, key).join(
            self.copy(lookup_df, key), self.join_columns(key), how
        )
        return joined_df.drop(SALT) if self.salts else joined_df

    def attach(self, rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
        """Join each of ``keys`` to ``id`` in ``lookup_df``, prefixing the added columns with the key name."""
        for key in keys:
            prefixed_names = (
                key if name == "id" else f"{key}_{name}" for name in lookup_df.columns
            )
            rows = self.lookup(rows, lookup_df.toDF(*prefixed_names), key)
        return rows

    def gather(
        self, rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate by ``key`` with one shuffle of the raw rows, for data that partial aggregation would not reduce.

        Only hot keys are pre-aggregated before the shuffle. If there are any, ``rows`` is scanned twice.
        """
        if not self.salts:
            return aggregate(rows.repartition(key))
        is_hot = col(key).isin(list(self.salts))
        return aggregate(rows.filter(~is_hot).repartition(key)).union(
            aggregate(rows.filter(is_hot))
        )

    def deal(self, rows: DataFrame, key: str, salt_column: str = SALT) -> DataFrame:
        """Deterministically assign each row one of its key's salts."""
        if not self.salts:
            return rows
        # Hash only exact types: floating-point sums may differ in their last bit when a task is retried.
        hash_columns = [
            name for name, dtype in rows.dtypes if dtype in ("bigint", "int", "string")
        ]
        # A non-nullable salt avoids a null check in the join, which would evaluate it a second time.
        return rows.withColumn(
            salt_column,
            coalesce(pmod(xxhash64(*hash_columns), self._salt_count(key)), lit(0)),
        )

    def copy(self, df: DataFrame, key: str, salt_column: str = SALT) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        if not self.salts:
            return df
        return df.withColumn(
            salt_column, explode(sequence(lit(0), self._salt_count(key) - 1))
        )

    def join_columns(self, key: str, salt_column: str = SALT) -> list[str]:
        return [key, salt_column] if self.salts else [key]

    def _salt_count(self, key: str) -> Column:
        keys_by_salt_count: dict[int, list[str]] = {}
        for value, count in self.salts.items():
            keys_by_salt_count.setdefault(count, []).append(f"{value}L")
        cases = (
            f"WHEN {key} IN ({', '.join(values)}) THEN {count}L"
            for count, values in keys_by_salt_count.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1L END")


def find_hot_keys(rows: DataFrame, *columns: str, at_most: float = math.inf) -> HotKeys:
    """Find the keys with too many rows for one task, counted across all the given columns.

    No job runs if Spark's size estimate or the row count bound ``at_most`` is below the hot key threshold.
    """
    threshold = hot_key_rows(rows.sparkSession)
    if at_most < threshold or estimated_bytes(rows) < threshold * EDGE_BYTES:
        return HotKeys()
    return _find_keys_above_threshold(threshold, rows, columns)


def find_counted_hot_keys(rows: DataFrame, column: str, count: int) -> HotKeys:
    """Find hot keys using a known row ``count``, since size estimates understate highly compressed files."""
    threshold = hot_key_rows(rows.sparkSession)
    return (
        HotKeys()
        if count < threshold
        else _find_keys_above_threshold(threshold, rows, [column])
    )


def find_uneven_keys(
    rows: DataFrame, *columns: str, count: int | None = None
) -> HotKeys:
    """Find hot keys in wide or expensive rows, also including keys larger than an average partition.

    The rows are counted first unless ``count`` is given.
    """
    spark = rows.sparkSession
    count = rows.count() if count is None else count
    threshold = min(
        hot_key_rows(spark), max(count // shuffle_partitions(spark), MIN_SKEWED_ROWS)
    )
    return (
        HotKeys()
        if count < threshold
        else _find_keys_above_threshold(threshold, rows, columns)
    )


def find_heavy_keys(loads_df: DataFrame, threshold: int) -> HotKeys:
    """Find the keys whose total load is at least ``threshold`` in a two-column (key, load) DataFrame."""
    totals_df = (
        loads_df.toDF("key", "load").groupBy("key").agg(F.sum("load").alias("load"))
    )
    return _allocate_salts(
        loads_df.sparkSession, _collect_heaviest_keys(totals_df, threshold), threshold
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    at_most: float = math.inf,
) -> DataFrame:
    """Detect hot keys and run ``HotKeys.lookup``. Detection adds a scan, so ``rows`` should be cheap to read."""
    return find_hot_keys(rows, key, at_most=at_most).lookup(rows, lookup_df, key, how)


def skew_aware_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    count: int | None = None,
) -> DataFrame:
    """Join like ``lookup``, also salting keys larger than an average partition."""
    return find_uneven_keys(rows, key, count=count).lookup(rows, lookup_df, key, how)


@dataclass(frozen=True)
class FanOut:
    """The high fan-out keys of a many-to-many join, grouped by the side on which they have more rows.

    Adaptive query execution only sees a join's input size, so it misses a key with a few thousand
    rows on each side. Each such key is salted on its larger side and replicated on its smaller side.
    ``smaller_sides`` maps each key to its smaller side's estimated row count, highest fan-out first.
    """

    left: HotKeys
    right: HotKeys
    smaller_sides: Mapping[int, float]

    def may_have_hubs(self, more_than: int) -> bool:
        """Return whether a hot key exceeds ``more_than`` rows on both sides, or the key list may be truncated."""
        return len(self.smaller_sides) >= MAX_HOT_KEYS or any(
            rows > more_than for rows in self.smaller_sides.values()
        )

    def join(self, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        """Run a salted inner join. Both sides should be deduplicated, as duplicate rows would share a salt."""
        left = self.right.copy(
            self.left.deal(left, key, "_left_salt"), key, "_right_salt"
        )
        right = self.left.copy(
            self.right.deal(right, key, "_right_salt"), key, "_left_salt"
        )
        salt_columns = [
            name for name in ("_left_salt", "_right_salt") if name in left.columns
        ]
        # An explicit count keeps Spark from coalescing partitions that are small only before the join.
        num_partitions = shuffle_partitions(left.sparkSession)
        left, right = (
            side.repartition(num_partitions, key, *salt_columns)
            for side in (left, right)
        )
        return left.join(right, [key, *salt_columns]).drop(*salt_columns)


def find_fan_out(left_keys: DataFrame, right_keys: DataFrame) -> FanOut:
    """Find high fan-out keys by estimating join output from a single-column DataFrame of each side's join keys."""
    spark = left_keys.sparkSession
    threshold = hot_key_rows(spark)
    fraction = min(1.0, LARGER_SIDE_SAMPLE_HITS / math.sqrt(threshold))
    left_df = left_keys.toDF("key").withColumn("is_left", lit(True))
    right_df = right_keys.toDF("key").withColumn("is_left", lit(False))
    sampled_keys = left_df.unionByName(right_df).sample(fraction, seed=0).groupBy("key")
    sampled_keys = sampled_keys.agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )
    # Add a pseudocount of 0.5, since a side may have a few rows that the sample missed.
    heaviest_keys = _collect_heaviest_keys(
        sampled_keys.withColumn(
            "load", expr("(lefts + 0.5D) * (rights + 0.5D)") / fraction**2
        ),
        threshold,
    )
    return FanOut(
        left=_allocate_salts(
            spark, [row for row in heaviest_keys if row.lefts >= row.rights], threshold
        ),
        right=_allocate_salts(
            spark, [row for row in heaviest_keys if row.lefts < row.rights], threshold
        ),
        smaller_sides={
            row.key: min(row.lefts, row.rights) / fraction for row in heaviest_keys
        },
    )


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Estimate fan-out and run ``FanOut.join``. Estimation adds a scan, so both sides should be cheap to read."""
    return find_fan_out(left.select(key), right.select(key)).join(left, right, key)


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if ``at_most``, a guaranteed upper bound on the row count, is within the limit."""
    return broadcast(df) if at_most <= max_broadcast_rows(df.sparkSession) else df


def _find_keys_above_threshold(
    threshold: int, rows: DataFrame, columns: Sequence[str]
) -> HotKeys:
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
    loads_df = (
        rows.sample(fraction, seed=0)
        .select(explode(array(*columns)).alias("key"))
        .groupBy("key")
        .agg((F.count("*") / fraction).alias("load"))
    )
    return _allocate_salts(
        rows.sparkSession, _collect_heaviest_keys(loads_df, threshold), threshold
    )


def _collect_heaviest_keys(loads_df: DataFrame, threshold: int) -> list[Row]:
    heavy_keys_df = loads_df.filter(f"key IS NOT NULL AND load >= {threshold}")
    return heavy_keys_df.orderBy(desc("load"), "key").take(
        max(MAX_HOT_KEYS, shuffle_partitions(loads_df.sparkSession))
    )


def _allocate_salts(
    spark: SparkSession, heaviest_keys: list[Row], threshold: int
) -> HotKeys:
    """Allocate salts in proportion to each key's load, using powers of two to limit the distinct salt counts."""
    num_partitions = shuffle_partitions(spark)
    return HotKeys(
        {
            row.key: SALT_FACTOR
            * min(num_partitions, 2 ** int(math.log2(row.load / threshold)))
            for row in heaviest_keys
        }
    )
