"""Apply NumPy functions to a DataFrame in slices of bounded size.

Intermediate arrays use tens of bytes per byte of text, so Spark's Arrow batches are split further by
byte size. Rows are never split: task memory scales with the slice size or the longest text,
whichever is larger. Results do not depend on any retained state, so tasks are safe to retry.

Each batch is copied several times, off-heap on the executor and in Python, so sessions that run these
operators should keep batches small. Use ``configure_arrow_batch_size`` to set the limit.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.llm.arrays import lengths_to_offsets, run_offsets

ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23
SLICE_BYTES = 2**20
# Fixed per-row overhead, so that slices of empty texts are also bounded.
ROW_BYTES = 32

OutputColumns = Sequence[np.ndarray | pa.Array | list]
BatchFunction = Callable[[pa.RecordBatch], OutputColumns]


def configure_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches to 8 MB for corpus processing, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_LIMIT, None) is None:
        spark.conf.set(ARROW_BATCH_LIMIT, BATCH_BYTES)
    return spark


def map_slices(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    payload: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices sized by the ``payload`` column and return its output with the given ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(
                batch, np.arange(len(batch) + 1), payload, slice_bytes
            ):
                yield _to_record_batch(func(batch_slice), arrow_schema)

    return _map_batches(df, process_batches, schema)


def add_columns(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    payload: str = "text",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the ``schema`` columns and remove the ``drop`` columns. ``func`` must return one row per input row."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_names
    ]
    # Spark resolves map inputs by name, which fails for duplicate column names and names containing dots.
    safe_names = [
        (
            name
            if name.isidentifier()
            and name.lower() not in map(str.lower, df.columns[:i])
            else f"_extra_{i}"
        )
        for i, name in enumerate(df.columns)
    ]
    renamed_df = df.toDF(*safe_names)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(
                batch, np.arange(len(batch) + 1), payload, SLICE_BYTES
            ):
                existing = batch_slice.select(passthrough_indices)
                added = _to_record_batch(func(batch_slice), arrow_schema)
                yield pa.record_batch(
                    existing.columns + added.columns,
                    schema=pa.schema([*existing.schema, *arrow_schema]),
                )

    result_df = _map_batches(
        renamed_df,
        process_batches,
        StructType(
            [*(renamed_df.schema[i] for i in passthrough_indices), *added_schema]
        ),
    )
    return result_df.toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[OutputColumns]],
    schema: str,
    payload: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but all rows sharing a non-null bigint ``key`` are contiguous within one slice.

    Unlike a grouped map, this processes many small groups per call. The caller must bound the
    group size. ``func`` may yield its output in any number of chunks.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            for batch_slice in _split_batch(
                batch, run_offsets(batch[key].to_numpy()), payload, slice_bytes
            ):
                for columns in func(batch_slice):
                    yield _to_record_batch(columns, arrow_schema)

    return _map_batches(
        df.repartition(col(key)).sortWithinPartitions(key), process_batches, schema
    )


def map_cogroups(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], OutputColumns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each group of ``df`` and its single matching ``lookup_df`` row.

    The caller must bound the group size. ``lookup_df`` may be derived from ``df``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(group: pa.Table, lookup: pa.Table) -> pa.Table:
        if not len(group):
            return arrow_schema.empty_table()
        columns = func(
            *(pa.concat_batches(table.to_batches()) for table in (group, lookup))
        )
        return pa.table(_to_record_batch(columns, arrow_schema))

    # Create new column references so Spark does not treat the two sides as an ambiguous self-join.
    left, right = (side.toDF(*side.columns).groupBy(*keys) for side in (df, lookup_df))
    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def _map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    def run_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused and would otherwise retain the memory of their largest task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _split_batch(
    batch: pa.RecordBatch, cuts: np.ndarray, payload: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch about every ``slice_bytes`` of ``payload`` (strings, lists or sizes), only at row offsets in ``cuts``."""
    sizes = batch[payload]
    if not pa.types.is_integer(sizes.type):
        sizes = (
            pc.list_value_length(sizes)
            if pa.types.is_list(sizes.type)
            else pc.binary_length(sizes)
        )
    cumulative_sizes = lengths_to_offsets(sizes.fill_null(0).to_numpy() + ROW_BYTES)
    slice_offsets = cuts[run_offsets(cumulative_sizes[cuts[:-1]] // slice_bytes)]
    for start, end in itertools.pairwise(slice_offsets.tolist()):
        yield batch[start:end]


def _to_record_batch(columns: OutputColumns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
