"""Find hashes that repeat across documents without creating a Spark row for every hash.

Most hashes in a corpus occur only once. Rows are packed into binary blocks for the shuffle, one
per hash bucket and input batch, and each bucket is sorted independently.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.plans.ranges import find_run_starts

_TEXT_BYTES_PER_BUCKET = 4 << 20
_ROWS_PER_BATCH = 1 << 19
# A key with more rows than this in a batch is a hot key. To avoid skew, one of its rows goes to
# its own bucket and the rest are distributed round-robin across all buckets.
_ROWS_PER_KEY = 8
_IS_COMMON = "is_common"

_Batches = Iterator[pa.RecordBatch]
_Columns = dict[str, np.ndarray]


def buckets_for(text_bytes: int) -> int:
    """Return a bucket count at which each bucket fits in a task, given a few rows per word at most."""
    return text_bytes // _TEXT_BYTES_PER_BUCKET + 1


def repeated_rows(
    df: DataFrame,
    make_rows: Callable[[_Batches], _Batches],
    schema: str,
    key_col: str,
    num_buckets: int,
    asking: str | None = None,
    revise: Callable[[_Columns], _Columns] | None = None,
) -> DataFrame:
    """Filter ``df.mapInArrow(make_rows, schema)`` to all rows of keys repeated by a later id.

    Rows must contain ``doc_id``, the 64-bit hash ``key_col`` and otherwise only numeric or boolean
    columns, all non-null. If ``asking`` names a column, a repeat counts only where it is true.
    Keys that are hot within a batch always keep their rows, so no single task has to collect them.
    ``revise`` is called with all rows for a subset of the retained non-hot keys at a time, and
    returns the columns to replace.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dtypes = {field.name: field.type.to_pandas_dtype() for field in arrow_schema} | {
        _IS_COMMON: bool
    }

    def pack_batches(batches: _Batches) -> _Batches:
        return (
            _pack_by_bucket(batch, key_col, num_buckets)
            for batch in _coalesce_batches(make_rows(batches))
        )

    def filter_bucket(blocks: pa.Table) -> pa.Table:
        row_counts = pc.binary_length(blocks[_IS_COMMON]).to_numpy()
        columns = {
            name: _unpack_values(blocks[name], row_counts, dtype)
            for name, dtype in dtypes.items()
        }
        keep_indices, is_complete = _find_repeated_in_bucket(columns, key_col, asking)
        columns = {name: columns[name][keep_indices] for name in arrow_schema.names}
        if revise is not None and is_complete.any():
            for name, values in revise(
                {name: columns[name][is_complete] for name in columns}
            ).items():
                columns[name][is_complete] = values
        return pa.table(columns)

    packed_ddl = ", ".join(f"{name} binary" for name in dtypes)
    packed_df = df.mapInArrow(pack_batches, f"bucket int, {packed_ddl}")
    return packed_df.groupBy("bucket").applyInArrow(filter_bucket, schema)


def _coalesce_batches(batches: _Batches) -> _Batches:
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= _ROWS_PER_BATCH:
            combined, pending = pa.concat_batches(pending), []
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def _pack_by_bucket(
    batch: pa.RecordBatch, key_col: str, num_buckets: int
) -> pa.RecordBatch:
    """Pack a batch into one row per ``bucket``, serializing each column's values as binary."""
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }
    keys = columns[key_col]
    sorted_keys = np.sort(columns[key_col])
    # The low bits are uniformly distributed, even for MinHash values.
    bucket_ids = (keys.astype(np.uint32) % np.uint32(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    shifted_keys = sorted_keys[_ROWS_PER_KEY:]
    hot_keys = pa.array(shifted_keys[shifted_keys == sorted_keys[:-_ROWS_PER_KEY]])
    columns[_IS_COMMON] = pc.is_in(batch[key_col], hot_keys).to_numpy(
        zero_copy_only=False
    )
    if len(hot_keys):
        hot_indices = np.flatnonzero(columns[_IS_COMMON])
        hot_indices = hot_indices[np.argsort(keys[hot_indices])]
        salted_indices = np.delete(hot_indices, find_run_starts(keys[hot_indices]))
        bucket_ids[salted_indices] = (
            bucket_ids[salted_indices] + np.arange(len(salted_indices))
        ) % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    blocks = {"bucket": bucket_ids[order[starts]].astype(np.int32)}
    for name, values in columns.items():
        compact_values = values if name == key_col else _downcast(values)
        buffers = map(
            pa.py_buffer, [offsets * compact_values.itemsize, compact_values[order]]
        )
        blocks[name] = pa.Array.from_buffers(pa.binary(), len(starts), [None, *buffers])
    return pa.record_batch(blocks)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Reinterpret ``values`` as unsigned and downcast to the smallest lossless dtype."""
    unsigned = values.view(f"u{values.itemsize}")
    return unsigned.astype(np.min_scalar_type(unsigned.max()), copy=False)


def _unpack_values(
    blocks: pa.ChunkedArray, row_counts: np.ndarray, dtype: type
) -> np.ndarray:
    """Decode blocks of ``row_counts`` values. Widths vary as :func:`_downcast` runs per batch."""
    widths = pc.binary_length(blocks).to_numpy() // row_counts
    values = np.empty(row_counts.sum(), f"u{np.dtype(dtype).itemsize}")
    for width in np.unique(widths):
        payload = b"".join(blocks.filter(widths == width).to_pylist())
        values[np.repeat(widths == width, row_counts)] = np.frombuffer(
            payload, f"u{width}"
        )
    return values.view(dtype)


def _find_repeated_in_bucket(
    columns: _Columns, key_col: str, asking: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices to keep and, for each, whether the bucket has all rows of its key."""
    order = np.argsort(columns[key_col])
    starts = find_run_starts(columns[key_col][order])
    doc_ids = columns["doc_id"][order]
    run_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    is_repeat_row = doc_ids > np.minimum.reduceat(doc_ids, starts)[run_ids]
    if asking is not None:
        is_repeat_row &= columns[asking][order]
    is_repeated_key, is_hot_key = np.zeros((2, len(starts)), bool)
    is_repeated_key[run_ids[is_repeat_row]] = True
    is_hot_key[run_ids[columns[_IS_COMMON][order]]] = True
    keep_indices = np.flatnonzero((is_repeated_key | is_hot_key)[run_ids])
    return order[keep_indices], ~is_hot_key[run_ids[keep_indices]]
