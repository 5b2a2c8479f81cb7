"""Pack many small records into one binary value when Spark's per-row overhead would dominate processing time.

A record consists of a few fixed-width numbers. Records in a batch that belong to the same shard are concatenated into
one binary value, which Spark partitions, compresses and stores as usual. As the shard count grows, each value holds
fewer records, down to one. The query plan is the same at any scale, and at worst costs as much as unpacked rows.
"""

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, fast_mod, run_starts
from tillbook.llm.corpus import releasing_shuffles
from tillbook.llm.tasks import Columns, map_cogroups, map_groups, map_rows
from tillbook.sources.scratch import create_scratch_folder

Block = dict[str, Any]

# Output schema of `partition_by_hash`.
SHARDED_RECORDS_SCHEMA = "shard long, records binary"
RECORDS_PER_SHARD = 2**20

_MIN_SHARDS = 4

# By default, Parquet would buffer a hundred of these large rows and copy them for dictionary encoding.
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**23),
}


def build_records(dtype: DTypeLike, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from per-field values, given in the dtype's field order."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(records.dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack(records: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Serialize records into one binary value per consecutive run, or a single value if `lengths` is None."""
    offsets = pa.array(
        lengths_to_offsets([len(records)] if lengths is None else lengths)
        * records.itemsize,
        pa.int32(),
    )
    data = pa.py_buffer(np.ascontiguousarray(records).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets.buffers()[1], data]
    )


def unpack(values: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Deserialize binary values into a single array of records, skipping nulls."""
    values = values.drop_null()
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, dtype)
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end].view(dtype)


def count_packed_records(
    values: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> np.ndarray:
    """Return the number of records in each binary value."""
    return pc.binary_length(values).to_numpy() // np.dtype(dtype).itemsize


def compute_shard_count(
    record_count: int, records_per_shard: int = RECORDS_PER_SHARD
) -> int:
    return max(-(-record_count // records_per_shard), _MIN_SHARDS)


def partition_by_hash(records: np.ndarray, hashes: np.ndarray, shards: int) -> Columns:
    """Hash-partition records into one row per non-empty `shard`, with its `records` packed in input order."""
    order, shard_ids, lengths = _sort_by_shard(hashes, shards)
    return {"shard": shard_ids, "records": pack(records.take(order), lengths)}


def partition_sorted_hashes(hashes: np.ndarray, shards: int) -> Columns:
    """Range-partition sorted hashes into packed shard rows by their high 32 bits, without reordering them."""
    boundaries = (
        np.arange(1, shards, dtype=np.uint64) * np.uint64(2**32 // shards)
    ) << 32
    lengths = np.diff(
        np.searchsorted(hashes, boundaries), prepend=0, append=len(hashes)
    )
    shard_ids = np.flatnonzero(lengths)
    return {"shard": shard_ids, "records": pack(hashes, lengths[shard_ids])}


def store_blocks(blocks: DataFrame, path: str) -> DataFrame:
    """Write rows with large values to a new Parquet folder and read them back."""
    with releasing_shuffles(blocks.sparkSession):
        blocks.write.options(**_LARGE_ROW_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def assign_block_ids(blocks: DataFrame, label: str) -> DataFrame:
    """Add a unique `block` ID to each row, materializing to scratch storage to keep contents and IDs stable."""
    path = f"{create_scratch_folder(blocks.sparkSession, label)}/blocks"
    return store_blocks(
        blocks.withColumn("block", F.monotonically_increasing_id()), path
    )


def map_with_global_counts(
    blocks: DataFrame,
    shards: int,
    map_func: Callable[[Block, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply `map_func` to each block and the counts of its packed `hashes` across all blocks.

    `blocks` must come from `assign_block_ids`. Counts are pre-aggregated per block to limit skew, so even a very
    frequent hash shuffles at most one record per block.
    """
    count_dtype = np.dtype([("hash", np.uint64), ("count", np.uint32)])

    def count_block_hashes(block: Block) -> Columns:
        hashes, counts = np.unique(
            np.frombuffer(block["hashes"], np.uint64), return_counts=True
        )
        partitioned = partition_by_hash(
            build_records(count_dtype, hashes, counts), hashes, shards
        )
        return partitioned | {
            "block": np.full(len(partitioned["shard"]), block["block"])
        }

    def sum_partial_counts(partials: pa.Table) -> Columns:
        records = unpack(partials["records"], count_dtype)
        inverse = np.unique(records["hash"], return_inverse=True)[1]
        totals = np.bincount(inverse, records["count"]).astype(np.int64)[inverse]
        lengths = count_packed_records(partials["records"], count_dtype)
        return {
            "block": partials["block"],
            "shard": partials["shard"],
            "totals": pack(totals, lengths),
        }

    def map_block(block: pa.Table, shard_totals: pa.Table) -> Columns:
        hashes, inverse = np.unique(
            unpack(block["hashes"], np.uint64), return_inverse=True
        )
        totals = np.empty(len(hashes), np.int64)
        totals[_sort_by_shard(hashes, shards)[0]] = unpack(
            shard_totals.sort_by("shard")["totals"], np.int64
        )
        return map_func(block.to_pylist()[0], totals[inverse])

    partial_counts = map_rows(
        blocks, count_block_hashes, f"{SHARDED_RECORDS_SCHEMA}, block long"
    )
    global_counts = map_groups(
        partial_counts,
        ["shard"],
        sum_partial_counts,
        "block long, shard long, totals binary",
    )
    return map_cogroups(blocks, global_counts, ["block"], map_block, schema)


def _sort_by_shard(
    hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices that stably sort hashes by shard, the non-empty shard IDs, and the hash count of each."""
    shard_ids = fast_mod(hashes, np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    return (
        order,
        shard_ids[order[starts]].astype(np.int64),
        np.diff(starts, append=len(order)),
    )
