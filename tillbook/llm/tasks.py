"""Run vectorized functions on size-limited Arrow batches inside Spark tasks.

The applied functions return a mapping from column names to arrays or lists of equal length.
"""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources import files
from tillbook.sources.scratch import get_shared_folder

Columns = Mapping[str, Any]

# Bytes of text to process at a time, sized so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19
# Size limit for each Arrow batch that the JVM sends to a Python worker.
BATCH_BYTES = 2**23

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a function that yields zero or more output batches for each non-empty input batch."""
    arrow_schema = _prepare_arrow_job(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in function(batch):
                yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        _exclude_modules_from_gc()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Split each batch with `text_slices` and apply a function to each slice."""
    return map_batches(
        df, lambda batch: map(function, text_slices(batch, slice_bytes)), schema
    )


def text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about `slice_bytes` of `text` each."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    offsets = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
    return (batch.slice(start, end - start) for start, end in pairwise(offsets))


def map_rows(
    df: DataFrame, function: Callable[[dict[str, Any]], Columns], schema: str
) -> DataFrame:
    """Apply a function to each row. Intended for rows that each represent a large unit of work."""
    return map_batches(
        df,
        lambda batch: (
            function(batch.slice(i, 1).to_pylist()[0]) for i in range(len(batch))
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_job(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(function(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each cogroup. Both sides must be bounded in size, and either may be empty."""
    arrow_schema = _prepare_arrow_job(left.sparkSession, schema)
    cogroups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogroups.applyInArrow(
        lambda lhs, rhs: _to_arrow_table(function(lhs, rhs), arrow_schema), schema
    )


def batch_to_columns(batch: pa.RecordBatch | pa.Table) -> dict[str, pa.Array]:
    """Return a batch's columns by name. Results may include them all, as those not in the output schema are dropped."""
    columns = (
        [column.combine_chunks() for column in batch.columns]
        if isinstance(batch, pa.Table)
        else batch.columns
    )
    return dict(zip(batch.schema.names, columns))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    table = pa.table(dict(columns), schema)
    _exclude_modules_from_gc()
    return table


@cache
def _exclude_modules_from_gc() -> None:
    """Freeze live objects so that the worker's garbage collection after each task does not rescan imported modules."""
    gc.collect()
    gc.freeze()


def _prepare_arrow_job(spark: SparkSession, schema: str) -> pa.Schema:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_library:
        _distribute_library(spark)
        _contexts_with_library.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors as a zip file in the shared folder, so they do not need it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_folder(spark).rstrip('/')}/{package_dir.name}-{files.generate_sortable_id()}.zip"
    file_system, hadoop_path = files.locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
