"""Materialize intermediate tables to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook import jvm
from tillbook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Item scans and settlement rows are roughly 20 times larger in memory than on disk.
_SPLIT_BYTES = 24 * 2**20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_folder().name


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder, deleted when its `scratch_scope` or the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/tillbook-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.locate(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"cannot create a new folder at {path}")
    scope = _scope.get()
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so that they do not accumulate in long jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection."""
    with _override_setting(spark, _CLEANUP_SETTING, "true"):
        yield


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Apply `releasing_shuffles` and cap the input split size so that tasks can aggregate or sort without spilling."""
    exceeds_limit = jvm.get_conf_bytes(spark, _SPLIT_SETTING) > _SPLIT_BYTES
    with releasing_shuffles(spark), (
        _override_setting(spark, _SPLIT_SETTING, str(_SPLIT_BYTES))
        if exceeds_limit
        else nullcontext()
    ):
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it only if changed, so contexts can overlap across threads."""
    with ExitStack() as stack:
        if (previous_value := spark.conf.get(name)) != value:
            spark.conf.set(name, value)
            stack.callback(spark.conf.set, name, previous_value)
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows column pruning for each consumer
    and gives the optimizer the actual table size when choosing between a broadcast and a shuffle join.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    has_decimals = any(isinstance(field.dataType, DecimalType) for field in rows.schema)
    rows.write.options(**files.AMOUNT_WRITE_OPTIONS if has_decimals else {}).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and return the result with named aggregate metrics observed in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return df, Row(**observation.get)


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    df, metrics = materialize_with_metrics(rows, label, row_count=F.count("*"))
    return df, metrics.row_count
