"""Shared helpers for corpus operators: document keys, materialized intermediate tables and size-aware joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import (
    materialize,
    materialize_with_count,
    releasing_shuffles,
)

# `doc` is the document ID with null mapped to the maximum long. `version` distinguishes texts that share an ID.
KEY = ["doc", "version"]
KEY_SCHEMA = "doc long, version int"

# Whitespace that separates words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# Assumes narrow rows of a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

_MAX_ID = 2**63 - 1


def with_document_key(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `KEY` columns, `doc_id`, `text` and any `extra_cols`."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return docs.select(
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
        F.hash(text).alias("version"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *extra_cols,
    )


def row_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), body)[0]


def broadcast_if_few_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a small, narrow DataFrame, or else a sort-merge join, which can spill and split skew."""
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch folder, then release its upstream shuffles."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, label)


def stage_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` like `staged` and also return its row count."""
    with releasing_shuffles(df.sparkSession):
        return materialize_with_count(df, label)


def num_splits(size: Column, split_size: int) -> Column:
    """Return the number of splits of `split_size` needed to cover `size`, with a minimum of one."""
    return F.greatest(F.ceil(size / split_size), F.lit(1)).cast("int")


def hash_split_id(split_count: Column | str, *keys: Column | str) -> Column:
    """Derive a deterministic, zero-based split ID from the keys, so a retried task partitions its rows the same way."""
    return F.pmod(F.xxhash64(*keys), split_count).cast("int")


def explode_split_ids(split_count_col: str) -> Column:
    """Replicate each row once per split ID."""
    return F.explode(F.sequence(F.lit(0), F.col(split_count_col) - 1))
