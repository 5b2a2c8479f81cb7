"""Settle each register within a single partition, so that the large tables are shuffled only once.

Every settlement key includes the register. Once partitioned by register, rows can be netted, joined to their documents
and aggregated per closure without another shuffle. Rows of the same ticket also stay adjacent, so they compress well.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import jvm
from tillbook.functions.money import or_zero, sum_or_zero
from tillbook.keys import REGISTER, TICKET
from tillbook.operators.narrowing import repartition_encoded
from tillbook.operators.relational import (
    count_rows,
    move_string_columns_last,
    union_all,
)
from tillbook.operators.tickets import has_key

# Target rows per task. This many can be aggregated and sorted in a few hundred megabytes.
TASK_ROWS = 500_000
# Smaller partitions are not worth the task overhead.
_MIN_ROWS_PER_PARTITION = 20_000
MIN_PARTITIONS = 2

# A register is too large for one task if, at this estimated row size, it exceeds Spark's skewed partition threshold.
_ROW_BYTES = 64
_SKEW_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


def estimate_register_partitions(*tables: DataFrame) -> int | None:
    """Return the partition count for partitioning `tables` by register, or None if a register is too large for a task.

    Counts the rows per register, without reading any amount or text columns.
    """
    spark = tables[0].sparkSession
    registers = union_all(df.select(*REGISTER) for df in tables).filter(
        has_key(REGISTER)
    )
    total_rows, max_rows = (
        count_rows(registers, REGISTER, "size")
        .agg(sum_or_zero("size"), or_zero(F.max("size")))
        .first()
    )
    if max_rows * _ROW_BYTES > jvm.get_conf_bytes(spark, _SKEW_SETTING):
        return None
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_PARTITION
    )
    return max(math.ceil(total_rows / TASK_ROWS), parallelism, MIN_PARTITIONS)


def aggregate_with_documents(
    df: DataFrame,
    documents: DataFrame,
    num_partitions: int,
    keys: Sequence[Column | str],
    aggregates: Sequence[Column],
    labels: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `df` by `keys`, which must include the ticket key, and colocate it with `documents` in one shuffle.

    Documents remain as extra rows, with `turn` 0 instead of 1, until `join_colocated_documents` attaches them.
    Pass `labels` from `build_label_dictionary` to reduce the shuffle size.
    """
    packed = documents.select(
        *TICKET,
        F.struct(*move_string_columns_last(documents).drop(*TICKET).columns).alias(
            "_document"
        ),
    )
    return (
        repartition_encoded(union_all([df, packed]), REGISTER, num_partitions, labels)
        .groupBy(*keys, "_document")
        .agg(*aggregates, F.count("_document").cast("int").alias("_repeats"))
        .withColumn("turn", F.isnull("_document").cast("int"))
    )


def join_colocated_documents(
    aggregated: DataFrame, ticket_key: Sequence[str] = TICKET
) -> DataFrame:
    """Join each aggregated row from `aggregate_with_documents` to each of its ticket's documents.

    Equivalent to an inner join on the ticket key, but uses a window to avoid another shuffle.
    """
    document_window = (
        Window.partitionBy(*ticket_key)
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    document = F.col("_document").withField("issued", F.col("opendate"))
    documents = F.collect_list(F.array_repeat(document, F.col("_repeats"))).over(
        document_window
    )
    return (
        aggregated.withColumn("_documents", documents)
        .select("*", F.inline(F.flatten("_documents")))
        .filter("opendate = issued")
        .drop("turn", "issued", "_document", "_repeats", "_documents")
    )
