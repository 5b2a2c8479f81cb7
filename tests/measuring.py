"""Helpers for inspecting a query's physical plan and its shuffle and scan metrics."""

import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_metric(rows: DataFrame, operator: str, metric: str) -> int:
    """Run a query and sum a metric across all plan operators of the given type."""

    def sum_metric(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    rows.collect()
    return sum_metric(rows._jdf.queryExecution().executedPlan())


def shuffled_rows(rows: DataFrame) -> int:
    return collect_metric(rows, "ShuffleExchangeExec", "shuffleRecordsWritten")


def count_shuffles_per_scan(rows: DataFrame, table: str) -> list[int]:
    """Count the shuffles downstream of each scan of a Parquet table. The query must not have run yet."""

    def count_shuffles(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffles(node.executedPlan())
        if node_type == "FileSourceScanExec":
            return (
                [0]
                if node.relation().location().rootPaths().head().getName()
                == f"{table}.parquet"
                else []
            )
        child_counts = (
            count_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )
        return [
            count + (node_type == "ShuffleExchangeExec")
            for counts in child_counts
            for count in counts
        ]

    return count_shuffles(rows._jdf.queryExecution().executedPlan())


def shuffle_keys(rows: DataFrame) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle. The query must not have run yet."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def count_fetched_rows(rows: DataFrame) -> int:
    return collect_metric(rows, "RowDataSourceScanExec", "numOutputRows")


def stored_columns(rows: DataFrame, required_column: str) -> set[str]:
    """Return all columns, including pruned ones, of the query's input files that contain `required_column`."""
    schemas = (pq.read_schema(path).names for path in rows.inputFiles())
    return {name for names in schemas if required_column in names for name in names}
