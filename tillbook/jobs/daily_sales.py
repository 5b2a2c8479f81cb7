"""Maintain a table of daily sales by store and item, derived from settled closures."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import to_day
from tillbook.functions.money import total
from tillbook.operators.relational import move_string_columns_last
from tillbook.parameters import Module, RunParameters
from tillbook.plans.settlement import Settlement
from tillbook.sources.schemas import DATE, LONG, MONEY_TOTAL, STRING, schema
from tillbook.sources.scratch import scratch_scope, sparing_disk
from tillbook.sources.tables import SourceTables
from tillbook.sources.versioned import VersionedTable

# Maps each output total to the sales detail column it sums.
_TOTALS = {
    "quantity": "umquantity",
    "gross": "grossamount",
    "net": "netamount",
    "tax": "taxamount",
    "discount": "discountamount",
}

# Maximum number of tasks that a day's items are spread across. Each task writes one file for that day.
_PARTITIONS_PER_DAY = 16

_DAILY_SALES_SCHEMA = schema(
    closing_day=DATE,
    localid=LONG,
    item=STRING,
    description=STRING,
    closure_ids=LONG,
    **dict.fromkeys(_TOTALS, MONEY_TOTAL),
)


def aggregate_daily_sales(sales_detail: DataFrame) -> DataFrame:
    """Aggregate sales detail by closing day, store and item, using the description from the day's last closure.

    The detail is already aggregated, so shuffling it once is cheaper than the two shuffles of a distinct count. This
    also colocates each day in a few tasks, so the result can be written partitioned by day without another shuffle.
    """
    partition_cols = {
        "closing_day": to_day("closed"),
        "part": F.pmod(F.xxhash64("item"), _PARTITIONS_PER_DAY),
    }
    grouped = (
        move_string_columns_last(sales_detail.withColumns(partition_cols))
        .repartition(*partition_cols)
        .groupBy("item", "localid", *partition_cols)
    )
    return grouped.agg(
        F.max(F.struct("closed", "description"))["description"].alias("description"),
        F.count_distinct("id").alias("closure_ids"),
        *(total(source_col).alias(name) for name, source_col in _TOTALS.items()),
    ).drop("part")


class DailyItemSales:
    """The daily item sales table, partitioned by closing day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, _DAILY_SALES_SCHEMA, F.col("closing_day")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, tables: SourceTables, parameters: RunParameters) -> None:
        """Recompute the requested closing days and overwrite exactly those partitions, even if one is now empty."""
        if parameters.stores is not None or parameters.register is not None:
            raise ValueError(
                "a day is replaced for the whole chain, so a refresh cannot choose stores or a register"
            )
        first_day = parameters.first_day.isoformat()
        last_day = parameters.last_day.isoformat()
        with scratch_scope(), sparing_disk(tables.spark):
            settlement = Settlement.of(
                tables, replace(parameters, modules=[Module.SALES])
            )
            days = [day for day in self.table.periods() if first_day <= day <= last_day]
            self.table.commit(
                aggregate_daily_sales(settlement.sales_detail()), replacing=days
            )
