"""Item price history per store, with a validity interval for each price (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import day_literal, to_day, trunc_to_month
from tillbook.operators.relational import union_all
from tillbook.sources.schemas import DATE, LONG, MONEY, STRING, schema
from tillbook.sources.versioned import NO_PERIOD, VersionedTable

_STORE_ITEM_KEY = ["item", "localid"]
_HISTORY_SCHEMA = schema(
    localid=LONG,
    item=STRING,
    valid_from=DATE,
    valid_to=DATE,
    price=MONEY,
    days_seen=LONG,
)


def compute_daily_prices(sold_scans: DataFrame) -> DataFrame:
    """Return the most frequent `price` among sold scans per item, store and `day`, taking the highest on a tie."""
    frequency_window = Window.partitionBy(*_STORE_ITEM_KEY, "day").orderBy(
        F.desc("scans"), F.desc("price")
    )
    return (
        sold_scans.filter(F.col("item").isNotNull() & (F.col("unitamount") > 0))
        .groupBy(
            *_STORE_ITEM_KEY,
            to_day("opendate").alias("day"),
            F.col("unitamount").alias("price"),
        )
        .agg(F.count("*").alias("scans"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") == 1)
        .drop("scans", "place")
    )


def merge_price_intervals(intervals: DataFrame) -> DataFrame:
    """Merge consecutive same-price intervals (`valid_from`, `price`, `days_seen`), ending each where the next starts.

    There is at most one interval per store, item and day, so window size is bounded by the number of calendar days.
    """
    asc_window = Window.partitionBy(*_STORE_ITEM_KEY).orderBy("valid_from")
    desc_window = Window.partitionBy(*_STORE_ITEM_KEY).orderBy(F.desc("valid_from"))
    return (
        intervals.withColumn("days_left", F.sum("days_seen").over(desc_window))
        .withColumn(
            "continues", F.col("price").eqNullSafe(F.lag("price").over(asc_window))
        )
        .filter(~F.col("continues"))
        .select(
            *_STORE_ITEM_KEY,
            "valid_from",
            F.lead("valid_from").over(asc_window).alias("valid_to"),
            "price",
            (
                F.col("days_left") - F.lead("days_left", default=0).over(asc_window)
            ).alias("days_seen"),
        )
    )


class PriceHistory:
    """The price history table. Current prices have their own partition, the only one a merge reads and rewrites."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, _HISTORY_SCHEMA, trunc_to_month("valid_to")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merged_through(self) -> date | None:
        """Return the last day that the history covers, or None before the first merge."""
        position = self.table.position()
        return date.fromordinal(position) if position > 0 else None

    def merge(self, prices: DataFrame, through: date) -> None:
        """Merge `compute_daily_prices` rows for days not yet covered, up to `through`, and close superseded prices."""
        is_new = F.col("day") <= day_literal(through)
        if watermark := self.merged_through():
            is_new &= F.col("day") > day_literal(watermark)
        new_intervals = (
            prices.filter(is_new)
            .withColumnRenamed("day", "valid_from")
            .withColumn("days_seen", F.lit(1))
        )
        merged_intervals = merge_price_intervals(
            union_all([self.table.read([NO_PERIOD]), new_intervals])
        )
        self.table.commit(
            merged_intervals, replacing=[NO_PERIOD], position=through.toordinal()
        )
