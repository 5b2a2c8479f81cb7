"""Match cancellations to sales. A cancellation repeats a sale with the sign reversed, but has no reference to it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    to_day,
    seconds_between,
)
from tillbook.functions.money import cast_amounts
from tillbook.keys import REGISTER, TICKET, TICKET_COLUMNS
from tillbook.operators.scans import compute_ticket_values
from tillbook.operators.tickets import has_key, is_cancellation, is_sale


def get_sales_and_cancellations(tickets: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per sale or cancellation ticket of any invoice type, with `sells` and `cancels` flags.

    Tickets that have scans also get their values from `compute_ticket_values`.
    """
    return (
        tickets.filter((is_sale() | is_cancellation()) & has_key())
        .groupBy(*TICKET)
        .agg(
            F.bool_or(is_sale()).alias("sells"),
            F.bool_or(is_cancellation()).alias("cancels"),
        )
        .join(compute_ticket_values(scans), TICKET, "left")
    )


def match_cancellations(tickets: DataFrame) -> DataFrame:
    """Return each cancellation from `get_sales_and_cancellations` with its `total` and most likely original sale.

    The match is the latest sale on the same register with the opposite total in the preceding 24 hours. A window
    partitioned by total, day and register avoids a pairwise join. Each cancellation is looked up in the
    partitions for its own day and the previous day.
    """
    stack_expr = "stack(3, true, 0, false, 0, false, 1) AS (as_sale, days_back)"
    as_sale = F.col("as_sale")
    value = F.col("scanned")
    # Cancellations sort before sales with the same timestamp, so only strictly earlier sales can match.
    window = Window.partitionBy("sold", "day", *REGISTER).orderBy("opendate", "as_sale")
    sale = F.struct(
        F.col("opendate").alias("sale_opendate"),
        F.col("ticketnumber").alias("sale_ticketnumber"),
    )
    is_recent = (
        seconds_between("sale.sale_opendate", "opendate")
        <= HOURS_PER_DAY * SECONDS_PER_HOUR
    )
    return cast_amounts(
        tickets.selectExpr("*", stack_expr)
        .filter(
            F.when(as_sale, F.col("sells") & (value > 0)).otherwise(F.col("cancels"))
        )
        .withColumn("sold", F.when(as_sale, value).otherwise(-value))
        .withColumn("day", F.date_sub(to_day("opendate"), "days_back"))
        .withColumn("sale", F.max(F.when(as_sale, sale)).over(window))
        .filter(~as_sale)
        .groupBy(*TICKET, value.alias("total"))
        .agg(F.max(F.when(is_recent, F.col("sale"))).alias("sale"))
        .select(
            *TICKET_COLUMNS, "total", "sale.sale_ticketnumber", "sale.sale_opendate"
        )
    )
