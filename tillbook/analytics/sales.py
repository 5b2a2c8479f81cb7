"""Sales and payment aggregations by register, store and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import DAYS_PER_WEEK, to_day, trunc_to_month
from tillbook.functions.money import TOTAL_TYPE, ratio, total
from tillbook.keys import REGISTER

# Maps each rollup output column to the sales header column it sums.
_ROLLUP_TOTALS = {
    "receipts": "grossamountboleta",
    "invoices": "grossamountfactura",
    "gross": "grossamounttotal",
    "net": "netamounttotal",
    "tax": "taxamounttotal",
    "discount": "discountamountsale",
}


def roll_up_sales(headers: DataFrame) -> DataFrame:
    """Aggregate monthly and overall settled sales by register, store and chain."""
    group_cols = [*REGISTER, "closing_month"]
    grouping_sets = [
        [*scope_cols, *month_cols]
        for scope_cols in (REGISTER, ["localid"], [])
        for month_cols in (["closing_month"], [])
    ]
    level = (
        F.when(F.grouping("pos") == 0, "register")
        .when(F.grouping("localid") == 0, "store")
        .otherwise("chain")
    )
    totals = [
        total(source_col).alias(name) for name, source_col in _ROLLUP_TOTALS.items()
    ]
    return (
        headers.withColumn("closing_month", trunc_to_month("closed"))
        .groupingSets(grouping_sets, *group_cols)
        .agg(level.alias("level"), F.count("*").alias("closures"), *totals)
        .select("level", *group_cols, "closures", *_ROLLUP_TOTALS)
    )


def compute_daily_trend(headers: DataFrame) -> DataFrame:
    """Compute zero-filled daily sales per store with rolling seven-day, month-to-date and week-over-week metrics."""
    daily_window = Window.partitionBy("localid").orderBy("closing_day")
    month_to_date_window = Window.partitionBy(
        "localid", trunc_to_month("closing_day")
    ).orderBy("closing_day")
    day, gross = F.col("closing_day"), F.col("gross")
    return (
        headers.groupBy("localid", to_day("closed").alias("closing_day"))
        .agg(total("grossamounttotal").alias("gross"))
        .withColumn("until", F.coalesce(F.lead(day).over(daily_window) - 1, day))
        .select(
            "localid",
            gross,
            F.posexplode(F.sequence(day, "until")).alias("idle_days", "closing_day"),
        )
        .select(
            "localid",
            day,
            F.when(F.col("idle_days") == 0, gross)
            .otherwise(0)
            .cast(TOTAL_TYPE)
            .alias("gross"),
        )
        .withColumn(
            "gross_7_days",
            F.sum(gross).over(daily_window.rowsBetween(1 - DAYS_PER_WEEK, 0)),
        )
        .withColumn("month_to_date", F.sum(gross).over(month_to_date_window))
        .withColumn(
            "week_ratio", ratio(gross, F.lag(gross, DAYS_PER_WEEK).over(daily_window))
        )
    )


def compute_tender_shares(payment_totals: DataFrame) -> DataFrame:
    """Compute the share of each payment mode and card type in each store's monthly payment total."""
    return (
        payment_totals.groupBy(
            "localid",
            trunc_to_month("closed").alias("closing_month"),
            "paymentid",
            "cardtype",
            "name",
        )
        .agg(total("grossamount").alias("gross"))
        .withColumn(
            "share",
            ratio(
                "gross",
                F.sum("gross").over(Window.partitionBy("localid", "closing_month")),
            ),
        )
    )


def aggregate_hourly_traffic(sold_tickets: DataFrame) -> DataFrame:
    """Aggregate ticket counts, sales and peak active registers by store, weekday and hour.

    Expects the output of `compute_sold_ticket_values`.
    """
    store_hour_cols = ["localid", "day", "hour_of_day"]
    totals = [
        F.sum("ticket_count").alias("ticket_count"),
        total("scanned").alias("scanned"),
    ]
    return (
        sold_tickets.withColumns(
            {"day": to_day("opendate"), "hour_of_day": F.hour("opendate")}
        )
        .groupBy(*store_hour_cols, "pos")
        .agg(F.count("*").alias("ticket_count"), F.sum("scanned").alias("scanned"))
        .groupBy(*store_hour_cols)
        .agg(*totals, F.count("*").alias("registers"))
        .groupBy("localid", (F.weekday("day") + 1).alias("iso_weekday"), "hour_of_day")
        .agg(
            *totals,
            F.count("*").alias("day_count"),
            F.max("registers").alias("peak_registers")
        )
        .select(
            "localid",
            "iso_weekday",
            "hour_of_day",
            "ticket_count",
            "day_count",
            "scanned",
            ratio("scanned", "ticket_count").alias("mean_ticket"),
            "peak_registers",
        )
    )
