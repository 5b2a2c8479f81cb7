"""Estimate the price elasticity of demand for each item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.scans import aggregate_weekly_sales
from tillbook.sources.scratch import materialize


def fit_elasticities(
    sales: DataFrame, min_weeks: int = 6, min_variation: float = 0.01
) -> DataFrame:
    """Fit a per-item least squares regression of log weekly share of total quantity on log price.

    Using shares controls for chain-wide fluctuations in demand. An item needs at least `min_weeks` weeks of
    `sold_scans` and a log price standard deviation above `min_variation`.
    """
    weekly = materialize(aggregate_weekly_sales(sales), "weekly")
    share = F.col("quantity") / F.col("chain_quantity")
    return (
        weekly.join(
            weekly.groupBy("week_start").agg(F.sum("quantity").alias("chain_quantity")),
            "week_start",
        )
        .withColumns(
            {
                "log_share": F.ln(share),
                "log_price": F.ln(F.col("value") / F.col("quantity")),
            }
        )
        .groupBy("item")
        .agg(
            F.count("*").alias("week_count"),
            F.regr_slope("log_share", "log_price").alias("elasticity"),
            F.regr_intercept("log_share", "log_price").alias("intercept"),
            F.stddev_pop("log_price").alias("variation"),
        )
        .filter(
            (F.col("week_count") >= min_weeks) & (F.col("variation") > min_variation)
        )
        .drop("variation")
    )
