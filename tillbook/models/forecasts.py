"""Forecasts of each store's daily sales and each item's weekly demand, by exponential smoothing."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import (
    DAYS_PER_WEEK,
    before_day,
    day_literal,
    to_day,
    trunc_to_week,
)
from tillbook.functions.money import or_zero, sum_or_zero
from tillbook.operators.relational import union_all
from tillbook.operators.scans import is_purchase
from tillbook.sources.scratch import materialize, materialize_with_metrics

# Round forecasts so that results do not depend on floating-point summation order.
_DECIMAL_PLACES = 4


class Smoothing(NamedTuple):
    """Parameters for an exponentially weighted power mean of weekly quantities.

    Attributes:
        rate: The smoothing factor: the fraction by which a weight decays per week.
        power: The exponent of the power mean. Values below 1 dampen spikes caused by promotions.
    """

    rate: float
    power: float

    def level(self, history_weeks: int, holdout_weeks: int = 0) -> Column:
        """Smooth an item's `quantity` by `age`, excluding the latest `holdout_weeks`. Missing weeks count as 0."""
        decay = 1 - self.rate
        weight = f"{self.rate / (1 - decay ** (history_weeks - holdout_weeks))}D * pow({decay}D, age - {holdout_weeks})"
        mean = f"sum(if(age >= {holdout_weeks}, {weight} * pow(quantity, {self.power}), 0))"
        return F.expr(f"pow({mean}, {1 / self.power})")


_SMOOTHING_CANDIDATES = tuple(
    Smoothing(rate, power) for rate in (0.2, 0.3, 0.4, 0.6, 1.0) for power in (0.5, 1.0)
)


def forecast_store_sales(
    sold_tickets: DataFrame,
    first_day: date,
    days: int = 14,
    half_life_days: float = 28,
    prior_weeks: float = 4,
) -> DataFrame:
    """Forecast each store's daily sales for `days` days starting at `first_day`.

    The model is fitted on the output of `compute_sold_ticket_values` before `first_day`. A forecast is the
    store's level times its weekday factor. The level is an exponentially weighted mean with a half-life of
    `half_life_days`. The factor is shrunk toward the chain-wide factor, weighted as `prior_weeks` weeks of
    observations, to stabilize small and new stores. Negative daily totals are clipped to 0.
    """
    history = materialize(
        sold_tickets.filter(
            before_day("opendate", first_day) & F.col("scanned").isNotNull()
        )
        .groupBy("localid", to_day("opendate").alias("business_day"))
        .agg(F.greatest(F.sum("scanned").cast("double"), F.lit(0.0)).alias("value")),
        "history",
    )
    horizon = F.explode(
        F.sequence(day_literal(first_day), day_literal(first_day + timedelta(days - 1)))
    )
    future = history.select("localid").distinct().withColumn("business_day", horizon)
    by_store = Window.partitionBy("localid")
    by_store_weekday = Window.partitionBy("localid", "weekday")
    value = F.col("value")
    weekday_columns = {
        "weekday": F.weekday("business_day"),
        "relative": F.try_divide(value, F.avg(value).over(by_store)),
    }
    chain_factors = (
        history.withColumns(weekday_columns)
        .groupBy("weekday")
        .agg(F.avg("relative").alias("chain_factor"))
    )
    factor_sum = (
        or_zero(F.sum("relative").over(by_store_weekday))
        + F.coalesce("chain_factor", F.lit(1.0)) * prior_weeks
    )
    age = F.datediff(
        F.max(F.when(value.isNotNull(), F.col("business_day"))).over(by_store),
        "business_day",
    )
    level = F.try_divide(
        F.sum(F.col("weight") * value).over(by_store),
        F.sum(F.expr("weight * factor")).over(by_store),
    )
    return (
        union_all([history, future])
        .withColumns(weekday_columns)
        .join(F.broadcast(chain_factors), "weekday", "left")
        .withColumn(
            "weight", F.when(value.isNotNull(), F.pow(0.5, age / half_life_days))
        )
        .withColumn(
            "factor",
            factor_sum / (F.count("relative").over(by_store_weekday) + prior_weeks),
        )
        .withColumn(
            "forecast",
            F.round(F.greatest(level * F.col("factor"), F.lit(0.0)), _DECIMAL_PLACES),
        )
        .filter(value.isNull())
        .select("localid", "business_day", "forecast")
    )


def forecast_item_demand(
    scans: DataFrame,
    first_week: date,
    weeks: int = 2,
    candidates: Sequence[Smoothing] = _SMOOTHING_CANDIDATES,
) -> DataFrame:
    """Forecast each item's weekly quantity for `weeks` weeks starting at `first_week`, which must be a Monday.

    The model is fitted on the output of `sold_scans` before `first_week`. It uses the candidate with the lowest
    backtest error over the most recent weeks, across all items.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on a Monday, which {first_week} is not")
    age = (
        F.datediff(day_literal(first_week), trunc_to_week("opendate")) / DAYS_PER_WEEK
        - 1
    ).cast("int")
    demand, metrics = materialize_with_metrics(
        scans.filter(is_purchase() & before_day("opendate", first_week))
        .groupBy("item", age.alias("age"))
        .agg(F.sum("umsignedquantity").cast("double").alias("quantity")),
        "demand",
        weeks=or_zero(F.max("age")) + 1,
    )
    smoothing = (
        _select_best_candidate(demand, candidates, metrics.weeks, weeks)
        if metrics.weeks > weeks
        else max(candidates)
    )
    week_starts = F.array(
        *(day_literal(first_week + timedelta(weeks=offset)) for offset in range(weeks))
    )
    return (
        demand.groupBy("item")
        .agg(F.round(smoothing.level(metrics.weeks), _DECIMAL_PLACES).alias("forecast"))
        .select("item", F.explode(week_starts).alias("week_start"), "forecast")
    )


def _select_best_candidate(
    demand: DataFrame,
    candidates: Sequence[Smoothing],
    history_weeks: int,
    holdout_weeks: int,
) -> Smoothing:
    """Return the candidate with the lowest total absolute error on the holdout weeks."""
    actuals = [
        sum_or_zero(F.when(F.col("age") == age, F.col("quantity")))
        for age in range(holdout_weeks)
    ]
    errors = {
        f"error_{index}": sum(
            F.abs(actual - candidate.level(history_weeks, holdout_weeks))
            for actual in actuals
        )
        for index, candidate in enumerate(candidates)
    }
    item_errors = demand.groupBy("item").agg(
        *(error.alias(name) for name, error in errors.items())
    )
    total_errors = item_errors.agg(
        *(F.round(F.sum(name), _DECIMAL_PLACES) for name in errors)
    ).first()
    return min(zip(total_errors, candidates))[1]
