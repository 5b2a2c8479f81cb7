"""Predict which sales are likely to be cancelled, since cancelled sales remain in the settled totals."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import before_day
from tillbook.functions.money import or_zero, sum_or_zero
from tillbook.keys import REGISTER, TICKET, TICKET_COLUMNS
from tillbook.operators.cancellations import (
    match_cancellations,
    get_sales_and_cancellations,
)
from tillbook.operators.relational import allowing_skew_split, count_rows
from tillbook.sources.scratch import materialize, materialize_with_metrics

# Pseudo-count of sales used to shrink each register's cancellation rate toward the chain-wide rate.
_PRIOR_SALES = 50

_TICKET_FEATURES = ["has_value", "value_band", "size_band"]
_FEATURES = ["register_log_odds", *_TICKET_FEATURES]

# Round coefficients to hide differences caused by floating-point summation order.
_DECIMAL_PLACES = 5


def score_sales(tickets: DataFrame, scans: DataFrame, first_day: date) -> DataFrame:
    """Return each sale on or after `first_day` with its cancellation `risk` and whether it was actually `cancelled`.

    A logistic regression on sale value, sale size and the register's cancellation history is trained only on data
    available before that day. The features are bucketed, so training runs on a weighted table of feature
    combinations rather than on individual sales.
    """
    transactions = materialize(get_sales_and_cancellations(tickets, scans), "valued")
    cancelled_sales = (
        match_cancellations(transactions)
        .filter(F.col("sale_opendate").isNotNull())
        .groupBy("sale_opendate", "sale_ticketnumber", *REGISTER)
        .agg(F.min("opendate"))
        .toDF(*TICKET, "cancelled_at")
    )
    sales = _with_bucketed_features(transactions.filter("sells")).join(
        materialize(cancelled_sales, "undone"), TICKET, "left"
    )
    is_training = before_day("opendate", first_day)
    label = F.col("label")
    training_sales = sales.filter(is_training).withColumn(
        "label", or_zero(before_day("cancelled_at", first_day).cast("int"))
    )
    weighted_examples, chain_totals = materialize_with_metrics(
        count_rows(training_sales, [*REGISTER, *_TICKET_FEATURES, "label"], "weight"),
        "cells",
        sales=sum_or_zero("weight"),
        cancelled=sum_or_zero(label * F.col("weight")),
    )
    register_totals = allowing_skew_split(
        weighted_examples.groupBy(*REGISTER).agg(
            F.sum("weight").alias("sales"),
            F.sum(label * F.col("weight")).alias("undone"),
        )
    )
    chain_rate = (chain_totals.cancelled + 1) / (chain_totals.sales + 2)
    log_odds = F.lit(math.log(chain_rate / (1 - chain_rate)))
    if 0 < chain_totals.cancelled < chain_totals.sales:
        # Avoid target leakage: exclude each sale from its own register's totals, as at scoring time.
        leave_one_out = {"sales": F.col("sales") - 1, "undone": F.col("undone") - label}
        training_examples = weighted_examples.join(
            register_totals, REGISTER
        ).withColumns(leave_one_out)
        log_odds = _fit_logistic_regression(
            _with_register_log_odds(training_examples, chain_rate)
        )
    return _with_register_log_odds(
        sales.filter(~is_training).join(register_totals, REGISTER, "left"), chain_rate
    ).select(
        *TICKET_COLUMNS,
        F.col("cancelled_at").isNotNull().alias("cancelled"),
        (1 / (1 + F.exp(-log_odds))).alias("risk"),
    )


def _with_bucketed_features(sales: DataFrame) -> DataFrame:
    value = F.greatest(F.col("scanned").cast("double"), F.lit(0.0))
    return sales.withColumns(
        {
            "has_value": (value > 0).cast("int"),
            "value_band": F.floor(F.log2(value + 1)),
            "size_band": F.floor(2 * F.log2(or_zero("scan_rows") + 1)),
        }
    )


def _with_register_log_odds(df: DataFrame, chain_rate: float) -> DataFrame:
    rate = (or_zero("undone") + _PRIOR_SALES * chain_rate) / (
        or_zero("sales") + _PRIOR_SALES
    )
    return df.withColumn("register_log_odds", F.ln(rate / (1 - rate)))


def _fit_logistic_regression(weighted_examples: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression, so scoring stays in whole-stage codegen."""
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        weighted_examples
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=25, tol=1e-5
    ).fit(assembled)
    terms = (
        F.col(name) * round(float(weight), _DECIMAL_PLACES)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, _DECIMAL_PLACES)))
