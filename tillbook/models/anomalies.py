"""Detect anomalous closures and rank them for review."""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.money import sum_or_zero
from tillbook.keys import CLOSURE, REGISTER
from tillbook.operators.ordered import magnitude_bucket, with_row_number
from tillbook.operators.relational import allowing_skew_split, union_all
from tillbook.operators.sales import line_gross_amount
from tillbook.operators.tickets import is_cancellation, is_fiscal, is_sale
from tillbook.plans.settlement import Settlement
from tillbook.sources.scratch import materialize, materialize_with_metrics

# SQL expressions for the closure features. `asinh` is a log-like transform that accepts zero and negative values.
_FEATURES = {
    "sales": "asinh(gross / 1000)",
    "mean_ticket": "asinh(gross / greatest(tickets, 1) / 1000)",
    "discounts": "asinh(100 * discounted / scale)",
    "cancellations": "asinh(20 * cancelled / scale)",
    "payment_gap": "asinh(20 * (paid - gross - rounded) / scale)",
    "cash_share": "asinh(cash / scale)",
    "rounding": "asinh(rounded / sqrt(greatest(tickets, 1)))",
    "deposits": "asinh((deposited - cash) / scale)",
}

# Pseudo-count of closures used to shrink each register's mean toward the chain-wide mean.
_PRIOR_CLOSURES = 5

# Added to every variance so that a near-constant feature cannot dominate the score.
_MIN_VARIANCE = 0.01

# Round scores to hide differences caused by floating-point summation order.
_DECIMAL_PLACES = 6


class _GaussianModel(NamedTuple):
    mean: np.ndarray
    covariance: np.ndarray


def closure_features(settlement: Settlement) -> DataFrame:
    """Compute sales, discount, cancellation, payment, rounding and deposit features for every closure."""
    sales = settlement.sale_lines.select(
        *CLOSURE,
        line_gross_amount().alias("gross"),
        F.when(is_sale(), F.col("discountamount")).alias("discounted"),
        F.when(is_cancellation(), -F.col("amount")).alias("cancelled"),
    )
    documents = settlement.documents.filter(is_sale() & is_fiscal()).select(
        *CLOSURE, "copies", "rounded"
    )
    payments = settlement.paid.filter(is_fiscal()).selectExpr(
        *CLOSURE,
        "grossamount AS paid",
        f"if(paymentmode = {codes.CASH_MODE}, grossamount, 0) AS cash",
    )
    deposits = settlement.deposits().select(
        *CLOSURE, F.col("amount").alias("deposited")
    )
    amount_cols = [
        "gross",
        "discounted",
        "cancelled",
        "rounded",
        "paid",
        "cash",
        "deposited",
    ]
    return (
        union_all([settlement.closures, sales, documents, payments, deposits])
        .groupBy(*CLOSURE)
        .agg(
            sum_or_zero("copies").alias("tickets"),
            *(sum_or_zero(name).cast("double").alias(name) for name in amount_cols),
        )
        .withColumn("scale", F.expr("greatest(abs(gross), abs(paid), 1000)"))
        .selectExpr(
            *CLOSURE, *(f"{formula} AS {name}" for name, formula in _FEATURES.items())
        )
    )


def rank_closures(features: DataFrame, tail_probability: float = 0.001) -> DataFrame:
    """Compute anomaly scores from `closure_features` and rank each store's closures for review.

    Features are centred on their register's smoothed mean. The `score` is their Mahalanobis distance under a
    Gaussian model, which is refitted once without the outliers found by the first fit. `main_factor` names the
    feature that contributes most, and `is_unusual` flags scores with a p-value below `tail_probability`. Real
    closures have heavier tails, so expect a few percent to be flagged.
    """
    feature_cols = [name for name in features.columns if name not in CLOSURE]
    residuals = materialize(
        _compute_register_residuals(features, feature_cols), "residuals"
    )
    is_unusual = F.col("score") > _chi_quantile(len(feature_cols), 1 - tail_probability)
    inliers = _with_anomaly_scores(
        residuals, feature_cols, _fit_gaussian(residuals, feature_cols)
    ).filter(~is_unusual)
    scored = _with_anomaly_scores(
        residuals, feature_cols, _fit_gaussian(inliers, feature_cols)
    ).select(*CLOSURE, "score", is_unusual.alias("is_unusual"), "main_factor")
    return with_row_number(
        scored,
        ["localid"],
        order=[F.desc("score"), *CLOSURE],
        block=-magnitude_bucket(F.col("score")),
        name="store_rank",
    )


def _compute_register_residuals(
    features: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    features, chain_means = materialize_with_metrics(
        features, "features", **{name: F.avg(name) for name in feature_cols}
    )
    smoothed_count = F.count("*") + _PRIOR_CLOSURES
    register_means = features.groupBy(*REGISTER).agg(
        *(
            (
                (F.sum(name) + _PRIOR_CLOSURES * (chain_means[name] or 0))
                / smoothed_count
            ).alias(f"usual_{name}")
            for name in feature_cols
        )
    )
    residuals = (f"{name} - usual_{name} AS {name}" for name in feature_cols)
    return features.join(allowing_skew_split(register_means), REGISTER).selectExpr(
        *CLOSURE, *residuals
    )


def _fit_gaussian(df: DataFrame, feature_cols: Sequence[str]) -> _GaussianModel:
    """Estimate the feature mean and covariance from first and second moments computed in a single pass."""
    upper = np.triu_indices(len(feature_cols))
    products = [
        f"{feature_cols[row]} * {feature_cols[column]}" for row, column in zip(*upper)
    ]
    moments = np.array(
        df.selectExpr(
            *(f"coalesce(avg({term}), 0)" for term in [*feature_cols, *products])
        ).first()
    )
    mean = moments[: len(feature_cols)]
    second_moments = np.zeros((len(feature_cols), len(feature_cols)))
    second_moments[upper] = second_moments.T[upper] = moments[len(feature_cols) :]
    return _GaussianModel(
        mean,
        second_moments
        - np.outer(mean, mean)
        + _MIN_VARIANCE * np.eye(len(feature_cols)),
    )


def _with_anomaly_scores(
    df: DataFrame, feature_cols: Sequence[str], model: _GaussianModel
) -> DataFrame:
    """Add `score` and `main_factor`. The squared score is the sum of the per-feature contributions."""
    centred = [f"({name} - {mean}D)" for name, mean in zip(feature_cols, model.mean)]
    contributions = {
        f"from_{name}": F.expr(
            f"{deviation} * ({' + '.join(f'{weight}D * {other}' for weight, other in zip(precision_row, centred))})"
        )
        for name, deviation, precision_row in zip(
            feature_cols, centred, np.linalg.inv(model.covariance)
        )
    }
    factors = (
        F.struct(F.col(f"from_{name}").alias("size"), F.lit(name).alias("name"))
        for name in feature_cols
    )
    return df.withColumns(contributions).withColumns(
        {
            "score": F.expr(
                f"round(sqrt(abs({' + '.join(contributions)})), {_DECIMAL_PLACES})"
            ),
            "main_factor": F.array_max(F.array(*factors))["name"],
        }
    )


def _chi_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Return a quantile of the chi distribution using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3
    ) ** 0.5
