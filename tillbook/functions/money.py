"""Exact decimal arithmetic for VAT-inclusive amounts.

Sums widen in precision and are downcast only on output, so a large amount cannot overflow a job that filters it out.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal types for amounts and quantities up to closure grain, and for totals across closures.
AMOUNT_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"

# Spark reduces a quotient's scale as the dividend's precision grows. These types keep enough scale to detect exact
# rounding ties at any six-decimal rate, when the quotient is rounded directly or subtracted first, respectively.
_DIVIDEND_TYPE = "decimal(26,4)"
_MINUEND_TYPE = "decimal(24,4)"


class VatSplit(NamedTuple):
    net: Column
    tax: Column


def cast_amounts(df: DataFrame) -> DataFrame:
    """Cast every decimal column to `AMOUNT_TYPE`."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast(AMOUNT_TYPE) for name in decimal_cols}
    )


def round3(amount: Column) -> Column:
    """Round half-even to three decimal places."""
    return F.bround(amount, 3)


def mean3(amount: Column | str) -> Column:
    """Aggregate to the exact mean of the non-null amounts, rounded half-even to three decimal places."""
    return round3(F.try_divide(F.sum(amount).cast(_DIVIDEND_TYPE), F.count(amount)))


def split_net_first(gross: Column, rate: Decimal) -> VatSplit:
    """Round the net amount and derive tax as the remainder. Used for prices, sale lines, headers and guides."""
    net = round3(gross.cast(_DIVIDEND_TYPE) / F.lit(1 + rate))
    return VatSplit(net, round3(gross - net))


def split_tax_first(gross: Column, rate: Decimal) -> VatSplit:
    """Round the tax and derive the net amount as the remainder. Used for discounts and payments.

    Differs from `split_net_first` on rounding ties, which a 20% rate can produce from three-decimal amounts.
    """
    gross = gross.cast(_MINUEND_TYPE)
    tax = round3(gross - gross / F.lit(1 + rate))
    return VatSplit(round3(gross - tax), tax)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def total(amount: Column | str) -> Column:
    """Sum decimal amounts with `sum_or_zero`, with enough precision for totals across all stores."""
    return sum_or_zero(amount).cast(TOTAL_TYPE)


def whole_amount(amount: str) -> Column:
    """Truncate an amount toward zero to an integer."""
    return F.col(amount).cast("long")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since wide decimals would keep only six decimal places. Division by zero returns null."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
