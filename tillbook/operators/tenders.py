"""Compute the payments, cash rounding and deposits of each closure."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.money import split_tax_first
from tillbook.keys import CLOSURE, TICKET
from tillbook.operators.facts import conform_to_fact_schema
from tillbook.operators.registers import (
    aggregate_with_documents,
    join_colocated_documents,
)
from tillbook.operators.relational import broadcast_if_small, disable_broadcast
from tillbook.operators.tickets import (
    has_key,
    is_deposit,
    is_fiscal,
    is_sale,
    multiply_by_copies,
)


def join_payment_modes(
    payments: DataFrame,
    modes: DataFrame,
    excluded_modes: Sequence[int] = codes.EXCLUDED_MODES,
) -> DataFrame:
    """Join payments to their mode's `paymentid` and `name`, dropping those with an unknown or excluded mode."""
    included_modes = modes.filter(~F.col("id").isin(*excluded_modes)).select(
        F.col("id").alias("paymentid"), "name"
    )
    return payments.withColumnRenamed("paymentmode", "paymentid").join(
        broadcast_if_small(included_modes), "paymentid"
    )


def with_card_type(payments: DataFrame) -> DataFrame:
    """Add `cardtype`, replacing a null card type with an empty string."""
    return payments.withColumn("cardtype", F.coalesce("cardtypespdh4", F.lit("")))


def aggregate_closure_payments(
    documents: DataFrame, payments: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Sum the payments for the sales in the assigned `documents` per closure, mode, card type and invoice type.

    With `num_partitions` from `estimate_register_partitions`, this takes one shuffle instead of three.
    """
    tender_key = ["paymentmode", "cardtypespdh4"]
    amount = F.sum("amount").alias("amount")
    sales = documents.filter(is_sale()).select(
        *dict.fromkeys([*TICKET, *CLOSURE]), "invoicetype", "copies"
    )
    keyed = payments.filter(has_key())
    if num_partitions is None:
        joined = (
            keyed.groupBy(*TICKET, *tender_key)
            .agg(amount)
            .join(disable_broadcast(sales), TICKET)
        )
    else:
        joined = join_colocated_documents(
            aggregate_with_documents(
                keyed, sales, num_partitions, [*TICKET, *tender_key], [amount]
            )
        )
    return joined.groupBy(*CLOSURE, *tender_key, "invoicetype").agg(
        F.sum(multiply_by_copies("amount")).alias("grossamount")
    )


def payment_totals(
    closure_payments: DataFrame,
    modes: DataFrame,
    vat_rate: Decimal = codes.VAT_RATE,
    excluded_modes: Sequence[int] = codes.EXCLUDED_MODES,
) -> DataFrame:
    """Return the positive totals from `aggregate_closure_payments` for known, non-excluded modes, with their VAT.

    Null and empty card types are summed separately but both output as empty, so two rows can have the same labels.
    """
    gross = F.col("grossamount")
    totals = with_card_type(
        join_payment_modes(closure_payments.filter(gross > 0), modes, excluded_modes)
    )
    net, tax = split_tax_first(gross, vat_rate)
    return conform_to_fact_schema(
        totals.withColumns({"netamount": net, "taxamount": tax}), "tenders"
    )


def rounding_totals(documents: DataFrame) -> DataFrame:
    """Sum the cash rounding of assigned `documents` per closure and invoice type, as a payment mode without VAT."""
    totals = (
        documents.filter(is_sale() & is_fiscal())
        .groupBy(*CLOSURE, "invoicetype")
        .agg(F.sum("rounded").alias("grossamount"))
    )
    constant_columns = {
        "paymentid": F.lit(codes.ROUNDING_MODE),
        "name": F.lit(codes.ROUNDING_NAME),
        "cardtype": F.lit(""),
        "taxamount": F.lit(0),
        "netamount": F.lit(0),
    }
    return conform_to_fact_schema(totals.withColumns(constant_columns), "tenders")


def is_rounding() -> Column:
    """Whether a row of the tender table is cash rounding rather than a payment."""
    return (F.col("paymentid") == codes.ROUNDING_MODE) & F.col("name").eqNullSafe(
        codes.ROUNDING_NAME
    )


def drop_net_zero_rounding(rounding: DataFrame) -> DataFrame:
    """Drop a closure's rounding rows (at most two) when they sum to 0."""
    closure_sum = F.sum("grossamount").over(Window.partitionBy(*CLOSURE))
    return (
        rounding.withColumn("_sum", closure_sum).filter(F.col("_sum") != 0).drop("_sum")
    )


def deposits(assigned_tickets: DataFrame) -> DataFrame:
    """Return one row per closure and deposit ticket. Nothing is aggregated, so duplicate tickets are preserved."""
    renames = {
        "numerodeposito": "folio",
        "tipodeposito": "type",
        "montodeposito": "amount",
    }
    return conform_to_fact_schema(
        assigned_tickets.filter(is_deposit()).withColumnsRenamed(renames), "deposits"
    )
