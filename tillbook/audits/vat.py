"""VAT aggregations across closures: the monthly VAT book and rate comparisons."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook import codes
from tillbook.functions.clock import trunc_to_month
from tillbook.functions.money import TOTAL_TYPE, split_net_first, total
from tillbook.operators import sales, tenders
from tillbook.operators.relational import union_all
from tillbook.plans.settlement import Settlement

# Sales header column suffix for each invoice type.
_HEADER_COLUMN_SUFFIXES = {codes.RECEIPT: "boleta", codes.INVOICE: "factura"}


def build_vat_book(headers: DataFrame, vat_rate: Decimal = codes.VAT_RATE) -> DataFrame:
    """Aggregate receipts and invoices by store and month, with the tax `drift` caused by per-closure rounding."""
    amount_cols = ("gross", "net", "tax")

    def build_entry(invoice_type: str, suffix: str) -> Column:
        amounts = (F.col(f"{name}amount{suffix}").alias(name) for name in amount_cols)
        return F.struct(F.lit(invoice_type).alias("invoicetype"), *amounts)

    entries = F.inline(
        F.array(
            *(
                build_entry(invoice_type, suffix)
                for invoice_type, suffix in _HEADER_COLUMN_SUFFIXES.items()
            )
        )
    )
    return (
        headers.select(
            "localid", trunc_to_month("closed").alias("closing_month"), entries
        )
        .groupBy("localid", "closing_month", "invoicetype")
        .agg(
            F.count_if(F.col("gross") != 0).alias("closures"),
            *(total(name).alias(name) for name in amount_cols),
        )
        .withColumn(
            "tax_on_total",
            split_net_first(F.col("gross"), vat_rate).tax.cast(TOTAL_TYPE),
        )
        .withColumn("drift", (F.col("tax") - F.col("tax_on_total")).cast(TOTAL_TYPE))
    )


def compute_tax_at_rates(
    settlement: Settlement, vat_rates: Iterable[Decimal]
) -> DataFrame:
    """Compute header, detail, discount and payment tax per store and VAT rate. Sources are joined only once."""
    settlement.share("documents").share("line_values", "paid")

    def compute_taxes(rate: Decimal) -> DataFrame:
        headers = sales.sales_header(settlement.closures, settlement.line_values, rate)
        detail = sales.sales_detail(settlement.line_values, rate)
        payments = tenders.payment_totals(
            settlement.paid,
            settlement.tables.paymentmodes,
            rate,
            settlement.parameters.excluded_modes,
        )
        tax_dfs = [
            headers.selectExpr("localid", "taxamounttotal AS header_tax"),
            detail.selectExpr(
                "localid",
                "taxamount AS detail_tax",
                "discounttaxamount AS discount_tax",
            ),
            payments.selectExpr("localid", "taxamount AS payment_tax"),
        ]
        scale = -rate.as_tuple().exponent
        return union_all(tax_dfs).withColumn(
            "vat_rate", F.lit(rate).cast(DecimalType(scale + 1, scale))
        )

    agg_exprs = [
        total(name).alias(name)
        for name in ("header_tax", "detail_tax", "discount_tax", "payment_tax")
    ]
    return (
        union_all(map(compute_taxes, vat_rates))
        .groupBy("vat_rate", "localid")
        .agg(*agg_exprs)
    )
