"""The sales module: net scans into sale lines, then aggregate those into each closure's header, detail and prices."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.clock import to_epoch_seconds
from tillbook.functions.money import (
    mean3,
    or_zero,
    round3,
    split_net_first,
    split_tax_first,
    sum_or_zero,
)
from tillbook.keys import CLOSURE, DISCOUNTED_ITEM, REGISTER, TICKET, TICKET_SECOND
from tillbook.operators.facts import conform_to_fact_schema
from tillbook.operators.narrowing import build_label_dictionary, repartition_encoded
from tillbook.operators.registers import (
    MIN_PARTITIONS,
    aggregate_with_documents,
    join_colocated_documents,
)
from tillbook.operators.relational import (
    broadcast_if_small,
    move_columns_first,
    disable_broadcast,
    union_all,
)
from tillbook.operators.tickets import (
    has_key,
    is_cancellation,
    is_fiscal,
    is_sale,
    multiply_by_copies,
    filter_documents_with_scans,
)

# Columns that distinguish the lines of one item on a ticket, and the columns summed per line.
_LINE_KEY = ["opendate", "description", "unitamount", "measure"]
_SUM_COLUMNS = {"umquantity": "umsignedquantity", "amount": "signednationalamount"}
# Columns whose values repeat across scans of the same product.
_LABEL_COLUMNS = ["item", "description", "measure"]
# Columns whose values often repeat across those scans too.
_PRICE_COLUMNS = ["unitamount", "signednationalamount", "amount"]


def with_second(df: DataFrame) -> DataFrame:
    """Add the `second` column used to join discounts to their ticket."""
    return df.withColumn("second", to_epoch_seconds("opendate"))


def aggregate_discounts(discounts: DataFrame) -> DataFrame:
    """Count and sum the discounts per ticket and item."""
    return (
        with_second(discounts)
        .groupBy(*DISCOUNTED_ITEM)
        .agg(
            F.count("*").alias("discount_rows"),
            sum_or_zero("discountamount").alias("discountamount"),
        )
    )


def filter_known_measures(
    df: DataFrame, measures: DataFrame, exempt: Column | None = None
) -> DataFrame:
    """Keep the scans or lines that have a known unit of measure, as required for a sale, or that match `exempt`."""
    known_measures = broadcast_if_small(
        measures.selectExpr("id AS measure", "true AS is_measured")
    )
    condition = (
        F.col("is_measured") if exempt is None else F.col("is_measured") | exempt
    )
    return (
        df.join(known_measures, "measure", "left").filter(condition).drop("is_measured")
    )


def net_scans(scans: DataFrame) -> DataFrame:
    """Sum a ticket's scans and voids into one line per item, description, price and measure."""
    sums = [F.sum(column).alias(name) for name, column in _SUM_COLUMNS.items()]
    return (
        scans.filter(has_key())
        .groupBy(*dict.fromkeys([*TICKET, "item", *_LINE_KEY]))
        .agg(*sums)
    )


def net_scans_with_discounts(
    scans: DataFrame, discounts: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Net scans as in `net_scans`, adding `extra_aggs` and the item's total discount (or 0) to each of its lines.

    Discounts are unioned with the scans rather than joined. Duplicates of either are pre-aggregated before any shuffle,
    and one more shuffle, by ticket, is shared by the discount window and `join_documents`.
    """
    return (
        with_second(_union_scans_and_discounts(scans, discounts))
        .groupBy(*DISCOUNTED_ITEM, *_LINE_KEY, "is_scan")
        .agg(*_line_aggregates(), *extra_aggs)
        .repartition(*TICKET_SECOND)
        .withColumn(
            "discountamount",
            or_zero(F.sum("discountamount").over(Window.partitionBy(*DISCOUNTED_ITEM))),
        )
        .filter("is_scan")
        .drop("is_scan")
    )


def join_documents(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Join lines, which must have a `second` column, to their ticket's documents from `build_sale_documents`.

    A duplicated ticket's quantities and amounts are multiplied by its `copies`, but its discounts are not.
    """
    keyed_documents = disable_broadcast(
        with_second(documents).withColumnRenamed("opendate", "issued")
    )
    return (
        lines.join(keyed_documents, TICKET_SECOND)
        # An equality predicate would become part of the join key and force another shuffle of the lines.
        .filter("opendate >= issued AND opendate <= issued")
        .withColumns({name: multiply_by_copies(name) for name in _SUM_COLUMNS})
        .drop("issued", "rounded")
    )


def build_document_lines(
    scans: DataFrame,
    discounts: DataFrame,
    documents: DataFrame,
    num_partitions: int | None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Build the equivalent of `net_scans_with_discounts` followed by `join_documents`.

    With `num_partitions` from `estimate_register_partitions`, lines are shuffled once and can be aggregated per closure
    without another shuffle. Otherwise they are partitioned by ticket, which handles registers of any size.
    """
    if num_partitions is None:
        return join_documents(
            net_scans_with_discounts(scans, discounts, extra_aggs), documents
        )
    keys = [
        to_epoch_seconds("opendate").alias("second"),
        *dict.fromkeys([*TICKET, "item", *_LINE_KEY]),
        "is_scan",
    ]
    aggregates = [*_line_aggregates(), *extra_aggs]
    # For small inputs, dictionary encoding is not worth the extra pass to count labels.
    labels = (
        build_label_dictionary(scans, _LABEL_COLUMNS)
        if num_partitions > MIN_PARTITIONS
        else None
    )
    unioned = move_columns_first(
        _union_scans_and_discounts(scans, discounts),
        [*TICKET, *_LABEL_COLUMNS, *_PRICE_COLUMNS],
    )
    netted = aggregate_with_documents(
        unioned, documents.drop("rounded"), num_partitions, keys, aggregates, labels
    )
    # Putting `turn` before `item` lets the discount and document windows share one sort.
    discount = or_zero(
        F.sum("discountamount").over(Window.partitionBy(*TICKET_SECOND, "turn", "item"))
    )
    lines = join_colocated_documents(
        netted.withColumn("discountamount", discount).filter("is_scan OR turn = 0"),
        TICKET_SECOND,
    )
    return lines.withColumns(
        {name: multiply_by_copies(name) for name in _SUM_COLUMNS}
    ).drop("is_scan")


def flag_sole_lines(lines: DataFrame) -> DataFrame:
    """Add `is_sole`, which is true only where an item has exactly one sold line in its closure.

    Materializing lines loses their partitioning. The flag lets most of them skip the detail and price shuffles.
    """
    sold_line_count = F.count_if(is_sale() & is_fiscal()).over(
        Window.partitionBy("closed", *REGISTER, "item")
    )
    return lines.withColumn("is_sole", sold_line_count == 1)


def filter_sales_with_lines(
    documents: DataFrame, scans: DataFrame, measures: DataFrame
) -> DataFrame:
    """Keep the sale receipts and invoices that have at least one line."""
    return filter_documents_with_scans(
        documents.filter(is_sale() & is_fiscal()),
        filter_known_measures(scans, measures),
    )


def with_measure(df: DataFrame, measures: DataFrame) -> DataFrame:
    """Replace each row's `measure` with its id (`idmeasure`), name (`descripcion`) and `decimals`."""
    lookup = measures.select(
        F.col("id").alias("idmeasure"), F.col("name").alias("descripcion"), "decimals"
    )
    return df.withColumnRenamed("measure", "idmeasure").join(
        broadcast_if_small(lookup), "idmeasure"
    )


def line_gross_amount() -> Column:
    """Return a line's contribution to its closure's gross sales. The discount applies even if the amount is null."""
    return F.when(is_sale(), or_zero("amount") - F.col("discountamount"))


def compute_ticket_gross(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute `gross` for each ticket with sold lines. The lines are already colocated, so no shuffle is needed."""
    by_ticket = lines.filter(is_sale()).groupBy(*TICKET, "second", *extra_keys)
    return by_ticket.agg(F.sum(line_gross_amount()).alias("gross")).drop("second")


def sales_header(
    closures: DataFrame, lines: DataFrame, vat_rate: Decimal = codes.VAT_RATE
) -> DataFrame:
    """Return receipt, invoice and combined totals, split into net and VAT, for every closure, even without sales.

    Cancellations are never subtracted; only their discounts are reported. VAT is computed once per total.
    """
    discount = F.col("discountamount")
    invoice_type = F.col("invoicetype")
    totals = (
        union_all([lines, closures.select(*CLOSURE)])
        .groupBy(*CLOSURE)
        .agg(
            sum_or_zero(F.when(is_sale(), discount)).alias("discountamountsale"),
            sum_or_zero(F.when(is_cancellation(), discount)).alias(
                "discountamountsalecancel"
            ),
            sum_or_zero(
                F.when(invoice_type == codes.RECEIPT, line_gross_amount())
            ).alias("grossamountboleta"),
            sum_or_zero(
                F.when(invoice_type == codes.INVOICE, line_gross_amount())
            ).alias("grossamountfactura"),
        )
        .withColumn(
            "grossamounttotal", F.col("grossamountboleta") + F.col("grossamountfactura")
        )
    )
    vat_columns = {}
    for suffix in ("boleta", "factura", "total"):
        net, tax = split_net_first(F.col(f"grossamount{suffix}"), vat_rate)
        vat_columns |= {f"netamount{suffix}": net, f"taxamount{suffix}": tax}
    return conform_to_fact_schema(totals.withColumns(vat_columns), "sales_header")


def sales_detail(lines: DataFrame, vat_rate: Decimal = codes.VAT_RATE) -> DataFrame:
    """Sum quantity, sales, discount and VAT per closure, item, description and invoice type.

    Totals may not reconcile with the header: VAT is rounded per line, a line worth exactly 0 is valued at 1,
    and unlabelled lines, items whose quantity nets to 0 and closures without a Z number are excluded.
    """
    discounted = F.col("amount") - F.col("discountamount")
    sale = split_net_first(F.col("grossamount"), vat_rate)
    # Most lines have no discount, so convert 0 to null to skip the arithmetic.
    discount = split_tax_first(F.nullifzero("discountamount"), vat_rate)
    unrounded = {
        name: F.col(name) for name in ("umquantity", "discountamount", "grossamount")
    }
    vat_columns = {
        "taxamount": sale.tax,
        "netamount": sale.net,
        "discounttaxamount": discount.tax,
        "discountnetamount": discount.net,
    }
    gross_lines = lines.withColumn(
        "grossamount", F.when(discounted == 0, 1).otherwise(discounted)
    )
    totals = _aggregate_per_item(
        gross_lines,
        "invoicetype",
        unrounded | vat_columns,
        aggregate=sum_or_zero,
        of_one=or_zero,
    )
    totals = totals.withColumns(
        {name: round3(value) for name, value in unrounded.items()}
    )
    return conform_to_fact_schema(
        totals.filter(F.col("umquantity") != 0), "sales_detail"
    )


def item_prices(
    lines: DataFrame, measures: DataFrame, vat_rate: Decimal = codes.VAT_RATE
) -> DataFrame:
    """Compute the unweighted mean prices and discount of sold lines per closure, item, description and measure."""
    price = split_net_first(F.col("unitamount"), vat_rate)
    metrics = {
        "unitamount": F.col("unitamount"),
        "netunitamount": price.net,
        "taxunitamount": price.tax,
        "discountamount": F.col("discountamount"),
    }
    means = _aggregate_per_item(
        lines, "measure", metrics, aggregate=mean3, of_one=round3
    )
    return conform_to_fact_schema(
        with_measure(means, measures).filter(has_key(["descripcion", "decimals"])),
        "item_prices",
    )


def _union_scans_and_discounts(scans: DataFrame, discounts: DataFrame) -> DataFrame:
    return union_all(
        [scans.withColumn("is_scan", F.lit(True)), discounts.filter(has_key(["item"]))]
    ).filter(has_key())


def _line_aggregates() -> list[Column]:
    return [
        F.sum(column).alias(name)
        for name, column in (
            _SUM_COLUMNS | {"discountamount": "discountamount"}
        ).items()
    ]


def _aggregate_per_item(
    lines: DataFrame,
    extra_key: str,
    metrics: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    of_one: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate sold lines per closure, item, description and `extra_key`. `of_one` is `aggregate` for a single row."""
    keys = [*CLOSURE, "item", "description", extra_key]
    sold_lines = lines.filter(is_sale() & has_key(["item", "description", "z"]))
    aggregates = [aggregate(value).alias(name) for name, value in metrics.items()]
    if "is_sole" not in lines.columns:
        return sold_lines.groupBy(*keys).agg(*aggregates)
    sole_lines = sold_lines.filter("is_sole").select(
        *keys, *(of_one(value).alias(name) for name, value in metrics.items())
    )
    # Flagged lines come from registers that fit in one task. Colocating them shuffles less data than partial aggregates.
    repeated_lines = repartition_encoded(
        sold_lines.filter("NOT is_sole"), ["closed", *REGISTER]
    )
    return repeated_lines.groupBy(*keys).agg(*aggregates).unionByName(sole_lines)
