"""Control totals, by which the result of a load or an export is checked against another."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.money import TOTAL, sum_or_zero, total
from tillbook.keys import CLOSURE
from tillbook.operators.relational import count_rows, union_all
from tillbook.operators.screening import Screening
from tillbook.sources.schemas import FACT_TABLES, LEDGER, MARK_COLUMNS, WAREHOUSE_TABLES

# The column of each table whose sum stands for its contents.
_CONTROL_COLUMNS = {
    LEDGER: "ticketnumber_closed",
    "sales_header": "grossamounttotal",
    "sales_detail": "grossamount",
    "item_prices": "unitamount",
    "tenders": "grossamount",
    "deposits": "amount",
    "guide_header": "localiddestino",
    "guide_detail": "amount",
}

_ROW_COUNT_NAMES = {
    LEDGER: "closure_rows",
    "sales_header": "header_rows",
    "sales_detail": "detail_rows",
    "item_prices": "price_rows",
    "tenders": "tender_rows",
    "deposits": "deposit_rows",
    "guide_header": "guide_rows",
    "guide_detail": "guide_detail_rows",
}


def control_totals(
    datasets: Mapping[str, DataFrame], by: Sequence[str] = ("dataset", "localid")
) -> DataFrame:
    """Rows, distinct closure ids and the control sum per group. `dataset` in `by` is the table's name."""
    return (
        _per_id(datasets, [name for name in by if name != "dataset"])
        .groupBy(*by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("id").alias("id_count"),
            total("control_sum").alias("control_sum"),
        )
    )


def row_census(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Each different row of these tables as one text, its `content`, with its number of `copies`."""

    def as_text(name: str) -> DataFrame:
        exact = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        content = F.to_json(F.struct(*WAREHOUSE_TABLES[name].names), exact).alias(
            "content"
        )
        control = F.col(_CONTROL_COLUMNS[name]).cast(TOTAL).alias("control")
        return datasets[name].select(
            content, F.lit(name).alias("dataset"), "localid", "id", control
        )

    stacked = union_all(map(as_text, datasets)).groupBy(
        "content", "dataset", "localid", "id"
    )
    return stacked.agg(
        F.count("*").alias("copies"), F.sum("control").alias("control_sum")
    )


def change_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per table and store, the rows removed and added between one `row_census` and another, and the new totals."""
    earlier = before.selectExpr(
        "content", "dataset", "localid", "id", "copies AS earlier"
    )
    gain = F.col("copies") - F.col("earlier")
    return (
        union_all([earlier, after])
        .groupBy("content", "dataset", "localid", "id")
        .agg(
            *(
                sum_or_zero(F.col(name)).alias(name)
                for name in ("earlier", "copies", "control_sum")
            )
        )
        .groupBy("dataset", "localid")
        .agg(
            F.sum(F.greatest(-gain, F.lit(0))).alias("removed_rows"),
            F.sum(F.greatest(gain, F.lit(0))).alias("added_rows"),
            F.sum("copies").alias("row_count"),
            F.count_distinct(F.when(F.col("copies") > 0, F.col("id"))).alias(
                "id_count"
            ),
            total("control_sum").alias("control_sum"),
        )
    )


def table_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """The `change_totals` between two states of tables. Only closures that a `Screening` leaves open need a census."""
    states = (
        {name: state[name].select(*WAREHOUSE_TABLES[name].names) for name in after}
        for state in (before, after)
    )
    screened = Screening.of(*states, ["id", "localid"])
    keys = ["dataset", "localid"]
    altered = change_totals(row_census(screened.first), row_census(screened.second))
    whole = screened.decided.filter("NOT are_equal")
    parts = [
        altered.select(*keys, "removed_rows", "added_rows"),
        whole.selectExpr(
            *keys, "first_rows AS removed_rows", "second_rows AS added_rows"
        ),
        control_totals(after),
    ]
    counts = [
        sum_or_zero(name).alias(name)
        for name in ("removed_rows", "added_rows", "row_count", "id_count")
    ]
    return (
        union_all(parts)
        .groupBy(*keys)
        .agg(*counts, total("control_sum").alias("control_sum"))
    )


def marked_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and store that has any, the number of rows that are `marked` as sent."""
    marked = (
        rows.filter(F.col(MARK_COLUMNS[name]) != codes.NOT_SENT).select(
            F.lit(name).alias("dataset"), "localid"
        )
        for name, rows in datasets.items()
        if name in MARK_COLUMNS
    )
    return count_rows(union_all(marked), ["dataset", "localid"], "marked")


def closure_inventory(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Per closure id, its rows in each table and its gross sales, which shows a lost or doubled closure."""
    dataset = F.col("dataset")
    counts = [
        sum_or_zero(F.when(dataset == table, F.col("row_count"))).alias(name)
        for table, name in _ROW_COUNT_NAMES.items()
    ]
    gross = total(F.when(dataset == "sales_header", F.col("control_sum"))).alias(
        "gross"
    )
    return _per_id(datasets, []).groupBy("id").agg(*counts, gross)


def document_totals(documents: DataFrame) -> DataFrame:
    """For each nested closure document and each of its lists (`dataset`), the rows and their control sum."""

    def of_list(name: str) -> Column:
        controls = F.array_compact(F.col(name)[_CONTROL_COLUMNS[name]])
        control_sum = F.aggregate(
            controls,
            F.lit(0).cast(TOTAL),
            lambda so_far, value: (so_far + value).cast(TOTAL),
        )
        row_count = F.size(name).cast("long").alias("row_count")
        return F.struct(
            F.lit(name).alias("dataset"), row_count, control_sum.alias("control_sum")
        )

    return documents.select(*CLOSURE, F.inline(F.array(*map(of_list, FACT_TABLES))))


def _per_id(datasets: Mapping[str, DataFrame], by: Sequence[str]) -> DataFrame:
    narrowed = (
        rows.selectExpr(
            f"'{name}' AS dataset",
            "id",
            *by,
            f"CAST({_CONTROL_COLUMNS[name]} AS {TOTAL}) AS control",
        )
        for name, rows in datasets.items()
    )
    return (
        union_all(narrowed)
        .groupBy("id", "dataset", *by)
        .agg(F.count("*").alias("row_count"), F.sum("control").alias("control_sum"))
    )
