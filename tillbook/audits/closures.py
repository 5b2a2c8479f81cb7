"""Audits for missing closures, sequence errors, sales outliers and ledger mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import to_day
from tillbook.functions.money import cast_amounts, or_zero, ratio
from tillbook.keys import CLOSURE, REGISTER, REGISTER_DAY
from tillbook.operators.closures import is_selected_register
from tillbook.operators.ordered import (
    percentile,
    compute_cumulative_frequencies,
    with_running_aggregate,
)
from tillbook.operators.relational import allowing_skew_split, count_rows
from tillbook.sources.scratch import materialize


def find_sequence_errors(closures: DataFrame) -> DataFrame:
    """Find closures with a Z number gap, counter reset, invalid timestamps, time overlap or duplicate ID."""
    order_cols = ["closed", "opened", "ticketnumberopened", "ticketnumberclosed", "z"]
    # The struct matches the sort key, so its maximum over the preceding rows is the previous row.
    with_previous = with_running_aggregate(
        closures,
        REGISTER,
        order=order_cols,
        block=to_day("closed"),
        value=F.struct(*order_cols),
        aggregate=F.max,
    )
    duplicate_ids = count_rows(closures, ["id"], "namesakes").filter(
        F.col("namesakes") > 1
    )
    flags = {
        "counter_reversed": "ticketnumberopened > ticketnumberclosed",
        "bad_times": "opened IS NULL OR opened > closed",
        "overlaps_previous": "opened < preceding.closed",
        "shared_id": "namesakes IS NOT NULL",
    }
    return (
        with_previous.join(duplicate_ids, "id", "left")
        .selectExpr(
            *CLOSURE,
            "if(z > preceding.z, z - preceding.z - 1, 0) AS missing_z",
            *(f"({condition}) IS TRUE AS {name}" for name, condition in flags.items()),
        )
        .filter(" OR ".join(["missing_z > 0", *flags]))
    )


def find_unclosed_periods(tickets: DataFrame, days: DataFrame) -> DataFrame:
    """Find consecutive calendar days on which a register issued tickets but that no closure covers.

    `days` is the output of `explode_closure_days`.
    """
    dated_tickets = tickets.filter(
        is_selected_register() & F.col("opendate").isNotNull()
    ).withColumn("day", to_day("opendate"))
    row_number = F.row_number().over(Window.partitionBy(*REGISTER).orderBy("day"))
    return (
        count_rows(dated_tickets, REGISTER_DAY, "ticket_rows")
        .join(days, REGISTER_DAY, "left_anti")
        .withColumn("run", F.date_sub("day", row_number))
        .groupBy(*REGISTER, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.sum("ticket_rows").alias("ticket_rows"),
        )
        .drop("run")
    )


def find_ledger_issues(ledger: DataFrame, closures: DataFrame) -> DataFrame:
    """Find ledger IDs that are duplicated, have no closing date, or do not match exactly one source closure."""
    issue_type = (
        F.when(F.col("source_closures") == 0, "not_in_source")
        .when(F.col("dated_rows") == 0, "undated")
        .when(F.col("source_closures") > 1, "shared_id")
        .when(F.col("ledger_rows") > 1, "repeated")
    )
    return (
        ledger.groupBy("id")
        .agg(F.count("*").alias("ledger_rows"), F.count("closed").alias("dated_rows"))
        .join(count_rows(closures, ["id"], "source_closures"), "id", "left")
        .withColumn("source_closures", or_zero("source_closures"))
        .withColumn("problem", issue_type)
        .filter(F.col("problem").isNotNull())
    )


def find_sales_outliers(
    headers: DataFrame, min_closures: int = 10, mad_threshold: int = 5
) -> DataFrame:
    """Find closures with outlying gross sales, using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from its register's median. Registers with fewer than
    `min_closures` closures or a MAD of 0 are skipped.
    """
    sales = materialize(
        headers.select(*CLOSURE, F.col("grossamounttotal").alias("gross")), "sales"
    )
    medians = (
        compute_cumulative_frequencies(sales, REGISTER, "gross")
        .groupBy(*REGISTER)
        .agg(
            percentile("gross", 50).alias("median_gross"),
            F.sum("frequency").alias("closures"),
        )
        .filter(F.col("closures") >= min_closures)
    )
    signed_deviation = F.col("gross") - F.col("median_gross")
    deviations = materialize(
        sales.join(allowing_skew_split(medians), REGISTER).withColumn(
            "deviation", F.abs(signed_deviation)
        ),
        "centred",
    )
    register_mads = (
        compute_cumulative_frequencies(deviations, REGISTER, "deviation")
        .groupBy(*REGISTER)
        .agg(percentile("deviation", 50).alias("spread"))
        .filter(F.col("spread") > 0)
    )
    score = ratio(signed_deviation, "spread").alias("score")
    return cast_amounts(
        deviations.join(allowing_skew_split(register_mads), REGISTER)
        .filter(F.col("deviation") > F.col("spread") * mad_threshold)
        .select(*CLOSURE, "gross", "median_gross", "spread", score)
    )
