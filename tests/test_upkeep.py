"""Tests for refreshing, verifying, exporting and compacting a loaded warehouse, using the ten-ticket sample."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.sample import (
    parse_timestamp,
    single_day_parameters,
    scan,
    make_sample_source,
    values,
)
from tillbook.jobs.supplements import Supplements
from tillbook.parameters import Module
from tillbook.sources import files

DEPOSITS = single_day_parameters(modules=[Module.DEPOSITS])
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def deposit_with_amount(tables, deposit_number: int, amount: int):
    return tables.tickets.filter(F.col("numerodeposito") == deposit_number).withColumn(
        "montodeposito", F.lit(amount)
    )


def test_sale_stays_pending_until_next_closure_and_is_booked_once(
    spark, tables_of, tmp_path
):
    source = (
        make_sample_source()
        .ticket(90, "15:00", scan("A"))
        .ticket(91, "22:00", scan("A", 2))
    )
    supplements = Supplements(spark, str(tmp_path))
    next_day = date(2024, 3, 6)

    def book_supplements(*first_day: date) -> tuple:
        supplements.book(tables_of(source), *first_day)
        return values(supplements.totals.read(), "closed", "gross"), values(
            supplements.waiting.read(), "ticketnumber"
        )

    first_closure_total = (parse_timestamp("21:00"), 1190)
    next_closed_at = parse_timestamp("2024-03-06 20:00")
    assert book_supplements() == ([first_closure_total], [(91,)])
    source.closure("2024-03-06 08:00", next_closed_at, 40).ticket(
        92, "2024-03-06 09:00", scan("A", 3)
    )
    assert book_supplements(next_day) == (
        [first_closure_total, (next_closed_at, 3570)],
        [(91,)],
    )
    assert book_supplements() == ([first_closure_total, (next_closed_at, 5950)], [])
