"""Tests for audit edge cases that generated data rarely covers."""

from tests.sample import SourceBuilder, scan, values
from tillbook.audits.guides import suggest_stores
from tillbook.audits.integrity import quarantine_failures
from tillbook.audits.tickets import compute_arrival_delays, find_number_gaps
from tillbook.operators.cancellations import (
    match_cancellations,
    get_sales_and_cancellations,
)
from tillbook.plans.settlement import Settlement
from tillbook.sources.stores import FileStore


def test_cancellation_matches_latest_strictly_earlier_sale_within_one_day(tables_of):
    sale_times = {
        1: ["2024-03-04 10:00"],
        2: ["2024-03-04 09:59:59.999999"],
        3: ["10:00", "10:01"],
        4: ["2024-03-04 23:00", "09:00", "09:00"],
    }
    source = SourceBuilder().ticket(9, "10:00", documenttype="sale-cancel", pos=5)
    for register, timestamps in sale_times.items():
        source.ticket(
            9, "10:00", scan("A", -1), documenttype="sale-cancel", pos=register
        )
        for number, timestamp in enumerate(timestamps):
            source.ticket(number, timestamp, scan("A"), pos=register)
    tables = tables_of(source)
    matches = match_cancellations(
        get_sales_and_cancellations(tables.tickets, tables.ticketitems)
    )
    assert values(matches, "pos", "total", "sale_ticketnumber") == [
        (1, -1190, 0),
        (2, -1190, None),
        (3, -1190, None),
        (4, -1190, 2),
        (5, None, None),
    ]


def test_reports_one_row_per_gap_regardless_of_length(tables_of):
    source = SourceBuilder().closure("08:00", "20:00", 10**17)
    for number in (3, 3, 4, 65_535, 65_536, 10**16):
        source.ticket(number, "09:00")
    gaps = find_number_gaps(Settlement.of(tables_of(source)).held_tickets)
    assert values(gaps, "first_missing", "last_missing") == [
        (5, 65_534),
        (65_537, 10**16 - 1),
    ]


def test_delays_are_rounded_down_and_use_first_arrival(tables_of):
    source = (
        SourceBuilder()
        .ticket(1, "09:00:00.5", received="09:00")
        .ticket(2, "09:00", received="10:00:00.9")
    )
    delays = compute_arrival_delays(
        tables_of(source.ticket(2, "09:00", received="23:00")).tickets
    )
    assert values(delays) == [(101, 2, 0, -1, 3600, 3600)]


def test_suggestions_use_code_point_edit_distance_and_break_ties_by_smallest_id(
    tables_of,
):
    source = (
        SourceBuilder()
        .add("addresses", id=204, address="Main St 2 ")
        .add("addresses", id=206, address=None)
    )
    for address in (
        "MAIN ST 1",
        " main st 1",
        "MAIN ST 3",
        "MÁÍÑ ST 1",
        "MÁÍÑ ST 7",
        None,
    ):
        source.add("dispatchguide", patent=2, deliveryaddress=address)
    tables = tables_of(source)
    assert values(suggest_stores(tables.dispatchguide, tables.addresses)) == [
        (" main st 1", 1, 205, 0),
        ("MAIN ST 3", 1, 204, 1),
        ("MÁÍÑ ST 1", 1, 205, 3),
        ("MÁÍÑ ST 7", 1, None, None),
    ]


def test_quarantines_full_row_once_per_failed_rule(spark, tables_of, tmp_path):
    source = SourceBuilder().ticket(1, "09:00", scan("sound"), payments=[(1, None, 5)])
    tables = tables_of(source.ticket(None, "09:00", scan("stray", measure=None)))
    counts = quarantine_failures(tables, FileStore(spark, str(tmp_path)))
    assert counts.count() == 11
    assert values(counts.filter("failed_rows > 0"), "rule") == [
        ("no_lines",),
        ("no_payment",),
        ("no_ticket",),
        ("null_key",),
        ("unknown_measure",),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "ticketitems.parquet"))
    assert values(quarantined_df, "rule", "item") == [
        ("no_ticket", "stray"),
        ("unknown_measure", "stray"),
    ]
