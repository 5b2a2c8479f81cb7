"""Tests for incrementally maintained tables: merges, refreshes and restatements must be idempotent."""

from datetime import date

import pytest

from tests.sample import (
    DAY,
    EVENING,
    MORNING,
    SourceBuilder,
    parse_timestamp,
    create_df,
    single_day_parameters,
    scan,
    make_sample_source,
    values,
)
from tillbook.jobs.daily_sales import DailyItemSales
from tillbook.jobs.price_history import PriceHistory, compute_daily_prices
from tillbook.jobs.restatement import RestatableHeaders
from tillbook.jobs.uploads import CurrentTickets, UploadIngestion
from tillbook.parameters import RunParameters
from tillbook.plans.settlement import Settlement


def test_rejected_uploads_are_quarantined_once_with_raw_values(
    spark, tables_of, tmp_path
):
    # The malformed values are synthetic.
    source = (
        SourceBuilder()
        .upload(1, ticketnumber=" 0012", rounded=" ")
        .upload(2, ticketnumber="12A", rounded="1,5")
    )
    uploads = tables_of(
        source.upload(3, pos="").upload(4, montodeposito="1e3")
    ).ticket_uploads
    ingestion = UploadIngestion(spark, str(tmp_path))
    ingestion.receive(uploads.filter("uploadid < 3"))
    ingestion.receive(uploads)
    assert values(ingestion.accepted.read(), "uploadid", "ticketnumber", "rounded") == [
        (1, 12, None)
    ]
    assert values(
        ingestion.quarantine.read(), "uploadid", "ticketnumber", "bad_column"
    ) == [
        (2, "12A", "ticketnumber"),
        (3, "12", "pos"),
        (4, "12", "montodeposito"),
    ]


def test_upload_merge_is_order_independent_and_idempotent(spark, tables_of, tmp_path):
    source = SourceBuilder().ticket(None, "10:00").ticket(12, "10:00", received="22:00")
    source.ticket(13, "10:00", received="23:00", document=None).ticket(
        13, "10:00", received="23:00", document="tied"
    )
    source.upload(1, document="beaten").upload(2, document=None).upload(
        3, "21:00", document="older"
    )
    source.upload(4, ticketnumber="13").upload(
        5, ticketnumber="14", document="new"
    ).upload(6, ticketnumber="x")
    tables = tables_of(source)
    current_tickets = CurrentTickets(spark, str(tmp_path))
    current_tickets.rebuild(tables.tickets)
    for batch_filter in ("uploadid IN (2, 5, 6)", "uploadid IN (1, 3, 4)"):
        current_tickets.merge(tables.ticket_uploads.filter(batch_filter))
    merged_files = set(current_tickets.read().inputFiles())
    current_tickets.merge(tables.ticket_uploads)
    assert set(current_tickets.read().inputFiles()) == merged_files
    assert values(
        current_tickets.read(), "ticketnumber", "document", "uploadid", "outcome"
    ) == [
        (12, None, 2, "updated"),
        (13, "tied", None, "kept"),
        (14, "new", 5, "inserted"),
    ]
    assert (
        current_tickets.keyless.read().count(),
        current_tickets.quarantine.read().count(),
    ) == (1, 1)


def test_refresh_overwrites_only_requested_day(spark, tables_of, tmp_path):
    daily_sales = DailyItemSales(spark, str(tmp_path))
    daily_sales.refresh(
        tables_of(make_sample_source().ticket(5, "2024-03-04 09:00", scan("Z"))),
        RunParameters.all_days(),
    )
    corrected_tables = tables_of(
        SourceBuilder().closure("08:00", "20:00", 9).ticket(1, "09:00", scan("Y"))
    )
    daily_sales.refresh(corrected_tables, single_day_parameters())
    assert values(daily_sales.read(), "closing_day", "item") == [
        (date(2024, 3, 4), "Z"),
        (date(2024, 3, 5), "Y"),
    ]
    with pytest.raises(ValueError, match="whole chain"):
        daily_sales.refresh(corrected_tables, single_day_parameters(stores=[101]))


def test_incremental_merges_build_expected_price_history(spark, tmp_path):
    prices_by_day = {
        1: [10],
        2: [10, 10, 99],
        4: [10, 0, 0],
        5: [10, 12],
        6: [12],
        9: [10, None],
    }
    rows = [
        (101, "A", f"2024-03-0{day} 09:00", price)
        for day in prices_by_day
        for price in prices_by_day[day]
    ]
    sales = create_df(
        spark,
        "localid long, item string, opendate timestamp_ntz, unitamount decimal(19,4)",
        rows,
    )
    prices = compute_daily_prices(sales)
    history = PriceHistory(spark, str(tmp_path))
    for day in (2, 5, 5, 3, 9):
        history.merge(prices, through=date(2024, 3, day))
    assert values(history.read(), "valid_from", "valid_to", "price", "days_seen") == [
        (date(2024, 3, 1), date(2024, 3, 5), 10, 3),
        (date(2024, 3, 5), date(2024, 3, 9), 12, 2),
        (date(2024, 3, 9), None, 10, 1),
    ]


def test_restatement_replaces_only_closures_with_late_tickets_and_is_idempotent(
    spark, tables_of, tmp_path
):
    tables = tables_of(
        make_sample_source().ticket(17, "13:00", scan("A"), received=f"{DAY} 14:00:01")
    )
    headers = RestatableHeaders(spark, str(tmp_path))
    headers.settle(tables)
    assert {(MORNING, 5192), (EVENING, 1190)} < set(
        values(headers.read(), "id", "grossamounttotal")
    )

    restated = values(
        headers.restate(tables),
        "id",
        "cutoff",
        "late_rows",
        "gross_before",
        "gross_after",
    )
    assert restated == [(MORNING, parse_timestamp("14:00"), 1, 5192, 6382)]
    assert headers.restate(tables).isEmpty()
    headers.settle(tables)
    assert values(headers.read()) == values(Settlement.of(tables).sales_header())
