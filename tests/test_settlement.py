"""Test settlement against hand-calculated results for the ten-ticket sample, and on edge cases."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.sample import (
    EVENING,
    MORNING,
    NEW_STORE,
    SourceBuilder,
    single_day_parameters,
    sort_rows,
    scan,
    values,
)
from tillbook.operators.closures import build_closure_ranges, select_closures
from tillbook.parameters import Module, RunParameters
from tillbook.plans.profiles import FactTables, Profile
from tillbook.plans.settlement import Settlement
from tillbook.sources.schemas import FACT_TABLES

AMOUNT_COLUMNS = ("grossamount", "taxamount", "netamount")
BOUND_COLUMNS = ("ticketnumberopened", "ticketnumberclosed")


@pytest.fixture(scope="module")
def facts(sample):
    settlement = Settlement.of(sample, single_day_parameters())
    return {
        profile: FactTables(settlement, profile)
        for profile in (Profile.LOAD, Profile.REPORT)
    }


def assert_rows_by_profile(
    facts, table, columns, common_rows, load_only=(), report_only=()
):
    assert values(facts[Profile.LOAD][table], *columns) == sort_rows(
        [*common_rows, *load_only]
    )
    assert values(facts[Profile.REPORT][table], *columns) == sort_rows(
        [*common_rows, *report_only]
    )


def single_closure_source() -> SourceBuilder:
    return SourceBuilder().closure("08:00", "20:00", 100)


def test_previous_closure_sets_lower_bound_even_outside_run_date_range(sample):
    closures = select_closures(sample.pos_totals, single_day_parameters())
    assert values(closures, "id", *BOUND_COLUMNS) == [
        (MORNING, 10, 20),
        (NEW_STORE, 0, 5),
        (EVENING, 20, 30),
    ]


def test_store_and_register_parameters_filter_closures(sample):
    assert values(
        select_closures(sample.pos_totals, single_day_parameters(stores=[99, 102])),
        "id",
    ) == [(NEW_STORE,)]
    assert select_closures(
        sample.pos_totals, single_day_parameters(register=0)
    ).isEmpty()


def test_fact_tables_match_declared_schemas(facts):
    actual_schemas = {
        name: df.schema.simpleString() for name, df in facts[Profile.LOAD].items()
    }
    assert actual_schemas == {
        name: schema.simpleString() for name, schema in FACT_TABLES.items()
    }


def test_sales_header(facts):
    amount_columns = [
        f"{prefix}{suffix}"
        for suffix in ("boleta", "factura", "total")
        for prefix in AMOUNT_COLUMNS
    ]
    assert_rows_by_profile(
        facts,
        "sales_header",
        ["id", "discountamountsale", "discountamountsalecancel", *amount_columns],
        [
            (
                MORNING,
                1068,
                50,
                3382,
                539.983,
                2842.017,
                1810,
                288.992,
                1521.008,
                5192,
                828.975,
                4363.025,
            ),
            (EVENING, 0, 0, 1190, 190, 1000, 0, 0, 0, 1190, 190, 1000),
        ],
        report_only=[(NEW_STORE, *[0] * 11)],
    )


def test_sales_detail(facts):
    discount_columns = ("discountamount", "discounttaxamount", "discountnetamount")
    assert_rows_by_profile(
        facts,
        "sales_detail",
        ["id", "item", "invoicetype", "umquantity", *AMOUNT_COLUMNS, *discount_columns],
        [
            (MORNING, "A", "ICAE", 2, 1810, 288.992, 1521.008, 380, 60.672, 319.328),
            (MORNING, "A", "TEL", 3, 3382, 539.983, 2842.017, 188, 30.017, 157.983),
            (MORNING, "B", "TEL", 1, 1, 0.16, 0.84, 500, 79.832, 420.168),
            (EVENING, "A", "TEL", 1, 1190, 190, 1000, 0, 0, 0),
        ],
    )


def test_item_prices(facts):
    assert_rows_by_profile(
        facts,
        "item_prices",
        [
            "id",
            "item",
            "unitamount",
            "taxunitamount",
            "netunitamount",
            "discountamount",
        ],
        [
            (MORNING, "A", 1142.5, 182.416, 960.084, 142),
            (MORNING, "B", 500, 79.832, 420.168, 500),
            (MORNING, "C", 700, 111.765, 588.235, 0),
            (EVENING, "A", 1190, 190, 1000, 0),
        ],
    )


def test_tenders(facts):
    assert_rows_by_profile(
        facts,
        "tenders",
        ["id", "paymentid", "name", "cardtype", "invoicetype", *AMOUNT_COLUMNS],
        [
            (MORNING, 1, "CASH", "", "TEL", 2190, 349.664, 1840.336),
            (MORNING, 1, "CASH", "", "TEL", 1190, 190, 1000),
            (MORNING, 2, "CARD", "VISA", "ICAE", 2000, 319.328, 1680.672),
            (MORNING, 0, "REDONDEO", "", "TEL", -2, 0, 0),
            (MORNING, 0, "REDONDEO", "", "ICAE", 0, 0, 0),
            (EVENING, 1, "CASH", "", "TEL", 1190, 190, 1000),
        ],
        load_only=[(EVENING, 0, "REDONDEO", "", "TEL", 0, 0, 0)],
    )


def test_deposits(facts):
    columns = ["id", "folio", "type", "amount", "sendstate", "sendresponse"]
    report_only_rows = [(NEW_STORE, 7002, "CASH", 20000, "0", "0")]
    assert_rows_by_profile(
        facts,
        "deposits",
        columns,
        [(MORNING, 7001, "CASH", 50000, "0", "0")],
        report_only=report_only_rows,
    )


def test_guide_header(facts):
    assert_rows_by_profile(
        facts,
        "guide_header",
        ["id", "documentnumber", "date", "hour", "patent", "localiddestino"],
        [(MORNING, 9001, date(2024, 3, 5), "12:30:00", 2, 205)],
        report_only=[(EVENING, 9002, date(2024, 3, 5), "16:00:00", 6, 0)],
    )


def test_guide_detail(facts):
    assert_rows_by_profile(
        facts,
        "guide_detail",
        [
            "id",
            "documentnumber",
            "item",
            "quantity",
            "amount",
            "taxamount",
            "netamount",
            "position",
        ],
        [
            (MORNING, 9001, "A", 4, 4760, 760, 4000, 1),
            (MORNING, 9001, "C", 2, 1400, 223.529, 1176.471, 2),
        ],
        report_only=[(EVENING, 9002, "A", 1, 1190, 190, 1000, 1)],
    )


def test_only_selected_modules_are_loaded_or_validated(sample):
    fact_tables = FactTables(
        Settlement.of(sample, single_day_parameters(modules=[Module.GUIDES])),
        Profile.LOAD,
    )
    assert list(fact_tables) == ["guide_header", "guide_detail"]
    assert values(fact_tables["guide_header"], "documentnumber") == [(9001,), (9002,)]


def test_half_open_bounds_count_a_boundary_ticket_once(sample):
    settlement = Settlement.of(sample, single_day_parameters(half_open=True))
    headers = settlement.sales_header()
    guides = settlement.guide_header()
    assert values(headers, "id", "grossamounttotal") == [
        (MORNING, 5192),
        (NEW_STORE, 0),
        (EVENING, 0),
    ]
    assert values(guides, "documentnumber", "localiddestino") == [
        (9001, 205),
        (9002, 0),
        (9003, 101),
    ]


def test_closures_with_same_open_time_share_predecessor_and_fan_out_successor(
    tables_of,
):
    source = SourceBuilder()
    for day, last_ticket_number in [
        (1, 100),
        (2, 200),
        (2, 200),
        (2, 210),
        (3, None),
        (4, 400),
    ]:
        source.closure(
            f"2024-03-0{day} 08:00", f"2024-03-0{day} 20:00", last_ticket_number
        )
    source.closure(None, "2024-03-09 20:00", 900)
    ranges = values(build_closure_ranges(tables_of(source).pos_totals), *BOUND_COLUMNS)
    assert ranges == [
        (0, 100),
        (0, 400),
        (0, 900),
        (100, 200),
        (100, 210),
        (200, 0),
        (210, 0),
    ]


def test_tickets_are_assigned_to_closures_by_calendar_day_and_ticket_number(tables_of):
    sessions = {
        1: ("2024-03-04 22:00", "02:00"),
        2: (None, "20:00"),
        3: ("2024-03-06 08:00", "2024-03-04 20:00"),
        4: ("1900-01-01 00:00", "20:00"),
    }
    source = SourceBuilder()
    for register, (opened, closed) in sessions.items():
        source.closure(opened, closed, 5, pos=register)
        for ticket_number, timestamp in [
            (1, "2023-01-01 12:00"),
            (2, "2024-03-04 09:00"),
            (5, "23:00"),
            (6, "01:00"),
        ]:
            source.ticket(ticket_number, timestamp, pos=register)
    settlement = Settlement.of(tables_of(source))
    assert values(settlement.held_tickets, "pos", "ticketnumber") == [
        (1, 2),
        (1, 5),
        (4, 1),
        (4, 2),
        (4, 5),
    ]
    assert values(settlement.closures, "pos") == [(1,), (2,), (3,), (4,)]


def test_lines_with_duplicates_nulls_and_inexact_matches(tables_of):
    source = single_closure_source().add("measure_units", id=2, name=None, decimals=3)
    source.ticket(
        1, "09:00:00.1", scan("twice sent", 1, 1000), discounts=[("twice sent", 100)]
    ).ticket(1, "09:00:00.1")
    source.ticket(2, "10:00:00.5", scan("stamped late", 1, 1000))
    for timestamp, amount in [("10:00:00.8", 10), ("10:00:01.0", 500)]:
        ticket_key = {
            "localid": 101,
            "pos": 1,
            "ticketnumber": 2,
            "opendate": timestamp,
        }
        source.add(
            "discounts", **ticket_key, item="stamped late", discountamount=amount
        )
    null_label_scans = [scan("nameless", 1, 20, description=None), scan(None, 1, 3)]
    measure_edge_cases = [
        scan("unknown measure", measure=9),
        scan("nameless measure", 1, 400, measure=2),
    ]
    source.ticket(
        3,
        "11:00",
        *null_label_scans,
        *measure_edge_cases,
        discounts=[(None, 1)],
        rounded=-2,
    )
    source.ticket(4, "12:00", scan("other case"), documenttype="Sale")
    settlement = Settlement.of(tables_of(source))
    assert values(settlement.sales_header(), "grossamounttotal") == [
        (1900 + 990 + 20 + 3 + 400,)
    ]
    assert values(settlement.sales_detail(), "item", "umquantity", "grossamount") == [
        ("nameless measure", 1, 400),
        ("stamped late", 1, 990),
        ("twice sent", 2, 1900),
    ]
    assert values(settlement.item_prices(), "item") == [
        ("stamped late",),
        ("twice sent",),
    ]
    assert values(settlement.rounding_totals(), "grossamount") == [(-2,)]


def test_detail_rounds_per_line_and_header_rounds_after_aggregation(tables_of):
    source = single_closure_source()
    for ticket_number in (1, 2, 3):
        source.ticket(ticket_number, "09:00", scan("A", 1, 1))
    settlement = Settlement.of(tables_of(source))
    assert values(settlement.sales_detail(), "netamount") == [(2.52,)]
    assert values(settlement.sales_header(), "netamounttotal") == [(2.521,)]


def test_excluded_payment_modes_and_vat_rate_are_configurable(sample):
    settlement = Settlement.of(
        sample, RunParameters.all_days(excluded_modes=(1, 2), vat_rate="0.25")
    )
    assert values(settlement.payment_totals(), "paymentid", *AMOUNT_COLUMNS) == [
        (40, 300, 60, 240)
    ]


def test_positions_are_sequential_across_all_guides_in_closure(tables_of):
    source = single_closure_source().guide(1, "09:00", scan("9"), scan("10"), sheet=8)
    source.guide(2, "10:00", scan("a"), scan("B"), sheet=7)
    positions = values(
        Settlement.of(tables_of(source)).guide_detail(),
        "position",
        "documentnumber",
        "item",
    )
    assert positions == [(1, 7, "B"), (2, 7, "a"), (3, 8, "10"), (4, 8, "9")]


def test_guides_match_across_stores_unless_dispatch_tables_include_store_id(tables_of):
    source = SourceBuilder()
    for store in (101, 102):
        source.closure("08:00", "20:00", 9, localid=store)
        source.guide(1, "09:00", scan("A"), sheet=store, patent=store, localid=store)
    tables = tables_of(source)
    settlement = Settlement.of(tables)
    assert settlement.guide_scans.count() == 8
    sheets = tables.sheets.withColumn("localid", F.col("thenumber"))
    dispatch_guides = tables.dispatchguide.withColumn("localid", F.col("patent"))
    matched_df = Settlement.of(
        tables.replacing({"sheets": sheets, "dispatchguide": dispatch_guides})
    ).guide_scans
    assert values(matched_df, "localid", "documentnumber") == [(101, 101), (102, 102)]


def test_ambiguous_address_raises_only_when_a_transfer_references_it(tables_of):
    source = (
        single_closure_source()
        .add("addresses", id=206, address="MAIN ST 1")
        .guide(1, "09:00", scan("A"), patent=1)
    )
    source.guide(2, "10:00", scan("A"), address="Main St 1").guide(3, "11:00")
    assert values(
        Settlement.of(tables_of(source)).guide_header(), "localiddestino"
    ) == [(0,), (101,)]
    with pytest.raises(SparkRuntimeException, match="MAIN ST 1"):
        Settlement.of(
            tables_of(source.guide(4, "12:00", scan("A")))
        ).guide_header().collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_max_amounts_keep_precision_and_excluded_rows_do_not_cause_overflow(
    tables_of, set_option, ansi
):
    set_option("spark.sql.ansi.enabled", ansi)
    max_amount = Decimal("999999999999999")
    net_amount = Decimal("840336134453780.672")
    max_scan = scan("A", 1, max_amount)
    source = (
        single_closure_source()
        .ticket(1, "09:00", max_scan, payments=[(1, None, max_amount)])
        .guide(2, "10:00", max_scan)
    )
    source.ticket(
        3,
        "11:00",
        max_scan,
        max_scan,
        invoicetype="INT",
        discounts=[("A", max_amount)] * 2,
        rounded=max_amount,
    )
    source.ticket(
        10**6, "12:00", max_scan, max_scan, payments=[(1, None, max_amount)] * 2
    )
    fact_tables = FactTables(Settlement.of(tables_of(source)), Profile.REPORT)
    columns_by_table = {
        "sales_header": ["grossamounttotal", "netamounttotal", "taxamounttotal"],
        "sales_detail": ["grossamount", "netamount", "taxamount"],
        "item_prices": ["unitamount", "netunitamount", "taxunitamount"],
        "tenders": ["grossamount", "netamount", "taxamount"],
        "guide_detail": ["amount", "netamount", "taxamount"],
    }
    for table, columns in columns_by_table.items():
        assert fact_tables[table].select(*columns).collect() == [
            (max_amount, net_amount, max_amount - net_amount)
        ], table
