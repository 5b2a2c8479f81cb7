from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tests.sample import parse_timestamp, create_df, values
from tillbook.functions import clock, money, parsing
from tillbook.functions.identifiers import closure_id, line_code, ticket_code

AMOUNTS = st.decimals(-10, 10, places=4) | st.decimals(-(10**19), 10**19, places=4)
RATES = st.sampled_from([Decimal("0.19"), Decimal("0.2")]) | st.decimals(
    0, "0.999999", places=6
)


def exact_round3(amount: Fraction) -> Fraction:
    return round(amount, 3)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.lists(AMOUNTS, min_size=50), RATES)
@example(
    [Decimal(units).scaleb(-4) for units in range(9_999_980, 10_000_020)],
    Decimal("0.999999"),
)
def test_vat_splits_match_exact_arithmetic(spark, generated_amounts, rate):
    amounts = [
        *generated_amounts,
        *(Decimal(units).scaleb(-4) for units in range(-130, 130)),
    ]
    gross, exact_rate = F.col("gross"), Fraction(rate)
    splits = create_df(spark, "gross decimal(38,4)", zip(amounts)).select(
        gross, *money.split_net_first(gross, rate), *money.split_tax_first(gross, rate)
    )
    for amount, *actual in (map(Fraction, row) for row in splits.collect()):
        net = exact_round3(amount / (1 + exact_rate))
        tax = exact_round3(amount * exact_rate / (1 + exact_rate))
        assert actual == [
            net,
            exact_round3(amount - net),
            exact_round3(amount - tax),
            tax,
        ]


def test_net_first_and_tax_first_splits_differ_on_rounding_tie(spark):
    gross, rate = F.col("gross"), Decimal("0.20")
    net_columns = [
        money.split_net_first(gross, rate).net,
        money.split_tax_first(gross, rate).net,
    ]
    assert values(
        create_df(spark, "gross decimal(19,4)", [(0.003,)]).select(*net_columns)
    ) == [(0.002, 0.003)]


def test_tax_is_exact_for_totals_beyond_amount_type_range(spark):
    totals = [
        Decimal(units).scaleb(-4)
        for units in (*range(300), *range(10**25, 10**25 + 300))
    ]
    df = create_df(spark, "gross decimal(38,4)", zip(totals))
    tax_df = df.withColumn(
        "tax", money.split_net_first(F.col("gross"), Decimal("0.19")).tax
    )
    for gross, tax in (map(Fraction, row) for row in tax_df.collect()):
        assert tax == exact_round3(gross - exact_round3(gross / Fraction("1.19")))


def test_mean_ignores_nulls_and_rounds_half_to_even(spark):
    prices = [
        ("down", 1.002),
        ("down", 1.003),
        ("up", 1.003),
        ("up", 1.004),
        ("up", None),
        ("none", None),
    ]
    means = (
        create_df(spark, "kind string, price decimal(19,4)", prices)
        .groupBy("kind")
        .agg(money.mean3("price"))
    )
    assert values(means) == [("down", 1.002), ("none", None), ("up", 1.004)]


def test_cast_amounts_preserves_precision_and_raises_on_overflow(spark):
    amounts = [Decimal("-0.0001"), Decimal("999999999999999.9999"), None]
    cast_df = money.cast_amounts(create_df(spark, "amount decimal(38,4)", zip(amounts)))
    assert [row.amount for row in cast_df.collect()] == amounts
    with pytest.raises(ArithmeticException):
        money.cast_amounts(
            create_df(spark, "amount decimal(38,4)", [(10**15,)])
        ).collect()


def test_whole_amount_truncates_toward_zero(spark):
    amounts = create_df(spark, "amount decimal(19,4)", [(10.9,), (-10.9,)])
    assert values(amounts.select(money.whole_amount("amount"))) == [(-10,), (10,)]


def test_wall_clock_values_ignore_a_daylight_saving_gap(spark, set_option):
    set_option("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = parse_timestamp("2024-03-10 02:30:15.75")
    schema = "closed timestamp_ntz, opendate timestamp_ntz, localid long, pos long, ticketnumber long, item string"
    df = create_df(
        spark, schema, [(dst_gap_time, dst_gap_time, 101, 2, 77, "0042")]
    ).withColumn("code", ticket_code())
    actual = df.select(
        closure_id(),
        line_code("code"),
        clock.format_time("closed"),
        clock.hour_start("closed"),
        clock.from_epoch_seconds(clock.to_epoch_seconds("closed")),
        clock.trunc_to_week("closed"),
        clock.trunc_to_month("closed"),
    )
    assert tuple(actual.first()) == (
        "2403100230151012",
        "03102024023015.77.101.2.0042",
        "02:30:15",
        parse_timestamp("2024-03-10 02:00"),
        parse_timestamp("2024-03-10 02:30:15"),
        date(2024, 3, 4),
        date(2024, 3, 1),
    )


def test_date_range_bounds_are_inclusive(spark):
    timestamps = [
        "2024-03-03 23:59:59.999999",
        "2024-03-04 00:00",
        "23:59:59.999999",
        "2024-03-06 00:00",
        None,
    ]
    df = create_df(spark, "moment timestamp_ntz", zip(timestamps))
    filtered_df = df.filter(
        clock.within_days("moment", date(2024, 3, 4), date(2024, 3, 5))
    )
    assert values(filtered_df) == [
        (parse_timestamp(timestamps[1]),),
        (parse_timestamp(timestamps[2]),),
    ]
    assert df.filter(clock.within_days("moment", date.min, date.max)).count() == 4


# The malformed inputs are synthetic.
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_identifier,
            {" 0012 ": 12, "9" * 18: 10**18 - 1},
            [
                "12A",
                "12.0",
                "12e2",
                "+12",
                "-1",
                "9" * 19,
                "１２",
                "12\n",
                "\t12",
                "",
                None,
            ],
        ),
        (
            parsing.parse_amount,
            {"-3.5": Decimal("-3.5"), "007": Decimal(7), "1.2345": Decimal("1.2345")},
            ["3,5", ".5", "5.", "1.23456", "1e3", "1" * 16, "NaN", " "],
        ),
        (
            parsing.parse_moment,
            {
                "2024-02-29 10:15:00": datetime(2024, 2, 29, 10, 15),
                " 2024-03-05 10:15:00.25": parse_timestamp("10:15:00.25"),
            },
            [
                "2024-02-30 10:15:00",
                "2024-03-05",
                "2024-03-05T10:15:00",
                "2024-03-05 24:00:00",
                "2024-03-05 10:15:60",
            ],
        ),
    ],
)
def test_parsing_is_strict_and_returns_null_for_invalid_input(
    spark, parse, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert (
        dict(
            create_df(spark, "text string", zip(expected))
            .select("text", parse(F.col("text")))
            .collect()
        )
        == expected
    )
