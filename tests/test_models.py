"""Test models against simple baselines on holdout dates, and on small or degenerate inputs."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import connect
from tests.sample import SourceBuilder, create_df, scan, values
from tillbook.definitions import build_sql
from tillbook.functions.clock import before_day
from tillbook.keys import REGISTER, TICKET
from tillbook.models import queries
from tillbook.models.anomalies import closure_features, rank_closures
from tillbook.models.cancellations import score_sales
from tillbook.models.forecasts import forecast_item_demand, forecast_store_sales
from tillbook.models.queries import FORECAST_START_DATE, SCORING_START_DATE
from tillbook.models.segments import segment_registers
from tillbook.plans.settlement import Settlement
from tillbook.sources.tables import SourceTables


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def exactly(source_dir):
    connection = connect(source_dir)
    for name in ("sold_scans", "keyed_tickets", "cancellation_matches"):
        connection.execute(f"CREATE TABLE {name} AS {build_sql(name)}")
    return lambda sql: connection.sql(sql).to_arrow_table().to_pandas()


def test_store_forecasts_outperform_store_mean_baseline(spark, source_dir, exactly):
    daily_sales = exactly(
        """SELECT localid, opendate::DATE AS business_day, sum(signednationalamount)::DOUBLE AS actual
           FROM sold_scans GROUP BY ALL HAVING actual IS NOT NULL"""
    )
    store_means = (
        daily_sales[daily_sales.business_day < FORECAST_START_DATE]
        .groupby("localid")
        .actual.mean()
    )
    forecasts = queries.store_sales_forecast(spark, source_dir).toPandas()
    assert len(forecasts) == 14 * len(store_means) and (forecasts.forecast >= 0).all()
    holdout = forecasts.merge(daily_sales)
    baseline_error = (holdout.localid.map(store_means) - holdout.actual).abs().sum()
    assert (holdout.forecast - holdout.actual).abs().sum() <= 0.9 * baseline_error


def test_store_forecasts_learn_weekly_seasonality_and_ignore_future_data(spark):
    days = [FORECAST_START_DATE + timedelta(offset) for offset in range(-28, 3)]
    rows = [
        (
            101,
            f"{day} 09:00",
            10**8 if day >= FORECAST_START_DATE else day.weekday() + 1,
        )
        for day in days
    ]
    rows += [(102, "09:00", -5), (103, "09:00", 0), (104, "09:00", None)]
    sales_df = create_df(
        spark, "localid long, opendate timestamp_ntz, scanned decimal(19,4)", rows
    )
    forecasts = forecast_store_sales(sales_df, FORECAST_START_DATE, days=7)
    assert values(forecasts.where("localid = 101"), "forecast") == [
        (weekday,) for weekday in range(1, 8)
    ]
    assert set(values(forecasts.where("localid > 101"), "localid", "forecast")) == {
        (102, 0),
        (103, 0),
    }


def test_item_forecast_error_is_within_tolerance_of_best_baseline(
    spark, source_dir, exactly
):
    demand = exactly(
        """SELECT item, date_trunc('week', opendate)::DATE AS week_start, sum(umsignedquantity)::DOUBLE AS quantity
           FROM sold_scans WHERE item IS NOT NULL AND umsignedquantity > 0 GROUP BY ALL"""
    ).pivot_table("quantity", "item", "week_start", fill_value=0)
    forecasts = (
        queries.item_demand_forecast(spark, source_dir)
        .toPandas()
        .pivot_table("forecast", "item", "week_start")
    )
    history = demand.loc[:, demand.columns < FORECAST_START_DATE]
    history = history[history.sum(axis=1) > 0]
    assert list(forecasts.index) == list(history.index)
    actual = demand.loc[history.index, forecasts.columns]
    baseline_errors = [
        actual.sub(history.iloc[:, -weeks:].mean(axis=1), axis=0).abs().sum().sum()
        for weeks in (1, 4)
    ]
    assert (actual - forecasts).abs().sum().sum() <= 1.1 * min(baseline_errors)


def test_item_forecasts_need_only_one_week_and_ignore_future_data(spark):
    rows = [
        ("A", "2024-03-17 23:59", 3),
        ("A", "2024-03-17", -1),
        (None, "09:00", 1),
        ("B", "2024-03-18", 9),
    ]
    sales_df = create_df(
        spark,
        "item string, opendate timestamp_ntz, umsignedquantity decimal(19,4)",
        rows,
    )
    forecasts = forecast_item_demand(sales_df, FORECAST_START_DATE)
    assert values(forecasts) == [
        ("A", date(2024, 3, 18), 3),
        ("A", date(2024, 3, 25), 3),
    ]
    with pytest.raises(ValueError, match="Monday"):
        forecast_item_demand(sales_df, date(2024, 3, 19))


def test_segment_inertia_does_not_exceed_peak_period_baseline(
    spark, source_dir, exactly
):
    counts = exactly(
        """SELECT localid, pos, hour(opendate) AS hour, count(DISTINCT (ticketnumber, opendate)) AS sales
           FROM keyed_tickets WHERE documenttype = 'sale' GROUP BY ALL"""
    ).pivot_table("sales", REGISTER, "hour", fill_value=0)
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    def compute_centroid_distances(groups: pd.Series) -> pd.Series:
        return ((profiles - profiles.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        ) ** 0.5

    segments = (
        queries.register_segments(spark, source_dir)
        .toPandas()
        .set_index(REGISTER)
        .sort_index()
    )
    assert list(segments.ticket_count) == list(counts.sum(axis=1))
    assert set(segments.segment) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        segments.distance, compute_centroid_distances(segments.segment), atol=1e-9
    )
    peak_period = profiles.T.groupby(lambda hour: hour // 6).sum().idxmax()
    assert (segments.distance**2).sum() <= (
        compute_centroid_distances(peak_period) ** 2
    ).sum() + 1e-9


def test_identical_profiles_share_segment_and_empty_segments_are_reassigned(spark):
    hours = [7, 7, 8, 8, 9]
    rows = [
        (101, register, [float(hour == peak) for hour in range(24)])
        for register, peak in enumerate(hours)
    ]
    segments = segment_registers(
        create_df(spark, "localid long, pos long, profile array<double>", rows)
    ).collect()
    assert (
        len({(hours[row.pos], row.segment) for row in segments})
        == len({row.segment for row in segments})
        == 3
    )
    assert all(row.distance == 0 for row in segments)


def test_cancellation_risk_ranks_cancelled_sales_higher(spark, source_dir, exactly):
    scored = queries.cancellation_risk(spark, source_dir).toPandas()
    cancelled = exactly(
        f"""SELECT DISTINCT sale_opendate, sale_ticketnumber, localid, pos
            FROM cancellation_matches WHERE sale_opendate >= '{SCORING_START_DATE}'"""
    )
    assert set(scored[scored.cancelled][TICKET].itertuples(index=False)) == set(
        cancelled.itertuples(index=False)
    )
    assert scored.risk.between(0, 1).all()
    mean_rank = scored.risk.rank()[scored.cancelled].mean()
    roc_auc = (mean_rank - (len(cancelled) + 1) / 2) / (len(scored) - len(cancelled))
    assert roc_auc >= 0.7


def test_future_cancellations_and_partitioning_do_not_affect_risk_scores(
    spark, data_dir
):
    tables = SourceTables.in_folder(spark, str(data_dir / "sf0.01"))
    censored_df = tables.tickets.where(
        before_day("opendate", SCORING_START_DATE) | (F.col("documenttype") == "sale")
    )
    risk_scores = [
        values(
            score_sales(tickets, tables.ticketitems, SCORING_START_DATE),
            *TICKET,
            "risk",
        )
        for tickets in (tables.tickets, censored_df.repartition(5))
    ]
    assert risk_scores[0] == risk_scores[1]


def test_sales_get_default_risk_score_without_history(tables_of):
    tables = tables_of(SourceBuilder().ticket(1, "09:00"))
    assert values(
        score_sales(tables.tickets, tables.ticketitems, SCORING_START_DATE),
        "cancelled",
        "risk",
    ) == [(False, 0.5)]


def test_injected_anomalies_rank_first_with_correct_main_factor(tables_of):
    source = SourceBuilder()
    rng = np.random.default_rng(8)
    underpaid_z, discounted_z = 20, 40
    for z in range(1, 61):
        day = date(2024, 1, 1) + timedelta(z)
        price = int(rng.integers(9000, 11000))
        discount = price // 2 if z == discounted_z else 0
        paid = price // 2 if z == underpaid_z else price - discount
        source.closure(f"{day} 08:00", f"{day} 20:00", 10 * z, znumber=z)
        ticket_kwargs = {"discounts": [("A", discount)], "payments": [(2, "", paid)]}
        source.ticket(10 * z, f"{day} 09:00", scan("A", 1, price), **ticket_kwargs)
    ranked_df = rank_closures(closure_features(Settlement.of(tables_of(source))))
    anomalies = values(ranked_df.where("is_unusual"), "z", "main_factor")
    assert anomalies == [(underpaid_z, "payment_gap"), (discounted_z, "discounts")]
    assert values(ranked_df.where("store_rank <= 2"), "z") == [
        (underpaid_z,),
        (discounted_z,),
    ]
