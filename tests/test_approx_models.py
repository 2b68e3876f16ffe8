"""Approximate reports against exact answers, model quality on held-out rows, sampling and the forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions import month_label
from marketlens.operators import approx, delivery, facts, models
from marketlens.operators.revenue import order_gmv
from marketlens.sources import load_tables


@pytest.fixture(scope="module")
def t(spark, sf_small):
    return load_tables(spark, sf_small)


@pytest.fixture(scope="module")
def fact_rows(t):
    return facts.order_facts(t.shop_orders, t.order_lines, t.shoppers, t.products, t.shipments)


def test_active_customer_estimates_within_five_percent(t):
    exact = {
        r.month: r.n
        for r in t.shop_orders.groupBy(month_label("created_at").alias("month")).agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    estimates = {r.month: r.active_customers_est for r in approx.approx_monthly_active_customers(t.shop_orders).collect()}
    assert set(estimates) == set(exact)
    assert all(abs(estimates[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values: np.ndarray, estimate, q: float) -> bool:
    n = len(values)
    lo = np.searchsorted(values, estimate, side="left")
    hi = np.searchsorted(values, estimate, side="right")
    target = q * n
    return estimate in set(values.tolist()) and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_delay_quantiles_are_population_values_near_their_rank(t):
    days = delivery.days_past_promise(t.shipments, t.shop_orders).where(F.col("days_past_promise").isNotNull()).toPandas()
    result = approx.approx_delay_days_quantiles(t.shipments, t.shop_orders).collect()
    assert result
    for row in result:
        values = np.sort(days.loc[days.carrier == row.carrier, "days_past_promise"].to_numpy())
        assert row.n == len(values)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, estimate, q)


def test_order_value_quantiles_are_population_values_near_their_rank(t):
    months = t.shop_orders.select("order_id", month_label("created_at").alias("month")).distinct()
    values = months.join(order_gmv(t.order_lines).where(F.col("gmv").isNotNull()), "order_id").toPandas()
    for row in approx.approx_order_value_quantiles(t.order_lines, t.shop_orders).collect():
        population = np.sort(values.loc[values.month == row.month, "gmv"].astype(float).to_numpy())
        assert row.n == len(population)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(population, float(estimate), q)


def test_lane_lead_time_quantiles_are_population_values_near_their_rank(t):
    days = approx.lane_lead_days(t.shipments, t.shop_orders).toPandas()
    rows = approx.delivery_lead_time_quantiles(t.shipments, t.shop_orders).collect()
    assert len(rows) == len(days.groupby(["carrier", "ship_to_city"]))
    for row in rows:
        lane = days[(days.carrier == row.carrier) & (days.ship_to_city == row.ship_to_city)]
        values = np.sort(lane.lead_days.to_numpy())
        assert row.n == len(values)
        for q, estimate in ((0.5, row.p50_lead_days), (0.9, row.p90_lead_days)):
            assert _rank_ok(values, estimate, q)


def test_heavy_sellers_match_exact_counts(t):
    n = t.order_lines.count()
    exact = {r.seller_id: r["count"] for r in t.order_lines.groupBy("seller_id").count().collect()}
    found = {r.seller_id: r.lines_est for r in approx.approx_heavy_sellers(t.order_lines).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(found)
    assert all(exact[s] >= 0.009 * n and abs(found[s] - exact[s]) <= 0.001 * n for s in found)


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels == 1
    n_pos, n_neg = positives.sum(), (~positives).sum()
    return (ranks[positives].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_late_delivery_model_ranks_and_calibrates_held_out_orders(t, fact_rows):
    scored = models.late_delivery_model(fact_rows, t.shop_orders, t.order_lines, t.shipments)
    truth = fact_rows.where((F.col("has_outcome") == 1) & (F.pmod("order_id", F.lit(5)) == 0)).select("order_id", "is_delayed")
    joined = scored.join(truth, "order_id").toPandas()
    assert len(joined) == truth.count() == scored.count()
    assert joined.late_probability.between(0, 1).all()
    assert _auc(joined.is_delayed.to_numpy(), joined.late_probability.to_numpy()) >= 0.60
    assert abs(joined.late_probability.mean() - joined.is_delayed.mean()) <= 0.03


def test_repeat_propensity_scores_every_anchored_customer(t):
    scored = models.repeat_propensity_model(t.shop_orders, t.shipments, t.order_lines, t.shoppers).toPandas()
    assert len(scored) == scored.customer_id.nunique() > 0
    assert scored.repeat_probability.between(0, 1).all()
    held = scored[scored.is_holdout & scored.observable]
    assert abs(held.repeat_probability.mean() - held.repeated_90d.mean()) <= 0.05


def test_forecast_extends_each_city_by_three_months(fact_rows):
    forecast = models.monthly_gmv_forecast(fact_rows).toPandas()
    cities = {r.city for r in fact_rows.select("city").distinct().collect()}
    assert set(forecast.city) == cities
    assert (forecast.groupby("city").size() == 3).all()
    assert (forecast.gmv_forecast >= 0).all()
    assert forecast.month.min() > str(fact_rows.agg(F.max("month")).first()[0])
