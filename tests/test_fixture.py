"""Hand-worked expectations on the eight-order fixture: they pin down readings an oracle could share."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import rounded_ratio
from marketlens.operators import delivery, facts, quality, retention, revenue
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def fact_rows(t):
    return facts.order_facts(t.shop_orders, t.order_lines, t.shoppers, t.products, t.shipments)


def test_unshipped_orders_are_the_cancelled_one(t):
    assert quality.unshipped_orders_by_status(t.shop_orders, t.shipments).collect() == [("Cancelled", 1)]


def test_promised_day_arrival_is_late_by_bucket_only(t):
    row = quality.delay_definition_comparison(t.shipments, t.shop_orders).first()
    assert tuple(row) == (6, 50.0, 33.3)


def test_category_share_rounds_half_up_and_counts_cancelled_orders(t):
    rows = {r.category: (r.gmv, r.pct_of_gmv) for r in revenue.category_gmv_share(t.order_lines, t.products).collect()}
    assert rows == {"Electronics": (3300, 75.9), "Books": (1051, 24.1)}


def test_monthly_repeat_rate_counts_the_current_month(t):
    rows = [tuple(r) for r in retention.monthly_repeat_rate(t.shop_orders).collect()]
    assert rows == [("2025-01-01", 3, 1, 0.3333), ("2025-02-01", 1, 0, 0.0), ("2025-04-01", 2, 1, 0.5)]


def test_matrix_keeps_null_apart_from_zero(t):
    rows = {r.ship_to_city: r for r in delivery.delay_city_carrier_matrix(t.shipments).collect()}
    mumbai = rows["Mumbai"]
    assert (mumbai.inhouse_pct, mumbai.boxhop_pct, mumbai.parcelwing_pct, mumbai.routelane_pct) == (0.0, 50.0, None, None)
    assert "Delhi" in rows


def test_order_gmv_is_unrounded(t):
    rows = {r.order_id: r for r in revenue.order_gmv(t.order_lines).collect()}
    assert (rows[1].gmv, rows[1].platform_revenue, rows[1].line_items) == (Decimal("1200.50"), Decimal("110.025000"), 3)
    assert 8 not in rows


def test_scorecard_counts_an_order_without_lines(t):
    rows = {(r.month, r.city): r for r in retention.monthly_city_scorecard(t.shop_orders, t.shoppers, t.order_lines).collect()}
    feb = rows[("2025-02-01", "Kolkata")]
    assert (feb.gmv, feb.number_of_orders, feb.unique_customers, feb.repeat_purchase_rate) == (700, 2, 1, 0.0)


def test_ninety_day_window_and_anchor_ties(t):
    rows = {r[0]: tuple(r[1:]) for r in retention.first_order_delay_repeat(t.shop_orders, t.shipments).collect()}
    assert rows == {"Delayed": (1, 1, 1.0), "OnTime": (2, 0, 0.0)}
    severity = {r[0]: tuple(r[1:]) for r in retention.repeat_by_delay_severity(t.shop_orders, t.shipments).collect()}
    assert severity == {"Late_1_2d": (1, 1, 1.0), "OnTime": (2, 0, 0.0)}


def test_seller_lane_with_two_lines_is_one_order(t):
    rows = delivery.seller_lane_performance(t.order_lines, t.shop_orders, t.shipments, min_orders=1).collect()
    lane = [r for r in rows if (r.seller_id, r.carrier, r.ship_to_city) == (10, "Parcelwing", "Jaipur")][0]
    assert (lane.delivered_orders, lane.total_gmv, lane.delayed_gmv, lane.delayed_order_rate, lane.avg_delay_days) == (
        1, 1101, 1101, 1.0, 0.0
    )


def test_not_on_time_includes_parcels_in_transit(t):
    ids = sorted(r.order_id for r in delivery.not_on_time_orders(t.shop_orders, t.shoppers, t.shipments).collect())
    assert ids == [1, 6, 7, 8]


def test_fact_gap_rules(fact_rows):
    rows = {r.order_id: r for r in fact_rows.collect()}
    assert len(rows) == 8
    assert rows[2].carrier == "Unshipped"
    assert rows[3].category == "Books"
    assert (rows[8].category, rows[8].gmv) == ("Unknown", Decimal("0.00"))


def test_ties_round_up(spark):
    row = spark.range(1).select(rounded_ratio(F.lit(57), F.lit(800), 4).alias("r"), rounded_ratio(F.lit(1), F.lit(8), 2).alias("s"))
    assert tuple(row.first()) == (0.0713, 0.13)


def test_odd_spellings_map_to_their_canonical_value(spark):
    from marketlens.operators import hygiene
    from marketlens.sources.schemas import SHIPMENTS, SHOPPERS

    t = fixture_tables(spark)
    # Made-up spellings: a tab, a line break, trailing spaces and capitals around canonical names.
    shoppers = spark.createDataFrame([(1, "\tMUMBAI\n"), (2, "Mumbai"), (3, " jaipur  "), (4, None), (5, "Atlantis")], SHOPPERS)
    shipments = t.shipments.unionByName(spark.createDataFrame([(9, "boxhop ", "Jaipur", None, "ontime")], SHIPMENTS))
    rows = {
        (r.column_name, r.value): (r.rows, r.canonical)
        for r in hygiene.nonstandard_values_report(t.replace(shoppers=shoppers, shipments=shipments)).collect()
    }
    assert rows[("shoppers.city", "\tMUMBAI\n")] == (1, "Mumbai")
    assert rows[("shoppers.city", " jaipur  ")] == (1, "Jaipur")
    assert rows[("shoppers.city", None)] == (1, None)
    assert rows[("shoppers.city", "Atlantis")] == (1, None)
    assert rows[("shipments.carrier", "boxhop ")] == (1, "Boxhop")
    assert rows[("shipments.delivery_status", "ontime")] == (1, "OnTime")
    assert ("shoppers.city", "Mumbai") not in rows


def test_decimal_ratios_round_once_and_exactly(spark):
    from marketlens.functions import rounded_decimal_ratio

    # 0.0023499999 must not become 0.0024 through a rounded intermediate quotient.
    row = spark.range(1).select(
        rounded_decimal_ratio(F.lit(Decimal("23.499999")).cast("decimal(20,6)"), F.lit(Decimal("10000.00")), 4).alias("a"),
        rounded_decimal_ratio(F.lit(Decimal("0.125")).cast("decimal(20,6)"), F.lit(Decimal("1.00")), 2).alias("b"),
        rounded_decimal_ratio(F.lit(Decimal("-0.125")).cast("decimal(20,6)"), F.lit(Decimal("1.00")), 2).alias("c"),
        rounded_decimal_ratio(F.lit(Decimal("5.00")), F.lit(Decimal("0.00")), 2).alias("d"),
        rounded_decimal_ratio(F.lit(Decimal("1.00")), F.lit(Decimal("3.00")), 1, factor=100).alias("e"),
    ).first()
    assert tuple(row) == (0.0023, 0.13, -0.13, None, 33.3)
