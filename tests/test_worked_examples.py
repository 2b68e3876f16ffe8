"""Reports on small tables whose results are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketlens.operators import delivery, parcels, retention
from marketlens.operators.facts import order_facts
from marketlens.operators.line_facts import line_facts
from marketlens.sources.schemas import ORDER_LINES, PRODUCTS, SHIPMENT_UPDATES, SHIPMENTS, SHOP_ORDERS, SHOPPERS
from tests.fixture_tables import d, ts


def _lanes(spark, *lanes):
    """Shipments of lanes given as (carrier, city, completed, late)."""
    rows = []
    for carrier, city, completed, late in lanes:
        rows += [(len(rows) + i, carrier, city, ts("2025-01-03"), "Late_5p" if i < late else "OnTime") for i in range(completed)]
    return spark.createDataFrame([*rows, (-1, "A", "X", None, "InTransit")], SHIPMENTS)


def test_bad_lanes_go_to_the_best_other_carrier(spark):
    shipments = _lanes(spark, ("A", "X", 10, 8), ("B", "X", 10, 2), ("C", "X", 5, 1), ("D", "X", 4, 0), ("E", "X", 5, 4), ("A", "Y", 6, 3), ("B", "Y", 4, 0))
    plan = {row[:2]: row[2:] for row in map(tuple, delivery.lane_reassignment_plan(shipments, min_orders=5).collect())}
    # B and C are equally good in X, D has too few parcels, and nobody else serves Y often enough.
    after = pytest.approx((18 - 6 - 3) / 44)
    assert plan == {
        ("A", "X"): (10, 0.8, "B", 0.2, pytest.approx(6), 18 / 44, after),
        ("E", "X"): (5, 0.8, "B", 0.2, pytest.approx(3), 18 / 44, after),
        ("A", "Y"): (6, 0.5, None, None, 0, 18 / 44, after),
    }
    assert delivery.lane_reassignment_plan(shipments, min_orders=50).count() == 0


def _first_deliveries(spark, customers):
    """Orders of customers given as (city, late, day of the first order, days until the next one or None)."""
    orders, shipments, homes = [], [], []
    for customer, (city, late, first, again) in enumerate(customers):
        start = ts("2025-01-01 12:00:00") + (ts(f"2025-01-{first:02}") - ts("2025-01-01"))
        orders.append((10 * customer, customer, start, "Delivered", None, 0))
        if again is not None:
            orders.append((10 * customer + 1, customer, start + again * (ts("2025-01-02") - ts("2025-01-01")), "Cancelled", None, 0))
        shipments.append((10 * customer, "A", city, ts("2025-06-01"), "Late_1_2d" if late else "OnTime"))
        homes.append((customer, city))
    return spark.createDataFrame(orders, SHOP_ORDERS), spark.createDataFrame(shipments, SHIPMENTS), spark.createDataFrame(homes, SHOPPERS)


def test_delay_effect_within_cities(spark):
    # In X one of two on-time and no late customer comes back within ten days, in Y both kinds do; Z has no late customer.
    customers = [("X", False, 1, 5), ("X", False, 1, 11), ("X", True, 1, None), ("X", True, 1, 12), ("Y", False, 2, 10), ("Y", True, 2, 1), ("Z", False, 2, None), ("X", True, 9, None)]
    orders, shipments, homes = _first_deliveries(spark, customers)
    nothing = spark.createDataFrame([], ORDER_LINES), homes, spark.createDataFrame([], PRODUCTS)
    found = retention.first_delay_effect_adjusted(orders, shipments, *nothing, horizons=(10, 300)).orderBy("horizon_days").collect()
    # The last customer began ten days before the data end too late to count.
    assert tuple(found[0]) == (10, 6, 1, pytest.approx((4 * 0.5 + 2 * 1) / 6), pytest.approx((4 * 0 + 2 * 1) / 6), pytest.approx(-1 / 3))
    assert tuple(found[1]) == (300, 0, 0, None, None, None)


def test_waiting_customers_count_as_long_as_they_are_seen(spark):
    # The data end on 11 January at noon. One customer is seen for three days only, and leaves the count without an order.
    customers = [("X", False, 1, 2), ("X", False, 1, 10), ("X", False, 8, None), ("X", False, 5, 2)]
    orders, shipments, _ = _first_deliveries(spark, customers)
    found = retention.time_to_second_order(orders, shipments).orderBy("day").collect()
    assert [(row.day, row.at_risk, row.reordered) for row in found] == [(1, 4, 0), (2, 4, 2), (3, 2, 0), *((day, 1, 0) for day in range(4, 10)), (10, 1, 1)]
    assert [row.share_waiting for row in found] == [1, *[0.5] * 8, 0]


def test_line_facts_conform_spellings(spark):
    orders = [(1, 7, ts("2025-01-31 23:00:00"), " delivered", d("2025-02-03"), 0), (2, None, ts("2025-02-01"), "odd", None, 0)]
    lines = [(1, 1, 5, 2, Decimal("1.50"), Decimal("0.1000"))] * 2 + [(2, 2, 5, 1, None, Decimal("0.1000")), (3, 9, 5, 1, Decimal("4.00"), None)]
    products = [(1, "Home and Kitchen", "pan"), (2, "BOOKS ", "novel")]
    shipments = [(1, "A", "Élan", ts("2025-02-05"), "late_5p"), (3, "B", "Élan", None, "Damaged")]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((lines, ORDER_LINES), (orders, SHOP_ORDERS), ([(7, " élan")], SHOPPERS), (products, PRODUCTS), (shipments, SHIPMENTS))]
    first = (1, 1, 5, d("2025-01-01"), "Delivered", "Élan", "Home & Kitchen", "A", 1, 1, Decimal("3.00"), Decimal("0.300000"))
    assert sorted(map(tuple, line_facts(*frames).collect()), key=str) == [
        first,
        first,
        (2, 2, 5, d("2025-02-01"), "odd", "Unknown", "Books", "Unshipped", 0, 0, None, None),
        (3, 9, 5, None, None, "Unknown", "Unknown", "B", 0, 0, Decimal("4.00"), None),
    ]


def test_late_rates_as_they_were_known(spark):
    orders = spark.createDataFrame([(i, 1, ts(day), "Delivered", None, 0) for i, day in ((1, "2025-01-02"), (2, "2025-01-03"), (3, "2025-02-01"))], SHOP_ORDERS)
    shipments = spark.createDataFrame([(1, "A", "X", ts("2025-01-05"), "OnTime"), (2, "A", "X", None, "InTransit")], SHIPMENTS)
    updates = [
        (1, 1, "A", "X", "OnTime", ts("2025-01-05"), ts("2025-02-01 09:00:00")),  # nothing new, but the first event
        (2, 2, "A", "X", "OnTime", ts("2025-01-09"), ts("2025-02-02 09:00:00")),
        (3, 2, "A", "X", "Late_1_2d", ts("2025-01-09"), ts("2025-02-02 10:00:00")),  # corrected on the same day
        (4, 1, "A", "X", "Lost", None, ts("2025-02-03 10:00:00")),
    ]
    found = parcels.late_rate_revisions(shipments, spark.createDataFrame(updates, SHIPMENT_UPDATES), orders).orderBy("month", "as_of").collect()
    january = [("2025-01-31", 1, 0, 0.0), ("2025-02-01", 1, 0, 0.0), ("2025-02-02", 2, 1, 0.5), ("2025-02-03", 1, 1, 1.0)]
    wanted = [("2025-01-01", d(day), *rest) for day, *rest in january] + [("2025-02-01", d(day), 0, 0, None) for day, *_ in january]
    assert list(map(tuple, found)) == wanted


def test_drivers_add_up_to_the_change(spark):
    rows = [(0, "A", "X", ts("2025-01-05"), "OnTime"), (1, "A", "X", ts("2025-01-05"), "Late_5p"), (2, "B", "X", ts("2025-02-05"), "Late_5p"), (3, "A", "X", ts("2025-02-05"), "OnTime"), (4, "A", "X", ts("2025-04-05"), "OnTime")]
    found = {row.carrier: row for row in delivery.late_rate_change_drivers(spark.createDataFrame(rows, SHIPMENTS)).collect()}
    # A improves from one half to none late and loses half of all parcels to B, which is always late.
    assert {row.month for row in found.values()} == {"2025-02-01"}
    assert tuple(found["A"])[3:] == (pytest.approx(-0.375), pytest.approx(0.125), 0.0)
    assert tuple(found["B"])[3:] == (0.0, pytest.approx(0.25), 0.0)


def _repeated_customers(spark):
    """Made-up facts: customer 1 buys in two categories and months, one order has no customer."""
    rows = [
        (1, "2025-01-01", 1, "Pune", "Books", "Boxhop", 10, 1, 1, 1), (2, "2025-02-01", 1, "Pune", "Toys", "Boxhop", 20, 1, 0, 1),
        (3, "2025-02-01", 2, "Pune", "Toys", "InHouse", 30, 0, 0, 0), (4, "2025-02-01", None, "Unknown", "Toys", "InHouse", 40, 1, 1, 0),
    ]
    names = "order_id long, m string, customer_id long, city string, category string, carrier string, g int, has_outcome int, is_delayed int, is_repeat_customer int"
    return spark.createDataFrame(rows, names).selectExpr("*", "date(m) month", "cast(g as decimal(20,2)) gmv")
