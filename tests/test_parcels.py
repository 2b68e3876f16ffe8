"""Parcel histories and open parcels: hand-worked rows, and their SQL over the test tables. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import parcels
from marketlens.plans.history import publish_status_history
from marketlens.sources.schemas import SHIPMENT_UPDATES, SHIPMENTS, SHOP_ORDERS
from tests.fixture_tables import d, ts


def _feed(spark):
    snapshot = [(1, "A", "X", None, "InTransit"), (1, "B", "X", ts("2025-01-03"), "OnTime"), (2, "A", "Y", None, "InTransit")]
    events = [
        (10, 1, "B", "X", "OnTime", ts("2025-01-03"), ts("2025-01-05")),  # repeats the snapshot's state
        (11, 2, "A", "Y", "Lost", None, ts("2025-01-06")),
        (12, 2, "A", "Y", "OnTime", ts("2025-01-05"), ts("2025-01-06")),  # recorded at the same time, but later
        (13, 2, "A", "Y", "Lost", None, ts("2025-01-08")),
        (14, 3, "C", "Z", "InTransit", None, ts("2025-01-07")),
    ]
    return spark.createDataFrame(snapshot, SHIPMENTS), spark.createDataFrame([*events[::-1], events[3]], SHIPMENT_UPDATES)


def test_history_of_made_up_parcels(spark):
    history = parcels.shipment_status_history(*_feed(spark))
    assert [tuple(row) for row in history.orderBy("order_id", "version").select("order_id", "version", "delivery_status", "valid_from", "valid_to", "is_current").collect()] == [
        (1, 1, "OnTime", None, None, True),
        (2, 1, "InTransit", None, ts("2025-01-06"), False),
        (2, 2, "OnTime", ts("2025-01-06"), ts("2025-01-08"), False),
        (2, 3, "Lost", ts("2025-01-08"), None, True),
        (3, 1, "InTransit", ts("2025-01-07"), None, True),
    ]
    known = parcels.states_as_of(history, F.lit("2025-01-06").cast("timestamp_ntz"))
    assert sorted((row.order_id, row.delivery_status) for row in known.collect()) == [(1, "OnTime"), (2, "OnTime")]


def test_the_same_feed_leaves_the_history_table_unchanged(spark, tmp_path):
    snapshot, feed = _feed(spark)
    publish_status_history(spark, snapshot, feed.where("update_id < 13"), str(tmp_path))
    table = publish_status_history(spark, snapshot, feed, str(tmp_path))
    files, versions = table.inputFiles(), os.listdir(tmp_path)
    again = publish_status_history(spark, snapshot, feed.union(feed), str(tmp_path))
    assert sorted(again.inputFiles()) == sorted(files) and os.listdir(tmp_path) == versions
    assert again.count() == 5


def test_open_parcels_of_made_up_orders(spark):
    orders = [(i, 1, ts(f"{day} 23:00:00"), "Shipped", promised and d(promised), 0) for i, day, promised in [
        (1, "2025-01-01", "2025-01-02"), (1, "2025-01-01", "2025-01-02"), (2, "2025-01-02", None), (3, "2025-01-02", "2025-01-01"), (4, "2025-01-04", "2025-01-05"), (5, "2025-01-01", "2025-01-01"),
    ]]
    shipments = [
        (1, "A", "X", ts("2025-01-04 08:00:00"), "Late_1_2d"),
        (2, "A", "X", None, "InTransit"),
        (3, "B", "X", ts("2025-01-01 08:00:00"), "OnTime"),  # delivered before it was ordered
        (4, "A", "X", None, "Lost"),
        (5, "C", "X", None, "Lost"),
    ]
    found = parcels.daily_open_parcels(spark.createDataFrame(orders, SHOP_ORDERS), spark.createDataFrame(shipments, SHIPMENTS))
    wanted = {"A": [(1, 0), (2, 0), (2, 1), (1, 0)], "B": [(0, 0)] * 4}
    assert sorted(map(tuple, found.collect())) == sorted((d(f"2025-01-0{day}"), carrier, *counts) for carrier, days in wanted.items() for day, counts in enumerate(days, 1))
