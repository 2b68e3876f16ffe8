"""Overdue alerts as orders and shipment events arrive in separate extracts. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from marketlens.sources.schemas import SHIPMENT_UPDATES, SHIPMENTS, SHOP_ORDERS
from marketlens.streaming.overdue import stream_overdue_parcels
from tests.fixture_tables import d, ts

NOON = "2025-01-{:02d} 12:00:00"


def order(order_id: int, promised: int | None, status: str | None = "Shipped") -> tuple:
    return order_id, order_id * 10, ts(NOON.format(1)), status, promised and d(f"2025-01-{promised:02d}"), 0


def event(update_id: int, order_id: int, day: int, delivered: int | None = None) -> tuple:
    return update_id, order_id, "InHouse", "Mumbai", "InTransit", delivered and ts(NOON.format(delivered)), ts(NOON.format(day))


@pytest.fixture()
def market(spark, tmp_path):
    """Lets extracts arrive, and runs the job over what has arrived; the snapshot knows one delivery in time."""
    snapshot = spark.createDataFrame([(7, "InHouse", "Mumbai", ts(NOON.format(3)), "OnTime")], SHIPMENTS)
    tables = str(tmp_path / "tables")

    def arrive(extract: int, orders: list[tuple] = (), events: list[tuple] = ()) -> None:
        for name, rows, schema in (("shop_orders", orders, SHOP_ORDERS), ("shipment_updates", events, SHIPMENT_UPDATES)):
            if rows:
                spark.createDataFrame(rows, schema).write.parquet(f"{tables}/{name}-{extract}.parquet")

    def alerts() -> list[int]:
        found = stream_overdue_parcels(spark, tables, snapshot, str(tmp_path / "out")).collect()
        assert all(row.customer_id == row.order_id * 10 for row in found)
        return sorted(row.order_id for row in found)

    return arrive, alerts


def test_alerts_follow_the_feed(market):
    arrive, alerts = market
    arrive(0, orders=[order(1, 3), order(1, 3), order(2, 4), order(3, 3, " CANCELLED\t"), order(4, None), order(5, 3, None), order(7, 3)])
    assert alerts() == []  # no event yet, so no day has passed
    arrive(1, events=[event(1, 2, day=3)])
    assert alerts() == []  # the promised day itself is not over
    arrive(2, events=[event(2, 2, day=4), event(2, 2, day=4)])
    assert alerts() == [1, 5]
    assert alerts() == [1, 5]  # a restart without news
    arrive(3, events=[event(3, 2, day=6, delivered=6)])
    assert alerts() == [1, 2, 5]  # order 2 came too late and keeps its alert
    arrive(4, orders=[order(6, 2)], events=[event(4, 1, day=3, delivered=3), event(5, 6, day=5, delivered=5)])
    assert alerts() == [2, 5, 6]  # late news: order 1 was in time after all, and order 6 was not


def test_a_batch_that_runs_again_replaces_its_rows(market, spark, tmp_path):
    arrive, alerts = market
    arrive(0, orders=[order(1, 3), order(2, 3)], events=[event(1, 2, day=9)])
    assert alerts() == [1, 2]
    commit = tmp_path / "out" / "_checkpoint" / "commits" / "0"
    for path in (commit, commit.with_name(".0.crc")):
        path.unlink()  # as if the job had stopped before it noted the batch as done
    arrive(1, events=[event(2, 2, day=9, delivered=2)])
    assert alerts() == [1]
