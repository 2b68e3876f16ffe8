"""The dashboard refresh: what it writes, a rerun without news, and a failed check."""

from __future__ import annotations

import os

import pytest

from marketlens.functions import line_gmv
from marketlens.plans.refresh import loaded_tables, refresh_dashboard
from marketlens.sources import TABLE_NAMES
from pyspark.sql import functions as F
from tests.fixture_tables import fixture_tables


def _files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


@pytest.fixture()
def extracts(spark, tmp_path) -> str:
    """The fixture's tables, with one order that has no customer."""
    tables = fixture_tables(spark)
    orders = tables.shop_orders.withColumn("customer_id", F.expr("if(order_id = 6, null, customer_id)"))
    for name in TABLE_NAMES:
        (orders if name == "shop_orders" else getattr(tables, name)).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    return str(tmp_path / "in")


def test_refresh_reconciles_and_a_rerun_changes_nothing(spark, extracts, tmp_path):
    out = str(tmp_path / "out")
    facts = {row.order_id: row for row in refresh_dashboard(spark, extracts, out).collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5, 7, 8]  # order 6 is quarantined
    assert not facts[5].is_repeat_customer  # its customer's other order was order 6
    assert facts[7].has_outcome and facts[7].is_delayed  # known from the feed alone
    loaded = loaded_tables(spark, out)
    expected = loaded.order_lines.join(loaded.shop_orders, "order_id", "left_semi").agg(F.sum(line_gmv())).first()[0]
    assert sum(row.gmv for row in facts.values()) == expected
    assert spark.read.parquet(f"{out}/quarantine/shop_orders").select("reasons").collect() == [("null_customer_id",)]
    before = _files(out)
    assert refresh_dashboard(spark, extracts, out).count() == 7 and _files(out) == before
