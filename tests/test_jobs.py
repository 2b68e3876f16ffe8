"""Write jobs: rerun, resume and round-trip behaviour, and results against the oracle SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from marketlens.operators.facts import ORDER_FACTS_SQL
from marketlens.operators.revenue import MONTHLY_GMV_CITY_CATEGORY_SQL
from marketlens.plans import backfill, ingest
from marketlens.sources import load_tables
from tests.oracle import assert_same, rows_of


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="marketlens-job-", dir="/tmp")


def _files(root: str) -> dict[str, float]:
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            found[path] = os.path.getmtime(path)
    return found


def test_ingest_counts_and_rerun_replaces(spark, sf_small, out):
    first = ingest.ingest_raw_tables(spark, sf_small, out)
    assert_same(first, sf_small, ingest.INGEST_RAW_TABLES_SQL)
    again = ingest.ingest_raw_tables(spark, sf_small, out)
    assert sorted(rows_of(again)) == sorted(rows_of(first))
    quarantine = spark.read.parquet(f"{out}/quarantine/order_lines")
    assert quarantine.where(F.col("table_name") != "order_lines").count() == 0
    assert quarantine.where(F.col("reasons") == "").count() == 0
    loaded = spark.read.parquet(f"{out}/tables/shop_orders")
    assert loaded.where(F.col("customer_id").isNull()).count() == 0


def test_backfill_resumes_after_a_stop(spark, sf_small, out):
    t = load_tables(spark, sf_small)
    months = backfill.order_months(t)
    backfill.monthly_gmv_backfill(spark, t, out, months=months[:5])
    done = _files(f"{out}/month={months[0]}")
    assert not backfill.read_backfill(spark, out).count()
    backfill.monthly_gmv_backfill(spark, t, out, months=months[5:6])
    partial = os.path.join(f"{out}/month={months[5]}", os.listdir(f"{out}/month={months[5]}")[0])
    os.remove(os.path.join(partial, "_SUCCESS"))  # as a stop in the middle of the month leaves it
    with open(os.path.join(partial, "part-garbage.parquet"), "wb") as handle:
        handle.write(b"cut off mid-write")
    result = backfill.monthly_gmv_backfill(spark, t, out)
    assert_same(result, sf_small, MONTHLY_GMV_CITY_CATEGORY_SQL)
    assert _files(f"{out}/month={months[0]}") == done


def test_backfill_adds_new_months_and_redoes_changed_ones(spark, sf_small, out):
    t = load_tables(spark, sf_small)
    early = t.replace(shop_orders=t.shop_orders.where("created_at < '2024-08-15'"))
    backfill.monthly_gmv_backfill(spark, early, out)
    kept = _files(f"{out}/month=2024-01-01")
    assert_same(backfill.monthly_gmv_backfill(spark, t, out), sf_small, MONTHLY_GMV_CITY_CATEGORY_SQL)
    assert _files(f"{out}/month=2024-01-01") == kept


def test_backfill_follows_data_that_change_back_and_months_that_vanish(spark, sf_small, out):
    t = load_tables(spark, sf_small)
    doubled = t.replace(order_lines=t.order_lines.union(t.order_lines))
    first = sorted(rows_of(backfill.monthly_gmv_backfill(spark, t, out)), key=str)
    assert sorted(rows_of(backfill.monthly_gmv_backfill(spark, doubled, out)), key=str) != first
    assert sorted(rows_of(backfill.monthly_gmv_backfill(spark, t, out)), key=str) == first
    fewer = t.replace(shop_orders=t.shop_orders.where("created_at >= '2023-06-01'"))
    assert sorted(rows_of(backfill.monthly_gmv_backfill(spark, fewer, out)), key=str) == [row for row in first if row[0] >= "2023-06-01"]
