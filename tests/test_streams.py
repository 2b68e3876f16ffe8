"""Streams: drained results against the oracle, and resuming from a checkpoint as files arrive."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.sources import load_tables
from marketlens.streaming import feeds
from tests.oracle import assert_same


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="marketlens-stream-", dir="/tmp")


CASES = {
    "stream_dedupe_updates": feeds.STREAM_DEDUPE_UPDATES_SQL,
    "stream_shipment_state": feeds.STREAM_SHIPMENT_STATE_SQL,
    "stream_hourly_delivery_counts": feeds.STREAM_HOURLY_DELIVERY_COUNTS_SQL,
    "stream_daily_lane_alerts": feeds.STREAM_DAILY_LANE_ALERTS_SQL,
    "stream_order_intake": feeds.STREAM_ORDER_INTAKE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_oracle(spark, sf_small, out, name):
    assert_same(getattr(feeds, name)(spark, sf_small, out), sf_small, CASES[name])


def test_category_stream_matches_oracle(spark, sf_small, out):
    products = load_tables(spark, sf_small).products
    assert_same(feeds.stream_category_gmv(spark, sf_small, products, out), sf_small, feeds.STREAM_CATEGORY_GMV_SQL)


def _write_single_file(df, staging: str, target: str) -> None:
    df.coalesce(1).write.parquet(staging)
    produced = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
    os.rename(os.path.join(staging, produced), target)


@pytest.mark.parametrize("job", ["stream_dedupe_updates", "stream_shipment_state", "stream_hourly_delivery_counts"])
def test_resume_from_checkpoint_as_files_arrive(spark, sf_small, out, job):
    """The feed arrives as two files; the second repeats some events of the first and adds the rest."""
    updates = spark.read.parquet(f"{sf_small}/shipment_updates.parquet")
    first = updates.dropDuplicates(["update_id"]).where(F.pmod("update_id", F.lit(2)) == 0)
    second = updates.exceptAll(first)
    scratch = tempfile.mkdtemp(prefix="marketlens-feed-", dir="/tmp")
    arrived = os.path.join(scratch, "arrived")
    os.makedirs(arrived)
    run = getattr(feeds, job)
    _write_single_file(first, os.path.join(scratch, "s0"), os.path.join(arrived, "shipment_updates-0000.parquet"))
    partial = run(spark, arrived, out).count()
    _write_single_file(second, os.path.join(scratch, "s1"), os.path.join(arrived, "shipment_updates-0001.parquet"))
    result = run(spark, arrived, out)
    assert result.count() >= partial
    assert_same(result, sf_small, CASES[job])


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_over_an_empty_folder_returns_no_rows(spark, out, name):
    empty = tempfile.mkdtemp(prefix="marketlens-empty-", dir="/tmp")
    result = getattr(feeds, name)(spark, empty, out)
    assert result.count() == 0


def test_bounded_dedupe_state_matches_when_the_bound_covers_all_lateness(spark, sf_small, out):
    result = feeds.stream_dedupe_updates(spark, sf_small, out, max_lateness="3650 days")
    assert_same(result, sf_small, feeds.STREAM_DEDUPE_UPDATES_SQL)


def test_streams_read_tables_stored_as_folders_of_part_files(spark, sf_tiny, tmp_path):
    """The same rows as one file, as a folder of parts and as several extracts give the same states and counts."""
    updates = spark.read.parquet(f"{sf_tiny}/shipment_updates.parquet")
    updates.repartition(4).write.parquet(str(tmp_path / "parts" / "shipment_updates.parquet"))
    for number, part in enumerate(updates.randomSplit([0.5, 0.5], 1)):
        part.write.parquet(str(tmp_path / "extracts" / f"shipment_updates-{number}.parquet"))
    for stream in (feeds.stream_dedupe_updates, feeds.stream_shipment_state, feeds.stream_hourly_delivery_counts):
        results = [sorted(map(str, stream(spark, folder, str(tmp_path / f"{stream.__name__}-{i}")).collect())) for i, folder in enumerate((sf_tiny, str(tmp_path / "parts"), str(tmp_path / "extracts")))]
        assert results[0] and results[0] == results[1] == results[2]


def test_hours_that_a_session_time_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        events = spark.sql("select 1L update_id, 'InHouse' carrier, 'OnTime' delivery_status, timestamp_ntz'2024-03-10 02:30:15.5' updated_at")
        assert str(feeds.hourly_delivery_counts(events).first()["window_start"]) == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_state_survives_a_stop_while_it_is_overwritten(spark, sf_small, out):
    """A bucket is missing after the stop; the batch, run again, restores it from its staged copy."""
    feed = load_tables(spark, sf_small).shipment_updates
    older, newer = feed.where("update_id % 2 = 0"), feed.where("update_id % 2 = 1")
    merge = feeds._merge_state(spark, f"{out}/state", f"{out}/_staging")
    merge(older, 0)
    whole = tempfile.mkdtemp(prefix="marketlens-stream-", dir="/tmp")
    again = feeds._merge_state(spark, f"{whole}/state", f"{whole}/_staging")
    again(older, 0)
    again(newer, 1)
    expected = spark.read.parquet(f"{whole}/state")
    expected.write.partitionBy("bucket").parquet(f"{out}/_staging/batch=1")
    spark.read.parquet(f"{out}/state").limit(0).write.mode("overwrite").parquet(f"{out}/state-partial")
    feeds._merge_state(spark, f"{out}/state-partial", f"{out}/_staging")(newer, 1)
    restored = spark.read.parquet(f"{out}/state-partial").select(*expected.columns)
    assert sorted(map(str, restored.collect())) == sorted(map(str, expected.collect()))
