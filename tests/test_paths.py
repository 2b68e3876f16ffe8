"""Output locations: stable per-job roots under the checkpoint folder, and only complete versions visible."""

from __future__ import annotations

import os
import tempfile

from marketlens.plans import paths


def test_job_roots_are_stable_and_distinct(spark):
    root = paths.work_root(spark)
    a = paths.job_root(spark, "publish_order_facts", "/data/one")
    assert a == paths.job_root(spark, "publish_order_facts", "/data/one/")
    assert a.startswith(root) and a != paths.job_root(spark, "publish_order_facts", "/data/two")
    assert a != paths.job_root(spark, "upsert_shipments", "/data/one")


def test_latest_version_skips_staging_and_orders_by_time(spark):
    table = tempfile.mkdtemp(prefix="marketlens-versions-", dir="/tmp")
    assert paths.latest_version(spark, table) is None
    older, newer = paths.new_version(), paths.new_version()
    assert older < newer
    for name in (older, newer, "_staging"):
        os.makedirs(os.path.join(table, name))
    os.makedirs(os.path.join(table, "_staging", "v99999999999999999"))
    assert paths.latest_version(spark, table) == f"{table}/{newer}"


def test_rename_moves_a_folder_whole(spark):
    base = tempfile.mkdtemp(prefix="marketlens-rename-", dir="/tmp")
    os.makedirs(os.path.join(base, "staged", "inner"))
    with open(os.path.join(base, "staged", "inner", "f.txt"), "w", encoding="utf-8") as handle:
        handle.write("x")
    paths.rename(spark, f"{base}/staged", f"{base}/published/v1")
    assert os.path.isfile(os.path.join(base, "published", "v1", "inner", "f.txt"))
    assert not paths.exists(spark, f"{base}/staged")
