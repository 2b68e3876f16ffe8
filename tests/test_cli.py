"""The command line runs a report by name and writes or prints it."""

from __future__ import annotations

import tempfile

from marketlens.__main__ import available, main
from marketlens.operators import delivery
from marketlens.sources import load_tables
from tests.oracle import rows_of


def test_lists_every_report():
    names = available()
    assert {"order_facts", "lane_hotspots", "stream_order_intake", "monthly_gmv_backfill"} <= set(names)


def test_writes_a_report(spark, sf_small, capsys):
    out = tempfile.mkdtemp(prefix="marketlens-cli-", dir="/tmp") + "/hotspots"
    assert main(["lane_hotspots", sf_small, "--output", out]) == 0
    expected = delivery.lane_hotspots(load_tables(spark, sf_small).shipments)
    assert sorted(rows_of(spark.read.parquet(out))) == sorted(rows_of(expected))
    assert main(["delay_by_carrier", sf_small, "--rows", "2"]) == 0
    assert "delayed_pct" in capsys.readouterr().out
