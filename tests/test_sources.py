"""Sources: declared schemas, CSV extracts round-tripping with NULLs, spaces and decimals, failing on bad rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.plans import ingest
from marketlens.sources import TABLE_NAMES, load_tables, read_csv_table, write_csv_table
from marketlens.sources.schemas import TABLE_SCHEMAS
from tests.oracle import assert_same, rows_of


def test_parquet_tables_load_with_declared_schemas(spark, sf_small):
    t = load_tables(spark, sf_small)
    for name in TABLE_NAMES:
        assert getattr(t, name).schema == TABLE_SCHEMAS[name]


def test_csv_extracts_round_trip_and_ingest_the_same(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = tempfile.mkdtemp(prefix="marketlens-csv-", dir="/tmp")
    parquet = load_tables(spark, odd)
    for name in TABLE_NAMES:
        staging = f"{folder}/_{name}"
        write_csv_table(getattr(parquet, name).coalesce(1), staging)
        produced = [n for n in os.listdir(staging) if n.endswith(".csv")][0]
        os.rename(f"{staging}/{produced}", f"{folder}/{name}.csv")
    csv = load_tables(spark, folder, source_format="csv")
    for name in TABLE_NAMES:
        assert sorted(rows_of(getattr(csv, name)), key=repr) == sorted(rows_of(getattr(parquet, name)), key=repr), name
    counts = ingest.ingest_raw_tables(spark, folder, tempfile.mkdtemp(prefix="marketlens-ingest-", dir="/tmp"), "csv")
    assert_same(counts, odd, ingest.INGEST_RAW_TABLES_SQL)


def test_csv_row_that_does_not_parse_fails(spark):
    folder = tempfile.mkdtemp(prefix="marketlens-csv-", dir="/tmp")
    with open(f"{folder}/shoppers.csv", "w", encoding="utf-8") as handle:
        # A made-up extract whose second row has a non-numeric customer key.
        handle.write("customer_id,city\n1,Saltmere\nabc,Dunholt\n")
    with pytest.raises(Exception):
        read_csv_table(spark, f"{folder}/shoppers.csv", "shoppers").collect()
