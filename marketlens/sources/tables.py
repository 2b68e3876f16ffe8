"""Scans of the six marketplace tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import TABLE_SCHEMAS

TABLE_NAMES = tuple(TABLE_SCHEMAS)


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str, source_format: str = "parquet") -> DataFrame:
    """Lazy scan of one table with its declared schema; filters and projections reach the scan.

    ``source_format`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``
    with a header row, as raw extracts arrive); a CSV row that does not parse
    under the declared schema fails the read instead of turning into NULLs. With
    ``catalog`` the table is ``directory.name``, where ``directory`` names a database.
    """
    if source_format == "catalog":
        return spark.table(f"{directory}.{name}")
    if source_format == "csv":
        return read_csv_table(spark, f"{directory.rstrip('/')}/{name}.csv", name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(directory, name))


# A NULL is an empty field and an empty string a quoted one; quotes inside a field are doubled.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# What differs on reading. The reader turns empty fields into its null value and quoted ones into its empty value,
# and takes for NULL what equals the null value, so the two must differ. Fields may hold line breaks. All columns
# are split even if one is asked for, so that a row with missing fields is noticed.
CSV_READ = {"nullValue": "\0", "emptyValue": "", "multiLine": "true", "columnPruning": "false", "mode": "FAILFAST"}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    options = CSV_FORMAT | CSV_READ | {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]"}
    return spark.read.schema(TABLE_SCHEMAS[name]).options(**options).csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as header CSV that ``read_csv_table`` reads back unchanged (NULLs, empty strings and line breaks kept)."""
    options = CSV_FORMAT | {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    df.write.mode("overwrite").options(**options).csv(path)


@dataclass(frozen=True)
class Tables:
    """The marketplace tables as lazy DataFrames."""

    shoppers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    shipments: DataFrame
    shipment_updates: DataFrame

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values.update(frames)
        return Tables(**values)


def load_tables(spark: SparkSession, directory: str, source_format: str = "parquet") -> Tables:
    return Tables(**{name: read_table(spark, directory, name, source_format) for name in TABLE_NAMES})
