"""Load the raw extracts into a catalogue database, laid out for joins on orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.revenue import ORDER_GMV_SQL
from marketlens.plans import paths
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.sources.tables import TABLE_NAMES, Tables


def load_database(spark: SparkSession, tables: Tables, root: str, database: str = "marketplace", buckets: int | None = None) -> None:
    """Create or replace the six tables and the view ``order_gmv`` of a database.

    Tables with an order_id are bucketed and sorted by it, all in the same number
    of buckets (``buckets``, the session's shuffle partitions if not given), so
    joining or grouping them by order moves no rows. Each load writes its files to
    a new folder under ``root`` and then points the catalogue to them.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{root}/{paths.new_version()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLE_NAMES:
        frame = getattr(tables, name)
        if "order_id" in frame.columns:  # one file for each bucket
            writer = frame.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
        else:
            writer = frame.write
        writer.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}")
    totals = ORDER_GMV_SQL.replace("FROM order_lines", f"FROM {database}.order_lines")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.order_gmv AS {totals}")


def describe_database(spark: SparkSession, database: str = "marketplace") -> DataFrame:
    """Each column of the six tables and the view: its type, rows, NULLs and distinct values.

    Every column is counted for itself by grouping its values, which reads that
    column alone and adds up in parallel.
    """

    def described(relation: str, column: str, kind: str) -> DataFrame:
        values = spark.table(f"{database}.{relation}").groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counts = [F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")]
        named = [F.lit(text).alias(name) for name, text in (("relation", relation), ("column_name", column), ("data_type", kind))]
        return values.agg(*counts).select(*named, *[F.coalesce(name, F.lit(0)).alias(name) for name in ("rows", "nulls", "distinct_values")])

    columns = [(relation, *column) for relation in (*TABLE_NAMES, "order_gmv") for column in spark.table(f"{database}.{relation}").dtypes]
    return reduce(DataFrame.unionAll, [described(*column) for column in columns])


def _described_tables_sql() -> str:
    relations = {name: (name, [(field.name, field.dataType.simpleString()) for field in schema]) for name, schema in TABLE_SCHEMAS.items()}
    view = [("order_id", "bigint"), ("gmv", "decimal(38,2)"), ("platform_revenue", "decimal(38,6)"), ("line_items", "bigint")]
    relations["order_gmv"] = (f"({ORDER_GMV_SQL})", view)
    return " UNION ALL ".join(
        f"SELECT '{name}' AS relation, '{column}' AS column_name, '{kind}' AS data_type, "
        f"count(*) AS rows, count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values FROM {source}"
        for name, (source, columns) in relations.items()
        for column, kind in columns
    )


DESCRIBE_DATABASE_SQL = _described_tables_sql()
