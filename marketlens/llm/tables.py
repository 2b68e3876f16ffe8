"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_path(spark: SparkSession, kind: str) -> str:
    """A new path under the checkpoint folder, which the driver and all executors share."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{folder.rstrip('/')}/{kind}/{uuid.uuid4().hex}"


def written_table(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a frame as Parquet under the shared checkpoint folder and read it back.

    Like ``checkpoint()`` it cuts the lineage and survives lost executors, but
    columns are compressed and read one by one. ``compression`` names a codec
    other than the session's.
    """
    spark = frame.sparkSession
    path = shared_path(spark, "tables")
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
