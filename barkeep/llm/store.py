"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barkeep.workspace import new_job_dir


def written(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a frame once and read it back, so that later steps neither repeat the work nor depend on one executor's disk."""
    spark = frame.sparkSession
    path = f"{new_job_dir(spark, name)}/{name}"
    frame.write.parquet(path, **options)
    return spark.read.schema(frame.schema).parquet(path)
