"""Intermediate tables in the session's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the steps that made it, so they run once
    and the loss of an executor does not repeat them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(spark: SparkSession) -> int:
    """Partitions for a shuffle whose rows are large texts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
