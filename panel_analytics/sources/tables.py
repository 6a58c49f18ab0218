"""Readers for the stored Parquet tables.

Readers only declare the scan; Catalyst prunes the columns each query uses
and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S

from panel_analytics.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def area_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw area-year income estimates, as delivered (repeats, revisions and all)."""
    return read_table(spark, data_dir, "area_income")


def area_income_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of upserts and deletes of area-year estimates."""
    return read_table(spark, data_dir, "area_income_updates")


def raw_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per text line."""
    return read_table(spark, data_dir, "raw_csv_lines")


def as_panel(df: DataFrame, period: str, entity: str, group: str, amount: str, weight: str,
             baseline: str | None = None) -> DataFrame:
    """Rename and cast any period x entity table to the panel's columns, once, at the edge.

    Other columns pass through unchanged, so record or area ids stay available.
    """
    roles = [(period, S.PERIOD, "int"), (entity, S.ENTITY, "string"), (group, S.GROUP, "string"),
             (amount, S.AMOUNT, "double"), (weight, S.WEIGHT, "bigint")]
    if baseline is not None:
        roles.append((baseline, S.BASELINE, "int"))
    used = {src for src, _, _ in roles}
    return df.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in roles],
                     *[c for c in df.columns if c not in used])
