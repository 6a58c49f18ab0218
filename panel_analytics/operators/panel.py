"""The valid panel and its latest-year slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import PANEL
from panel_analytics.functions.expressions import fits_typed_table, is_valid_row


def valid_panel(df: DataFrame) -> DataFrame:
    """Rows that pass the clean-up rule: year in 2010-2100, income and population positive.

    Invalid rows are ignored by the analyses (the quality checks count them).
    The predicate is pushed into the Parquet scan.
    """
    return df.where(is_valid_row())


def typed_panel(df: DataFrame) -> DataFrame:
    """Valid rows whose income also fits the typed table, so that no slip of ten digits rules a mean."""
    return valid_panel(df).where(fits_typed_table())


def latest_period_value(panel: DataFrame) -> Column:
    """The greatest year of the panel, as a scalar subquery column.

    Spark evaluates the subquery once per query and can prune partitions of a
    table partitioned by year with it.
    """
    return panel.select(F.max(S.PERIOD)).scalar()


def latest_period(panel: DataFrame) -> DataFrame:
    """One row: the greatest year; null when the panel is empty."""
    return panel.agg(F.max(S.PERIOD).cast("int").alias(S.PERIOD))


def latest_slice(panel: DataFrame) -> DataFrame:
    """The panel rows of the latest year, all columns as stored."""
    return panel.where(F.col(S.PERIOD) == latest_period_value(panel))


def scatter_latest(panel: DataFrame) -> DataFrame:
    """Income-versus-population points of the latest year, one per row."""
    return latest_slice(panel).select(S.ENTITY, S.GROUP, S.AMOUNT, S.WEIGHT)


# DuckDB statements of the same results, used by the tests.
LATEST_PERIOD_SQL = PANEL + "SELECT max(ano)::INT AS ano FROM panel"
LATEST_SLICE_SQL = PANEL + "SELECT * FROM latest"
SCATTER_LATEST_SQL = PANEL + "SELECT uf, regiao, renda_media, populacao FROM latest"
