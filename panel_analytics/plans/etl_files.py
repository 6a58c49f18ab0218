"""Clean a panel CSV file (or folder) into a new CSV folder.

Reads with a header and inferred types, normalises column names, checks the
required columns, validates every row in one aggregate (year range, positive
income and population), derives the ratio and total columns and writes the
result.  Nothing is written when a check fails, and every failed rule is
reported at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.expressions import derived_total, is_positive
from panel_analytics.operators import etl as E
from panel_analytics.operators.quality import period_range_violation
from panel_analytics.sources import sinks


class ValidationError(ValueError):
    """Raised with the list of failed rules and their violation counts."""


def validate_panel(df: DataFrame, lo: int = S.PERIOD_MIN, hi: int = S.PERIOD_MAX) -> None:
    """Raise :class:`ValidationError` naming every failed rule; one pass over the data."""
    missing = E.missing_columns(df)
    if missing:
        raise ValidationError(f"missing columns: {missing}")
    rules = {"period_range": period_range_violation(S.PERIOD, lo, hi),
             "renda_media_positive": ~is_positive(S.AMOUNT),
             "populacao_positive": ~is_positive(S.WEIGHT)}
    counts = df.agg(*[F.count_if(p).alias(r) for r, p in rules.items()]).first().asDict()
    failed = {r: n for r, n in counts.items() if n}
    if failed:
        raise ValidationError(f"rows failing rules: {failed}")


def etl_clean(spark: SparkSession, src: str, dst: str, replace: bool = False,
              lo: int = S.PERIOD_MIN, hi: int = S.PERIOD_MAX) -> DataFrame:
    """Read, normalise, validate, derive and write; returns the written rows as read back.

    ``replace=True`` replaces an earlier cleaned output in ``dst``, so a rerun
    gives the same files.

    ``dst`` must differ from ``src``: reads are lazy, so writing over the
    source would destroy the rows being read.
    """
    if dst.rstrip("/") == src.rstrip("/"):
        raise ValueError("the destination must differ from the source")
    df = E.normalize_columns(sinks.csv_scan_inferred(spark, src, own=False))
    validate_panel(df, lo, hi)
    cleaned = E.derive_ratio(df).withColumn(S.TOTAL, derived_total())
    sinks.csv_sink(cleaned, dst, replace)
    return sinks.csv_scan_inferred(spark, dst)
