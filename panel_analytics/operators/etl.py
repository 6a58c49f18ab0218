"""Column clean-up and derived columns of the ETL step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panel_analytics import schema as S
from panel_analytics.functions.expressions import derived_ratio, derived_total, to_decimal


def normalize_names(names: list[str]) -> list[str]:
    """Strip white space and lower-case column names; values are untouched."""
    return [n.strip().lower() for n in names]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the columns to their normalised names; two names that collide are an error."""
    names = normalize_names(df.columns)
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalising: {dupes}")
    return df.toDF(*names)


def missing_columns(df: DataFrame, columns: tuple[str, ...] = (S.ENTITY, S.GROUP)) -> list[str]:
    """Required columns absent from ``df`` (a schema check; no data is read)."""
    return [c for c in columns if c not in df.columns]


def derive_ratio(df: DataFrame) -> DataFrame:
    """Replace (or add) the ratio column: income / wage to 2 places, as decimal(10,2)."""
    return df.withColumn(S.RATIO, to_decimal(derived_ratio(), 10, 2))


def derive_total(df: DataFrame) -> DataFrame:
    """Replace (or add) the total column: income x population to 2 places, as double."""
    return df.withColumn(S.TOTAL, derived_total())


# DuckDB statements of the same results, used by the tests.
DERIVE_RATIO_SQL = (
    "SELECT registro, (CASE WHEN renda_media IS NOT NULL AND NOT isnan(renda_media) "
    "AND salario_minimo IS NOT NULL AND salario_minimo <> 0 "
    "THEN round_even(renda_media / salario_minimo * 100, 0) / 100 END)::DECIMAL(10,2) AS renda_em_sal_min "
    "FROM area_income")
DERIVE_TOTAL_SQL = (
    "SELECT registro, CASE WHEN renda_media IS NOT NULL AND NOT isnan(renda_media) AND populacao IS NOT NULL "
    "THEN round_even(renda_media * populacao * 100, 0) / 100 END AS renda_total_estimada FROM area_income")
