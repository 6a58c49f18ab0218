"""Jobs that write the panel as a CSV folder or a typed table and read it back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.expressions import derived_ratio, derived_total, round2, to_decimal
from panel_analytics.operators.panel import valid_panel
from panel_analytics.session import new_run_dir
from panel_analytics.sources import sinks
from panel_analytics.sources.tables import area_income

TABLE_NAME = "renda_panel"


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid panel's eight columns as a CSV folder and return what reads back."""
    out = new_run_dir(spark, "csv_sink")
    rows = valid_panel(area_income(spark, data_dir)).select(*S.PANEL_COLUMNS)
    sinks.csv_sink(rows, out, replace=True)
    return sinks.csv_scan_typed(spark, out, sinks.PANEL_CSV_SCHEMA)


def run_table(spark: SparkSession, job: str) -> str:
    """A fresh database under the working folder; returns the panel table's qualified name."""
    run_dir = new_run_dir(spark, job)
    db = sinks.run_database(spark, run_dir, f"{job}_{uuid.uuid4().hex[:8]}")
    return f"{db}.{TABLE_NAME}"


def typed_panel_rows(df: DataFrame) -> DataFrame:
    """Rows shaped for the typed table: ratio and total recomputed, income to 2 places."""
    return df.select(
        F.col(S.PERIOD), F.col(S.ENTITY), F.col(S.GROUP),
        to_decimal(round2(F.col(S.AMOUNT)), 12, 2).alias(S.AMOUNT),
        F.col(S.WEIGHT), F.col(S.BASELINE),
        to_decimal(derived_ratio(), 10, 2).alias(S.RATIO),
        to_decimal(derived_total(), 20, 2).alias(S.TOTAL))


def loadable(df: DataFrame) -> DataFrame:
    """Rows that satisfy the table's constraints (lengths, not null, magnitudes)."""
    ok = ((F.char_length(S.ENTITY) <= S.ENTITY_MAX_LEN) & (F.char_length(S.GROUP) <= S.GROUP_MAX_LEN)
          & (F.col(S.BASELINE) != 0) & (F.abs(F.col(S.AMOUNT)) < S.AMOUNT_LIMIT))
    for c in S.PANEL_COLUMNS[:6]:
        ok = ok & F.col(c).isNotNull()
    typed = typed_panel_rows(df.where(F.coalesce(ok, F.lit(False))))
    return typed.where(F.col(S.RATIO).isNotNull() & F.col(S.TOTAL).isNotNull()
                       & F.col(S.AMOUNT).isNotNull())


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the typed table, append the valid rows that fit it, and return its contents."""
    name = run_table(spark, "table_load")
    sinks.table_recreate(spark, name)
    rows = loadable(valid_panel(area_income(spark, data_dir)))
    return sinks.table_load(rows, name).select(*S.PANEL_COLUMNS)


def load_rules(df: DataFrame) -> list[tuple[str, object]]:
    """Constraint rules of the typed table over rows with recomputed ratio and total."""
    nan_or_null = F.lit(False)
    for c in S.PANEL_COLUMNS:
        v = F.col(c)
        dtype = dict(df.dtypes)[c]
        nan_or_null = nan_or_null | v.isNull() | (F.isnan(v) if dtype in ("double", "float") else F.lit(False))

    def at_least(c: str, limit: float):
        v = F.col(c).cast("double")
        return ~F.isnan(v) & (F.abs(v) >= limit)

    return [
        ("not_null", nan_or_null),
        ("uf_length", F.char_length(S.ENTITY) > S.ENTITY_MAX_LEN),
        ("regiao_length", F.char_length(S.GROUP) > S.GROUP_MAX_LEN),
        ("renda_media_fit", at_least(S.AMOUNT, S.AMOUNT_LIMIT)),
        ("ratio_fit", at_least(S.RATIO, S.RATIO_LIMIT)),
        ("total_fit", at_least(S.TOTAL, S.TOTAL_LIMIT)),
    ]


def load_income_table_into(df: DataFrame, name: str) -> DataFrame:
    """Recreate ``name`` and load every row only if all rows satisfy the constraints.

    Returns one row per rule with its violation count and whether the table
    was loaded.  The counts come from one aggregate; the load is all or nothing.
    """
    spark = df.sparkSession
    rows = df.withColumn(S.RATIO, derived_ratio()).withColumn(S.TOTAL, derived_total())
    rules = load_rules(rows)
    counts = rows.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(r) for r, p in rules]).first()
    loaded = all(counts[r] == 0 for r, _ in rules)
    sinks.table_recreate(spark, name)
    if loaded:
        sinks.table_load(typed_panel_rows(rows), name)
    return spark.createDataFrame(
        [(r, int(counts[r]), loaded) for r, _ in rules], "regra string, violacoes bigint, carregado boolean")


def load_income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of every area_income row into a freshly recreated typed table."""
    return load_income_table_into(area_income(spark, data_dir), run_table(spark, "load_income_table"))


# DuckDB statements of the same results, used by the tests.
_RATIO = ("CASE WHEN renda_media IS NOT NULL AND NOT isnan(renda_media) AND salario_minimo IS NOT NULL "
          "AND salario_minimo <> 0 THEN round_even(renda_media / salario_minimo * 100, 0) / 100 END")
_TOTAL = ("CASE WHEN renda_media IS NOT NULL AND NOT isnan(renda_media) AND populacao IS NOT NULL "
          "THEN round_even(renda_media * populacao * 100, 0) / 100 END")
TABLE_LOAD_SQL = (
    "WITH panel AS (SELECT * FROM area_income WHERE ano BETWEEN 2010 AND 2100 AND renda_media > 0 "
    "AND NOT isnan(renda_media) AND populacao > 0), "
    f"t AS (SELECT *, {_RATIO} AS r, {_TOTAL} AS tt FROM panel WHERE length(uf) <= 2 AND length(regiao) <= 20 "
    "AND salario_minimo <> 0 AND abs(renda_media) < 1e10) "
    "SELECT ano, uf, regiao, (round_even(renda_media * 100, 0) / 100)::DECIMAL(12,2) AS renda_media, populacao, "
    "salario_minimo, r::DECIMAL(10,2) AS renda_em_sal_min, tt::DECIMAL(20,2) AS renda_total_estimada FROM t "
    "WHERE r IS NOT NULL AND abs(r) < 1e8 AND tt IS NOT NULL AND abs(tt) < 1e18")
LOAD_INCOME_TABLE_SQL = (
    f"WITH t AS (SELECT *, {_RATIO} AS r, {_TOTAL} AS tt FROM area_income), "
    "c AS (SELECT "
    "count(*) FILTER (WHERE ano IS NULL OR uf IS NULL OR regiao IS NULL OR renda_media IS NULL "
    "OR isnan(renda_media) OR populacao IS NULL OR salario_minimo IS NULL OR r IS NULL OR tt IS NULL) AS not_null, "
    "count(*) FILTER (WHERE length(uf) > 2) AS uf_length, "
    "count(*) FILTER (WHERE length(regiao) > 20) AS regiao_length, "
    "count(*) FILTER (WHERE NOT isnan(renda_media) AND abs(renda_media) >= 1e10) AS renda_media_fit, "
    "count(*) FILTER (WHERE abs(r) >= 1e8) AS ratio_fit, "
    "count(*) FILTER (WHERE abs(tt) >= 1e18) AS total_fit FROM t), "
    "u AS (UNPIVOT c ON not_null, uf_length, regiao_length, renda_media_fit, ratio_fit, total_fit "
    "INTO NAME regra VALUE violacoes) "
    "SELECT regra, violacoes::BIGINT AS violacoes, (SELECT sum(violacoes) FROM u) = 0 AS carregado FROM u")
