"""Row-level validation, quarantine and consistency reports.

Every check counts violations with ``count_if`` in one aggregate, so all
rules are evaluated in a single pass and reported together; nothing is
dropped silently.  Checks run over raw rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import PANEL
from panel_analytics.functions.expressions import (
    derived_ratio,
    derived_total,
    in_period_range,
    is_positive,
)


def _rule_rows(df: DataFrame, rules: list[tuple[str, Column]], name_col: str = "regra",
               count_col: str = "violacoes") -> DataFrame:
    """One row per rule with the number of rows for which the rule's predicate is true."""
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_r{i}")
                      for i, (_, pred) in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(name).alias(name_col), F.col(f"_r{i}").cast("long").alias(count_col))
                      for i, (name, _) in enumerate(rules)])
    return counts.select(F.inline(pairs))


def period_range_violation(period: str = S.PERIOD, lo: int = S.PERIOD_MIN, hi: int = S.PERIOD_MAX) -> Column:
    return ~in_period_range(period, lo, hi)


def check_period_range(df: DataFrame, lo: int = S.PERIOD_MIN, hi: int = S.PERIOD_MAX,
                       period: str = S.PERIOD) -> DataFrame:
    """Rows whose year is null or outside ``lo``-``hi`` (the bounds pass)."""
    return _rule_rows(df, [("period_range", period_range_violation(period, lo, hi))])


def check_positive(df: DataFrame, columns: tuple[str, ...] = (S.AMOUNT, S.WEIGHT)) -> DataFrame:
    """Rows whose value is null, NaN, zero or negative, one rule ``<column>_positive`` per column."""
    return _rule_rows(df, [(f"{c}_positive", ~is_positive(c)) for c in columns])


def check_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per panel column, as the typed table's not-null constraints would count them.

    NaN is not null and blank text is not null.
    """
    cols = columns or S.PANEL_COLUMNS
    return _rule_rows(df, [(c, F.col(c).isNull()) for c in cols], "coluna", "nulos")


def _too_long(c: str, limit: int) -> Column:
    return F.char_length(F.col(c)) > limit


def _beyond(c: str, limit: float) -> Column:
    v = F.col(c).cast("double")
    return F.isnan(v) | (F.abs(v) >= limit)


def _magnitude_at_least(c: str, limit: float) -> Column:
    """|value| >= limit for real numbers; NaN is left to the null and positivity rules."""
    v = F.col(c).cast("double")
    return ~F.isnan(v) & (F.abs(v) >= limit)


def check_types(df: DataFrame) -> DataFrame:
    """Values that do not fit the typed table: text too long or numbers beyond their decimal precision."""
    return _rule_rows(df, [
        ("uf_length", _too_long(S.ENTITY, S.ENTITY_MAX_LEN)),
        ("regiao_length", _too_long(S.GROUP, S.GROUP_MAX_LEN)),
        ("renda_media_fit", _beyond(S.AMOUNT, S.AMOUNT_LIMIT)),
        ("ratio_fit", _beyond(S.RATIO, S.RATIO_LIMIT)),
        ("total_fit", _beyond(S.TOTAL, S.TOTAL_LIMIT)),
    ])


def row_rules() -> list[tuple[str, Column]]:
    """All row rules of the clean-up and of the typed table, in report order."""
    not_null = F.lit(False)
    for c in [S.PERIOD, S.ENTITY, S.GROUP, S.AMOUNT, S.WEIGHT, S.BASELINE]:
        not_null = not_null | F.col(c).isNull()
    return [
        ("period_range", period_range_violation()),
        ("renda_media_positive", ~is_positive(S.AMOUNT)),
        ("populacao_positive", ~is_positive(S.WEIGHT)),
        ("uf_length", _too_long(S.ENTITY, S.ENTITY_MAX_LEN)),
        ("regiao_length", _too_long(S.GROUP, S.GROUP_MAX_LEN)),
        ("renda_media_fit", _magnitude_at_least(S.AMOUNT, S.AMOUNT_LIMIT)),
        ("not_null", not_null),
    ]


def validate_income_rows(df: DataFrame) -> DataFrame:
    """Violations per rule in one pass, plus rule 'any': rows failing at least one rule."""
    rules = row_rules()
    any_rule = F.lit(False)
    for _, pred in rules:
        any_rule = any_rule | F.coalesce(pred, F.lit(False))
    return _rule_rows(df, [*rules, ("any", any_rule)])


def quarantine_reasons() -> Column:
    """The clean-up rules a row fails, in rule order (empty when the row is clean)."""
    checks = [("period_range", period_range_violation()),
              ("renda_media_positive", ~is_positive(S.AMOUNT)),
              ("populacao_positive", ~is_positive(S.WEIGHT))]
    return F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in checks]),
                    lambda x: x.isNotNull())


CLEAN, QUARANTINE = "limpo", "quarentena"


def route_rows(df: DataFrame) -> DataFrame:
    """Tag every row with its destination in one pass.

    ``destino`` is 'limpo' for rows passing the clean-up rules, whose ratio
    and total are recomputed, and 'quarentena' for the others, which keep
    their values as stored and list the failed rules in ``motivos``.
    """
    tagged = df.withColumn("motivos", quarantine_reasons())
    clean = F.size("motivos") == 0
    return (tagged
            .withColumn(S.RATIO, F.when(clean, derived_ratio()).otherwise(F.col(S.RATIO)))
            .withColumn(S.TOTAL, F.when(clean, derived_total()).otherwise(F.col(S.TOTAL)))
            .withColumn("destino", F.when(clean, CLEAN).otherwise(QUARANTINE)))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) views of :func:`route_rows`; each input row lands in exactly one."""
    routed = route_rows(df)
    clean = routed.where(F.col("destino") == CLEAN).drop("motivos", "destino")
    quarantined = routed.where(F.col("destino") == QUARANTINE).drop("destino")
    return clean, quarantined


def write_quarantine(df: DataFrame, out_dir: str) -> DataFrame:
    """Write clean and quarantined rows in one pass; returns the quarantine as stored.

    The rows are written once, partitioned by ``destino``: ``out_dir/destino=limpo``
    is the clean table and ``out_dir/destino=quarentena`` the quarantine table.
    """
    route_rows(df).write.partitionBy("destino").parquet(out_dir)
    stored = df.sparkSession.read.parquet(f"{out_dir}/destino={QUARANTINE}")
    return stored.select("registro", S.PERIOD, S.ENTITY, S.AMOUNT, S.WEIGHT, "motivos")


def quarantine_invalid_rows(df: DataFrame) -> DataFrame:
    """The quarantined rows with their reasons (see :func:`split_quarantine`)."""
    _, quarantined = split_quarantine(df)
    return quarantined.select("registro", S.PERIOD, S.ENTITY, S.AMOUNT, S.WEIGHT, "motivos")


def duplicate_rows_report(df: DataFrame) -> DataFrame:
    """Area-year keys delivered more than once: row count, distinct records, conflict flag."""
    return (df.where(F.col(S.PERIOD).isNotNull())
            .groupBy("cod_area", S.PERIOD)
            .agg(F.count(F.lit(1)).alias("linhas"), F.countDistinct("registro").alias("registros"))
            .where(F.col("linhas") > 1)
            .withColumn("conflito", F.col("registros") > 1))


def region_consistency_check(df: DataFrame) -> DataFrame:
    """States recorded under more than one region value (exact text), with those values.

    Rows are first reduced to distinct (state, region) pairs with counts, so a
    large state contributes one row per region, not its raw rows.
    """
    pairs = (df.where(F.col(S.ENTITY).isNotNull() & F.col(S.GROUP).isNotNull())
             .groupBy(S.ENTITY, S.GROUP).agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy(S.ENTITY)
            .agg(F.array_sort(F.collect_list(S.GROUP)).alias("regioes"),
                 F.sum("_n").cast("long").alias("linhas"))
            .where(F.size("regioes") >= 2))


def baseline_consistency_check(df: DataFrame) -> DataFrame:
    """Years recorded with more than one reference wage, with the row count of each wage."""
    pairs = (df.where(F.col(S.PERIOD).isNotNull() & F.col(S.BASELINE).isNotNull())
             .groupBy(S.PERIOD, S.BASELINE).agg(F.count(F.lit(1)).alias("linhas")))
    per_year = Window.partitionBy(S.PERIOD)
    return (pairs.withColumn("_k", F.count(F.lit(1)).over(per_year))
            .where(F.col("_k") >= 2).drop("_k")
            .orderBy(S.PERIOD, S.BASELINE))


def derived_column_audit(df: DataFrame) -> DataFrame:
    """Stored ratio and total against the values recomputed from income, wage and population.

    Per column: ``nulos`` (stored null), ``divergentes`` (both present and
    apart by more than 0.015 for the ratio, or by more than 1e-9 of the
    recomputed magnitude for the total) and ``sem_base`` (stored present but
    nothing to recompute from).  One pass over the rows.
    """
    audits = [
        (S.RATIO, derived_ratio(), lambda s, r: F.abs(s - r) > 0.015),
        (S.TOTAL, derived_total(), lambda s, r: F.abs(s - r) > 1e-9 * F.abs(r)),
    ]
    aggs, rows = [], []
    for i, (name, recomputed, differs) in enumerate(audits):
        stored = F.col(name)
        both = stored.isNotNull() & recomputed.isNotNull()
        aggs += [F.count_if(stored.isNull()).alias(f"_n{i}"),
                 F.count_if(both & F.coalesce(differs(stored, recomputed), F.lit(False))).alias(f"_d{i}"),
                 F.count_if(stored.isNotNull() & recomputed.isNull()).alias(f"_b{i}")]
        rows.append(F.struct(F.lit(name).alias("coluna"), F.col(f"_n{i}").cast("long").alias("nulos"),
                             F.col(f"_d{i}").cast("long").alias("divergentes"),
                             F.col(f"_b{i}").cast("long").alias("sem_base")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def panel_gap_report(panel: DataFrame) -> DataFrame:
    """Areas that skip years between their first and last valid year, with the missing years.

    One aggregate per area: the set of its years is collected map-side and is
    bounded by the calendar (at most 91 years), however many rows an area has.
    """
    per_area = panel.groupBy("cod_area").agg(
        F.min(S.PERIOD).alias("primeiro_ano"), F.max(S.PERIOD).alias("ultimo_ano"),
        F.collect_set(S.PERIOD).alias("_anos"))
    missing = F.array_sort(F.array_except(
        F.sequence(F.col("primeiro_ano"), F.col("ultimo_ano")), F.col("_anos")))
    return (per_area.select("cod_area", "primeiro_ano", "ultimo_ano", missing.alias("anos_faltando"))
            .where(F.size("anos_faltando") > 0))


# DuckDB statements of the same results, used by the tests.
_NOT_POSITIVE = "({c} IS NULL OR isnan({c}) OR {c} <= 0)"
_NOT_POSITIVE_INT = "({c} IS NULL OR {c} <= 0)"
_OUT_OF_RANGE = "(ano IS NULL OR ano NOT BETWEEN 2010 AND 2100)"


def _beyond_sql(c: str, limit: str) -> str:
    return f"coalesce(isnan({c}::DOUBLE) OR abs({c}::DOUBLE) >= {limit}, false)"


def _rules_sql(rules: list[tuple[str, str]], name: str = "regra", count: str = "violacoes") -> str:
    parts = [f"SELECT '{r}' AS {name}, count(*) FILTER (WHERE {p})::BIGINT AS {count} FROM area_income"
             for r, p in rules]
    return " UNION ALL ".join(parts)


_RULES = [
    ("period_range", _OUT_OF_RANGE),
    ("renda_media_positive", _NOT_POSITIVE.format(c="renda_media")),
    ("populacao_positive", _NOT_POSITIVE_INT.format(c="populacao")),
    ("uf_length", "coalesce(length(uf) > 2, false)"),
    ("regiao_length", "coalesce(length(regiao) > 20, false)"),
    ("renda_media_fit", "coalesce(NOT isnan(renda_media) AND abs(renda_media) >= 1e10, false)"),
    ("not_null", "(ano IS NULL OR uf IS NULL OR regiao IS NULL OR renda_media IS NULL "
                 "OR populacao IS NULL OR salario_minimo IS NULL)"),
]
CHECK_PERIOD_RANGE_SQL = _rules_sql(_RULES[:1])
CHECK_POSITIVE_SQL = _rules_sql(_RULES[1:3])
CHECK_NOT_NULL_SQL = _rules_sql(
    [(c, f"{c} IS NULL") for c in ["ano", "uf", "regiao", "renda_media", "populacao", "salario_minimo",
                                   "renda_em_sal_min", "renda_total_estimada"]], "coluna", "nulos")
CHECK_TYPES_SQL = _rules_sql([
    ("uf_length", "coalesce(length(uf) > 2, false)"),
    ("regiao_length", "coalesce(length(regiao) > 20, false)"),
    ("renda_media_fit", _beyond_sql("renda_media", "1e10")),
    ("ratio_fit", _beyond_sql("renda_em_sal_min", "1e8")),
    ("total_fit", _beyond_sql("renda_total_estimada", "1e18")),
])
VALIDATE_INCOME_ROWS_SQL = _rules_sql(
    [*_RULES, ("any", " OR ".join(f"coalesce({p}, false)" for _, p in _RULES))])
QUARANTINE_INVALID_ROWS_SQL = (
    "SELECT * FROM (SELECT registro, ano, uf, renda_media, populacao, "
    "list_filter([CASE WHEN " + _OUT_OF_RANGE + " THEN 'period_range' END, "
    "CASE WHEN " + _NOT_POSITIVE.format(c="renda_media") + " THEN 'renda_media_positive' END, "
    "CASE WHEN " + _NOT_POSITIVE_INT.format(c="populacao") + " THEN 'populacao_positive' END], "
    "lambda x: x IS NOT NULL) AS motivos FROM area_income) WHERE len(motivos) > 0")
DUPLICATE_ROWS_REPORT_SQL = (
    "SELECT cod_area, ano, count(*) AS linhas, count(DISTINCT registro) AS registros, "
    "count(DISTINCT registro) > 1 AS conflito FROM area_income WHERE ano IS NOT NULL "
    "GROUP BY cod_area, ano HAVING count(*) > 1")
REGION_CONSISTENCY_CHECK_SQL = (
    "SELECT uf, list_sort(list(DISTINCT regiao)) AS regioes, count(*) AS linhas FROM area_income "
    "WHERE uf IS NOT NULL AND regiao IS NOT NULL GROUP BY uf HAVING count(DISTINCT regiao) >= 2")
BASELINE_CONSISTENCY_CHECK_SQL = (
    "WITH p AS (SELECT ano, salario_minimo, count(*) AS linhas FROM area_income "
    "WHERE ano IS NOT NULL AND salario_minimo IS NOT NULL GROUP BY ano, salario_minimo) "
    "SELECT * FROM p WHERE ano IN (SELECT ano FROM p GROUP BY ano HAVING count(*) >= 2) "
    "ORDER BY ano, salario_minimo")
_RATIO_SQL = ("CASE WHEN renda_media IS NOT NULL AND NOT isnan(renda_media) AND salario_minimo IS NOT NULL "
              "AND salario_minimo <> 0 THEN round_even(renda_media / salario_minimo * 100, 0) / 100 END")
_TOTAL_SQL = ("CASE WHEN renda_media IS NOT NULL AND NOT isnan(renda_media) AND populacao IS NOT NULL "
              "THEN round_even(renda_media * populacao * 100, 0) / 100 END")
DERIVED_COLUMN_AUDIT_SQL = (
    f"WITH r AS (SELECT renda_em_sal_min AS rs, {_RATIO_SQL} AS rr, renda_total_estimada AS ts, "
    f"{_TOTAL_SQL} AS tr FROM area_income) "
    "SELECT 'renda_em_sal_min' AS coluna, count(*) FILTER (WHERE rs IS NULL) AS nulos, "
    "count(*) FILTER (WHERE rs IS NOT NULL AND rr IS NOT NULL AND abs(rs - rr) > 0.015) AS divergentes, "
    "count(*) FILTER (WHERE rs IS NOT NULL AND rr IS NULL) AS sem_base FROM r UNION ALL "
    "SELECT 'renda_total_estimada', count(*) FILTER (WHERE ts IS NULL), "
    "count(*) FILTER (WHERE ts IS NOT NULL AND tr IS NOT NULL AND abs(ts - tr) > 1e-9 * abs(tr)), "
    "count(*) FILTER (WHERE ts IS NOT NULL AND tr IS NULL) FROM r")
PANEL_GAP_REPORT_SQL = PANEL + (
    ", a AS (SELECT cod_area, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano, list(DISTINCT ano) AS anos "
    "FROM panel GROUP BY cod_area), g AS (SELECT cod_area, primeiro_ano::INT AS primeiro_ano, "
    "ultimo_ano::INT AS ultimo_ano, list_sort(list_filter(range(primeiro_ano, ultimo_ano + 1), "
    "lambda y: NOT list_contains(anos, y)))::INT[] AS anos_faltando FROM a) "
    "SELECT * FROM g WHERE len(anos_faltando) > 0")
