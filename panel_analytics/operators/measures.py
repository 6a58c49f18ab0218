"""Headline KPIs and the dashboard's overview measures.

The measures are computed from per-(year, state) partial sums, so the raw
rows are read once and combined map-side; the tie lists only collect the
states that tie, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import EXACT_INCOME_SUM, PANEL
from panel_analytics.functions.expressions import add_parts, exact_parts, exact_sum, mean, round2, sorted_join
from panel_analytics.operators.panel import latest_period_value, latest_slice


def kpi_summary(panel: DataFrame) -> DataFrame:
    """One record: latest year, mean income to 2 places, highest and lowest single rows.

    Ties on income go to the least state code, a null state losing.  An empty
    panel gives one row of nulls.
    """
    amount = F.col(S.AMOUNT)
    entity = F.col(S.ENTITY)
    point = F.struct(entity.alias("uf"), amount.alias("renda"))
    top_key = F.struct(-amount, entity.isNull(), entity)
    bottom_key = F.struct(amount, entity.isNull(), entity)
    summary = latest_slice(panel).agg(
        F.max(S.PERIOD).cast("int").alias("ano_ref"),
        round2(mean(S.AMOUNT)).alias("renda_media_nacional"),
        F.min_by(point, top_key).alias("top"),
        F.min_by(point, bottom_key).alias("bottom"))
    return summary.select(
        "ano_ref", "renda_media_nacional",
        F.col("top.uf").alias("top_uf"), F.col("top.renda").alias("top_renda"),
        F.col("bottom.uf").alias("bottom_uf"), F.col("bottom.renda").alias("bottom_renda"))


def _state_partials(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key row count and sums; incomes are summed exactly, so row order never breaks a tie."""
    a = F.col(S.AMOUNT).cast("double")
    w = F.col(S.WEIGHT).cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), exact_sum(a).alias("_s"), F.sum(a * w).alias("_aw"), F.sum(w).alias("_w"))


def _cards(best_max, best_min) -> list:
    """Aggregates turning per-state partials into the four cards."""
    m = F.col("_s") / F.col("_n")
    named = F.col(S.ENTITY).isNotNull()
    return [
        F.try_divide(F.sum("_s"), F.sum("_n")).alias(S.AMOUNT),
        F.try_divide(F.sum("_aw"), F.sum("_w")).alias("renda_media_ponderada"),
        sorted_join(F.collect_list(F.when(named & (m == best_max), F.col(S.ENTITY)))).alias("top_uf"),
        sorted_join(F.collect_list(F.when(named & (m == best_min), F.col(S.ENTITY)))).alias("bottom_uf"),
    ]


def overview_kpis(panel: DataFrame) -> DataFrame:
    """The four overview cards of the latest year in one row.

    Mean income, population-weighted mean income, and every state tied for the
    highest (lowest) state mean, sorted and joined by ', '.  Rows with a null
    state count in the means but never name a top or bottom state.
    """
    # The best means come from a separate subquery over the same partials, so
    # incomes are summed exactly for the equality test to be reliable.
    partials = _state_partials(latest_slice(panel), [S.ENTITY])
    named_means = partials.where(F.col(S.ENTITY).isNotNull()).select((F.col("_s") / F.col("_n")).alias("m"))
    best_max = named_means.select(F.max("m")).scalar()
    best_min = named_means.select(F.min("m")).scalar()
    return partials.agg(*_cards(best_max, best_min))


def measures_by(panel: DataFrame, by: str | Sequence[str] = S.GROUP, where: Column | None = None) -> DataFrame:
    """The overview measures per value of ``by``, each group using its own latest year.

    This is what a dashboard slicer shows: a region that stopped reporting
    earlier is measured on its own last year.  Null ``by`` values form a
    group.  ``where`` is an optional slicer predicate applied first.  With no
    ``by`` columns the result is one row for the whole panel.
    """
    keys = [by] if isinstance(by, str) else list(by)
    if where is not None:
        panel = panel.where(where)
    if not keys:
        cards = overview_kpis(panel)
        return cards.select(latest_period_value(panel).cast("int").alias("ultimo_ano"), "*")
    partials = _state_partials(panel, [*keys, S.PERIOD, S.ENTITY])  # exact, so that ties are found
    per_group = Window.partitionBy(*keys)
    latest = (partials.withColumn("_last", F.max(S.PERIOD).over(per_group))
              .where(F.col(S.PERIOD) == F.col("_last")))
    m = F.col("_s") / F.col("_n")
    named_m = F.when(F.col(S.ENTITY).isNotNull(), m)
    ranked = (latest.withColumn("_hi", F.max(named_m).over(per_group))
              .withColumn("_lo", F.min(named_m).over(per_group)))
    return (ranked.groupBy(*keys)
            .agg(F.max(S.PERIOD).cast("int").alias("ultimo_ano"),
                 *_cards(F.col("_hi"), F.col("_lo")))
            .orderBy(*[F.col(k).asc_nulls_last() for k in keys]))


SLICERS = (S.PERIOD, S.GROUP, S.ENTITY)


def dashboard_cube(panel: DataFrame) -> DataFrame:
    """The dashboard's measures for every slicer setting of year, region and state.

    A setting fixes none, some or all of the three; ``nivel`` names the fixed
    ones and the others are null.  Each setting is measured in its own latest
    year ``ultimo_ano``.  The panel is reduced to one row for each year, region and
    state before these rows are repeated for the eight levels.
    """
    a, w = F.col(S.AMOUNT).cast("double"), F.col(S.WEIGHT).cast("double")
    exact, rest = exact_parts(a)
    cells = panel.groupBy(*SLICERS).agg(F.count(F.lit(1)).alias("_n"), exact.alias("_exact"), rest.alias("_rest"),
                                        F.sum(a * w).alias("_aw"), F.sum(w).alias("_w"))
    levels = [[c for i, c in enumerate(SLICERS) if mask >> i & 1] for mask in range(1 << len(SLICERS))]
    setting = lambda fixed: F.struct(F.lit(",".join(fixed)).alias("nivel"), *[
        (F.col(c) if c in fixed else F.lit(None).cast(panel.schema[c].dataType)).alias(f"_{c}") for c in SLICERS])
    context = ["nivel", *(f"_{c}" for c in SLICERS)]
    states = cells.select("*", F.inline(F.array(*map(setting, levels)))).groupBy(*context, S.PERIOD, S.ENTITY).agg(
        F.sum("_n").alias("_n"), add_parts(F.sum("_exact"), F.sum("_rest")).alias("_s"),
        F.sum("_aw").alias("_aw"), F.sum("_w").alias("_w"))
    same = Window.partitionBy(*context)
    latest = states.withColumn("_last", F.max(S.PERIOD).over(same)).where(F.col(S.PERIOD) == F.col("_last"))
    named_mean = F.when(F.col(S.ENTITY).isNotNull(), F.col("_s") / F.col("_n"))
    ranked = latest.withColumn("_hi", F.max(named_mean).over(same)).withColumn("_lo", F.min(named_mean).over(same))
    cards = ranked.groupBy(*context).agg(F.max(S.PERIOD).cast("int").alias("ultimo_ano"),
                                         *_cards(F.col("_hi"), F.col("_lo")))
    return cards.select("nivel", *[F.col(f"_{c}").alias(c) for c in SLICERS], "ultimo_ano", S.AMOUNT,
                        "renda_media_ponderada", "top_uf", "bottom_uf")


# DuckDB statements of the same results, used by the tests.
KPI_SUMMARY_SQL = PANEL + (
    "SELECT (SELECT max(ano) FROM latest)::INT AS ano_ref, "
    "(SELECT round_even(avg(renda_media) * 100, 0) / 100 FROM latest) AS renda_media_nacional, "
    "t.uf AS top_uf, t.renda_media AS top_renda, b.uf AS bottom_uf, b.renda_media AS bottom_renda "
    "FROM (SELECT 1) one "
    "LEFT JOIN (SELECT uf, renda_media FROM latest ORDER BY renda_media DESC, uf NULLS LAST LIMIT 1) t ON TRUE "
    "LEFT JOIN (SELECT uf, renda_media FROM latest ORDER BY renda_media ASC, uf NULLS LAST LIMIT 1) b ON TRUE")
OVERVIEW_KPIS_SQL = PANEL + (
    ", m AS (SELECT uf, avg(renda_media) AS m FROM latest WHERE uf IS NOT NULL GROUP BY uf) "
    "SELECT (SELECT avg(renda_media) FROM latest) AS renda_media, "
    "(SELECT sum(renda_media * populacao::DOUBLE) / nullif(sum(populacao::DOUBLE), 0) FROM latest) "
    "AS renda_media_ponderada, "
    "(SELECT string_agg(uf, ', ' ORDER BY uf) FROM m WHERE m = (SELECT max(m) FROM m)) AS top_uf, "
    "(SELECT string_agg(uf, ', ' ORDER BY uf) FROM m WHERE m = (SELECT min(m) FROM m)) AS bottom_uf")
MEASURES_BY_SQL = PANEL + (
    ", last AS (SELECT regiao, max(ano) AS ultimo_ano FROM panel GROUP BY regiao), "
    "s AS (SELECT p.* , l.ultimo_ano FROM panel p JOIN last l "
    "ON p.regiao IS NOT DISTINCT FROM l.regiao AND p.ano = l.ultimo_ano), "
    "m AS (SELECT regiao, uf, avg(renda_media) AS m FROM s WHERE uf IS NOT NULL GROUP BY regiao, uf), "
    "e AS (SELECT regiao, max(m) AS hi, min(m) AS lo FROM m GROUP BY regiao), "
    "top AS (SELECT m.regiao, string_agg(uf, ', ' ORDER BY uf) AS top_uf FROM m JOIN e "
    "ON m.regiao IS NOT DISTINCT FROM e.regiao WHERE m = hi GROUP BY m.regiao), "
    "bot AS (SELECT m.regiao, string_agg(uf, ', ' ORDER BY uf) AS bottom_uf FROM m JOIN e "
    "ON m.regiao IS NOT DISTINCT FROM e.regiao WHERE m = lo GROUP BY m.regiao), "
    "agg AS (SELECT regiao, max(ultimo_ano)::INT AS ultimo_ano, avg(renda_media) AS renda_media, "
    "sum(renda_media * populacao::DOUBLE) / nullif(sum(populacao::DOUBLE), 0) AS renda_media_ponderada "
    "FROM s GROUP BY regiao) "
    "SELECT agg.regiao, ultimo_ano, renda_media, renda_media_ponderada, top_uf, bottom_uf FROM agg "
    "LEFT JOIN top ON agg.regiao IS NOT DISTINCT FROM top.regiao "
    "LEFT JOIN bot ON agg.regiao IS NOT DISTINCT FROM bot.regiao")
DASHBOARD_CUBE_SQL = PANEL + (
    ", g AS (SELECT m, p.*, concat_ws(',', CASE WHEN m & 1 > 0 THEN 'ano' END, CASE WHEN m & 2 > 0 THEN 'regiao' END, "
    "CASE WHEN m & 4 > 0 THEN 'uf' END) AS nivel, CASE WHEN m & 1 > 0 THEN ano END AS a, CASE WHEN m & 2 > 0 THEN regiao END AS r, "
    "CASE WHEN m & 4 > 0 THEN uf END AS u FROM panel p, range(8) t(m)), "
    "l AS (SELECT *, max(ano) OVER (PARTITION BY m, a, r, u) AS last FROM g), "
    f"s AS (SELECT nivel, a, r, u, uf, last, {EXACT_INCOME_SUM} AS s, count(*) AS n, sum(renda_media * populacao::DOUBLE) AS aw, "
    "sum(populacao::DOUBLE) AS w FROM l WHERE ano = last GROUP BY ALL), "
    "e AS (SELECT *, CASE WHEN uf IS NOT NULL THEN s / n END AS m, max(m) OVER c AS hi, min(m) OVER c AS lo FROM s "
    "WINDOW c AS (PARTITION BY nivel, a, r, u)) "
    "SELECT nivel, a AS ano, r AS regiao, u AS uf, last AS ultimo_ano, sum(s) / sum(n) AS renda_media, "
    "sum(aw) / sum(w) AS renda_media_ponderada, string_agg(uf, ', ' ORDER BY uf) FILTER (WHERE m = hi) AS top_uf, "
    "string_agg(uf, ', ' ORDER BY uf) FILTER (WHERE m = lo) AS bottom_uf FROM e GROUP BY nivel, a, r, u, last")
