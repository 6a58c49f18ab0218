"""Means, weighted means and totals by year, region and state.

All of these are hash aggregates with a map-side partial step, so a hot key
(one state holding a large share of rows) is pre-combined in every task
before the shuffle and never gathers its raw rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import PANEL
from panel_analytics.functions.expressions import is_positive, mean, weighted_mean
from panel_analytics.operators.panel import latest_slice


def mean_latest(panel: DataFrame) -> DataFrame:
    """One row: the unweighted mean income of the latest year (null when empty)."""
    return latest_slice(panel).agg(mean(S.AMOUNT).alias(S.AMOUNT))


def weighted_mean_latest(panel: DataFrame) -> DataFrame:
    """One row: the population-weighted mean income of the latest year."""
    return latest_slice(panel).agg(weighted_mean().alias("renda_media_ponderada"))


def mean_by_period(panel: DataFrame) -> DataFrame:
    """Unweighted mean income per year, in year order."""
    return (panel.groupBy(S.PERIOD).agg(mean(S.AMOUNT).alias(S.AMOUNT))
            .orderBy(S.PERIOD))


def weighted_mean_by_period(panel: DataFrame) -> DataFrame:
    """Population-weighted mean income per year, in year order."""
    return (panel.groupBy(S.PERIOD).agg(weighted_mean().alias("renda_media_ponderada"))
            .orderBy(S.PERIOD))


def national_trend(panel: DataFrame) -> DataFrame:
    """Simple and population-weighted mean income side by side, per year."""
    return (panel.groupBy(S.PERIOD)
            .agg(mean(S.AMOUNT).alias("renda_media_simples"),
                 weighted_mean().alias("renda_media_ponderada"))
            .orderBy(S.PERIOD))


def mean_by_period_group(panel: DataFrame) -> DataFrame:
    """Unweighted mean income per year and region, ordered by year then region."""
    return (panel.groupBy(S.PERIOD, S.GROUP).agg(mean(S.AMOUNT).alias(S.AMOUNT))
            .orderBy(F.col(S.PERIOD).asc_nulls_last(), F.col(S.GROUP).asc_nulls_last()))


def weighted_mean_by_period_group(panel: DataFrame) -> DataFrame:
    """Population-weighted mean income per year and region."""
    return (panel.groupBy(S.PERIOD, S.GROUP)
            .agg(weighted_mean().alias("renda_media_ponderada"))
            .orderBy(F.col(S.PERIOD).asc_nulls_last(), F.col(S.GROUP).asc_nulls_last()))


def pivot_columns(groups: Sequence[str | None]) -> dict[str | None, str]:
    """A column name for each region, in order: its text, with ``_2``, ``_3``... where that is taken.

    Names count as equal when they differ only in case, as Spark and most
    readers see them.  ``ano`` is taken by the year.  A null or empty region is
    called ``null``.
    """
    taken, names = {S.PERIOD}, {}
    for group in groups:
        name, n = group or "null", 1
        while name.lower() in taken:
            n += 1
            name = f"{group or 'null'}_{n}"
        taken.add(name.lower())
        names[group] = name
    return names


def group_pivot(panel: DataFrame, groups: Sequence[str | None] | None = None) -> DataFrame:
    """Mean income with one row per year and one column per region.

    Pass ``groups`` to fix the columns; otherwise the distinct regions are
    found in a small extra job, those with the most rows first.  :func:`pivot_columns` names the
    columns.  Cells without rows are null.
    """
    means = panel.groupBy(S.PERIOD, S.GROUP).agg(mean(S.AMOUNT).alias(S.AMOUNT))
    if groups is None:
        counts = panel.groupBy(S.GROUP).agg(F.count(F.lit(1)).alias("n"))
        groups = [row[0] for row in counts.orderBy(F.desc("n"), F.col(S.GROUP).asc_nulls_last()).collect()]
    cells = [F.max(F.when(F.col(S.GROUP).eqNullSafe(F.lit(group)), F.col(S.AMOUNT))).alias(name)
             for group, name in pivot_columns(groups).items()]
    years = means.groupBy(S.PERIOD)
    return (years.agg(*cells) if cells else means.select(S.PERIOD).distinct()).orderBy(S.PERIOD)


def mean_by_group_latest(panel: DataFrame) -> DataFrame:
    """Mean income per region in the latest year of the whole table."""
    return (latest_slice(panel).groupBy(S.GROUP).agg(mean(S.AMOUNT).alias(S.AMOUNT))
            .orderBy(F.col(S.GROUP).asc_nulls_last()))


def mean_by_entity_period(panel: DataFrame) -> DataFrame:
    """One mean income per state and year, with the number of rows behind it."""
    return panel.groupBy(S.ENTITY, S.PERIOD).agg(
        mean(S.AMOUNT).alias(S.AMOUNT), F.count(F.lit(1)).alias("linhas"))


def total_income_by_region_period(panel: DataFrame) -> DataFrame:
    """Recomputed total income (sum of income x population) and population per year and region."""
    amount_x_weight = F.col(S.AMOUNT).cast("double") * F.col(S.WEIGHT).cast("double")
    return (panel.groupBy(S.PERIOD, S.GROUP)
            .agg(F.sum(amount_x_weight).alias("renda_total"),
                 F.sum(S.WEIGHT).cast("long").alias("populacao_total"))
            .orderBy(F.col(S.PERIOD).asc_nulls_last(), F.col(S.GROUP).asc_nulls_last()))


def regional_shares(panel: DataFrame) -> DataFrame:
    """Each region's share of the year's population and of its estimated total income.

    Shares are fractions of the year's totals over all regions (a null region
    is a region).  The window runs over the small (year, region) aggregate.
    """
    totals = total_income_by_region_period(panel)
    per_year = Window.partitionBy(S.PERIOD)
    return (totals
            .withColumn("participacao_populacao",
                        F.try_divide(F.col("populacao_total").cast("double"),
                                     F.sum(F.col("populacao_total").cast("double")).over(per_year)))
            .withColumn("participacao_renda",
                        F.try_divide(F.col("renda_total"), F.sum("renda_total").over(per_year)))
            .select(S.PERIOD, S.GROUP, "participacao_populacao", "participacao_renda")
            .orderBy(F.col(S.PERIOD).asc_nulls_last(), F.col(S.GROUP).asc_nulls_last()))


def mean_ratio_by_period(panel: DataFrame) -> DataFrame:
    """Mean of income / reference wage per year, unrounded, over rows with a positive wage."""
    ratio = F.col(S.AMOUNT).cast("double") / F.col(S.BASELINE).cast("double")
    return (panel.where(is_positive(S.BASELINE))
            .groupBy(S.PERIOD)
            .agg(F.avg(ratio).alias("renda_em_sal_min_media"),
                 F.count(F.lit(1)).alias("linhas"))
            .orderBy(S.PERIOD))


def dispersion_by_entity(panel: DataFrame) -> DataFrame:
    """Sample standard deviation of each state's income over all its rows and years.

    Ordered highest first with nulls (single-row states) first, then by state.
    """
    return (panel.groupBy(S.ENTITY)
            .agg(F.stddev_samp(F.col(S.AMOUNT).cast("double")).alias("desvio_padrao"))
            .orderBy(F.col("desvio_padrao").desc_nulls_first(), F.col(S.ENTITY).asc_nulls_last()))


# DuckDB statements of the same results, used by the tests.
_WMEAN = "sum(renda_media * populacao::DOUBLE) / nullif(sum(populacao::DOUBLE), 0)"
MEAN_LATEST_SQL = PANEL + "SELECT avg(renda_media) AS renda_media FROM latest"
WEIGHTED_MEAN_LATEST_SQL = PANEL + f"SELECT {_WMEAN} AS renda_media_ponderada FROM latest"
MEAN_BY_PERIOD_SQL = PANEL + "SELECT ano, avg(renda_media) AS renda_media FROM panel GROUP BY ano ORDER BY ano"
WEIGHTED_MEAN_BY_PERIOD_SQL = PANEL + (
    f"SELECT ano, {_WMEAN} AS renda_media_ponderada FROM panel GROUP BY ano ORDER BY ano")
NATIONAL_TREND_SQL = PANEL + (
    f"SELECT ano, avg(renda_media) AS renda_media_simples, {_WMEAN} AS renda_media_ponderada "
    "FROM panel GROUP BY ano ORDER BY ano")
MEAN_BY_PERIOD_GROUP_SQL = PANEL + (
    "SELECT ano, regiao, avg(renda_media) AS renda_media FROM panel GROUP BY ano, regiao "
    "ORDER BY ano, regiao NULLS LAST")
WEIGHTED_MEAN_BY_PERIOD_GROUP_SQL = PANEL + (
    f"SELECT ano, regiao, {_WMEAN} AS renda_media_ponderada FROM panel GROUP BY ano, regiao "
    "ORDER BY ano, regiao NULLS LAST")
MEAN_BY_GROUP_LATEST_SQL = PANEL + (
    "SELECT regiao, avg(renda_media) AS renda_media FROM latest GROUP BY regiao ORDER BY regiao NULLS LAST")
MEAN_BY_ENTITY_PERIOD_SQL = PANEL + (
    "SELECT uf, ano, avg(renda_media) AS renda_media, count(*) AS linhas FROM panel GROUP BY uf, ano")
TOTAL_INCOME_BY_REGION_PERIOD_SQL = PANEL + (
    "SELECT ano, regiao, sum(renda_media * populacao::DOUBLE) AS renda_total, "
    "sum(populacao)::BIGINT AS populacao_total FROM panel GROUP BY ano, regiao "
    "ORDER BY ano, regiao NULLS LAST")
MEAN_RATIO_BY_PERIOD_SQL = PANEL + (
    "SELECT ano, avg(renda_media / salario_minimo::DOUBLE) AS renda_em_sal_min_media, "
    "count(*) AS linhas FROM panel WHERE salario_minimo > 0 GROUP BY ano ORDER BY ano")
DISPERSION_BY_ENTITY_SQL = PANEL + (
    "SELECT uf, stddev_samp(renda_media) AS desvio_padrao FROM panel GROUP BY uf "
    "ORDER BY desvio_padrao DESC NULLS FIRST, uf NULLS LAST")
REGIONAL_SHARES_SQL = PANEL + (
    ", t AS (SELECT ano, regiao, sum(populacao)::DOUBLE AS p, sum(renda_media * populacao::DOUBLE) AS r "
    "FROM panel GROUP BY ano, regiao) "
    "SELECT ano, regiao, p / sum(p) OVER (PARTITION BY ano) AS participacao_populacao, "
    "r / sum(r) OVER (PARTITION BY ano) AS participacao_renda FROM t ORDER BY ano, regiao NULLS LAST")
