"""Dispersion between and within states, least-squares trends and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import PANEL, TYPED_PANEL
from panel_analytics.functions.expressions import mean
from panel_analytics.operators.aggregates import mean_by_entity_period
from panel_analytics.operators.panel import latest_period_value


def within_state_area_dispersion(panel: DataFrame) -> DataFrame:
    """Spread of area incomes inside each state and year: count, sample sd, coefficient of variation."""
    amount = F.col(S.AMOUNT).cast("double")
    return (panel.groupBy(S.ENTITY, S.PERIOD)
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.stddev_samp(amount).alias("desvio_padrao"),
                 F.avg(amount).alias("_mean"))
            .select(S.ENTITY, S.PERIOD, "linhas", "desvio_padrao",
                    F.try_divide(F.col("desvio_padrao"), F.col("_mean")).alias("coef_variacao")))


def between_state_dispersion(panel: DataFrame) -> DataFrame:
    """Spread of the state mean incomes in each year (a null state counts as one state)."""
    state_means = mean_by_entity_period(panel)
    return (state_means.groupBy(S.PERIOD)
            .agg(F.count(F.lit(1)).alias("n_uf"),
                 F.stddev_samp(S.AMOUNT).alias("desvio_padrao"),
                 F.avg(S.AMOUNT).alias("_mean"))
            .select(S.PERIOD, "n_uf", "desvio_padrao",
                    F.try_divide(F.col("desvio_padrao"), F.col("_mean")).alias("coef_variacao"))
            .orderBy(S.PERIOD))


def _trend_fit(panel: DataFrame, key: str = S.ENTITY) -> DataFrame:
    means = panel.groupBy(key, S.PERIOD).agg(mean(S.AMOUNT).alias(S.AMOUNT))
    points = means.select(key, F.col(S.PERIOD).cast("double").alias("x"), F.col(S.AMOUNT).alias("y"))
    return points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_anos"),
        F.regr_slope("y", "x").alias("slope"),
        F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"))


def state_trend_slope(panel: DataFrame) -> DataFrame:
    """Least-squares slope of each state's yearly mean income (income per year)."""
    fit = _trend_fit(panel)
    return fit.select(S.ENTITY, "n_anos",
                      F.when(F.col("n_anos") >= 2, F.col("slope")).alias("tendencia"))


def region_trend_slope(panel: DataFrame) -> DataFrame:
    """Least-squares slope of each region's yearly mean income (income per year)."""
    fit = _trend_fit(panel, S.GROUP)
    return fit.select(S.GROUP, "n_anos", F.when(F.col("n_anos") >= 2, F.col("slope")).alias("tendencia"))


def income_forecast_next_year(panel: DataFrame) -> DataFrame:
    """Each state's trend line extended to the year after the panel's latest year."""
    target = latest_period_value(panel) + 1
    fit = _trend_fit(panel)
    forecast = F.col("y_mean") + F.col("slope") * (target.cast("double") - F.col("x_mean"))
    return fit.select(S.ENTITY, target.cast("int").alias(S.PERIOD),
                      F.when(F.col("n_anos") >= 2, forecast).alias("previsao"))


def forecast_backtest(panel: DataFrame) -> DataFrame:
    """How far two forecasts made from earlier years missed each year's state means, in percent.

    The trend forecast extends the least-squares line through a state's earlier
    yearly means; the naive one repeats the latest of them.  States with at
    least two earlier years count.  A later year never changes an earlier row.
    """
    means = panel.groupBy(S.ENTITY, S.PERIOD).agg(mean(S.AMOUNT).alias("y")).withColumn(
        "x", F.col(S.PERIOD).cast("double") - S.PERIOD_MIN)
    years = Window.partitionBy(S.ENTITY).orderBy(S.PERIOD)
    earlier = years.rowsBetween(Window.unboundedPreceding, -1)
    trend = F.regr_intercept("y", "x").over(earlier) + F.regr_slope("y", "x").over(earlier) * F.col("x")
    forecasts = means.select(S.PERIOD, "y", F.count("y").over(earlier).alias("known"), trend.alias("trend"),
                             F.lag("y").over(years).alias("last"))
    error = lambda forecast: F.avg(F.abs(F.col(forecast) - F.col("y")) / F.col("y") * 100)
    return (forecasts.where(F.col("known") >= 2).groupBy(S.PERIOD)
            .agg(F.count(F.lit(1)).alias("n_uf"), error("trend").alias("erro_tendencia_pct"),
                 error("last").alias("erro_ingenuo_pct"))
            .orderBy(S.PERIOD))


# DuckDB statements of the same results, used by the tests.
WITHIN_STATE_AREA_DISPERSION_SQL = PANEL + (
    "SELECT uf, ano, count(*) AS linhas, stddev_samp(renda_media) AS desvio_padrao, "
    "stddev_samp(renda_media) / avg(renda_media) AS coef_variacao FROM panel GROUP BY uf, ano")
BETWEEN_STATE_DISPERSION_SQL = PANEL + (
    ", m AS (SELECT uf, ano, avg(renda_media) AS m FROM panel GROUP BY uf, ano) "
    "SELECT ano, count(*) AS n_uf, stddev_samp(m) AS desvio_padrao, "
    "stddev_samp(m) / avg(m) AS coef_variacao FROM m GROUP BY ano ORDER BY ano")
_FIT = PANEL + (
    ", m AS (SELECT uf, ano::DOUBLE AS x, avg(renda_media) AS y FROM panel GROUP BY uf, ano), "
    "f AS (SELECT uf, count(*) AS n_anos, regr_slope(y, x) AS slope, avg(x) AS xm, avg(y) AS ym "
    "FROM m GROUP BY uf) ")
STATE_TREND_SLOPE_SQL = _FIT + (
    "SELECT uf, n_anos, CASE WHEN n_anos >= 2 THEN slope END AS tendencia FROM f")
INCOME_FORECAST_NEXT_YEAR_SQL = _FIT + (
    "SELECT uf, ((SELECT max(ano) FROM panel) + 1)::INT AS ano, "
    "CASE WHEN n_anos >= 2 THEN ym + slope * ((SELECT max(ano) FROM panel) + 1 - xm) END AS previsao FROM f")
REGION_TREND_SLOPE_SQL = PANEL + (
    ", m AS (SELECT regiao, ano::DOUBLE AS x, avg(renda_media) AS y FROM panel GROUP BY regiao, ano) "
    "SELECT regiao, count(*) AS n_anos, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS tendencia "
    "FROM m GROUP BY regiao")
FORECAST_BACKTEST_SQL = TYPED_PANEL + (
    ", m AS (SELECT uf, ano, avg(renda_media) AS y FROM panel GROUP BY uf, ano), "
    "f AS (SELECT t.uf, t.ano, t.y, count(*) AS n, max_by(e.y, e.ano) AS last, "
    "avg(e.y) + regr_slope(e.y, e.ano) * (t.ano - avg(e.ano)) AS trend "
    "FROM m t JOIN m e ON t.uf IS NOT DISTINCT FROM e.uf AND e.ano < t.ano GROUP BY t.uf, t.ano, t.y) "
    "SELECT ano, count(*) AS n_uf, avg(abs(trend - y) / y * 100) AS erro_tendencia_pct, "
    "avg(abs(last - y) / y * 100) AS erro_ingenuo_pct FROM f WHERE n >= 2 GROUP BY ano ORDER BY ano")
