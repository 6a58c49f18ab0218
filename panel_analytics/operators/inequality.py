"""Inequality between areas and people: Theil index and quantiles over the population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import PANEL, TYPED_PANEL


def income_inequality_split(panel: DataFrame) -> DataFrame:
    """Each year's Theil index of income over the population, split between and within regions.

    With W, A and L for the sums of population, income x population and
    income x population x ln(income), a group's index is L / A - ln(A / W).  The sums
    add up, so the rows are read once and combined before the shuffle.
    """
    a, w = F.col(S.AMOUNT).cast("double"), F.col(S.WEIGHT).cast("double")
    regions = panel.groupBy(S.PERIOD, S.GROUP).agg(
        F.sum(w).alias("w"), F.sum(a * w).alias("a"), F.sum(a * w * F.log(a)).alias("l"))
    years = regions.groupBy(S.PERIOD).agg(
        F.sum("w").alias("w"), F.sum("a").alias("a"), F.sum("l").alias("l"),
        F.sum(F.col("a") * F.log(F.col("a") / F.col("w"))).alias("regional"))
    mean_log = F.log(F.col("a") / F.col("w"))
    total, between = F.col("l") / F.col("a") - mean_log, F.col("regional") / F.col("a") - mean_log
    return years.select(S.PERIOD, total.alias("theil_total"), between.alias("theil_entre"),
                        (total - between).alias("theil_dentro")).orderBy(S.PERIOD)


def weighted_quantiles(df: DataFrame, key: str, value: str, weight: str, percents: Sequence[int]) -> DataFrame:
    """Exact quantiles of a positive ``value`` per ``key``, each row counting ``weight`` times.

    Returns ``key``, ``total`` (sum of weights) and a column ``p<percent>`` for each of
    ``percents``: the least value up to which the rows hold that share.

    No task sorts a whole key.  Equal values are added up first, a histogram
    (64 bins for each factor of e) tells which bin holds each quantile, and only those
    bins are sorted.  Weights are compared as decimals, so nothing is rounded.
    """
    exact = "decimal(38,0)"
    values = (df.select(F.col(key).alias("key"), F.col(value).alias("value"), F.col(weight).cast(exact).alias("w"))
              .groupBy("key", "value").agg(F.sum("w").cast(exact).alias("w"))
              .withColumn("bin", F.floor(F.log("value") * 64)))
    up_to = Window.partitionBy("key").orderBy("bin")
    bins = (values.groupBy("key", "bin").agg(F.sum("w").cast(exact).alias("w"))
            .withColumn("to", F.sum("w").over(up_to).cast(exact))
            .withColumn("total", F.sum("w").over(Window.partitionBy("key")).cast(exact))
            .withColumn("from", (F.col("to") - F.col("w")).cast(exact)))
    reached = lambda sum_: sum_ * 100 >= F.col("percent") * F.col("total")
    wanted = (bins.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
              .where(reached(F.col("to")) & ~reached(F.col("from")))
              .select(F.col("key").alias("k"), F.col("bin").alias("b"), "from", "total", "percent"))
    inside = values.join(wanted, F.col("key").eqNullSafe(F.col("k")) & (F.col("bin") == F.col("b")))
    running = F.sum("w").over(Window.partitionBy("key", "percent").orderBy("value")).cast(exact)
    found = inside.withColumn("sum", (F.col("from") + running).cast(exact)).where(reached(F.col("sum")))
    return found.groupBy(F.col("key").alias(key)).agg(F.max("total").alias("total"), *[
        F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}") for p in percents])


def population_income_quantiles(panel: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)) -> DataFrame:
    """For each year, the incomes that given shares of the population do not exceed."""
    found = weighted_quantiles(panel, S.PERIOD, S.AMOUNT, S.WEIGHT, percents)
    return found.select(S.PERIOD, F.col("total").cast("long").alias(S.WEIGHT), *[f"p{p}" for p in percents])


# DuckDB statements of the same results, used by the tests.
INCOME_INEQUALITY_SPLIT_SQL = TYPED_PANEL + (
    ", t AS (SELECT ano, sum(populacao::DOUBLE) AS p, sum(renda_media * populacao::DOUBLE) / sum(populacao::DOUBLE) AS m "
    "FROM panel GROUP BY ano), "
    "r AS (SELECT ano, regiao, sum(populacao::DOUBLE) AS p, "
    "sum(renda_media * populacao::DOUBLE) / sum(populacao::DOUBLE) AS m FROM panel GROUP BY ano, regiao), "
    "a AS (SELECT ano, sum(x.populacao / t.p * x.renda_media / m * ln(x.renda_media / m)) AS v "
    "FROM panel x JOIN t USING (ano) GROUP BY ano), "
    "b AS (SELECT ano, sum(r.p / t.p * r.m / t.m * ln(r.m / t.m)) AS v FROM r JOIN t USING (ano) GROUP BY ano) "
    "SELECT ano, a.v AS theil_total, b.v AS theil_entre, a.v - b.v AS theil_dentro FROM a JOIN b USING (ano) ORDER BY ano")
POPULATION_INCOME_QUANTILES_SQL = PANEL + (
    ", c AS (SELECT ano, renda_media AS x, sum(populacao) OVER (PARTITION BY ano ORDER BY renda_media) AS s, "
    "sum(populacao) OVER (PARTITION BY ano) AS t FROM panel) SELECT ano, max(t)::BIGINT AS populacao, "
    + ", ".join(f"min(x) FILTER (WHERE s * 100 >= t * {p}) AS p{p}" for p in (10, 25, 50, 75, 90))
    + " FROM c GROUP BY ano")
