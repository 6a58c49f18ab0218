"""The panel as it stood at any moment: versions of every area and year with the time they held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.expressions import fits_typed_table, is_valid_row, utc_year
from panel_analytics.operators.merge import KEY, base_versions, event_versions


def _held_versions(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions that were current for a time, deletes included, with the arrival that ended them.

    Of versions with equal arrival times only the winner was ever current, and
    of identical copies one.
    """
    versions = base_versions(base).unionByName(event_versions(updates))
    order = Window.partitionBy(*KEY).orderBy("recebido_em", F.col("origem") == "update", "versao")
    return (versions.withColumn("valido_ate", F.lead("recebido_em").over(order))
            .where(F.col("valido_ate").isNull() | (F.col("valido_ate") > F.col("recebido_em"))))


def version_history(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row for each version of an area and year, valid from ``valido_de`` until before ``valido_ate``.

    ``valido_ate`` is null while a version is current.  A delete has no row; it
    ends the version before it.
    """
    return _held_versions(base, updates).where(~F.col("_delete")).select(
        *KEY, F.col("recebido_em").alias("valido_de"), "valido_ate", "origem", "versao",
        S.ENTITY, S.GROUP, S.AMOUNT, S.WEIGHT, S.BASELINE)


def panel_at(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at ``moment`` (a timestamp or a column)."""
    at = F.lit(moment)
    return history.where((F.col("valido_de") <= at) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > at)))


def income_vintage_trend(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The national trend as known at the end of each calendar year ``safra`` (UTC).

    Versions are added up by the first and last year-end that they stood at.
    That small table, not the versions, is then repeated for each year-end.
    """
    latest = F.greatest(*[utc_year(df.select(F.max("recebido_em")).scalar()) for df in (base, updates)])
    a, w = F.col(S.AMOUNT), F.col(S.WEIGHT).cast("double")
    spans = (version_history(base, updates).where(is_valid_row() & fits_typed_table())
             .withColumn("first", utc_year("valido_de"))
             .withColumn("last", F.coalesce(utc_year("valido_ate") - 1, latest))
             .where(F.col("first") <= F.col("last"))
             .groupBy(S.PERIOD, "first", "last")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(a).alias("a"), F.sum(a * w).alias("aw"), F.sum(w).alias("w")))
    return (spans.withColumn("safra", F.explode(F.sequence("first", "last")))
            .groupBy("safra", S.PERIOD)
            .agg(F.sum("n").alias("areas"), (F.sum("a") / F.sum("n")).alias("renda_media_simples"),
                 (F.sum("aw") / F.sum("w")).alias("renda_media_ponderada"))
            .orderBy("safra", S.PERIOD))


# DuckDB statements of the same results, used by the tests.
_VERSIONS = (
    "WITH v AS (SELECT cod_area, ano, recebido_em, 'base' AS origem, registro AS versao, uf, regiao, renda_media, "
    "populacao, salario_minimo, false AS apagado FROM area_income WHERE ano IS NOT NULL UNION "
    "SELECT cod_area, ano, recebido_em, 'update', evento, uf, regiao, renda_media, populacao, salario_minimo, "
    "operacao = 'delete' FROM area_income_updates WHERE ano IS NOT NULL) ")
PANEL_VERSION_HISTORY_SQL = _VERSIONS + (
    ", h AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY cod_area, ano, recebido_em "
    "ORDER BY origem DESC, versao DESC) = 1), "
    "n AS (SELECT *, lead(recebido_em) OVER (PARTITION BY cod_area, ano ORDER BY recebido_em) AS ate FROM h) "
    "SELECT cod_area, ano, recebido_em AS valido_de, ate AS valido_ate, origem, versao, uf, regiao, renda_media, "
    "populacao, salario_minimo FROM n WHERE NOT apagado")
INCOME_VINTAGE_TREND_SQL = _VERSIONS + (
    ", s AS (SELECT unnest(range(year(min(t)), year(max(t)) + 1)) AS safra FROM (SELECT recebido_em AS t FROM area_income "
    "UNION ALL SELECT recebido_em FROM area_income_updates)), "
    "w AS (SELECT safra, v.* FROM s JOIN v ON year(recebido_em) <= safra QUALIFY row_number() OVER "
    "(PARTITION BY safra, cod_area, ano ORDER BY recebido_em DESC, origem DESC, versao DESC) = 1) "
    "SELECT safra::INT AS safra, ano, count(*) AS areas, avg(renda_media) AS renda_media_simples, "
    "sum(renda_media * populacao::DOUBLE) / sum(populacao::DOUBLE) AS renda_media_ponderada FROM w WHERE NOT apagado "
    "AND ano BETWEEN 2010 AND 2100 AND renda_media > 0 AND renda_media < 1e10 AND populacao > 0 "
    "GROUP BY safra, ano ORDER BY safra, ano")
