"""A corrected release of the panel compared with the panel as first delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.expressions import (
    derived_ratio,
    derived_total,
    fits_typed_table,
    growth_pct,
    is_valid_row,
    round2,
)
from panel_analytics.operators.merge import KEY, OUTPUT_COLUMNS, VALUE_COLUMNS, base_versions, event_versions
from panel_analytics.operators.quality import quarantine_reasons

_VERSION = [*VALUE_COLUMNS, "origem", "versao", "_delete"]


def before_and_after(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Each area and year with its current version without (``antes``) and with (``depois``) the change feed.

    One pass finds both.  ``antes`` is null for keys that only the feed names.
    """
    versions = base_versions(base).unionByName(event_versions(updates))
    order = F.struct(F.col("recebido_em"), F.col("origem") == "update", F.col("versao"))
    version = F.struct(*_VERSION)
    return versions.groupBy(*KEY).agg(
        F.max_by(version, order).alias("depois"),
        F.max_by(version, F.when(F.col("origem") == "base", order)).alias("antes"))


def _counts(side: str) -> Column:
    """Whether a version counts: valid, within the typed table's limits and not a delete."""
    valid = is_valid_row(S.PERIOD, f"{side}.{S.AMOUNT}", f"{side}.{S.WEIGHT}")
    return F.coalesce(valid & fits_typed_table(f"{side}.{S.AMOUNT}") & ~F.col(f"{side}._delete"), F.lit(False))


def released_rows(compared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged rows split into the release, ratio and total recomputed, and the others with their reasons."""
    merged = compared.where(~F.col("depois._delete"))
    columns = [F.col(f"depois.{c}") if c in _VERSION else F.col(c) for c in OUTPUT_COLUMNS]
    reasons = F.when(~fits_typed_table(), F.array(F.lit("renda_media_fit"))).otherwise(F.array().cast("array<string>"))
    released = merged.where(_counts("depois")).select(*columns)
    others = merged.where(~_counts("depois")).select(*columns)
    return (released.withColumn(S.RATIO, derived_ratio()).withColumn(S.TOTAL, derived_total()),
            others.withColumn("motivos", F.concat(quarantine_reasons(), F.coalesce(reasons, F.array().cast("array<string>")))))


def state_year_changes(compared: DataFrame) -> DataFrame:
    """How the corrections moved each state's weighted mean income, and how many areas they touched.

    Areas are compared within a state and year: one that moved to another state
    is removed from the first and new in the second.
    """
    before, after = _counts("antes"), _counts("depois")
    same = before & after & F.col("antes.uf").eqNullSafe(F.col("depois.uf"))
    changed = (F.col(f"antes.{S.AMOUNT}") != F.col(f"depois.{S.AMOUNT}")) | (
        F.col(f"antes.{S.WEIGHT}") != F.col(f"depois.{S.WEIGHT}"))
    side = lambda name, counts: F.when(counts, F.struct(
        F.lit(name).alias("lado"), F.col(f"{name}.uf").alias(S.ENTITY),
        F.col(f"{name}.{S.AMOUNT}").alias("a"), F.col(f"{name}.{S.WEIGHT}").cast("double").alias("w"),
        (~same).alias("only"), (same & changed).alias("changed")))
    sides = compared.select(S.PERIOD, F.explode(F.array_compact(F.array(side("antes", before), side("depois", after)))).alias("s"))
    rows = sides.select(S.PERIOD, "s.*")
    is_before = F.col("lado") == "antes"
    mean = lambda mine: F.try_divide(F.sum(F.when(mine, F.col("a") * F.col("w"))), F.sum(F.when(mine, F.col("w"))))
    return rows.groupBy(S.ENTITY, S.PERIOD).agg(
        mean(is_before).alias("media_antes"), mean(~is_before).alias("media_depois"),
        F.count_if(~is_before & F.col("only")).alias("areas_novas"),
        F.count_if(is_before & F.col("only")).alias("areas_removidas"),
        F.count_if(~is_before & F.col("changed")).alias("areas_alteradas")).select(
        S.ENTITY, S.PERIOD, "media_antes", "media_depois",
        round2(growth_pct("media_depois", "media_antes")).alias("variacao_pct"),
        "areas_novas", "areas_removidas", "areas_alteradas")


# DuckDB statement of the changes, used by the tests.
def _side(name: str, events: str) -> str:
    return (
        f"{name} AS (SELECT cod_area, ano, uf, renda_media AS r, populacao AS p FROM (SELECT * FROM v {events} "
        "QUALIFY row_number() OVER (PARTITION BY cod_area, ano ORDER BY recebido_em DESC, fonte DESC, versao DESC) = 1) "
        "WHERE NOT apagado AND ano BETWEEN 2010 AND 2100 AND renda_media > 0 AND renda_media < 1e10 AND populacao > 0)")


STATE_YEAR_CHANGES_SQL = (
    "WITH v AS (SELECT cod_area, ano, uf, renda_media, populacao, recebido_em, 0 AS fonte, registro AS versao, "
    "false AS apagado FROM area_income WHERE ano IS NOT NULL UNION SELECT cod_area, ano, uf, renda_media, populacao, "
    "recebido_em, 1, evento, operacao = 'delete' FROM area_income_updates WHERE ano IS NOT NULL), "
    + _side("b", "WHERE fonte = 0") + ", " + _side("a", "") + ", "
    "j AS (SELECT coalesce(b.ano, a.ano) AS ano, CASE WHEN b.ano IS NULL THEN a.uf ELSE b.uf END AS uf, b.r AS br, b.p AS bp, "
    "a.r AS ar, a.p AS ap FROM b FULL JOIN a ON b.cod_area = a.cod_area AND b.ano = a.ano AND b.uf IS NOT DISTINCT FROM a.uf), "
    "m AS (SELECT uf, ano, sum(br * bp::DOUBLE) / sum(bp::DOUBLE) AS media_antes, "
    "sum(ar * ap::DOUBLE) / sum(ap::DOUBLE) AS media_depois, count(*) FILTER (WHERE br IS NULL) AS areas_novas, "
    "count(*) FILTER (WHERE ar IS NULL) AS areas_removidas, count(*) FILTER (WHERE ar <> br OR ap <> bp) AS areas_alteradas "
    "FROM j GROUP BY uf, ano) SELECT uf, ano, media_antes, media_depois, "
    "round_even((media_depois - media_antes) / media_antes * 100 * 100, 0) / 100 AS variacao_pct, "
    "areas_novas, areas_removidas, areas_alteradas FROM m")
