"""Applying a change feed of upserts and deletes to the area panel.

The versions of a key (cod_area, ano) are its base rows and its events.  The
winner has the latest arrival time; on equal times an event beats a base
row, and a larger event id or record id beats a smaller one.  Because the
winner is the maximum of a total order, merging is associative, commutative
and idempotent: events may arrive late, out of order or twice, and applying
a batch again changes nothing.  One ``max_by`` aggregate per key computes it,
combining map-side so a key with many versions never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics import schema as S

KEY = ["cod_area", S.PERIOD]
VALUE_COLUMNS = [S.ENTITY, S.GROUP, S.AMOUNT, S.WEIGHT, S.BASELINE, "recebido_em"]
OUTPUT_COLUMNS = [*KEY, *VALUE_COLUMNS, "origem", "versao"]


def base_versions(base: DataFrame) -> DataFrame:
    """Base rows as versions: origin 'base', version = registro."""
    return base.where(F.col(S.PERIOD).isNotNull()).select(
        *KEY, *VALUE_COLUMNS, F.lit("base").alias("origem"), F.col("registro").alias("versao"),
        F.lit(False).alias("_delete"))


def event_versions(updates: DataFrame) -> DataFrame:
    """Change events as versions: origin 'update', version = evento."""
    return updates.where(F.col(S.PERIOD).isNotNull()).select(
        *KEY, *VALUE_COLUMNS, F.lit("update").alias("origem"), F.col("evento").alias("versao"),
        (F.col("operacao") == "delete").alias("_delete"))


def winning_versions(versions: DataFrame) -> DataFrame:
    """The winning version of every key, deletes included (flag ``_delete``)."""
    rank = F.struct(F.col("recebido_em"), (F.col("origem") == "update"), F.col("versao"))
    payload = F.struct(*[F.col(c) for c in [*VALUE_COLUMNS, "origem", "versao", "_delete"]])
    won = versions.groupBy(*KEY).agg(F.max_by(payload, rank).alias("_w"))
    return won.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in [*VALUE_COLUMNS, "origem", "versao", "_delete"]])


def current_panel(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The current version of every key; keys whose winner is a delete are absent."""
    won = winning_versions(base_versions(base).unionByName(event_versions(updates)))
    return won.where(~F.col("_delete")).select(*OUTPUT_COLUMNS)


# DuckDB statement of the same result, used by the tests.
CURRENT_PANEL_SQL = (
    "WITH v AS ("
    "SELECT cod_area, ano, uf, regiao, renda_media, populacao, salario_minimo, recebido_em, "
    "'base' AS origem, registro AS versao, false AS apagado, 0 AS fonte FROM area_income WHERE ano IS NOT NULL "
    "UNION ALL "
    "SELECT cod_area, ano, uf, regiao, renda_media, populacao, salario_minimo, recebido_em, "
    "'update', evento, operacao = 'delete', 1 FROM area_income_updates WHERE ano IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY cod_area, ano "
    "ORDER BY recebido_em DESC, fonte DESC, versao DESC) AS rn FROM v) "
    "SELECT cod_area, ano, uf, regiao, renda_media, populacao, salario_minimo, recebido_em, origem, versao "
    "FROM r WHERE rn = 1 AND NOT apagado")
