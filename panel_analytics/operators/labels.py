"""One state for each area and one region for each state, chosen by what most records say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panel_analytics import schema as S

_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _label(text: Column, longest: int) -> Column:
    """The label without outer white space; null unless it has 1 to ``longest`` characters."""
    trimmed = F.regexp_replace(text, _OUTER_SPACE, "")
    return F.when(F.char_length(trimmed).between(1, longest), trimmed)


def _most_frequent(counts: DataFrame, key: str, label: str) -> DataFrame:
    """The label with the most records for each key; on a tie the first by code point."""
    known = counts.where(F.col(label).isNotNull()).groupBy(key, label).agg(F.sum("n").alias("n"))
    return known.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(label))).alias("best")).select(
        key, F.col(f"best.{label}").alias(label))


def area_labels(df: DataFrame) -> DataFrame:
    """``(cod_area, uf_certa, regiao_certa)``: the state of each area and the region of that state.

    Records count once, however often they were delivered, and whether or not
    they are valid.  Case and outer white space of states, and outer white space
    of regions, do not matter.  Without a usable label the result is null.
    """
    records = df.select("registro", "cod_area", S.ENTITY, S.GROUP).dropDuplicates(["registro"])
    counts = records.groupBy(
        "cod_area", _label(F.upper(S.ENTITY), S.ENTITY_MAX_LEN).alias("uf_certa"),
        _label(F.col(S.GROUP), S.GROUP_MAX_LEN).alias("regiao_certa")).agg(F.count(F.lit(1)).alias("n"))
    states = _most_frequent(counts, "cod_area", "uf_certa")
    regions = _most_frequent(counts.drop("uf_certa").join(states, "cod_area"), "uf_certa", "regiao_certa")
    areas = counts.select("cod_area").distinct()
    return areas.join(states, "cod_area", "left").join(regions, "uf_certa", "left").select(
        "cod_area", "uf_certa", "regiao_certa")


def conform_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row with its area's state and region in place of the stored ones."""
    return df.join(labels, "cod_area", "left").select(*[
        F.col({S.ENTITY: "uf_certa", S.GROUP: "regiao_certa"}.get(c, c)).alias(c) for c in df.columns])


def changed_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each record whose stored state or region is not the chosen one."""
    stored = df.select("registro", "cod_area", S.ENTITY, S.GROUP)
    same = F.col(S.ENTITY).eqNullSafe(F.col("uf_certa")) & F.col(S.GROUP).eqNullSafe(F.col("regiao_certa"))
    return stored.join(labels, "cod_area", "left").where(~same).dropDuplicates(["registro"]).select(
        "registro", "cod_area", S.ENTITY, S.GROUP, "uf_certa", "regiao_certa")


# DuckDB statement of the changed records, used by the tests.
CHANGED_LABELS_SQL = (
    "WITH d AS (SELECT DISTINCT registro, cod_area, uf, regiao, upper(trim(uf)) AS u, trim(regiao) AS r FROM area_income), "
    "a AS (SELECT cod_area, u AS uf_certa FROM d WHERE length(u) BETWEEN 1 AND 2 GROUP BY cod_area, u "
    "QUALIFY row_number() OVER (PARTITION BY cod_area ORDER BY count(*) DESC, u) = 1), "
    "g AS (SELECT uf_certa, r AS regiao_certa FROM d JOIN a USING (cod_area) WHERE length(r) BETWEEN 1 AND 20 GROUP BY uf_certa, r "
    "QUALIFY row_number() OVER (PARTITION BY uf_certa ORDER BY count(*) DESC, r) = 1) "
    "SELECT registro, cod_area, uf, regiao, uf_certa, regiao_certa FROM d LEFT JOIN a USING (cod_area) "
    "LEFT JOIN g USING (uf_certa) WHERE uf IS DISTINCT FROM uf_certa OR regiao IS DISTINCT FROM regiao_certa")
