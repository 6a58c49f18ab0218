"""Rankings, top-k lists and tie-aware top/bottom states.

Top-k results use ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per task
(``TakeOrderedAndProject``), never a full sort of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import EXACT_INCOME_SUM, PANEL, TYPED_PANEL
from panel_analytics.functions.expressions import exact_mean, mean, sorted_join
from panel_analytics.operators.aggregates import dispersion_by_entity
from panel_analytics.operators.panel import latest_slice


def _by_income_desc():
    return [F.col(S.AMOUNT).desc_nulls_last(), F.col(S.ENTITY).asc_nulls_last()]


def entity_ranking(panel: DataFrame) -> DataFrame:
    """States by mean income in the latest year, highest first, then by state."""
    return (latest_slice(panel).groupBy(S.ENTITY).agg(mean(S.AMOUNT).alias(S.AMOUNT))
            .orderBy(*_by_income_desc()))


def entity_group_ranking(panel: DataFrame) -> DataFrame:
    """(state, region) pairs by mean income in the latest year; a state under two regions gives two rows."""
    return (latest_slice(panel).groupBy(S.ENTITY, S.GROUP).agg(mean(S.AMOUNT).alias(S.AMOUNT))
            .orderBy(F.col(S.AMOUNT).desc_nulls_last(), F.col(S.ENTITY).asc_nulls_last(),
                     F.col(S.GROUP).asc_nulls_last()))


def top_entities(panel: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` states of the latest-year ranking."""
    return entity_ranking(panel).limit(n)


def top_row_latest(panel: DataFrame) -> DataFrame:
    """State and income of the single highest-income row of the latest year.

    Equal incomes go to the least state code; a null state loses.
    """
    return (latest_slice(panel).select(S.ENTITY, S.AMOUNT)
            .orderBy(*_by_income_desc()).limit(1))


def bottom_row_latest(panel: DataFrame) -> DataFrame:
    """State and income of the single lowest-income row of the latest year."""
    return (latest_slice(panel).select(S.ENTITY, S.AMOUNT)
            .orderBy(F.col(S.AMOUNT).asc_nulls_last(), F.col(S.ENTITY).asc_nulls_last())
            .limit(1))


def _entity_with_ties(panel: DataFrame, highest: bool) -> DataFrame:
    # The means are compared with a best value computed in a separate
    # subquery, so they are summed exactly to give identical values in both.
    state_means = (latest_slice(panel).where(F.col(S.ENTITY).isNotNull())
                   .groupBy(S.ENTITY).agg(exact_mean(S.AMOUNT).alias("m")))
    best = state_means.select(F.max("m") if highest else F.min("m")).scalar()
    ties = state_means.where(F.col("m") == best)
    return ties.agg(sorted_join(F.collect_list(S.ENTITY)).alias("ufs"),
                    F.max("m").alias(S.AMOUNT))


def top_entity_with_ties(panel: DataFrame) -> DataFrame:
    """Every state tied for the highest latest-year mean, joined by ', ', with that mean."""
    return _entity_with_ties(panel, highest=True)


def bottom_entity_with_ties(panel: DataFrame) -> DataFrame:
    """Every state tied for the lowest latest-year mean, joined by ', ', with that mean."""
    return _entity_with_ties(panel, highest=False)


def top_dispersion(panel: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` states whose income varies most, nulls last, ties by state."""
    return (dispersion_by_entity(panel)
            .orderBy(F.col("desvio_padrao").desc_nulls_last(), F.col(S.ENTITY).asc_nulls_last())
            .limit(n))


def preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in state and year order (then every other column)."""
    order = [S.ENTITY, S.PERIOD, S.AMOUNT, S.WEIGHT, S.BASELINE, S.RATIO, S.TOTAL, "registro"]
    return panel.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def state_rank_changes(panel: DataFrame) -> DataFrame:
    """Each state's place by mean income in every year, and how far it moved since its previous year.

    Equal means share a place and the next place is skipped.  ``mudanca`` is
    positive when the state rose, and null in its first year.
    """
    means = panel.groupBy(S.ENTITY, S.PERIOD).agg(exact_mean(S.AMOUNT).alias(S.AMOUNT))
    place = F.rank().over(Window.partitionBy(S.PERIOD).orderBy(F.desc(S.AMOUNT)))
    before = F.lag("posicao").over(Window.partitionBy(S.ENTITY).orderBy(S.PERIOD))
    return (means.withColumn("posicao", place).withColumn("posicao_prev", before)
            .select(S.ENTITY, S.PERIOD, S.AMOUNT, "posicao", "posicao_prev",
                    (F.col("posicao_prev") - F.col("posicao")).alias("mudanca")))


# DuckDB statements of the same results, used by the tests.
_STATE_MEANS = "SELECT uf, avg(renda_media) AS renda_media FROM latest GROUP BY uf"
ENTITY_RANKING_SQL = PANEL + _STATE_MEANS + " ORDER BY renda_media DESC, uf NULLS LAST"
ENTITY_GROUP_RANKING_SQL = PANEL + (
    "SELECT uf, regiao, avg(renda_media) AS renda_media FROM latest GROUP BY uf, regiao "
    "ORDER BY renda_media DESC, uf NULLS LAST, regiao NULLS LAST")
TOP_ENTITIES_SQL = ENTITY_RANKING_SQL + " LIMIT 10"
TOP_ROW_LATEST_SQL = PANEL + (
    "SELECT uf, renda_media FROM latest ORDER BY renda_media DESC, uf NULLS LAST LIMIT 1")
BOTTOM_ROW_LATEST_SQL = PANEL + (
    "SELECT uf, renda_media FROM latest ORDER BY renda_media ASC, uf NULLS LAST LIMIT 1")
_TIES = PANEL + (
    ", m AS (SELECT uf, avg(renda_media) AS m FROM latest WHERE uf IS NOT NULL GROUP BY uf) "
    "SELECT string_agg(uf, ', ' ORDER BY uf) FILTER (WHERE m = (SELECT {f}(m) FROM m)) AS ufs, "
    "{f}(m) AS renda_media FROM m")
TOP_ENTITY_WITH_TIES_SQL = _TIES.format(f="max")
BOTTOM_ENTITY_WITH_TIES_SQL = _TIES.format(f="min")
TOP_DISPERSION_SQL = PANEL + (
    "SELECT uf, stddev_samp(renda_media) AS desvio_padrao FROM panel GROUP BY uf "
    "ORDER BY desvio_padrao DESC NULLS LAST, uf NULLS LAST LIMIT 12")
PREVIEW_SQL = PANEL + (
    "SELECT * FROM panel ORDER BY uf NULLS LAST, ano NULLS LAST, renda_media NULLS LAST, "
    "populacao NULLS LAST, salario_minimo NULLS LAST, renda_em_sal_min NULLS LAST, "
    "renda_total_estimada NULLS LAST, registro NULLS LAST LIMIT 5")
STATE_RANK_CHANGES_SQL = TYPED_PANEL + (
    f", m AS (SELECT uf, ano, {EXACT_INCOME_SUM} / count(*) AS renda_media FROM panel GROUP BY uf, ano), "
    "p AS (SELECT *, rank() OVER (PARTITION BY ano ORDER BY renda_media DESC)::INT AS posicao FROM m), "
    "q AS (SELECT *, lag(posicao) OVER (PARTITION BY uf ORDER BY ano) AS posicao_prev FROM p) "
    "SELECT uf, ano, renda_media, posicao, posicao_prev, posicao_prev - posicao AS mudanca FROM q")
