"""Report pipelines: the SQL script's analyses, the exploration results and the dashboard data.

Each pipeline reads the latest year once (a single integer) and pins the
panel to it with ``ano <= L``: every result then sees the same latest year,
even if newer rows land while the report runs, without copying the table
(the predicate prunes partitions of a year-partitioned table).  Each result
is written as its own Parquet table, and one row per result with its row
count is returned, read back from what was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.operators import aggregates as A
from panel_analytics.operators import growth as G
from panel_analytics.operators import measures as M
from panel_analytics.operators import panel as P
from panel_analytics.operators import ranking as R
from panel_analytics.plans.sql_analysis import sql_analyses
from panel_analytics.session import claim_folder, new_run_dir
from panel_analytics.sources.tables import area_income


def pin_latest_year(panel: DataFrame) -> DataFrame:
    """The panel restricted to years up to its current latest year, fixed as a literal."""
    latest = P.latest_period(panel).first()[0]
    if latest is None:
        return panel
    return panel.where(F.col(S.PERIOD) <= F.lit(latest))


def write_results(results: dict[str, DataFrame], out_dir: str, label: str,
                  replace: bool = False) -> DataFrame:
    """Write each result to ``out_dir/<name>`` and return ``(label, linhas)`` per result.

    ``replace=True`` replaces the results of an earlier run in ``out_dir``
    (a folder this writer claimed before), as a refresh does.
    """
    spark = next(iter(results.values())).sparkSession
    mode = "errorifexists"
    if replace:
        claim_folder(spark, out_dir, f"{label}_results")
        mode = "overwrite"
    counts = []
    for name, df in results.items():
        df.write.mode(mode).parquet(f"{out_dir}/{name}")
        counts.append((name, spark.read.parquet(f"{out_dir}/{name}").count()))
    return spark.createDataFrame(counts, f"{label} string, linhas bigint")


def run_sql_analysis(panel: DataFrame, out_dir: str) -> DataFrame:
    """Register the panel as a named view, run the five SQL analyses and write each result."""
    spark = panel.sparkSession
    view = f"income_panel_{uuid.uuid4().hex[:8]}"
    panel.createOrReplaceTempView(view)
    try:
        return write_results(sql_analyses(spark, view), out_dir, "analise")
    finally:
        spark.catalog.dropTempView(view)


def sql_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "sql_analysis_report")
    panel = pin_latest_year(P.valid_panel(area_income(spark, data_dir)))
    return run_sql_analysis(panel, f"{out}/results")


EDA_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpi_summary": M.kpi_summary,
    "top_entities": lambda p: R.top_entities(p, 10),
    "mean_by_period": A.mean_by_period,
    "group_pivot": A.group_pivot,
    "top_dispersion": lambda p: R.top_dispersion(p, 12),
    "top_growth": lambda p: G.top_growth(p, 10),
    "weighted_mean_by_period": A.weighted_mean_by_period,
}

DASHBOARD_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "overview_kpis": M.overview_kpis,
    "mean_by_period": A.mean_by_period,
    "mean_by_group_latest": A.mean_by_group_latest,
    "top_entities": lambda p: R.top_entities(p, 10),
    "top_dispersion": lambda p: R.top_dispersion(p, 10),
    "top_growth": lambda p: G.top_growth(p, 10),
    "scatter_latest": P.scatter_latest,
}


def _report(spark: SparkSession, data_dir: str, job: str,
            results: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    out = new_run_dir(spark, job)
    panel = pin_latest_year(P.valid_panel(area_income(spark, data_dir)))
    return write_results({n: f(panel) for n, f in results.items()}, f"{out}/results", "resultado")


def refresh_dashboard(panel: DataFrame, out_dir: str) -> DataFrame:
    """Replace the dashboard tables in ``out_dir`` (the reporting tool's fixed folder)."""
    pinned = pin_latest_year(panel)
    return write_results({n: f(pinned) for n, f in DASHBOARD_RESULTS.items()}, out_dir, "resultado",
                         replace=True)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration results, all pinned to one latest year."""
    return _report(spark, data_dir, "eda_report", EDA_RESULTS)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four overview cards (one row) and the six chart series, each written as a table."""
    panel = P.valid_panel(area_income(spark, data_dir))
    return refresh_dashboard(panel, new_run_dir(spark, "dashboard_refresh") + "/results")


# DuckDB statements of the row counts each pipeline reports, used by the tests.
def _count(label: str, name: str, query: str) -> str:
    return f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({query}))::BIGINT AS linhas"


def _counts(label: str, parts: list[tuple[str, str]]) -> str:
    return _ROW_GROWTH + " UNION ALL ".join(_count(label, n, q) for n, q in parts)


_ROW_GROWTH = (
    "WITH panel AS (SELECT * FROM area_income WHERE ano BETWEEN 2010 AND 2100 AND renda_media > 0 "
    "AND NOT isnan(renda_media) AND populacao > 0), "
    "latest AS (SELECT * FROM panel WHERE ano = (SELECT max(ano) FROM panel)), "
    "g AS (SELECT ano, renda_media, lag(renda_media) OVER (PARTITION BY uf ORDER BY ano, renda_media, registro) "
    "AS prev FROM panel) ")
_YEARS = "SELECT DISTINCT ano FROM panel"
_LATEST_STATES = "SELECT DISTINCT uf FROM latest"
_GROWTH_ROWS = "SELECT 1 FROM g WHERE ano = (SELECT max(ano) FROM panel) AND prev IS NOT NULL AND prev <> 0 LIMIT 10"

SQL_ANALYSIS_REPORT_SQL = _counts("analise", [
    ("national_trend", _YEARS),
    ("entity_group_ranking", "SELECT DISTINCT uf, regiao FROM latest"),
    ("growth_latest", _LATEST_STATES),
    ("dispersion_by_entity", "SELECT DISTINCT uf FROM panel"),
    ("mean_by_period_group", "SELECT DISTINCT ano, regiao FROM panel"),
])
EDA_REPORT_SQL = _counts("resultado", [
    ("kpi_summary", "SELECT 1"),
    ("top_entities", _LATEST_STATES + " LIMIT 10"),
    ("mean_by_period", _YEARS),
    ("group_pivot", _YEARS),
    ("top_dispersion", "SELECT DISTINCT uf FROM panel LIMIT 12"),
    ("top_growth", _GROWTH_ROWS),
    ("weighted_mean_by_period", _YEARS),
])
DASHBOARD_REFRESH_SQL = _counts("resultado", [
    ("overview_kpis", "SELECT 1"),
    ("mean_by_period", _YEARS),
    ("mean_by_group_latest", "SELECT DISTINCT regiao FROM latest"),
    ("top_entities", _LATEST_STATES + " LIMIT 10"),
    ("top_dispersion", "SELECT DISTINCT uf FROM panel LIMIT 10"),
    ("top_growth", _GROWTH_ROWS),
    ("scatter_latest", "SELECT * FROM latest"),
])
