"""Jobs that publish tables built from all deliveries and corrections.

Each writes below ``out_dir``, a folder that it claims and then replaces its
own earlier tables in, so that a rerun over the same inputs gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics import schema as S
from panel_analytics.operators import history, labels, measures, release
from panel_analytics.operators.merge import KEY
from panel_analytics.operators.panel import valid_panel
from panel_analytics.session import claim_folder, new_run_dir
from panel_analytics.sources.sinks import arranged_by
from panel_analytics.sources.tables import area_income, area_income_updates


def _replace(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    writer = (arranged_by(df, by) if by else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_release(base: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Write ``release`` and ``quarantine`` (every merged row is in one of them) and ``changes``; return the changes."""
    claim_folder(base.sparkSession, out_dir, "panel_release")
    compared = _replace(release.before_and_after(base, updates), f"{out_dir}/compared")
    released, others = release.released_rows(compared)
    _replace(released, f"{out_dir}/release", S.PERIOD)
    _replace(others, f"{out_dir}/quarantine")
    return _replace(release.state_year_changes(compared), f"{out_dir}/changes")


def publish_corrected_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel with all corrections and report how each state-year mean moved."""
    return publish_release(area_income(spark, data_dir), area_income_updates(spark, data_dir),
                           new_run_dir(spark, "panel_release"))


def publish_history(base: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Write the version history, sorted by area and year within each file, and return it."""
    claim_folder(base.sparkSession, out_dir, "panel_history")
    return _replace(history.version_history(base, updates).sortWithinPartitions(*KEY, "valido_de"), f"{out_dir}/history")


def panel_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every area and year with the time it held."""
    return publish_history(area_income(spark, data_dir), area_income_updates(spark, data_dir),
                           new_run_dir(spark, "panel_history"))


def income_vintage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national trend as it was known at the end of each calendar year."""
    return history.income_vintage_trend(area_income(spark, data_dir), area_income_updates(spark, data_dir))


def publish_conformed_panel(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write every row with its chosen state and region; return the records that changed."""
    claim_folder(rows.sparkSession, out_dir, "conformed_panel")
    chosen = _replace(labels.area_labels(rows), f"{out_dir}/labels")
    _replace(labels.conform_labels(rows, chosen), f"{out_dir}/panel")
    return labels.changed_labels(rows, chosen)


def conform_panel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair state and region labels and report every changed record."""
    return publish_conformed_panel(area_income(spark, data_dir), new_run_dir(spark, "conformed_panel"))


def publish_dashboard_cube(panel: DataFrame, out_dir: str) -> DataFrame:
    """Replace the table that the dashboard's slicers read and return it."""
    claim_folder(panel.sparkSession, out_dir, "dashboard_cube")
    return _replace(measures.dashboard_cube(panel), f"{out_dir}/cube")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's measures for every slicer setting of year, region and state."""
    return publish_dashboard_cube(valid_panel(area_income(spark, data_dir)), new_run_dir(spark, "dashboard_cube"))
