"""Jobs over delivered CSV files held in the ``raw_csv_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.operators import csv_files as C
from panel_analytics.session import claim_folder, new_run_dir
from panel_analytics.sources.tables import raw_csv_lines


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised header names per delivered file and whether two collide."""
    return C.normalize_columns(raw_csv_lines(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, which of uf and regiao are missing."""
    return C.check_required_columns(raw_csv_lines(spark, data_dir))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header problems per delivered file: missing, extra, duplicate, order, CRLF."""
    return C.csv_header_audit(raw_csv_lines(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every header column of every delivered file."""
    return C.csv_scan_inferred(raw_csv_lines(spark, data_dir))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivered file reads into the fixed eight-column schema."""
    return C.csv_scan_typed(raw_csv_lines(spark, data_dir))


def clean_delivered_files(lines: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Validate each file, write every passing file as CSV and return the per-file report.

    Layout under ``out_dir``: ``report/`` (Parquet, one row per file) and
    ``files/arquivo=<file>/`` holding the cleaned file: normalised header,
    extra columns kept, ratio and total recomputed.  A failing file writes
    nothing.
    ``replace=True`` replaces an earlier run's output in ``out_dir`` (a folder
    this job claimed), so a rerun gives the same files.
    """
    mode = "errorifexists"
    if replace:
        claim_folder(lines.sparkSession, out_dir, "clean_delivered_files")
        mode = "overwrite"
    with C.cleaned_files(lines, f"{out_dir}/report", f"{out_dir}/files", mode) as (report, _):
        return report


def etl_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every delivered file into a new run folder; returns the per-file report."""
    out_dir = new_run_dir(spark, "etl_clean_csv")
    return clean_delivered_files(raw_csv_lines(spark, data_dir), out_dir, replace=True)


def delivery_repair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that keeps a delivered file from passing the clean-up, with the rules it breaks."""
    return C.delivery_repair_list(raw_csv_lines(spark, data_dir))
