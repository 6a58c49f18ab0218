"""The whole flow from delivered CSV files to the national trend.

1. Validate every delivered file; write passing files as clean CSV.
2. Rebuild the panel table (Parquet, partitioned by year) from the rows of
   passing files only.
3. Run the five SQL analyses over that table and write their results.
4. Return the national trend of the table.

Every step writes into ``out_dir``.  Re-running with the same ``out_dir``
(for example after a stop part way) rewrites the same outputs: each step
replaces only what this job itself wrote at that place, so rows are never
doubled or lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panel_analytics import schema as S
from panel_analytics.operators import csv_files as C
from panel_analytics.operators.aggregates import national_trend
from panel_analytics.plans.sql_analysis import sql_analyses
from panel_analytics.session import claim_folder, new_run_dir
from panel_analytics.sources.sinks import arranged_by
from panel_analytics.sources.tables import raw_csv_lines

PANEL_COLUMNS = [S.PERIOD, S.ENTITY, S.GROUP, S.AMOUNT, S.WEIGHT, S.BASELINE]


def refresh_from_deliveries(lines: DataFrame, out_dir: str) -> DataFrame:
    """Run the flow over delivered lines into ``out_dir``; returns the national trend."""
    spark = lines.sparkSession
    claim_folder(spark, out_dir, "end_to_end_refresh")
    with C.cleaned_files(lines, f"{out_dir}/report", f"{out_dir}/files", "overwrite") as (report, checked):
        rows = C.panel_rows_from_clean(checked.where("_row"), report).select(*PANEL_COLUMNS)
        (arranged_by(rows, S.PERIOD).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(S.PERIOD).parquet(f"{out_dir}/panel"))
    table = spark.read.parquet(f"{out_dir}/panel").select(*PANEL_COLUMNS)

    run_sql_analysis_overwrite(table, f"{out_dir}/analyses")
    return national_trend(table)


def run_sql_analysis_overwrite(table: DataFrame, out_dir: str) -> None:
    """The five SQL analyses, each written to its own folder under ``out_dir``."""
    spark = table.sparkSession
    view = f"income_panel_{uuid.uuid4().hex[:8]}"
    table.createOrReplaceTempView(view)
    try:
        for name, df in sql_analyses(spark, view).items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    finally:
        spark.catalog.dropTempView(view)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_from_deliveries(raw_csv_lines(spark, data_dir), new_run_dir(spark, "end_to_end_refresh"))

