"""Apply the change feed to the area panel and store the current version of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.operators.merge import KEY, current_panel
from panel_analytics.session import new_run_dir
from panel_analytics.sources import sinks
from panel_analytics.sources.tables import area_income, area_income_updates

def write_current(current: DataFrame, run_dir: str, name: str = "current_panel",
                  buckets: int | None = None) -> DataFrame:
    """Store the current panel as a table bucketed and sorted by (cod_area, ano); returns it.

    Later joins on the key read co-located buckets instead of shuffling the
    table again.  ``buckets`` defaults to the session's shuffle partitions,
    so it grows with the cluster the job is sized for.
    """
    spark = current.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    db = sinks.run_database(spark, run_dir, "panel_" + run_dir.rstrip("/").rsplit("/", 1)[-1].replace("-", "_"))
    table = f"{db}.{name}"
    current.write.bucketBy(n, *KEY).sortBy(*KEY).format("parquet").saveAsTable(table)
    return spark.table(table)


def merge_income_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every change event into the base panel and store the result as a keyed table."""
    current = current_panel(area_income(spark, data_dir), area_income_updates(spark, data_dir))
    return write_current(current, new_run_dir(spark, "merge_income_updates"))
