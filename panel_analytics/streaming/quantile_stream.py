"""Income quantiles kept current from new arrivals alone.

Each calendar year of deliveries and reference year has a count and a quantile
sketch (Karnin-Lang-Liberty) in Spark's checkpointed state.  Sketches merge
without losing accuracy, so earlier rows are never read again, late rows just
join their year, and the figures of a delivery year are those of all sketches
up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.expressions import utc_year
from panel_analytics.operators.panel import valid_panel
from panel_analytics.streaming.common import area_income_stream
from panel_analytics.streaming.panel_streams import run_aggregate_stream

#: Size of a sketch; at 1000 a rank is off by about 0.3 percent of the rows.
SKETCH_SIZE = 1000
PERCENTS = (10, 25, 50, 75, 90)


def quantile_state(rows: DataFrame) -> DataFrame:
    """Count and sketch of the valid incomes per delivery year ``safra`` and reference year."""
    income = F.col(S.AMOUNT).cast("double")
    return valid_panel(rows).groupBy(utc_year("recebido_em").alias("safra"), S.PERIOD).agg(
        F.count(F.lit(1)).alias("linhas"), F.kll_sketch_agg_double(income, SKETCH_SIZE).alias("sketch"))


def quantiles_from_state(state: DataFrame) -> DataFrame:
    """Quantiles of each reference year as they stood after each delivery year that brought rows for it."""
    until = state.select("safra", F.col(S.PERIOD).alias("_year"))
    known = until.join(state.withColumnRenamed("safra", "_from"),
                       (F.col("_year") == F.col(S.PERIOD)) & (F.col("_from") <= F.col("safra")))
    merged = known.groupBy("safra", S.PERIOD).agg(
        F.sum("linhas").alias("linhas"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("safra", S.PERIOD, "linhas", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTS])


def streaming_income_quantiles_from(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    rows = area_income_stream(spark, source, file_glob, max_files_per_trigger)
    return run_aggregate_stream(rows, quantile_state, quantiles_from_state, out_dir)
