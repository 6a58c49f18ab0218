"""Streaming versions of the national trend, state-year means, overview cards and quarantine.

Rows may arrive in any order and batch split; a row for an old year that
arrives after newer years simply updates that year's state.  No watermark
drops late rows: the state is keyed by year (or state and year), which is
small and bounded by the panel's calendar, so it is kept for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import PANEL
from panel_analytics.functions.expressions import exact_sum, sorted_join
from panel_analytics.operators.panel import valid_panel
from panel_analytics.operators.quality import QUARANTINE, route_rows
from panel_analytics.session import claim_folder
from panel_analytics.streaming.common import (
    area_income_stream,
    latest_snapshot,
    run_until_caught_up,
    snapshot_writer,
)


def _sums():
    a = F.col(S.AMOUNT).cast("double")
    w = F.col(S.WEIGHT).cast("double")
    return [F.count(F.lit(1)).alias("_n"), exact_sum(a).alias("_s"), F.sum(a * w).alias("_aw"),
            F.sum(w).alias("_w")]


def national_trend_state(rows: DataFrame) -> DataFrame:
    """Running per-year sums of the valid rows of a stream (or a batch)."""
    return valid_panel(rows).groupBy(S.PERIOD).agg(*_sums())


def national_trend_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        S.PERIOD, (F.col("_s") / F.col("_n")).alias("renda_media_simples"),
        F.try_divide(F.col("_aw"), F.col("_w")).alias("renda_media_ponderada"))


def state_year_state(rows: DataFrame) -> DataFrame:
    return valid_panel(rows).groupBy(S.ENTITY, S.PERIOD).agg(
        F.count(F.lit(1)).alias("linhas"), F.sum(F.col(S.AMOUNT).cast("double")).alias("_s"))


def state_year_from_state(state: DataFrame) -> DataFrame:
    return state.select(S.ENTITY, S.PERIOD, "linhas", (F.col("_s") / F.col("linhas")).alias(S.AMOUNT))


def overview_state(rows: DataFrame) -> DataFrame:
    return valid_panel(rows).groupBy(S.PERIOD, S.ENTITY).agg(*_sums())


def overview_from_state(state: DataFrame) -> DataFrame:
    """The four cards from per-(year, state) sums: the latest year present wins."""
    latest = state.where(F.col(S.PERIOD) == state.select(F.max(S.PERIOD)).scalar())
    m = F.col("_s") / F.col("_n")
    named = latest.where(F.col(S.ENTITY).isNotNull()).select(m.alias("m"))
    hi = named.select(F.max("m")).scalar()
    lo = named.select(F.min("m")).scalar()
    is_named = F.col(S.ENTITY).isNotNull()
    return latest.agg(
        F.try_divide(F.sum("_s"), F.sum("_n")).alias(S.AMOUNT),
        F.try_divide(F.sum("_aw"), F.sum("_w")).alias("renda_media_ponderada"),
        sorted_join(F.collect_list(F.when(is_named & (m == hi), F.col(S.ENTITY)))).alias("top_uf"),
        sorted_join(F.collect_list(F.when(is_named & (m == lo), F.col(S.ENTITY)))).alias("bottom_uf"))


def run_aggregate_stream(rows: DataFrame, state_fn, finish_fn, out_dir: str) -> DataFrame:
    """Keep ``state_fn(rows)`` in the state store, publish ``finish_fn(state)`` after every batch."""
    spark = rows.sparkSession
    claim_folder(spark, out_dir, "aggregate_stream")
    writer = (state_fn(rows).writeStream.outputMode("complete")
              .foreachBatch(snapshot_writer(f"{out_dir}/snapshots", finish_fn)))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return latest_snapshot(spark, f"{out_dir}/snapshots")


def stream_quarantine(rows: DataFrame, out_dir: str) -> DataFrame:
    """Route every arriving row to the clean table or to quarantine with its reasons.

    One append-only file sink partitioned by ``destino`` (``limpo`` with the
    derived columns recomputed, ``quarentena`` with ``motivos``): the file
    sink's log and the checkpoint make each row land exactly once, in exactly
    one of the two, across restarts.
    """
    spark = rows.sparkSession
    claim_folder(spark, out_dir, "quarantine_stream")
    writer = (route_rows(rows).writeStream.format("parquet").partitionBy("destino")
              .option("path", f"{out_dir}/rows"))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    stored = spark.read.parquet(f"{out_dir}/rows").where(F.col("destino") == QUARANTINE)
    return stored.select("registro", S.PERIOD, S.ENTITY, S.AMOUNT, S.WEIGHT, "motivos")


def streaming_national_trend_from(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    rows = area_income_stream(spark, source, file_glob, max_files_per_trigger)
    return run_aggregate_stream(rows, national_trend_state, national_trend_from_state, out_dir)


def streaming_state_year_means_from(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    rows = area_income_stream(spark, source, file_glob, max_files_per_trigger)
    return run_aggregate_stream(rows, state_year_state, state_year_from_state, out_dir)


def streaming_overview_kpis_from(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    rows = area_income_stream(spark, source, file_glob, max_files_per_trigger)
    return run_aggregate_stream(rows, overview_state, overview_from_state, out_dir)


def streaming_validation_quarantine_from(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_quarantine(area_income_stream(spark, source, file_glob, max_files_per_trigger), out_dir)


# DuckDB statement of the state-year result once every row has arrived, used by the tests.
STATE_YEAR_MEANS_SQL = PANEL + (
    "SELECT uf, ano, count(*) AS linhas, avg(renda_media) AS renda_media FROM panel GROUP BY uf, ano")
