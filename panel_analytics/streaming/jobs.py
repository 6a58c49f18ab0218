"""Streaming jobs over the stored tables, run until every available row is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.session import new_run_dir
from panel_analytics.sources.tables import area_income
from panel_analytics.streaming import panel_streams as PS
from panel_analytics.streaming.correction_stream import streaming_correction_delay_from
from panel_analytics.streaming.merge_stream import stream_merge_income_updates_from
from panel_analytics.streaming.quantile_stream import streaming_income_quantiles_from


def streaming_national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and weighted mean income per year, kept current as area_income files land."""
    return PS.streaming_national_trend_from(
        spark, data_dir, new_run_dir(spark, "streaming_national_trend"), "area_income.parquet")


def streaming_state_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean income per state and year, late years included."""
    return PS.streaming_state_year_means_from(
        spark, data_dir, new_run_dir(spark, "streaming_state_year_means"), "area_income.parquet")


def streaming_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four overview cards, moving to a newer latest year when one arrives."""
    return PS.streaming_overview_kpis_from(
        spark, data_dir, new_run_dir(spark, "streaming_overview_kpis"), "area_income.parquet")


def streaming_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route arriving rows to the clean table or to quarantine; returns the quarantine."""
    return PS.streaming_validation_quarantine_from(
        spark, data_dir, new_run_dir(spark, "streaming_validation_quarantine"), "area_income.parquet")


def stream_merge_income_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, read as a stream, into the area panel."""
    return stream_merge_income_updates_from(
        spark, area_income(spark, data_dir), data_dir, new_run_dir(spark, "stream_merge_income_updates"),
        "area_income_updates.parquet")


def streaming_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income quantiles per year, as they stood after each calendar year of deliveries."""
    return streaming_income_quantiles_from(
        spark, data_dir, new_run_dir(spark, "streaming_income_quantiles"), "area_income.parquet")


def streaming_correction_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each correction with the delivery it corrects and the days between them."""
    return streaming_correction_delay_from(
        spark, data_dir, data_dir, new_run_dir(spark, "streaming_correction_delay"),
        "area_income.parquet", "area_income_updates.parquet")
