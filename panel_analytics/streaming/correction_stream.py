"""How long wrong figures stood: corrections matched with the deliveries they correct, as both arrive.

Deliveries and change events are two streams joined by area and year.  Either
side may come first and nothing expires, since corrections arrive years later;
the state therefore holds the join's few columns of every row.  Matches are
appended to files exactly once, also across restarts.  A match is final only
once both streams are read, so the closest delivery is chosen when reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.session import claim_folder
from panel_analytics.streaming.common import area_income_stream, read_table_stream, run_until_caught_up

_DAY = 86_400_000_000  # microseconds


def matches(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Every event beside each delivery of its area and year that came no later."""
    earlier = deliveries.where(F.col(S.PERIOD).isNotNull()).select(
        F.col("cod_area").alias("area"), F.col(S.PERIOD).alias("year"), "registro", F.col("recebido_em").alias("delivered"))
    own = events.select("evento", "operacao", "cod_area", S.PERIOD, F.col("recebido_em").alias("corrected"))
    return own.join(earlier, (F.col("cod_area") == F.col("area")) & (F.col(S.PERIOD) == F.col("year"))
                    & (F.col("delivered") <= F.col("corrected"))).drop("area", "year")


def correction_delays(matched: DataFrame) -> DataFrame:
    """Each event with the latest delivery before it and the whole days between the two."""
    event = ["evento", "operacao", "cod_area", S.PERIOD, "corrected"]
    closest = matched.groupBy(*event).agg(F.max(F.struct("delivered", "registro")).alias("last"))
    days = F.floor((F.unix_micros("corrected") - F.unix_micros("last.delivered")) / _DAY)
    return closest.select("evento", "operacao", "cod_area", S.PERIOD, "last.registro", days.cast("int").alias("dias"))


def stream_correction_delays(deliveries: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Match everything that has arrived, continuing after earlier runs with the same ``out_dir``."""
    spark = events.sparkSession
    claim_folder(spark, out_dir, "correction_stream")
    matched = matches(deliveries, events)
    run_until_caught_up(matched.writeStream.format("parquet").option("path", f"{out_dir}/matches"), f"{out_dir}/checkpoint")
    return correction_delays(spark.read.schema(matched.schema).parquet(f"{out_dir}/matches"))


def streaming_correction_delay_from(spark: SparkSession, deliveries: str, events: str, out_dir: str,
                                    deliveries_glob: str | None = None, events_glob: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_correction_delays(
        area_income_stream(spark, deliveries, deliveries_glob, max_files_per_trigger),
        read_table_stream(spark, events, S.UPDATES_SCHEMA, events_glob, max_files_per_trigger), out_dir)


# DuckDB statement of the result once both streams are read, used by the tests.
CORRECTION_DELAY_SQL = (
    "WITH e AS (SELECT DISTINCT evento, operacao, cod_area, ano, recebido_em FROM area_income_updates WHERE ano IS NOT NULL) "
    "SELECT evento, operacao, e.cod_area, e.ano, registro, "
    "((epoch_us(e.recebido_em) - epoch_us(a.recebido_em)) // 86400000000)::INT AS dias FROM e JOIN area_income a "
    "ON a.cod_area = e.cod_area AND a.ano = e.ano AND a.recebido_em <= e.recebido_em "
    "QUALIFY row_number() OVER (PARTITION BY evento ORDER BY a.recebido_em DESC, registro DESC) = 1")
