"""Records whose income is out of line with their area's other years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.functions.duckdb_statements import PANEL


def income_outlier_report(panel: DataFrame, times: float = 10) -> DataFrame:
    """Records with over ``times`` their area's median income, or less than a ``times``-th of it.

    A slipped decimal point or a wrong unit looks like this.  The median is that
    of all the area's records (the lower of the middle two); copies of a
    record count once.
    """
    columns = ["registro", "cod_area", S.ENTITY, S.PERIOD, S.AMOUNT]
    records = panel.select(*columns).dropDuplicates(["cod_area", "registro"])
    medians = records.groupBy("cod_area").agg(
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {S.AMOUNT})").alias("mediana"))
    income = F.col(S.AMOUNT)
    return (records.join(medians, "cod_area")
            .where((income > F.col("mediana") * times) | (income * times < F.col("mediana")))
            .select(*columns, "mediana"))


# DuckDB statement of the same result, used by the tests.
INCOME_OUTLIER_REPORT_SQL = PANEL + (
    ", d AS (SELECT DISTINCT registro, cod_area, uf, ano, renda_media FROM panel), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY cod_area ORDER BY renda_media) AS i, "
    "count(*) OVER (PARTITION BY cod_area) AS n FROM d), "
    "m AS (SELECT cod_area, renda_media AS mediana FROM n WHERE i = (n + 1) // 2) "
    "SELECT d.*, mediana FROM d JOIN m USING (cod_area) WHERE renda_media > 10 * mediana OR renda_media * 10 < mediana")
