"""Approximate quantiles and distinct counts with bounded error.

Both are mergeable sketches (Greenwald-Khanna summaries and HyperLogLog++),
so every task builds a partial sketch and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics import schema as S

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_income_quantiles_by_period(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles and quartiles (p10, p25, p50, p75, p90) of area income per year.

    The rank error is at most n / ``accuracy`` (0.01 % of the rows by default).
    """
    q = F.percentile_approx(F.col(S.AMOUNT).cast("double"), list(QUANTILES), accuracy)
    names = ["p10", "p25", "p50", "p75", "p90"]
    return (panel.groupBy(S.PERIOD).agg(q.alias("_q"))
            .select(S.PERIOD, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
            .orderBy(S.PERIOD))


def approx_distinct_areas_by_state(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct areas per state (relative standard error ``rsd``)."""
    return (panel.groupBy(S.ENTITY)
            .agg(F.approx_count_distinct("cod_area", rsd).cast("long").alias("areas"))
            .orderBy(F.col(S.ENTITY).asc_nulls_last()))
