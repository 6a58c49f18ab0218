"""Group states whose yearly income trajectories look alike.

Each state's trajectory is its yearly mean income on a log scale, centred on
the state's own average, so states group by the *shape* of their path (how
they rose and fell) rather than by their level.  Years without data count as
the state's average (0 after centring).  k-means from Spark ML clusters the
shape vectors; there is one vector per state, so the heavy work is the
state-year aggregate before it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.operators.aggregates import mean_by_entity_period


def trajectory_shapes(panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per state with a column per year: centred log mean income (0 when missing)."""
    means = mean_by_entity_period(panel).where(F.col(S.ENTITY).isNotNull())
    logs = means.withColumn("_log", F.log(F.col(S.AMOUNT)))
    centred = logs.withColumn("_shape", F.col("_log") - F.avg("_log").over(Window.partitionBy(S.ENTITY)))
    years = sorted(r[0] for r in means.select(S.PERIOD).distinct().collect())
    wide = (centred.groupBy(S.ENTITY).pivot(S.PERIOD, years).agg(F.first("_shape"))
            .join(means.groupBy(S.ENTITY).agg(F.count(F.lit(1)).alias("n_anos")), S.ENTITY))
    cols = [str(y) for y in years]
    return wide.fillna(0.0, subset=cols), cols


def state_trajectory_clusters(panel: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``(uf, grupo, n_anos)``: the cluster of each state's trajectory shape (k-means, ``k`` groups)."""
    shapes, cols = trajectory_shapes(panel)
    n_states = shapes.count()
    if n_states == 0 or not cols:
        return shapes.select(S.ENTITY, F.lit(None).cast("int").alias("grupo"), "n_anos")
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(shapes)
    if n_states < 2:
        return features.select(S.ENTITY, F.lit(0).alias("grupo"), "n_anos")
    model = KMeans(k=min(k, n_states), seed=seed, featuresCol="features", predictionCol="grupo").fit(features)
    return (model.transform(features)
            .select(S.ENTITY, F.col("grupo").cast("int").alias("grupo"), "n_anos")
            .orderBy("grupo", S.ENTITY))
