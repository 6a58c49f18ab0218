"""Ordered lag that stays balanced when one key holds a large share of rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  ``balanced_lag`` range-partitions the rows on the full sort key
(key columns, then order columns) so a hot key is spread over many tasks,
computes the lag inside each (key, range piece), and repairs the first row
of every piece with the last value of the piece before it.  The repair table
has one row per (key, piece) and is aggregated from the windowed rows
without another shuffle; the result is exactly the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.session import new_run_dir


def balanced_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the same key in ``order``.

    ``order`` columns sort ascending with nulls last; rows equal in the whole
    order have no defined relative order, as with a plain window.
    """
    # Identical copies share the whole sort key; a positional tie-breaker lets
    # the range partitioning split even a large group of copies (their
    # relative order does not change any lagged value).
    tied = df.withColumn("__lag_tie", F.monotonically_increasing_id())
    order_cols = [F.col(c).asc_nulls_last() for c in order] + [F.col("__lag_tie")]
    range_cols = [*[F.col(k).asc_nulls_last() for k in keys], *order_cols]
    # Without a fixed count, adaptive execution sizes the pieces to the data;
    # merged pieces are adjacent ranges, so piece ids stay in sort order.
    ranged = tied.repartitionByRange(partitions, *range_cols) if partitions else tied.repartitionByRange(*range_cols)
    # Where a piece ends depends on a sample.  The rows are stored with their
    # piece, so that the lag and the repair table see the same pieces.
    path = new_run_dir(df.sparkSession, "lag-pieces")
    ranged.withColumn("__lag_piece", F.spark_partition_id()).write.parquet(path)
    pieces = df.sparkSession.read.parquet(path)

    in_piece = Window.partitionBy(*keys, "__lag_piece").orderBy(*order_cols)
    lagged = (pieces.withColumn(out, F.lag(value).over(in_piece))
              .withColumn("__lag_first", F.row_number().over(in_piece) == 1))

    # Last value of every (key, piece), then the previous piece's last value
    # for the same key.  Grouping by the window's own partitioning adds no shuffle.
    # The struct orders like the window: nulls last, then the tie-breaker.
    last_in_order = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))], F.col("__lag_tie"))
    tails = (lagged.groupBy(*keys, "__lag_piece")
             .agg(F.max_by(F.col(value), last_in_order).alias("__lag_tail"))
             .withColumn("__lag_carry", F.lag("__lag_tail").over(Window.partitionBy(*keys).orderBy("__lag_piece")))
             .where(F.col("__lag_carry").isNotNull())
             .select(*[F.col(k).alias(f"__lag_k{i}") for i, k in enumerate(keys)], F.col("__lag_piece").alias("__lag_p"),
                     "__lag_carry"))

    cond = [lagged[k].eqNullSafe(tails[f"__lag_k{i}"]) for i, k in enumerate(keys)] + [lagged["__lag_piece"] == tails["__lag_p"]]
    joined = lagged.join(tails, cond, "left")
    repaired = F.when(F.col("__lag_first"), F.col("__lag_carry")).otherwise(F.col(out))
    return joined.select(*[c for c in df.columns], repaired.alias(out))
