"""Keep the current area panel up to date from a stream of change events.

Each micro-batch is reduced to its winning version per (cod_area, ano) and
stored under ``changes/batch_id=N``.  Because the winner is the maximum of a
total order, batches may arrive in any split and order, late events are
accepted, and a replayed batch (after a restart from the checkpoint) only
rewrites its own folder with the same content, so no event is applied twice
or skipped.

``compact`` folds the changes into ``state/upto_batch=N``: the winning
version of every key, deletes kept as tombstones so that an older event
arriving later cannot bring a deleted key back.  Each compaction starts from
the latest state and reads only the batches after it.  The current panel is
the latest state without its tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.operators.merge import (
    OUTPUT_COLUMNS,
    base_versions,
    event_versions,
    winning_versions,
)
from panel_analytics.session import claim_folder, finished_folders
from panel_analytics.streaming.common import read_table_stream, run_until_caught_up


COMPACT_EVERY = 5  # batches, so that the stored panel follows the stream


def changes_writer(out_dir: str, base: DataFrame | None = None):
    """Store each batch's winning versions; with ``base``, also fold them into the panel now and then."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        (winning_versions(event_versions(batch))
         .write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}"))
        if base is not None and batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(base, out_dir)
    return apply


def stream_merge(base: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Merge every available event batch into the panel; returns the compacted current panel."""
    claim_folder(events.sparkSession, out_dir, "stream_merge")
    # An empty batch before the first one, so the change log always has a schema.
    empty = events.sparkSession.createDataFrame([], events.schema)
    changes_writer(out_dir)(empty, -1)
    run_until_caught_up(events.writeStream.foreachBatch(changes_writer(out_dir, base)), f"{out_dir}/checkpoint")
    return compact(base, out_dir)


def _pending_versions(base: DataFrame, out_dir: str) -> tuple[DataFrame, int, bool]:
    """(versions to fold, last stored batch, whether a newer state is needed).

    The versions are the latest state (or the base rows before the first
    compaction) plus every change batch stored after that state.
    """
    spark = base.sparkSession
    changes = spark.read.parquet(f"{out_dir}/changes")
    last_batch = changes.agg(F.max("batch_id")).first()[0]
    if last_batch is None:  # no event so far
        last_batch = -1
    finished = [int(name.split("=")[1]) for name in finished_folders(spark, f"{out_dir}/state/upto_batch=*")]
    if not finished:
        return base_versions(base).unionByName(changes.drop("batch_id")), last_batch, True
    done = max(finished)
    latest = spark.read.parquet(f"{out_dir}/state/upto_batch={done}")
    newer = changes.where(F.col("batch_id") > done).drop("batch_id")
    return latest.unionByName(newer), last_batch, done < last_batch


def current_view(base: DataFrame, out_dir: str) -> DataFrame:
    """The current panel right now: latest state merged on read with the newer batches.

    Every applied batch is visible here at once, without rewriting a table.
    """
    versions, _, _ = _pending_versions(base, out_dir)
    return current_from_state(winning_versions(versions))


def compact(base: DataFrame, out_dir: str) -> DataFrame:
    """Fold the stored change batches into a new state and return the current panel.

    A state that a stopped run left unfinished is written anew.
    """
    spark = base.sparkSession
    versions, last_batch, needed = _pending_versions(base, out_dir)
    target = f"{out_dir}/state/upto_batch={last_batch}"
    if needed:
        winning_versions(versions).write.mode("overwrite").parquet(target)
    return current_from_state(spark.read.parquet(target))


def current_from_state(state: DataFrame) -> DataFrame:
    """The current panel: winning versions that are not deletes."""
    return state.where(~F.col("_delete")).select(*OUTPUT_COLUMNS)


def stream_merge_income_updates_from(spark: SparkSession, base: DataFrame, updates_folder: str,
                                     out_dir: str, file_glob: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    events = read_table_stream(spark, updates_folder, S.UPDATES_SCHEMA, file_glob, max_files_per_trigger)
    return stream_merge(base, events, out_dir)
