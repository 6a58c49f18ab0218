"""Change-feed merge against a plain-Python merge; streams against their batch results."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.operators.merge import current_panel
from panel_analytics.operators import aggregates as A
from panel_analytics.operators import measures as M
from panel_analytics.operators import panel as P
from panel_analytics.operators import quality as Q
from panel_analytics.sources.tables import area_income, area_income_updates
from panel_analytics.streaming import panel_streams as PS
from panel_analytics.streaming.merge_stream import stream_merge_income_updates_from

from tests.compare import assert_rows_close


def python_merge(base_rows, event_rows):
    """Latest arrival wins; on equal times an event beats a row, then the larger id."""
    best = {}
    for r in base_rows:
        if r["ano"] is None:
            continue
        rank = (r["recebido_em"], 1, r["registro"])
        cand = (rank, r, "base", r["registro"], False)
        key = (r["cod_area"], r["ano"])
        if key not in best or rank > best[key][0]:
            best[key] = cand
    for e in event_rows:
        if e["ano"] is None:
            continue
        rank = (e["recebido_em"], 2, e["evento"])
        cand = (rank, e, "update", e["evento"], e["operacao"] == "delete")
        key = (e["cod_area"], e["ano"])
        if key not in best or rank > best[key][0]:
            best[key] = cand
    out = []
    for (cod, ano), (_, r, origem, versao, deleted) in best.items():
        if not deleted:
            out.append((cod, ano, r["uf"], r["regiao"], r["renda_media"], r["populacao"],
                        r["salario_minimo"], r["recebido_em"], origem, versao))
    return out


T0 = datetime.datetime(2024, 1, 1)


def made_up_feed(spark):
    """Made-up base rows and events: ties on arrival, deletes, copies, a null year."""
    base = spark.createDataFrame([
        (1, 10, 2020, "AA", "N", 100.0, 5, 900, None, None, T0),
        (2, 10, 2020, "AA", "N", 110.0, 5, 900, None, None, T0),            # same time, larger id wins
        (3, 11, 2020, "BB", "S", 50.0, 5, 900, None, None, T0),
        (4, 12, 2021, "CC", "S", 70.0, 5, 900, None, None, T0),
        (5, 13, None, "DD", "S", 70.0, 5, 900, None, None, T0),             # null year: ignored
    ], S.AREA_INCOME_SCHEMA)
    later = T0 + datetime.timedelta(days=1)
    events = spark.createDataFrame([
        (100, "upsert", 11, 2020, "BB", "S", 55.0, 6, 900, T0),             # equal time: event beats row
        (101, "delete", 12, 2021, None, None, None, None, None, later),
        (101, "delete", 12, 2021, None, None, None, None, None, later),     # delivered twice
        (102, "upsert", 14, 2022, "EE", "S", None, 7, 900, later),          # null income kept
        (103, "delete", 15, 2022, None, None, None, None, None, later),     # deletes a missing key
        (104, "upsert", 10, 2020, "AA", "N", 1.0, 1, 900, T0 - datetime.timedelta(days=1)),  # too old
    ], S.UPDATES_SCHEMA)
    return base, events


def test_merge_made_up(spark):
    base, events = made_up_feed(spark)
    got = [tuple(r) for r in current_panel(base, events).collect()]
    expected = python_merge([r.asDict() for r in base.collect()], [r.asDict() for r in events.collect()])
    assert_rows_close(got, expected)
    keys = {(r[0], r[1]): r for r in got}
    assert keys[(10, 2020)][9] == 2 and keys[(11, 2020)][8] == "update"
    assert (12, 2021) not in keys and (15, 2022) not in keys and keys[(14, 2022)][4] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_matches_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    base, events = area_income(spark, d), area_income_updates(spark, d)
    got = [tuple(r) for r in current_panel(base, events).collect()]
    expected = python_merge([r.asDict() for r in base.collect()], [r.asDict() for r in events.collect()])
    assert_rows_close(got, expected)



def test_stream_merge_any_split_and_restart(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    base, events = area_income(spark, d), area_income_updates(spark, d)
    expected = current_panel(base, events).collect()
    landing = f"{scratch}/landing"
    # Events land in three files, newest first, so arrival order differs from event order.
    ordered = events.orderBy(F.col("recebido_em").desc(), "evento").withColumn("_i", F.monotonically_increasing_id())
    n = events.count()
    bounds = [0, n // 3, 2 * n // 3, n + 1]
    rows = ordered.collect()
    for i in range(3):
        chunk = [tuple(r)[:-1] for r in rows[bounds[i]:bounds[i + 1]]]
        spark.createDataFrame(chunk, S.UPDATES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f{i}")
        # Run after each file lands: a restart from the same checkpoint each time.
        got = stream_merge_income_updates_from(spark, base, f"{landing}/f*", f"{scratch}/out",
                                               max_files_per_trigger=1)
    assert_rows_close(got.collect(), expected)


def test_streaming_aggregates_equal_batch_after_restarts(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    rows = area_income(spark, d)
    landing = f"{scratch}/rows"
    ordered = rows.orderBy("recebido_em", "registro").collect()
    n = len(ordered)
    panel = P.valid_panel(rows)
    for i, (lo, hi) in enumerate([(0, n // 2), (n // 2, n)]):
        spark.createDataFrame(ordered[lo:hi], S.AREA_INCOME_SCHEMA).write.parquet(f"{landing}/f{i}")
        trend = PS.streaming_national_trend_from(spark, f"{landing}/f*", f"{scratch}/trend", max_files_per_trigger=1)
        cards = PS.streaming_overview_kpis_from(spark, f"{landing}/f*", f"{scratch}/cards")
        means = PS.streaming_state_year_means_from(spark, f"{landing}/f*", f"{scratch}/means")
        quarantine = PS.streaming_validation_quarantine_from(spark, f"{landing}/f*", f"{scratch}/q")
    assert_rows_close(trend.collect(), A.national_trend(panel).collect())
    assert_rows_close(cards.collect(), M.overview_kpis(panel).collect())
    batch_means = A.mean_by_entity_period(panel).select(S.ENTITY, S.PERIOD, "linhas", S.AMOUNT)
    assert_rows_close(means.collect(), batch_means.collect())
    assert_rows_close(quarantine.collect(), Q.quarantine_invalid_rows(rows).collect())
    stored = spark.read.parquet(f"{scratch}/q/rows")
    assert stored.count() == n
    assert stored.where("destino = 'limpo'").count() + quarantine.count() == n


def test_stream_merge_with_no_events_is_the_base(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    base, events = area_income(spark, d), area_income_updates(spark, d)
    os.makedirs(f"{scratch}/empty")
    got = stream_merge_income_updates_from(spark, base, f"{scratch}/empty", f"{scratch}/out")
    assert_rows_close(got.collect(), current_panel(base, events.limit(0)).collect())


def test_late_older_event_cannot_revive_a_deleted_key(spark, scratch):
    # Made-up feed: a delete lands first, an older upsert of the same key lands later.
    base, _ = made_up_feed(spark)
    landing = f"{scratch}/events"
    t1, t2 = T0 + datetime.timedelta(days=5), T0 + datetime.timedelta(days=9)
    delete = [(200, "delete", 11, 2020, None, None, None, None, None, t2)]
    older = [(150, "upsert", 11, 2020, "BB", "S", 99.0, 9, 900, t1)]
    spark.createDataFrame(delete, S.UPDATES_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    first = stream_merge_income_updates_from(spark, base, f"{landing}/*", f"{scratch}/out")
    assert (11, 2020) not in {(r[0], r[1]) for r in first.collect()}
    spark.createDataFrame(older, S.UPDATES_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    second = stream_merge_income_updates_from(spark, base, f"{landing}/*", f"{scratch}/out")
    assert (11, 2020) not in {(r[0], r[1]) for r in second.collect()}
    all_events = spark.createDataFrame(delete + older, S.UPDATES_SCHEMA)
    assert_rows_close(second.collect(), current_panel(base, all_events).collect())
    states = spark.read.parquet(f"{scratch}/out/state").select("upto_batch").distinct().count()
    assert states == 2


def test_current_view_reflects_batches_before_compaction(spark, data_root, scratch):
    from panel_analytics.streaming.merge_stream import changes_writer, current_view
    d = os.path.join(data_root, "sf0.001")
    base, events = area_income(spark, d), area_income_updates(spark, d)
    out = f"{scratch}/view"
    os.makedirs(out)
    cut = F.col("recebido_em") < F.lit("2024-01-01").cast("timestamp")
    first, second = events.where(cut), events.where(~cut)
    changes_writer(out)(first, 0)
    assert_rows_close(current_view(base, out).collect(), current_panel(base, first).collect())
    changes_writer(out)(second, 1)
    assert_rows_close(current_view(base, out).collect(), current_panel(base, events).collect())


def test_a_half_written_state_is_written_anew(spark, scratch):
    from panel_analytics.streaming.merge_stream import changes_writer, compact
    base, events = made_up_feed(spark)
    changes_writer(f"{scratch}/out")(events, 0)
    os.makedirs(f"{scratch}/out/state/upto_batch=0/_temporary")
    assert_rows_close(compact(base, f"{scratch}/out").collect(), current_panel(base, events).collect())
