"""Streams that continue after a stop, against results over all rows."""

import os

import numpy as np

from panel_analytics import schema as S
from panel_analytics.functions.expressions import utc_year
from panel_analytics.operators.merge import CURRENT_PANEL_SQL
from panel_analytics.operators.panel import valid_panel
from panel_analytics.sources.tables import area_income, area_income_updates
from panel_analytics.streaming import correction_stream as C
from panel_analytics.streaming import merge_stream
from panel_analytics.streaming.quantile_stream import PERCENTS, streaming_income_quantiles_from
from tests.compare import assert_same


def land(df, folder, part, parts=3):
    df.where(f"pmod(xxhash64(recebido_em, cod_area), {parts}) = {part}").coalesce(1).write.mode("append").parquet(folder)


def test_quantiles_after_each_delivery_year(spark, data_root, scratch):
    rows = area_income(spark, os.path.join(data_root, "sf0.01"))
    for part in range(3):
        land(rows, f"{scratch}/landing", part)
        found = streaming_income_quantiles_from(spark, f"{scratch}/landing", f"{scratch}/out")
    all_rows = valid_panel(rows).select(utc_year("recebido_em").alias("safra"), S.PERIOD, S.AMOUNT).toPandas()
    found = found.toPandas()
    assert len(found) == len(all_rows.drop_duplicates(["safra", "ano"]))
    for row in found.itertuples():
        known = np.sort(all_rows[(all_rows.ano == row.ano) & (all_rows.safra <= row.safra)].renda_media)
        assert row.linhas == len(known)
        for percent in PERCENTS:
            value, rank = getattr(row, f"p{percent}"), percent / 100 * len(known)
            low, high = np.searchsorted(known, value, "left") + 1, np.searchsorted(known, value, "right")
            assert low <= high  # one of the incomes
            assert low - rank <= 0.01 * len(known) + 1 and rank - high <= 0.01 * len(known) + 1


def test_correction_delays_after_restarts(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    rows, events = area_income(spark, data_dir), area_income_updates(spark, data_dir)
    for deliveries, corrections in ((0, 1), (1, 2), (2, 0)):  # either side may come first
        land(rows, f"{scratch}/rows", deliveries)
        land(events, f"{scratch}/events", corrections)
        found = C.streaming_correction_delay_from(spark, f"{scratch}/rows", f"{scratch}/events", f"{scratch}/out")
    assert_same(found, data_dir, C.CORRECTION_DELAY_SQL)


def test_merge_continues_after_an_empty_feed(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    base, events = area_income(spark, data_dir), area_income_updates(spark, data_dir)
    events.limit(0).write.parquet(f"{scratch}/events")
    run = lambda: merge_stream.stream_merge_income_updates_from(spark, base, f"{scratch}/events", f"{scratch}/out")
    assert run().where("origem = 'update'").count() == 0
    events.write.mode("append").parquet(f"{scratch}/events")
    assert_same(run(), data_dir, CURRENT_PANEL_SQL)
