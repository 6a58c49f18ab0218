"""Corrections, history, labels and inequality on small hand-computed tables.

All rows are made up for the tests.
"""

import datetime
import math

import pytest

from panel_analytics import schema as S
from panel_analytics.operators import aggregates, history, inequality, labels, measures, outliers, ranking, release, trend
from panel_analytics.operators.panel import typed_panel, valid_panel
from panel_analytics.plans import release_jobs
from tests.edge_panel import edge_panel

INF = math.inf


def day(year, month=6):
    return datetime.datetime(year, month, 1, tzinfo=datetime.timezone.utc)


def panel_rows(spark, rows):
    """Rows of (ano, uf, regiao, renda_media, populacao), one area and record each."""
    return spark.createDataFrame([(i, i, ano, uf, regiao, renda, pop, 1000, None, None, day(2024))
                                  for i, (ano, uf, regiao, renda, pop) in enumerate(rows)], S.AREA_INCOME_SCHEMA)


def base_and_updates(spark):
    base = [(1, 7, 2020, "AA", "G", 100.0, 10, 1000, None, None, day(2021)),
            (1, 7, 2020, "AA", "G", 100.0, 10, 1000, None, None, day(2021)),   # a copy
            (2, 8, 2020, "AA", "G", 300.0, 10, 1000, None, None, day(2021)),
            (3, 9, 2020, "BB", "G", 50.0, 10, 1000, None, None, day(2022)),
            (4, 9, None, "BB", "G", 50.0, 10, 1000, None, None, day(2022))]
    events = [(1, "upsert", 7, 2020, "AA", "G", 200.0, 10, 1000, day(2022)),
              (2, "upsert", 7, 2020, "AA", "G", 210.0, 10, 1000, day(2022)),   # same moment, larger id
              (3, "delete", 8, 2020, None, None, None, None, None, day(2023)),
              (4, "upsert", 9, 2020, "AA", "G", 60.0, 20, 1000, day(2023)),    # moves to another state
              (5, "upsert", 6, 2020, "BB", "G", -1.0, 20, 1000, day(2023))]    # not valid
    return spark.createDataFrame(base, S.AREA_INCOME_SCHEMA), spark.createDataFrame(events, S.UPDATES_SCHEMA)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_versions_hold_until_the_next_arrival(spark):
    found = history.version_history(*base_and_updates(spark))
    utc = lambda moment: None if moment is None else moment.replace(tzinfo=None).year
    assert [(a, utc(de), utc(ate), v) for a, de, ate, v in rows_of(found, "cod_area", "valido_de", "valido_ate", "versao")] == [
        (6, 2023, None, 5), (7, 2021, 2022, 1), (7, 2022, None, 2), (8, 2021, 2023, 2), (9, 2022, 2023, 3), (9, 2023, None, 4)]
    assert rows_of(history.panel_at(found, day(2022, 12)), "versao") == [(2,), (2,), (3,)]


def test_trend_as_known_at_each_year_end(spark):
    found = history.income_vintage_trend(*base_and_updates(spark))
    assert [tuple(r) for r in found.collect()] == [
        (2021, 2020, 2, 200.0, 200.0), (2022, 2020, 3, 560 / 3, 560 / 3), (2023, 2020, 2, 135.0, 3300 / 30)]


def test_release_reports_changes_and_keeps_every_row(spark, scratch):
    base, updates = base_and_updates(spark)
    for _ in range(2):  # a rerun gives the same release
        changes = release_jobs.publish_release(base, updates, f"{scratch}/out")
        assert rows_of(changes) == [("AA", 2020, 200.0, 110.0, -45.0, 1, 1, 1), ("BB", 2020, 50.0, None, None, 0, 1, 0)]
        released = spark.read.parquet(f"{scratch}/out/release")
        assert rows_of(released, "cod_area", "renda_total_estimada") == [(7, 2100.0), (9, 1200.0)]
        assert rows_of(spark.read.parquet(f"{scratch}/out/quarantine"), "cod_area", "motivos") == [(6, ["renda_media_positive"])]


def test_labels_follow_most_records(spark):
    rows = [(1, 1, "AA", "North"), (2, 1, " aa", "North "), (3, 1, "BB", "South"), (4, 2, "BB", "South"),
            (5, 2, "BB", None), (6, 3, "LONG", "South"), (4, 2, "BB", "South")]
    df = spark.createDataFrame([(r, a, 2020, uf, g, None, None, None, None, None, day(2021)) for r, a, uf, g in rows],
                               S.AREA_INCOME_SCHEMA)
    chosen = labels.area_labels(df)
    assert rows_of(chosen) == [(1, "AA", "North"), (2, "BB", "South"), (3, None, None)]
    assert rows_of(labels.changed_labels(df, chosen), "registro") == [(2,), (3,), (5,), (6,)]
    assert rows_of(labels.conform_labels(df, chosen), "registro", "uf", "regiao")[:2] == [(1, "AA", "North"), (2, "AA", "North")]


def test_rank_changes_share_places(spark):
    found = ranking.state_rank_changes(edge_panel(spark))
    assert rows_of(found, "uf", "ano", "posicao", "posicao_prev", "mudanca") == [
        ("AA", 2020, 2, None, None), ("AA", 2021, 1, 2, 1), ("AA", 2022, 1, 1, 0), ("BB", 2020, 1, None, None),
        ("BB", 2022, 1, 1, 0), ("CC", 2022, 4, None, None), ("DD", 2021, 2, None, None), ("DD", 2022, 3, 2, -1),
        ("EE", 2020, 3, None, None), ("EE", 2021, 3, 3, 0)]


def test_backtest_of_a_straight_line(spark):
    rows = [(2010 + i, "AA", "G", 100.0 + 10 * i, 1) for i in range(4)] + [(2012, "BB", "G", 5.0, 1)]
    found = [tuple(r) for r in trend.forecast_backtest(panel_rows(spark, rows)).collect()]
    assert [r[:2] for r in found] == [(2012, 1), (2013, 1)]
    assert [r[2] for r in found] == pytest.approx([0, 0], abs=1e-9)
    assert [r[3] for r in found] == pytest.approx([1000 / 120, 1000 / 130])


def test_theil_index_of_two_regions(spark):
    rows = [(2020, "AA", "N", 100.0, 5), (2020, "AA", "N", 300.0, 5), (2020, "BB", None, 200.0, 10), (2021, "AA", "N", 7.0, 3)]
    found = [tuple(r) for r in inequality.income_inequality_split(panel_rows(spark, rows)).collect()]
    within = (0.25 * 0.5 * math.log(0.5)) + (0.25 * 1.5 * math.log(1.5))
    assert found[0] == pytest.approx((2020, within, 0, within), abs=1e-12)
    assert found[1] == pytest.approx((2021, 0, 0, 0), abs=1e-12)


def test_quantiles_of_people_are_exact(spark):
    rows = [(2020, "AA", "N", 10.0, 1), (2020, "AA", "N", 20.0, 8), (2020, "AA", "N", 20.000001, 1),
            (2021, "AA", "N", INF, 2 ** 61), (2021, "AA", "N", 1e-20, 2 ** 61 - 1), (2021, "AA", "N", 5.0, 1)]
    assert rows_of(inequality.population_income_quantiles(panel_rows(spark, rows))) == [
        (2020, 10, 10.0, 20.0, 20.0, 20.0, 20.0), (2021, 2 ** 62, 1e-20, 1e-20, 5.0, INF, INF)]


def test_outliers_against_the_lower_median(spark):
    rows = [(i, 1, 2010 + i, "AA", "G", income, 5, 1, None, None, day(2021))
            for i, income in enumerate([100.0, 110.0, 1000.0, 1100.0, 9.0, 100.0])]
    df = spark.createDataFrame([*rows, rows[3], (9, 2, 2020, "AA", "G", 1.0, 5, 1, None, None, day(2021))], S.AREA_INCOME_SCHEMA)
    assert rows_of(outliers.income_outlier_report(df), "registro", "mediana") == [(3, 100.0), (4, 100.0)]


def test_cube_levels_agree_with_their_own_queries(spark):
    panel = edge_panel(spark).union(panel_rows(spark, [(2022, None, None, 900.0, 4)]))
    cube = {}
    for r in measures.dashboard_cube(panel).collect():
        cube.setdefault(r[0], []).append(tuple(r)[1:])
    assert [r[4:] for r in cube[""]] == rows_of(measures.overview_kpis(panel))
    assert sorted(((r[1], *r[3:]) for r in cube["regiao"]), key=str) == rows_of(measures.measures_by(panel))
    assert sorted((r[0], r[4], r[5]) for r in cube["ano"]) == rows_of(aggregates.national_trend(panel))
    assert len(cube) == 8 and len(cube["ano,regiao,uf"]) == 11


def test_ties_and_means_of_extreme_incomes(spark):
    for incomes, top in (([1e21, 1e21, 5.0], "AA, BB"), ([1e-20, 2e-20, 1e-21], "BB"), ([INF, 3.0, INF], "AA, CC")):
        panel = panel_rows(spark, [(2020, uf, "G", x, 1) for uf, x in zip(["AA", "BB", "CC"], incomes)])
        assert ranking.top_entity_with_ties(panel).first() == (top, max(incomes))
        cards = measures.overview_kpis(panel).first()
        assert cards.top_uf == top and cards.renda_media == pytest.approx(sum(incomes) / 3)
    assert typed_panel(valid_panel(panel)).count() == 1
