"""Expected values on the hand-made edge-case panel (worked out by hand)."""

import pytest
from pyspark.sql import functions as F

from panel_analytics.operators import aggregates as A
from panel_analytics.operators import measures as M
from panel_analytics.operators import panel as P
from panel_analytics.operators import ranking as R
from panel_analytics.operators import trend as TR
from panel_analytics.operators import etl as E
from panel_analytics import schema as S
from panel_analytics.streaming import panel_streams as PS

from tests.edge_panel import edge_panel


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(x):
    return pytest.approx(x, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def panel(spark):
    return P.valid_panel(edge_panel(spark))


def test_latest_year_and_slice(panel):
    assert rows(P.latest_period(panel)) == [(2022,)]
    assert P.latest_slice(panel).count() == 5


def test_national_trend(panel):
    got = rows(A.national_trend(panel))
    expected = [(2020, 110.0, 103.0), (2021, 120.0, 105.0), (2022, 218.0, 254.0)]
    assert [r[0] for r in got] == [2020, 2021, 2022]
    for g, e in zip(got, expected):
        assert g[1] == approx(e[1]) and g[2] == approx(e[2])


def test_group_pivot_has_nulls_for_missing_cells(panel):
    got = {r[0]: r[1:] for r in rows(A.group_pivot(panel, ["G1", "G2", "G3"]))}
    assert got[2020] == (125.0, None, 80.0)
    assert got[2021] == (200.0, 100.0, 60.0)
    assert got[2022][0] == approx(300.0) and got[2022][1] == approx(490 / 3) and got[2022][2] is None


def test_group_means_use_the_table_latest_year(panel):
    got = dict(rows(A.mean_by_group_latest(panel)))
    assert set(got) == {"G1", "G2"}
    assert got["G2"] == approx(490 / 3)


def test_entity_ranking_breaks_ties_by_state(panel):
    assert rows(R.entity_ranking(panel)) == [("AA", 300.0), ("BB", 300.0), ("DD", 220.0), ("CC", 50.0)]


def test_dispersion_nulls_first_then_last_in_top(panel):
    got = rows(A.dispersion_by_entity(panel))
    assert got[0] == ("CC", None)
    assert [r[0] for r in got] == ["CC", "DD", "BB", "AA", "EE"]
    assert got[1][1] == approx(192.87301521985908)
    top = rows(R.top_dispersion(panel, 12))
    assert [r[0] for r in top] == ["DD", "BB", "AA", "EE", "CC"]


def test_top_and_bottom_rows_and_ties(panel):
    assert rows(R.top_row_latest(panel)) == [("DD", 400.0)]
    assert rows(R.bottom_row_latest(panel)) == [("DD", 40.0)]
    assert rows(R.top_entity_with_ties(panel)) == [("AA, BB", 300.0)]
    assert rows(R.bottom_entity_with_ties(panel)) == [("CC", 50.0)]


def test_kpi_summary(panel):
    assert rows(M.kpi_summary(panel)) == [(2022, 218.0, "DD", 400.0, "DD", 40.0)]


def test_measures_by_region_use_their_own_latest_year(panel):
    got = {r[0]: r[1:] for r in rows(M.measures_by(panel))}
    assert got["G1"][0] == 2022 and got["G1"][3:] == ("AA, BB", "AA, BB")
    assert got["G2"][0] == 2022 and got["G2"][1] == approx(490 / 3)
    assert got["G2"][2] == approx(223.33333333333334) and got["G2"][3:] == ("DD", "CC")
    assert got["G3"] == (2021, 60.0, 60.0, "EE", "EE")


def test_overview_cards(panel):
    mean, wmean, top, bottom = rows(M.overview_kpis(panel))[0]
    assert mean == approx(218.0) and wmean == approx(254.0) and (top, bottom) == ("AA, BB", "CC")


def test_empty_panel_gives_one_row_of_nulls(spark, panel):
    empty = panel.where(F.lit(False))
    assert rows(M.kpi_summary(empty)) == [(None,) * 6]
    assert rows(M.overview_kpis(empty)) == [(None,) * 4]
    assert rows(R.top_entity_with_ties(empty)) == [(None, None)]
    assert rows(A.mean_latest(empty)) == [(None,)]
    assert rows(R.top_row_latest(empty)) == []


def test_ratio_rounds_half_to_even(spark):
    df = edge_panel(spark)
    first = E.derive_ratio(df).where("registro = 1").select("renda_em_sal_min").first()[0]
    assert str(first) == "0.12"


def test_trend_slope_and_forecast(panel):
    slopes = dict((r[0], r[2]) for r in rows(TR.state_trend_slope(panel)))
    assert slopes["AA"] == approx(100.0) and slopes["CC"] is None
    forecast = {r[0]: r[1:] for r in rows(TR.income_forecast_next_year(panel))}
    assert forecast["AA"][0] == 2023 and forecast["AA"][1] == approx(400.0)


def test_equal_weights_make_equal_means(spark):
    df = edge_panel(spark).withColumn("populacao", F.lit(7).cast("long"))
    for _, simple, weighted in rows(A.national_trend(P.valid_panel(df))):
        assert simple == approx(weighted)


def test_measures_by_nothing_and_by_two_columns(panel):
    whole = rows(M.measures_by(panel, by=[]))
    assert whole[0][0] == 2022 and whole[0][1] == approx(218.0) and whole[0][3:] == ("AA, BB", "CC")
    by_two = {r[:2]: r[2] for r in rows(M.measures_by(panel, by=["regiao", "uf"]))}
    assert by_two[("G3", "EE")] == 2021 and by_two[("G1", "BB")] == 2022
    sliced = rows(M.measures_by(panel, where=F.col("uf") != "DD"))
    assert {r[0]: r[4] for r in sliced}["G2"] == "CC"


def test_regional_shares_sum_to_one_each_year(panel):
    by_year = {}
    for ano, _, pop_share, income_share in rows(A.regional_shares(panel)):
        p, r = by_year.get(ano, (0.0, 0.0))
        by_year[ano] = (p + pop_share, r + income_share)
    assert all(p == approx(1.0) and r == approx(1.0) for p, r in by_year.values())
    shares = {(a, g): s for a, g, s, _ in rows(A.regional_shares(panel))}
    assert shares[(2020, "G1")] == approx(40 / 100)


def test_pivot_names_stay_apart_when_case_is_ignored(spark, panel, scratch):
    # Made-up region names that differ in case only, repeat the year's name, or are missing.
    names = ["Vale", "vale", "VALE", "ANO", "null", None]
    rows_ = panel.limit(1).crossJoin(spark.createDataFrame([(n,) for n in names], "nome string"))
    pivot = A.group_pivot(rows_.withColumn("regiao", F.col("nome")))
    pivot.write.parquet(f"{scratch}/pivot")
    columns = spark.read.parquet(f"{scratch}/pivot").columns
    assert columns == ["ano", "ANO_2", "VALE", "Vale_2", "null", "vale_3", "null_2"]


def test_pivot_columns_start_with_the_largest_region(spark, panel):
    assert A.group_pivot(panel).columns == ["ano", "G1", "G2", "G3"]
    more = panel.where("regiao = 'G3'").withColumn("regiao", F.lit(""))
    assert A.group_pivot(panel.union(more).union(more)).columns == ["ano", "G1", "null", "G2", "G3"]


def test_ties_do_not_depend_on_row_order(spark):
    # Made-up incomes whose double sums differ in the last bit when added in another order.
    rows_ = [(i, 1, 2020, uf, "N", x, 5, 900, None, None, None) for i, (uf, x) in enumerate(
        [("AA", 0.1), ("AA", 0.2), ("AA", 0.3), ("BB", 0.3), ("BB", 0.2), ("BB", 0.1), ("CC", 0.2000000001)])]
    panel = P.valid_panel(spark.createDataFrame(rows_, S.AREA_INCOME_SCHEMA).coalesce(1))
    assert rows(M.measures_by(panel))[0][-2:] == ("CC", "AA, BB")
    assert rows(M.overview_kpis(panel))[0][-2:] == ("CC", "AA, BB")
    assert rows(PS.overview_from_state(PS.overview_state(panel)))[0][-2:] == ("CC", "AA, BB")
    assert rows(R.bottom_entity_with_ties(panel))[0][0] == "AA, BB"
