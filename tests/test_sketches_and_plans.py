"""Approximate results within their error bounds; plan shape of the key operators."""

import contextlib
import io
import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.operators import clusters as CL
from panel_analytics.operators import panel as P
from panel_analytics.operators import sketches as K
from panel_analytics.sources.tables import area_income

from tests.edge_panel import edge_panel


@pytest.fixture(scope="module")
def panel(spark, data_root):
    return P.valid_panel(area_income(spark, os.path.join(data_root, "sf0.01")))


def test_quantiles_within_rank_error(panel):
    values = {}
    for ano, v in panel.select(S.PERIOD, S.AMOUNT).collect():
        values.setdefault(ano, []).append(v)
    for row in K.approx_income_quantiles_by_period(panel).collect():
        xs = sorted(values[row[0]])
        n = len(xs)
        for q, got in zip(K.QUANTILES, row[1:]):
            lo, hi = bisect_left(xs, got), bisect_right(xs, got)
            target = q * n
            # any rank among equal values is allowed
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_areas_within_five_percent(panel):
    exact = dict(panel.groupBy(S.ENTITY).agg(F.countDistinct("cod_area")).collect())
    for uf, est in K.approx_distinct_areas_by_state(panel).collect():
        assert abs(est - exact[uf]) <= 0.05 * exact[uf]


def test_clusters_cover_every_state_once(spark, panel):
    got = CL.state_trajectory_clusters(panel).collect()
    states = [r[0] for r in got]
    assert len(states) == len(set(states))
    assert set(states) == {r[0] for r in panel.select(S.ENTITY).distinct().collect() if r[0] is not None}
    assert len({r[1] for r in got}) <= 4


def test_clusters_group_equal_shapes(spark):
    # Made-up states: two rising together, two falling together.
    rows = [(y, u, "G", float(lvl * f), 1, 1000)
            for u, lvl, fs in [("AA", 100, [1, 2, 4]), ("BB", 900, [1, 2, 4]),
                               ("CC", 100, [4, 2, 1]), ("DD", 50, [4, 2, 1])]
            for y, f in zip([2020, 2021, 2022], fs)]
    groups = dict((r[0], r[1]) for r in CL.state_trajectory_clusters(
        P.valid_panel(edge_panel(spark).limit(0).unionByName(edge_panel(spark, rows).where("registro > 11"))),
        k=2).collect())
    assert groups["AA"] == groups["BB"] and groups["CC"] == groups["DD"] and groups["AA"] != groups["CC"]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_latest_year_filter_reaches_the_scan(panel):
    plan = _plan(P.latest_slice(panel))
    assert "EqualTo(ano,ScalarSubquery" in plan and "GreaterThanOrEqual(ano,2010)" in plan
