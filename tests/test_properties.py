"""Random small panels (made up by Hypothesis) against plain-Python statements of the rules."""

import contextlib
import datetime
import io
import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panel_analytics import schema as S
from panel_analytics.operators import aggregates as A
from panel_analytics.operators import measures as M
from panel_analytics.operators import panel as P
from panel_analytics.operators import ranking as R

from tests.compare import assert_rows_close

ROW = st.tuples(
    st.sampled_from([2009, 2010, 2011, 2013, 2100, 2101, None]),
    st.sampled_from(["AA", "BB", "cc", " AA", None]),
    st.sampled_from(["N", "S", "n", None]),
    st.sampled_from([100.0, 250.5, 100.0, 0.0, -5.0, float("nan"), None, 1e10]),
    st.sampled_from([1, 3, 10, 0, -2, None]),
)
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def make(spark, rows):
    when = datetime.datetime(2024, 1, 1)
    data = [(i, 1000 + i % 3, a, u, r, v, p, 1000, None, None, when) for i, (a, u, r, v, p) in enumerate(rows)]
    return spark.createDataFrame(data, S.AREA_INCOME_SCHEMA)


def valid(rows):
    out = []
    for i, (a, u, r, v, p) in enumerate(rows):
        if a is not None and 2010 <= a <= 2100 and v is not None and not math.isnan(v) and v > 0 \
                and p is not None and p > 0:
            out.append((i, a, u, r, v, p))
    return out


def py_trend(vrows):
    groups = defaultdict(list)
    for _, a, _, _, v, p in vrows:
        groups[a].append((v, p))
    return [(a, sum(v for v, _ in g) / len(g), sum(v * p for v, p in g) / sum(p for _, p in g))
            for a, g in sorted(groups.items())]


def py_growth_series(vrows):
    by_uf = defaultdict(list)
    for i, a, u, _, v, _ in vrows:
        by_uf[u].append((a, v, i))
    out = []
    for u, rs in by_uf.items():
        rs.sort()
        prev = None
        for a, v, i in rs:
            out.append((i, u, a, v, None if prev is None else (v - prev) / prev * 100))
            prev = v
    return out


def py_ties(vrows, highest):
    if not vrows:
        return [(None, None)]
    latest = max(a for _, a, *_ in vrows)
    means = defaultdict(list)
    for _, a, u, _, v, _ in vrows:
        if a == latest and u is not None:
            means[u].append(v)
    if not means:
        return [(None, None)]
    m = {u: sum(vs) / len(vs) for u, vs in means.items()}
    best = max(m.values()) if highest else min(m.values())
    return [(", ".join(sorted(u for u, x in m.items() if x == best)), best)]


@SETTINGS
@given(rows=st.lists(ROW, max_size=25))
def test_measures_by_region(spark, rows):
    panel = P.valid_panel(make(spark, rows))
    vrows = valid(rows)
    by_region = defaultdict(list)
    for row in vrows:
        by_region[row[3]].append(row)
    expected = []
    for reg, rs in by_region.items():
        last = max(r[1] for r in rs)
        sl = [r for r in rs if r[1] == last]
        mean = sum(r[4] for r in sl) / len(sl)
        wmean = sum(r[4] * r[5] for r in sl) / sum(r[5] for r in sl)
        top, bottom = py_ties([(0, r[1], r[2], r[3], r[4], r[5]) for r in sl], True), \
            py_ties([(0, r[1], r[2], r[3], r[4], r[5]) for r in sl], False)
        expected.append((reg, last, mean, wmean, top[0][0], bottom[0][0]))
    assert_rows_close(M.measures_by(panel).collect(), expected)


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_weighted_mean_lies_between_extremes_and_repartition_changes_nothing(spark, rows):
    df = make(spark, rows)
    panel = P.valid_panel(df)
    trend = A.national_trend(panel).collect()
    for ano, _, weighted in trend:
        values = [v for _, a, _, _, v, _ in valid(rows) if a == ano]
        assert min(values) * (1 - 1e-12) <= weighted <= max(values) * (1 + 1e-12)
    assert_rows_close(A.national_trend(P.valid_panel(df.repartition(5))).collect(), trend, ordered=True)


def test_latest_year_prunes_partitions(spark, scratch):
    rows = [(2020, "AA", "N", 1.0, 1), (2021, "AA", "N", 2.0, 1), (2022, "BB", "S", 3.0, 1)]
    make(spark, rows).write.partitionBy(S.PERIOD).parquet(f"{scratch}/by_year")
    panel = P.valid_panel(spark.read.parquet(f"{scratch}/by_year"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        P.latest_slice(panel).explain("formatted")
    plan = out.getvalue()
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert any("= Subquery" in line for line in partition_filters), plan
    assert [r[S.ENTITY] for r in P.latest_slice(panel).collect()] == ["BB"]


def test_tie_lists_survive_many_partitions(spark):
    # Made-up rows: two states with equal means built from values whose double
    # sums depend on the order of addition, spread over many partitions.
    values = [0.1, 0.2, 0.3, 1e10, -1e10 + 1.0, 0.7] * 20
    rows = [(2020, uf, "N", 5.0 + v if v > 0 else 5.0, 1) for uf in ("AA", "BB") for v in values]
    panel = P.valid_panel(make(spark, rows)).repartition(16)
    top = R.top_entity_with_ties(panel).collect()[0]
    cards = M.overview_kpis(panel).collect()[0]
    assert top[0] == "AA, BB" and cards["top_uf"] == "AA, BB" and cards["bottom_uf"] == "AA, BB"
