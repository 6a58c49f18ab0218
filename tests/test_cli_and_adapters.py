"""The command-line runner and the column mapping for other panel layouts."""

import os

from panel_analytics.__main__ import find_job, main
from panel_analytics.operators import aggregates as A
from panel_analytics.operators import panel as P
from panel_analytics.sources.tables import as_panel

from tests.compare import assert_rows_close


def test_as_panel_maps_columns_and_keeps_the_rest(spark):
    # Made-up rows of another layout: year, state, area, income, people, wage.
    other = spark.createDataFrame(
        [("2020", "AA", "N", 100.0, 10, 800, 7), ("2020", "BB", "N", 300.0, 30, 800, 8)],
        "year string, state string, area string, income double, people int, wage long, area_id int")
    panel = as_panel(other, period="year", entity="state", group="area", amount="income",
                     weight="people", baseline="wage")
    assert panel.columns[:6] == ["ano", "uf", "regiao", "renda_media", "populacao", "salario_minimo"]
    assert panel.columns[-1] == "area_id"
    assert_rows_close(A.national_trend(P.valid_panel(panel)).collect(), [(2020, 200.0, 250.0)])


def test_command_line_writes_a_result(spark, data_root, scratch):
    out = f"{scratch}/trend"
    main(["national_trend", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("ano").distinct().count() > 0
    assert find_job("csv_sink").__module__.endswith("table_jobs")


def test_command_line_prints_a_plan(spark, data_root, capsys):
    main(["national_trend", os.path.join(data_root, "sf0.001"), "--explain"])
    out = capsys.readouterr().out
    assert "PushedFilters" in out and "HashAggregate" in out
