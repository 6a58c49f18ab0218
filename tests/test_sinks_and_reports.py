"""CSV round trips, the typed table, the SQL script and the report pipelines."""

import os

import pytest
from pyspark.sql import functions as F

from panel_analytics import schema as S
from panel_analytics.operators import aggregates as A
from panel_analytics.operators import panel as P
from panel_analytics.plans import reports as RP
from panel_analytics.plans import table_jobs as TJ
from panel_analytics.sources import sinks
from panel_analytics.sources.tables import area_income, raw_csv_lines

from tests.compare import assert_rows_close
from tests.edge_panel import edge_panel


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_csv_round_trip_keeps_values(spark, odd, scratch):
    rows = P.valid_panel(area_income(spark, odd)).select(*S.PANEL_COLUMNS)
    # A made-up row: text with spaces and an empty string must survive unchanged.
    extra = spark.createDataFrame([(2020, " A", "", 1.5, 1, None, None, 1e10)], rows.schema)
    rows = rows.unionByName(extra)
    sinks.csv_sink(rows, f"{scratch}/csv")
    back = sinks.csv_scan_typed(spark, f"{scratch}/csv")
    assert_rows_close(back.collect(), rows.collect(), rel=0.0)
    with pytest.raises(Exception):
        sinks.csv_sink(rows, f"{scratch}/csv")  # earlier content is replaced only on request
    with pytest.raises(ValueError):
        sinks.csv_sink(rows, f"{scratch}/csv", replace=True)  # a folder this sink did not claim
    sinks.csv_sink(rows.limit(5), f"{scratch}/own", replace=True)
    sinks.csv_sink(rows.limit(3), f"{scratch}/own", replace=True)
    assert sinks.csv_scan_typed(spark, f"{scratch}/own").count() == 3


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, scratch):
    # Made-up texts with everything that ends, quotes or escapes a CSV field.
    texts = ["a\nb", "a\r\nb", "\\n", "\\\\n\n", '"', '\\"', 'x","y', "\\", "ends\\\\", "", None, "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    sinks.csv_sink(rows, f"{scratch}/breaks")
    back = sinks.csv_scan_typed(spark, f"{scratch}/breaks", rows.schema)
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))
    assert spark.read.text(f"{scratch}/breaks").where("value <> 'id,text'").count() == len(texts)


def test_tables_by_year_hold_few_files(spark, odd, scratch):
    name = f"{sinks.run_database(spark, scratch + '/db3', 'test_files')}.panel"
    sinks.table_recreate(spark, name)
    rows = TJ.loadable(P.valid_panel(area_income(spark, odd))).repartition(8)
    files = sinks.table_load(rows, name).select("ano", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("ano").count().agg(F.max("count")).first()[0] <= 2


def test_table_load_appends_by_name_and_doubles_on_reload(spark, scratch):
    name = f"{sinks.run_database(spark, scratch + '/db', 'test_tables')}.panel"
    sinks.table_recreate(spark, name)
    typed = TJ.loadable(P.valid_panel(edge_panel(spark)))
    reordered = typed.select(*reversed(typed.columns))
    assert sinks.table_load(reordered, name).count() == 11
    assert sinks.table_load(typed, name).count() == 22
    row = spark.table(name).where("uf = 'AA' AND ano = 2020").first()
    assert str(row["renda_em_sal_min"]) == "0.12" and str(row["renda_total_estimada"]) == "1000.00"
    sinks.table_recreate(spark, name)
    assert spark.table(name).count() == 0


def test_load_is_all_or_nothing(spark, scratch):
    db = sinks.run_database(spark, scratch + "/db2", "test_load")
    good = edge_panel(spark)
    report = TJ.load_income_table_into(good, f"{db}.good")
    assert {r[0]: r[1] for r in report.collect()} == {r: 0 for r in
                                                       ["not_null", "uf_length", "regiao_length",
                                                        "renda_media_fit", "ratio_fit", "total_fit"]}
    assert spark.table(f"{db}.good").count() == 11
    bad = edge_panel(spark, extra=[(2022, "AAA", "G1", 1.0, 1, 1000)])  # made-up three-letter state
    report = {r[0]: (r[1], r[2]) for r in TJ.load_income_table_into(bad, f"{db}.bad").collect()}
    assert report["uf_length"] == (1, False) and report["not_null"] == (0, False)
    assert spark.table(f"{db}.bad").count() == 0


def test_eda_report_counts(spark, odd):
    counts = dict(RP.eda_report(spark, odd).collect())
    assert counts["kpi_summary"] == 1 and counts["top_entities"] == 10 and counts["top_dispersion"] == 12
    assert counts["mean_by_period"] == counts["group_pivot"] == counts["weighted_mean_by_period"]


def test_etl_clean_file_round_trip_and_refusal(spark, scratch):
    from panel_analytics.plans.etl_files import ValidationError, etl_clean
    src = f"{scratch}/raw"
    # A made-up raw file with padded, mixed-case names and stale derived columns.
    names = [" Ano ", "UF", "Regiao", "RENDA_MEDIA", "populacao", "salario_minimo",
             "renda_em_sal_min", "renda_total_estimada"]
    spark.createDataFrame([(2020, "AA", "G1", 100.0, 10, 800, 9.0, 1.0),
                           (2021, "AA", "G1", 200.0, 10, 1000, 9.0, 1.0)]).toDF(*names) \
        .coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(src)
    out = etl_clean(spark, src, f"{scratch}/clean").orderBy("ano").collect()
    assert [(r["ano"], float(r["renda_em_sal_min"]), float(r["renda_total_estimada"])) for r in out] == \
        [(2020, 0.12, 1000.0), (2021, 0.2, 2000.0)]
    bad = f"{scratch}/bad"
    # A made-up invalid row: year out of range and a negative income.
    spark.createDataFrame([(2009, "AA", "G1", -1.0, 10, 800)],
                          "ano int, uf string, regiao string, renda_media double, populacao long, salario_minimo int") \
        .write.option("header", "true").csv(bad)
    with pytest.raises(ValidationError) as err:
        etl_clean(spark, bad, f"{scratch}/never")
    assert "period_range" in str(err.value) and "renda_media_positive" in str(err.value)
    assert not os.path.exists(f"{scratch}/never")
    with pytest.raises(ValueError):
        etl_clean(spark, src, src)


def test_restartable_jobs_refuse_foreign_folders(spark, scratch):
    from panel_analytics.session import claim_folder
    claim_folder(spark, f"{scratch}/mine", "some_job")
    claim_folder(spark, f"{scratch}/mine", "some_job")  # a restart is accepted
    with pytest.raises(ValueError):
        claim_folder(spark, f"{scratch}/mine", "other_job")
    os.makedirs(f"{scratch}/foreign")
    with pytest.raises(ValueError):
        claim_folder(spark, f"{scratch}/foreign", "some_job")


def test_quarantine_writes_every_row_once(spark, odd, scratch):
    from panel_analytics.operators import quality as Q
    rows = area_income(spark, odd)
    quarantined = Q.write_quarantine(rows, f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/q/destino=limpo")
    assert clean.count() + quarantined.count() == rows.count()
    assert clean.count() == P.valid_panel(rows).count()
    recomputed = clean.where(F.col("salario_minimo") > 0).select(
        (F.abs(F.col("renda_em_sal_min") - F.rint(F.col("renda_media") / F.col("salario_minimo") * 100) / 100)
         > 1e-9).alias("off")).where("off").count()
    assert recomputed == 0


def test_dashboard_refresh_replaces_its_own_tables(spark, odd, scratch):
    panel = P.valid_panel(area_income(spark, odd))
    first = dict(RP.refresh_dashboard(panel, f"{scratch}/dash").collect())
    again = dict(RP.refresh_dashboard(panel.where("ano < 2024"), f"{scratch}/dash").collect())
    assert first["overview_kpis"] == again["overview_kpis"] == 1
    assert spark.read.parquet(f"{scratch}/dash/scatter_latest").count() == again["scatter_latest"]


def test_clean_delivered_files_rerun_replaces_its_output(spark, data_root, scratch):
    from panel_analytics.plans.delivery_jobs import clean_delivered_files
    lines = raw_csv_lines(spark, os.path.join(data_root, "sf0.001"))
    first = sorted(map(tuple, clean_delivered_files(lines, f"{scratch}/clean", replace=True).collect()), key=str)
    again = sorted(map(tuple, clean_delivered_files(lines, f"{scratch}/clean", replace=True).collect()), key=str)
    assert first == again
    written = spark.read.text(f"{scratch}/clean/files").count()
    assert written == sum(r[4] + 1 for r in first if r[1] == "ok")


def test_replacing_works_after_a_stop_part_way(spark, odd, scratch):
    rows = P.valid_panel(area_income(spark, odd)).select(*S.PANEL_COLUMNS).limit(4)
    for write, name in ((sinks.csv_sink, "csv"), (sinks.store_by_year, "by_year")):
        write(rows, f"{scratch}/{name}", replace=True)
        os.rename(f"{scratch}/{name}", f"{scratch}/{name}-gone")  # a stop after the old content went
        os.makedirs(f"{scratch}/{name}/_temporary")
        write(rows, f"{scratch}/{name}", replace=True)
    assert sinks.csv_scan_typed(spark, f"{scratch}/csv").count() == 4
