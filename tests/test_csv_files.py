"""Delivered-CSV operators against plain-Python statements of the same rules."""

import os

import pytest
from panel_analytics.plans.delivery_jobs import clean_delivered_files
from panel_analytics.sources.tables import raw_csv_lines

from tests import csv_rules as ref

# Made-up delivered files covering the odd cases: CRLF, padded and mixed-case
# names, a duplicate name, a missing region column, reordered and extra
# columns, unparsable and empty fields, empty lines and a stray extra field.
MADE_UP = {
    "a.csv": ["ano,uf,regiao,renda_media,populacao,salario_minimo,renda_em_sal_min,renda_total_estimada\r",
              "2020,AA,Norte,100.00,10,800,9.99,1.0\r", "2021,AA,Norte,200.125,10,1000,,\r", ""],
    "b.csv": [" Ano,UF ,Regiao,RENDA_MEDIA, Populacao ,Salario_Minimo", "2020,BB,Sul,150.5,30,0"],
    "c.csv": ["ano,uf, UF,regiao,renda_media,populacao,salario_minimo", "2020,CC,CC,Sul,1,1,1"],
    "d.csv": ["ano,uf,renda_media,populacao,salario_minimo", "2020,DD,10,10,1000"],
    "e.csv": ["uf,ano,regiao,populacao,renda_media,salario_minimo", "EE,2020,Sul,10,n/d,1000",
              "EE,2101,Sul,10,5,1000"],
    "f.csv": ["ano,uf,regiao,renda_media,populacao,salario_minimo,renda_em_sal_min,renda_total_estimada,observacao",
              "2020,FF,Sul,10,10,1000,0.01,100,nota longa, com virgula"],
    "g.csv": ["ano,uf,regiao,renda_media,populacao,salario_minimo", "2009,GG,Sul,-5,0,1000", "",
              "2020,GG,Sul,12345678901.5,99999999999,2147483648"],
    "h.csv": ["ano,uf,regiao,renda_media,populacao,salario_minimo"],
}


def made_up_rows():
    return [(f, i + 1, t) for f, lines in MADE_UP.items() for i, t in enumerate(lines)]


@pytest.fixture(scope="module", params=["made_up", "sf0.001", "odd"])
def lines(request, spark, data_root):
    if request.param == "made_up":
        df = spark.createDataFrame(made_up_rows(), "arquivo string, linha int, texto string")
    else:
        df = raw_csv_lines(spark, os.path.join(data_root, request.param))
    return df, ref.files_of([tuple(r) for r in df.collect()])


def test_clean_files_are_written_only_for_passing_files(spark, scratch):
    df = spark.createDataFrame(made_up_rows(), "arquivo string, linha int, texto string")
    report = clean_delivered_files(df, f"{scratch}/out")
    status = {r[0]: r[1] for r in report.collect()}
    assert status["a.csv"] == "ok" and status["b.csv"] == "ok" and status["g.csv"] == "failed"
    written = sorted(n for n in os.listdir(f"{scratch}/out/files") if n.startswith("arquivo="))
    assert written == sorted(f"arquivo={f}" for f, s in status.items() if s == "ok")
    a = spark.read.text(f"{scratch}/out/files/arquivo=a.csv").collect()
    assert [r[0] for r in a] == [
        "ano,uf,regiao,renda_media,populacao,salario_minimo,renda_em_sal_min,renda_total_estimada",
        "2020,AA,Norte,100.00,10,800,0.12,1000.00",
        "2021,AA,Norte,200.125,10,1000,0.20,2001.25"]
    b = spark.read.option("header", "true").csv(f"{scratch}/out/files/arquivo=b.csv").collect()
    assert b[0].asDict() == {"ano": "2020", "uf": "BB", "regiao": "Sul", "renda_media": "150.5",
                             "populacao": "30", "salario_minimo": "0", "renda_em_sal_min": None,
                             "renda_total_estimada": "4515.00"}
