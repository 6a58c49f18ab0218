"""A small hand-made panel with the cases that separate the growth and ranking rules.

AA and BB tie in the latest year (2022), BB skips 2021, CC has one
observation, DD has two rows in 2022, and region G3 stops in 2021.  The
values are made up for the tests.
"""

import datetime

from panel_analytics import schema as S

ROWS = [
    # ano, uf, regiao, renda_media, populacao, salario_minimo
    (2020, "AA", "G1", 100.0, 10, 800),
    (2021, "AA", "G1", 200.0, 10, 1000),
    (2022, "AA", "G1", 300.0, 10, 1000),
    (2020, "BB", "G1", 150.0, 30, 800),
    (2022, "BB", "G1", 300.0, 30, 1000),
    (2022, "CC", "G2", 50.0, 20, 1000),
    (2021, "DD", "G2", 100.0, 10, 1000),
    (2022, "DD", "G2", 40.0, 10, 1000),
    (2022, "DD", "G2", 400.0, 30, 1000),
    (2020, "EE", "G3", 80.0, 60, 800),
    (2021, "EE", "G3", 60.0, 20, 1000),
]


def edge_panel(spark, extra=()):
    """The panel in the area_income layout (record ids 1..n, one area per state)."""
    when = datetime.datetime(2023, 1, 1)
    data = []
    for i, (ano, uf, regiao, renda, pop, sal) in enumerate([*ROWS, *extra], start=1):
        data.append((i, 100 + ord(uf[0]), ano, uf, regiao, renda, pop, sal, None, None, when))
    return spark.createDataFrame(data, S.AREA_INCOME_SCHEMA)
