"""Shared pieces of the DuckDB statements that state expected results in tests.

The statements run over views named after the stored tables.  ``PANEL`` is
the clean panel: year in range, income and population positive (NaN is not).
"""

VALID_ROW = ("ano BETWEEN 2010 AND 2100 AND renda_media > 0 AND NOT isnan(renda_media) "
             "AND populacao > 0")

#: The clean panel without incomes beyond the typed table's precision.
TYPED_PANEL = f"WITH panel AS (SELECT * FROM area_income WHERE {VALID_ROW} AND renda_media < 1e10) "

PANEL = f"WITH panel AS (SELECT * FROM area_income WHERE {VALID_ROW}), " \
        "latest AS (SELECT * FROM panel WHERE ano = (SELECT max(ano) FROM panel)) "

#: Sum of incomes that does not depend on the order of the rows; values beyond the typed table's precision add as doubles.
EXACT_INCOME_SUM = (
    "(coalesce(sum(CASE WHEN renda_media BETWEEN 0.1 AND 1e10 THEN renda_media::VARCHAR::DECIMAL(38,18) END)::VARCHAR::DOUBLE, 0) "
    "+ coalesce(sum(CASE WHEN renda_media NOT BETWEEN 0.1 AND 1e10 THEN renda_media END), 0))")
