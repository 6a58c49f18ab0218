"""Column names, the typed panel table and validation limits.

The panel's columns keep the names used by the income deliveries:

========================  ========  =========================================
column                    role      meaning
========================  ========  =========================================
ano                       period    reference year
uf                        entity    state code
regiao                    group     macro-region
renda_media               amount    mean monthly income
populacao                 weight    population
salario_minimo            baseline  reference (minimum) wage of the year
renda_em_sal_min          ratio     income in reference wages, 2 places
renda_total_estimada      total     income x population, 2 places
========================  ========  =========================================
"""

from __future__ import annotations

from pyspark.sql import types as T

PERIOD = "ano"
ENTITY = "uf"
GROUP = "regiao"
AMOUNT = "renda_media"
WEIGHT = "populacao"
BASELINE = "salario_minimo"
RATIO = "renda_em_sal_min"
TOTAL = "renda_total_estimada"

# The eight panel columns, in the order of the typed table.
PANEL_COLUMNS = [PERIOD, ENTITY, GROUP, AMOUNT, WEIGHT, BASELINE, RATIO, TOTAL]
# Columns a delivered file must carry (the derived pair may be recomputed).
REQUIRED_COLUMNS = PANEL_COLUMNS[:6]

# Inclusive range of accepted years.
PERIOD_MIN = 2010
PERIOD_MAX = 2100
# Text length limits of the typed table (characters).
ENTITY_MAX_LEN = 2
GROUP_MAX_LEN = 20
# Exclusive magnitude limits implied by decimal(12,2), decimal(10,2), decimal(20,2).
AMOUNT_LIMIT = 10.0 ** 10
RATIO_LIMIT = 10.0 ** 8
TOTAL_LIMIT = 10.0 ** 18

# The typed panel table: every column is required.
TABLE_SCHEMA = T.StructType([
    T.StructField(PERIOD, T.IntegerType(), False),
    T.StructField(ENTITY, T.StringType(), False),
    T.StructField(GROUP, T.StringType(), False),
    T.StructField(AMOUNT, T.DecimalType(12, 2), False),
    T.StructField(WEIGHT, T.LongType(), False),
    T.StructField(BASELINE, T.IntegerType(), False),
    T.StructField(RATIO, T.DecimalType(10, 2), False),
    T.StructField(TOTAL, T.DecimalType(20, 2), False),
])

# Area-level deliveries: the panel columns plus record id, area id and arrival time.
AREA_INCOME_SCHEMA = T.StructType([
    T.StructField("registro", T.LongType()),
    T.StructField("cod_area", T.LongType()),
    T.StructField(PERIOD, T.IntegerType()),
    T.StructField(ENTITY, T.StringType()),
    T.StructField(GROUP, T.StringType()),
    T.StructField(AMOUNT, T.DoubleType()),
    T.StructField(WEIGHT, T.LongType()),
    T.StructField(BASELINE, T.IntegerType()),
    T.StructField(RATIO, T.DoubleType()),
    T.StructField(TOTAL, T.DoubleType()),
    T.StructField("recebido_em", T.TimestampType()),
])

# Change feed of corrections: upserts and deletes of (cod_area, ano).
UPDATES_SCHEMA = T.StructType([
    T.StructField("evento", T.LongType()),
    T.StructField("operacao", T.StringType()),
    T.StructField("cod_area", T.LongType()),
    T.StructField(PERIOD, T.IntegerType()),
    T.StructField(ENTITY, T.StringType()),
    T.StructField(GROUP, T.StringType()),
    T.StructField(AMOUNT, T.DoubleType()),
    T.StructField(WEIGHT, T.LongType()),
    T.StructField(BASELINE, T.IntegerType()),
    T.StructField("recebido_em", T.TimestampType()),
])

# Delivered CSV files, one row per text line.
RAW_LINES_SCHEMA = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("linha", T.IntegerType()),
    T.StructField("texto", T.StringType()),
])
