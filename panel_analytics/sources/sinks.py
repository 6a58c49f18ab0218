"""CSV folders and the typed panel table.

Writers never delete a folder they did not write: by default the target
must not exist.  With ``replace=True`` a writer first claims the folder (it
must be new or have this writer's owner marker beside it) and then replaces
the earlier content it wrote there, also after a stop part way.  The jobs write every run into a
new folder under the session's shared working folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panel_analytics import schema as S
from panel_analytics.session import claim_folder

# Keep text exactly as stored: no trimming on write or read, quotes doubled.
_CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "escape": '"'}
# Spark writes null as an empty field and an empty string as "".  Reading
# with a null marker that never occurs in text keeps the two apart: an
# unquoted empty field still reads as null, a quoted one as "".
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000"}

# The panel columns as plain Spark types, for CSV round trips.
PANEL_CSV_SCHEMA = T.StructType([
    T.StructField(S.PERIOD, T.IntegerType()),
    T.StructField(S.ENTITY, T.StringType()),
    T.StructField(S.GROUP, T.StringType()),
    T.StructField(S.AMOUNT, T.DoubleType()),
    T.StructField(S.WEIGHT, T.LongType()),
    T.StructField(S.BASELINE, T.IntegerType()),
    T.StructField(S.RATIO, T.DoubleType()),
    T.StructField(S.TOTAL, T.DoubleType()),
])


def _change_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: change(F.col("`" + name.replace("`", "``") + "`")) for name in texts})


def _without_breaks(text: Column) -> Column:
    for sign, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def _with_breaks(text: Column) -> Column:
    def restore(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), restore), "\\")


def csv_sink(df: DataFrame, path: str, replace: bool = False) -> None:
    r"""Write a CSV folder with a header line (Spark writes no index column).

    The folder is created by the write.  ``replace=True`` replaces the earlier
    content of a folder this sink wrote before (and refuses any other folder).
    Line breaks in text are written as ``\n`` and ``\r`` and a backslash as
    two, so that each row is one line and large files can be read in parts.
    """
    lines = _change_texts(df, _without_breaks)
    if replace:
        claim_folder(df.sparkSession, path, "csv_sink", beside=True)
        lines.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    else:
        lines.write.options(**_CSV_OPTIONS).csv(path)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType = PANEL_CSV_SCHEMA,
                   fail_fast: bool = True, own: bool = True) -> DataFrame:
    """Read CSV files with a header into a declared schema, by field position.

    ``own=False`` reads files of other writers, whose backslashes mean themselves.
    """
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    return _change_texts(reader.csv(path), _with_breaks) if own else reader.csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, own: bool = True) -> DataFrame:
    """Read CSV files with a header and let Spark infer each column's type (an extra pass).

    ``own=False`` reads files of other writers, whose backslashes mean themselves.
    """
    rows = spark.read.options(**_READ_OPTIONS).option("inferSchema", "true").csv(path)
    return _change_texts(rows, _with_breaks) if own else rows


_TABLE_DDL = (
    "CREATE TABLE {name} (ano INT NOT NULL, uf VARCHAR(2) NOT NULL, regiao VARCHAR(20) NOT NULL, "
    "renda_media DECIMAL(12,2) NOT NULL, populacao BIGINT NOT NULL, salario_minimo INT NOT NULL, "
    "renda_em_sal_min DECIMAL(10,2) NOT NULL, renda_total_estimada DECIMAL(20,2) NOT NULL) "
    "USING parquet PARTITIONED BY (ano)")


def table_recreate(spark: SparkSession, name: str) -> None:
    """Drop the panel table if present and create it empty with the typed schema, partitioned by year."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(_TABLE_DDL.format(name=name))


def table_load(df: DataFrame, name: str) -> DataFrame:
    """Append rows to the panel table, matching columns by name; returns the table.

    Loading the same rows twice doubles them, as an append should.
    """
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in S.TABLE_SCHEMA.fields])
    arranged_by(typed, S.PERIOD).write.mode("append").partitionBy(S.PERIOD).saveAsTable(name)
    return df.sparkSession.table(name)


def run_database(spark: SparkSession, run_dir: str, name: str) -> str:
    """Create a database whose managed tables live in ``run_dir``; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{run_dir}'")
    return name


# DuckDB statement of the rows a CSV round trip of the valid panel returns, used by the tests.
PANEL_CSV_ROUND_TRIP_SQL = (
    "WITH panel AS (SELECT * FROM area_income WHERE ano BETWEEN 2010 AND 2100 AND renda_media > 0 "
    "AND NOT isnan(renda_media) AND populacao > 0) "
    "SELECT ano, uf, regiao, renda_media, populacao, salario_minimo, renda_em_sal_min, renda_total_estimada "
    "FROM panel")


def arranged_by(df: DataFrame, column: str) -> DataFrame:
    """Arrange rows for a write partitioned by ``column`` that makes few files.

    Rows are range-partitioned on (column, row position): every task holds a
    contiguous slice of a few values, and a frequent value (or a large group
    of identical rows) is spread over many tasks instead of landing in one.
    """
    positioned = df.withColumn("__position", F.monotonically_increasing_id())
    return positioned.repartitionByRange(F.col(column), F.col("__position")).drop("__position")


def store_by_year(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Store rows as Parquet partitioned by year and return the stored table.

    Latest-year queries then read one partition: the scalar subquery on the
    year becomes a partition filter.  ``replace=True`` replaces a copy this
    function stored before.
    """
    spark = df.sparkSession
    writer = arranged_by(df, S.PERIOD).write.partitionBy(S.PERIOD)
    if replace:
        claim_folder(spark, path, "store_by_year", beside=True)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    else:
        writer.parquet(path)
    return spark.read.parquet(path)
