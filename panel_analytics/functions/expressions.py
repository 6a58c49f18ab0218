"""Column expressions used across the panel operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panel_analytics import schema as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(c: str | Column) -> Column:
    """True when the value is a real number above zero; null and NaN are not.

    Spark orders NaN above every number, so ``NaN > 0`` is true and NaN has
    to be excluded explicitly.
    """
    c = col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))


def in_period_range(c: str | Column = S.PERIOD, lo: int = S.PERIOD_MIN,
                    hi: int = S.PERIOD_MAX) -> Column:
    """True when the year lies in the inclusive range; null is out of range."""
    return F.coalesce(col(c).between(lo, hi), F.lit(False))


def is_valid_row(period: str = S.PERIOD, amount: str = S.AMOUNT,
                 weight: str = S.WEIGHT) -> Column:
    """The clean-up rule for panel rows: year in range, income and population positive.

    Written as plain comparisons so Spark pushes them into the Parquet scan
    (row groups and year partitions outside the range are skipped).  A null
    makes the predicate null, which a filter treats as false; NaN passes
    ``> 0`` in Spark and is excluded explicitly.
    """
    a, w = col(amount), col(weight)
    return (col(period).between(S.PERIOD_MIN, S.PERIOD_MAX) & (a > 0) & ~F.isnan(a)
            & (w > 0) & ~F.isnan(w))


def fits_typed_table(amount: str | Column = S.AMOUNT) -> Column:
    """True for incomes within the typed table's precision."""
    return col(amount) < S.AMOUNT_LIMIT


def utc_year(moment: str | Column) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(col(moment)) / 86_400_000_000)
    return F.year(F.date_from_unix_date(day.cast("int")))


def mean(c: str | Column) -> Column:
    """Sum divided by count, in double precision; null on no values."""
    return F.avg(col(c).cast("double"))


def exact_sum(c: str | Column) -> Column:
    """Sum of a double accumulated exactly as a decimal, returned as double.

    A double sum depends on the order in which Spark merges partial sums, so
    two evaluations of the same aggregate may differ in the last bit.  Where a
    value is compared for equality with another evaluation (tie lists), the
    sum must not depend on that order; decimal addition is exact.
    """
    exact, rest = exact_parts(c)
    return add_parts(exact, rest)


def exact_parts(c: str | Column) -> tuple[Column, Column]:
    """The two sums behind :func:`exact_sum`, which may themselves be summed further.

    Eighteen places hold every digit of an income from 0.1 to ten billion.
    Values beyond, infinity included, are summed as doubles.
    """
    c = col(c).cast("double")
    fits = c.between(0.1, S.AMOUNT_LIMIT)
    return F.sum(F.when(fits, c).cast("decimal(38,18)")), F.sum(F.when(~fits, c))


def add_parts(exact: Column, rest: Column) -> Column:
    """One double from the two sums; null when no value was summed."""
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def exact_mean(c: str | Column) -> Column:
    """Mean from :func:`exact_sum`; the same value however the rows are partitioned."""
    return F.try_divide(exact_sum(c), F.count(col(c)).cast("double"))


def weighted_mean(amount: str | Column = S.AMOUNT, weight: str | Column = S.WEIGHT) -> Column:
    """sum(amount x weight) / sum(weight); null when the weights sum to zero."""
    a = col(amount).cast("double")
    w = col(weight).cast("double")
    return F.try_divide(F.sum(a * w), F.sum(w))


def round2(c: str | Column) -> Column:
    """Round to two places, ties to even on the binary value: rint(x * 100) / 100."""
    return F.rint(col(c) * 100) / 100


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """Percent change; null when the previous value is null or zero."""
    cur, prev = col(current), col(previous)
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        (cur - prev) / prev * 100)


def derived_ratio(amount: str | Column = S.AMOUNT, baseline: str | Column = S.BASELINE) -> Column:
    """Income in reference wages, to 2 places, as double.

    Null when the income is null or NaN, or the wage is null or zero.
    """
    a = col(amount).cast("double")
    b = col(baseline).cast("double")
    ok = a.isNotNull() & ~F.isnan(a) & b.isNotNull() & (b != 0)
    return F.when(ok, round2(a / b))


def derived_total(amount: str | Column = S.AMOUNT, weight: str | Column = S.WEIGHT) -> Column:
    """Income x population, to 2 places, as double; null on null or NaN input."""
    a = col(amount).cast("double")
    w = col(weight).cast("double")
    ok = a.isNotNull() & ~F.isnan(a) & w.isNotNull()
    return F.when(ok, round2(a * w))


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Cast to decimal, giving null instead of failing when the value does not fit."""
    return col(c).try_cast(f"decimal({precision},{scale})")


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Sort an array of strings by code point and join it; null when empty."""
    joined = F.array_join(F.sort_array(values), sep)
    return F.when(F.size(values) > 0, joined)
