"""Reusable column expressions.

All helpers return native Spark expressions, so they stay inside whole-stage code
generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchlift import settings as S

POS_INF = float("inf")
NEG_INF = float("-inf")

MONTH_TEXT = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"


def trim_space(c: Column) -> Column:
    """Strip surrounding white space of any kind (blanks, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_month_text(text: Column) -> Column:
    """Parse delivered date text: ``yyyy-MM-dd`` optionally followed by `` 00:00:00``.

    Surrounding white space is ignored. Anything else, including impossible calendar
    dates, gives NULL.
    """
    t = trim_space(text)
    return F.when(t.rlike(MONTH_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def is_month_start(d: Column) -> Column:
    return F.dayofmonth(d) == 1


def month_span(first: Column, last: Column) -> Column:
    """Month starts from ``first`` to ``last`` inclusive; empty when ``last < first``."""
    return F.when(
        last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def months_between_int(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later`` (both month starts)."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def is_nan_or_null(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(arr: Column) -> Column:
    return F.try_divide(array_sum(arr), F.size(arr).cast("double"))


def array_variance(arr: Column) -> Column:
    """Sample variance (n - 1); NULL for fewer than two values."""
    squares = F.aggregate(
        arr, F.struct(array_mean(arr).alias("mean"), F.lit(0.0).alias("sum")),
        lambda acc, x: F.struct(acc["mean"].alias("mean"), (acc["sum"] + (x - acc["mean"]) ** 2).alias("sum")),
        lambda acc: acc["sum"],
    )
    return F.when(F.size(arr) > 1, squares / (F.size(arr) - 1))


def chains_rhat(draws: Column, chains: int) -> Column:
    """R-hat of draws from several chains of equal length, laid end to end; NaN where they don't vary."""
    length = F.ceil(F.size(draws) / chains).cast("int")
    apart = F.transform(F.sequence(F.lit(0), F.lit(chains - 1)), lambda c: F.slice(draws, c * length + 1, length))
    within = array_mean(F.transform(apart, array_variance))
    between = array_variance(F.transform(apart, array_mean))
    return F.when(within > 0, F.sqrt((length - 1) / length + between / within)).otherwise(float("nan"))


def array_quantile(sorted_arr: Column, q: Column) -> Column:
    """Quantile of an ascending array by linear interpolation.

    With ``h = (n - 1) q``: ``a[floor h] + (h - floor h) (a[ceil h] - a[floor h])``.
    The interpolation term is skipped when ``h`` is whole, so infinite ends stay exact.
    """
    n = F.size(sorted_arr)
    h = (n - 1).cast("double") * q
    lo = F.floor(h).cast("int")
    hi = F.ceil(h).cast("int")
    a_lo = F.get(sorted_arr, lo)
    a_hi = F.get(sorted_arr, hi)
    return F.when(n <= 0, F.lit(None).cast("double")).when(
        (lo == hi) | (a_lo == a_hi), a_lo
    ).otherwise(a_lo + (h - lo) * (a_hi - a_lo))


def array_median(sorted_arr: Column) -> Column:
    """Median of an ascending array: the middle value, or the mean of the middle two."""
    n = F.size(sorted_arr)
    lo = F.get(sorted_arr, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(sorted_arr, F.floor(n / 2).cast("int"))
    return F.when(n <= 0, F.lit(None).cast("double")).when(lo == hi, lo).otherwise((lo + hi) / 2)


def share_above(arr: Column, threshold: float = 0.0) -> Column:
    return F.size(F.filter(arr, lambda x: x > F.lit(threshold))) / F.size(arr)


def sorted_values(pairs: Column, value_field: str) -> Column:
    """Values of an array of structs, in the order of the structs' first field."""
    return F.transform(F.array_sort(pairs), lambda s: s[value_field])


def r2_grade(r2: Column) -> Column:
    """Grade an R2: undefined (NULL or NaN), critical, warning, acceptable or good."""
    return (
        F.when(is_nan_or_null(r2), F.lit("undefined"))
        .when(r2 < S.R2_CRITICAL, F.lit("critical"))
        .when(r2 < S.R2_WARNING, F.lit("warning"))
        .when(r2 < S.R2_GOOD, F.lit("acceptable"))
        .otherwise(F.lit("good"))
    )


def stable_seed(*cols: Column) -> Column:
    """A non-negative 31-bit seed from a stable hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(2147483647)).cast("long")
