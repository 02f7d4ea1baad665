"""Column expressions shared by the checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = ["instance_id", "snapshot_ts"]


def setting_key(name: Column | str) -> Column:
    """Normalised setting name: blanks trimmed, lower case."""
    return F.lower(F.trim(F.col(name) if isinstance(name, str) else name))


def snake(name: str) -> str:
    """Column name for a setting or option: lower case, words joined by '_'."""
    out = []
    for ch in name.lower().replace("i/o", "io"):
        out.append(ch if ch.isalnum() else "_")
    return "_".join(p for p in "".join(out).split("_") if p)


def quotename(c: Column | str) -> Column:
    """`[name]` with any `]` doubled, as an identifier is quoted."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("["), F.replace(col, F.lit("]"), F.lit("]]")), F.lit("]"))


def is_false(c: Column | str) -> Column:
    """True only for a false flag; NULL is neither true nor false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == F.lit(False), F.lit(False))


def is_true(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(False))


def grade_label(c: Column | str) -> Column:
    """1, 2, 3 as Low, Medium, High; 0 or NULL as NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col == 1, "Low").when(col == 2, "Medium").when(col == 3, "High"))


def percent_hundredths(value: Column, limit: Column) -> Column:
    """round(100 * value / limit, 2) as whole hundredths, half away from zero.

    For whole-number inputs the result is exact while value * 10000 fits 38
    digits; beyond that it falls back to doubles.  NULL when `limit` is 0 or
    NULL.  Spark keeps six decimals in a decimal quotient, so rounding that
    quotient again to two places can be off by one hundredth (96.9149999...
    becomes 96.915000 and then 96.92).  Here the quotient only locates the
    answer: its floor is at most one too high, the remainder corrects it, and
    a half is decided by comparing twice the remainder with the limit.
    """
    mag = F.abs(value.cast("decimal(38,0)"))
    lim = F.abs(limit.cast("decimal(38,0)"))
    scaled = F.try_multiply(mag, F.lit(10000))
    guess = F.floor(F.try_divide(scaled, lim))
    q = F.when(F.try_multiply(guess, lim) > scaled, guess - 1).otherwise(guess)
    rest = F.try_subtract(scaled, F.try_multiply(q, lim))
    exact = F.when(F.try_multiply(rest, F.lit(2)) >= lim, q + 1).otherwise(q)
    approx = F.round(F.try_divide(mag.cast("double") * 100, lim.cast("double")), 2) * 100
    h = F.coalesce(exact, approx.cast("decimal(38,0)"))
    negative = (value < 0) != (limit < 0)
    return F.when(lim != 0, F.when(negative, -h).otherwise(h))


def hundredths_to_percent(h: Column) -> Column:
    """Whole hundredths as decimal(10,2); NULL beyond its range."""
    return F.try_multiply(h, F.lit(0.01).cast("decimal(2,2)")).try_cast("decimal(10,2)")


def explode_entries(df: DataFrame, array_col: str, keep: Sequence[str] = tuple(K)) -> DataFrame:
    """One row per element of a nested list column, its fields flattened.

    Exploding happens inside each task, so nested lists never cross the
    network before they are filtered.
    """
    return (df.select(*keep, F.explode(array_col).alias("_e"))
              .select(*keep, "_e.*"))
