"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Missing values follow the survey conventions: a sum skips
missing parts, comparisons with a missing value never break a rule, and a
division by zero gives a missing value rather than an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_in(c: str | Column, values: Iterable) -> Column:
    """The value, or NULL when it is one of the sentinel ``values``."""
    c = col(c)
    return F.when(~c.isin(list(values)), c)


def null_unless(c: str | Column, keep: Column) -> Column:
    """The value where ``keep`` holds; NULL elsewhere (a NULL test blanks it)."""
    return F.when(keep, col(c))


def null_outside(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Blank values outside the inclusive band [lo, hi]."""
    c = col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.when(cond, c)


def row_sum(cols: Sequence[str | Column], when_all_null: str = "null") -> Column:
    """Sum across columns, skipping missing parts.

    ``when_all_null`` is ``"null"`` (the sum of nothing is missing) or
    ``"zero"`` (the sum of nothing is 0).
    """
    cs = [col(c) for c in cols]
    total = F.lit(0.0)
    for c in cs:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
    if when_all_null == "zero":
        return total
    any_present = F.lit(False)
    for c in cs:
        any_present = any_present | c.isNotNull()
    return F.when(any_present, total)


def zero_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != 0, c)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is missing."""
    return F.try_divide(col(a), col(b))


def cap_at(c: str | Column, cap: str | Column) -> Column:
    """Cap a value at ``cap``; a missing value stays missing, a missing cap leaves it."""
    c, cap = col(c), col(cap)
    return F.when(c.isNotNull() & cap.isNotNull() & (c > cap), cap).otherwise(c)


def flag(pred: Column) -> Column:
    """1 where the predicate holds, 0 otherwise (a missing test gives 0)."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def recode(c: str | Column, mapping: Mapping, default: Column | None = None) -> Column:
    """One CASE expression mapping listed values; others give ``default``."""
    c = col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, F.lit(value)) if expr is None else expr.when(c == key, F.lit(value))
    if expr is None:
        return default if default is not None else c
    return expr.otherwise(default) if default is not None else expr


def squish(c: str | Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    c = col(c)
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def title_case(c: str | Column) -> Column:
    """Title case where a letter is upper case exactly when it starts the value
    or follows a non-letter (digits, dots, hyphens and spaces count as
    non-letters); all other letters are lower case. Works for any script.

    The value is cut after every non-letter, so each piece starts a "word";
    ``initcap`` then upper-cases each piece's first character and lowers the
    rest.
    """
    pieces = F.split(col(c), r"(?<=[^\p{L}])")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalise_name(c: str | Column) -> Column:
    """Place or crop name as compared across sources: squished, title cased, empty as NULL."""
    s = title_case(squish(c))
    return F.when(s != "", s)


def log_positive(c: str | Column) -> Column:
    """Natural log, NULL at or below zero."""
    c = col(c)
    return F.when(c > 0, F.ln(c))


def bround(c: str | Column, scale: int = 0) -> Column:
    """Round half to even."""
    return F.bround(col(c), scale)


WAVES = (2009, 2010, 2011, 2013, 2015)


def wave_position(wave: str | Column) -> Column:
    """0 for 2009, 1 for 2010, 2 for 2011, 3 for 2013, 4 for 2015."""
    return recode(wave, {w: i for i, w in enumerate(WAVES)}, F.lit(None).cast("int"))


def period_index(wave: str | Column, season: str | Column) -> Column:
    """Half-year index 1..10: season 2 of a wave comes before its season 1."""
    p, s = wave_position(wave), col(season)
    return F.when(s == 2, 2 * p + 1).when(s == 1, 2 * p + 2).cast("int")
