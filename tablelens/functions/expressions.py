"""Column expressions with explicit, documented semantics.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: ColumnOrName, digits: int = 2) -> Column:
    """SQL-style rounding: halves go away from zero, on the decimal value.

    The double is first cast to ``decimal(38,9)`` so that 1.015 rounds to
    1.02 as written, then rounded and returned as double. Values too large
    for the decimal have no fraction and are returned as they are.
    """
    value = _col(c).cast("double")
    rounded = F.round(_col(c).try_cast("decimal(38,9)"), digits).cast("double")
    return F.coalesce(rounded, F.when(~F.isnan(value), value))


def round_half_even(c: ColumnOrName, digits: int = 2) -> Column:
    """Spreadsheet/NumPy-style rounding: ``rint(x * 10^d) / 10^d``.

    Exact halves go to the even neighbour (0.125 -> 0.12); otherwise the
    binary value decides (1.015 is stored as 1.01499.. and gives 1.01).
    """
    scale = float(10 ** digits)
    return (F.rint(_col(c) * F.lit(scale)) / F.lit(scale)).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is NULL or 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def contains_flag(c: ColumnOrName, text: str) -> Column:
    """True when ``c`` contains ``text`` exactly (case-sensitive); NULL gives false."""
    return F.coalesce(_col(c).contains(text), F.lit(False))


def add_days(date: ColumnOrName, days: ColumnOrName) -> Column:
    """``date`` plus ``days`` rounded half to even to whole days."""
    return F.date_add(_col(date), F.bround(_col(days), 0).cast("int"))


def level_order(c: ColumnOrName, levels: Sequence[str]) -> Column:
    """1-based position of ``c`` among ordered ``levels``; NULL if not a level."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c))
    return F.when(pos > 0, pos.cast("int"))


def ordered_level(c: ColumnOrName, levels: Sequence[str]) -> Column:
    """``c`` when it equals one of ``levels`` exactly, else NULL."""
    return F.when(_col(c).isin(list(levels)), _col(c))


def name_key(c: ColumnOrName) -> Column:
    """Spelling-insensitive key of a name: surrounding spaces cut, lower case, 'ё' written as 'е'.

    Names that differ only in these ways (a trailing space, capitals, the
    optional dots of 'ё') share one key.
    """
    return F.translate(F.lower(F.trim(_col(c))), "ё", "е")
