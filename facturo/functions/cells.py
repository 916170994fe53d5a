"""Column expressions over sheet cells: emptiness, numbers, dates and keys.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none raises on bad input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number cell: optional minus, digits, optionally a dot and digits.  Thousands
# separators, spaces, line breaks and words are not numbers.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def cell_sql(i: int, cells: str = "cells") -> str:
    return f"get({cells}, {i})"


def cell(i: int, cells: str = "cells") -> Column:
    """Cell ``i`` (zero-based) of a sheet row; null past the row's end."""
    return F.expr(cell_sql(i, cells))


def kind(i: int, kinds: str = "kinds") -> Column:
    """The kind character of cell ``i``: ``s`` text, ``n`` number, ``d`` date, ``-`` empty."""
    return F.expr(f"substring({kinds}, {i + 1}, 1)")


def empty_cell_sql(i: int) -> str:
    """SQL text of :func:`is_empty_cell`, so several cell tests fold into one expression."""
    c = cell_sql(i)
    return (f"({c} IS NULL OR {c} = '' OR "
            f"coalesce(substring(kinds, {i + 1}, 1) = 'n' AND try_cast({c} AS DOUBLE) = 0, false))")


def is_empty_value(value: Column, value_kind: Column) -> Column:
    """Null, ``''`` or a number cell equal to 0.  The text ``'0'`` and white space are not empty."""
    zero_number = (value_kind == "n") & (value.try_cast("double") == 0)
    return value.isNull() | (value == "") | F.coalesce(zero_number, F.lit(False))


def is_empty_cell(i: int) -> Column:
    """Cell ``i`` is null, ``''`` or a number cell equal to 0."""
    return F.expr(empty_cell_sql(i))


def is_number(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def as_number(c: Column) -> Column:
    """The cell read as a double, or null when it is not a number."""
    return F.when(is_number(c), c.try_cast("double"))


def as_amount(c: Column) -> Column:
    """The cell read as an exact decimal with room for ten decimals, so that sums round once; null when it is not a number."""
    return F.when(is_number(c), c.try_cast("decimal(30,10)"))


def truncated(c: Column) -> Column:
    """A number cell truncated toward zero as a bigint, or null."""
    return as_number(c).try_cast("bigint")


def as_whole_number(c: Column) -> Column:
    """The cell as a double when it is a number without a fractional part, else null."""
    n = as_number(c)
    return F.when(n == F.floor(n), n)


def as_integer_text(c: Column) -> Column:
    """Digits with an optional minus, read as an exact integer ('0107' equals '107')."""
    return F.when(F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False)), c.try_cast("decimal(38,0)"))


def strict_date(c: Column, fmt: str, pattern: str) -> Column:
    """``c`` parsed with ``fmt`` only when its text has exactly the shape ``pattern``."""
    return F.when(F.coalesce(c.rlike(pattern), F.lit(False)), F.try_to_date(c, fmt))


def day_of(c: Column) -> Column:
    """A calendar day written ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or ``dd/MM/yyyy``; else null."""
    return F.coalesce(
        F.when(F.coalesce(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), F.lit(False)),
               F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))),
        strict_date(c, "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z"),
        strict_date(c, "dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}\z"),
    )


def text_before(c: Column, sep: str) -> Column:
    """The text up to the first ``sep``; all of it when ``sep`` is absent."""
    return F.substring_index(c, sep, 1)


def blank_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def is_blank(c: Column) -> Column:
    """Null or ``''``."""
    return c.isNull() | (c == "")
