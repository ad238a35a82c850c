"""Strict text-to-value parsing as column expressions.

Raw review files and numeric CSV files carry dirty values (`x`, ` 4`, `12x`,
`n/a`, `3.1e+09`).  Spark's own casts are lenient in places (they accept
`Infinity`, `1d` or a trailing `f` for doubles), so every parser here first
checks the text against an explicit pattern and only then casts with
``try_cast``, which turns overflow into NULL instead of an error.  All of this
stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed base-10 integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optionally signed decimal or scientific-notation number (no hex, no suffix).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Calendar date in yyyy-MM-dd form.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def empty_to_null(c: Column | str) -> Column:
    """Map the empty string to NULL; any other text is kept exactly."""
    c = _col(c)
    return F.when(c != "", c)


def parse_integer(c: Column | str, data_type: str = "bigint") -> Column:
    """Trimmed, optionally signed base-10 integer, else NULL (also on overflow)."""
    t = trim_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(data_type))


def parse_finite_double(c: Column | str) -> Column:
    """Trimmed decimal or scientific number that is finite, else NULL.

    NaN, infinities, empty text and anything else unreadable give NULL.
    """
    t = trim_ws(c)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_double_keep_nan(c: Column | str) -> Column:
    """Like :func:`parse_finite_double`, but the text ``NaN`` reads as NaN."""
    t = trim_ws(c)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(F.lower(t) == "nan", F.lit(float("nan")))
    )


def parse_date(c: Column | str) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def cast_columns(df, types: dict[str, str]):
    """Convert the named columns with ``try_cast``; unreadable values become NULL."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})
