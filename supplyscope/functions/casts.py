"""Strict casts from staged text.

A value that does not have the exact form fails the query with an error that
names the column and the value.  The checks do not depend on the session's
ANSI setting: Spark would otherwise accept ``'2024'`` as a date or round
``'1.005'`` to two places without a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of typed staging text.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^-?[0-9]+\z"


def decimal_pattern(scale: int = 2) -> str:
    """The form of numbers with up to ``scale`` decimals."""
    return rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """The date, or NULL when the text is not a valid ``YYYY-MM-DD`` date."""
    c = _col(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_int(col: Column | str) -> Column:
    c = _col(col)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    c = _col(col)
    return F.when(c.rlike(decimal_pattern(scale)), c.try_cast(f"decimal({precision},{scale})"))


def _strict(c: Column, parsed: Column, label: str, kind: str) -> Column:
    message = F.concat(F.lit(f"cannot cast {label} to {kind}: '"), c, F.lit("'"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def strict_date(col: Column | str, label: str = "value") -> Column:
    """The date of a ``YYYY-MM-DD`` text; any other non-NULL text fails."""
    c = _col(col)
    return _strict(c, parse_date(c), label, "date")


def strict_int(col: Column | str, label: str = "value") -> Column:
    """The 32-bit integer of a digit text; any other non-NULL text fails."""
    c = _col(col)
    return _strict(c, parse_int(c), label, "int")


def strict_decimal(col: Column | str, label: str = "value", precision: int = 18, scale: int = 2) -> Column:
    """The exact decimal of a text with at most ``scale`` decimals; anything
    else, or more digits than the type holds, fails."""
    c = _col(col)
    return _strict(c, parse_decimal(c, precision, scale), label, f"decimal({precision},{scale})")


PARSERS = {"date": parse_date, "int": parse_int, "decimal": parse_decimal}
STRICT = {"date": strict_date, "int": strict_int, "decimal": strict_decimal}
