"""Text cleaning.

Only the ASCII space U+0020 counts as padding: tabs and no-break spaces are
part of the value.  Spark's ``trim`` strips exactly that character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: Column | str) -> Column:
    """Trim U+0020 from both ends, then turn the empty string into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


def is_blank(col: Column | str) -> Column:
    """A non-NULL value made only of U+0020 spaces, the empty string included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.trim(c) == F.lit(""))


def is_padded(col: Column | str) -> Column:
    """A non-blank value with a leading or trailing U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.trim(c) != F.lit("")) & (c.startswith(" ") | c.endswith(" "))
