"""Key clean-up: ids exported as floats or as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_id_to_long(c: Column | str) -> Column:
    """A float id written by a data frame library to a whole number.

    NaN stands for a missing value in such exports, so NaN and NULL both
    become NULL; other values are integral and cast exactly.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c), F.lit(None)).otherwise(c).cast("bigint")


def text_id_to_long(c: Column | str) -> Column:
    """An id stored as text: surrounding white space removed, then read as
    a whole number if only digits remain, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))
