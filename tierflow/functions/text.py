"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_key(c: Column | str) -> Column:
    """Grouping key: leading and trailing spaces removed, then upper-cased.

    Only the space character is trimmed; inner white space is kept.
    """
    return F.upper(F.trim(_col(c)))


_MONTHLY_RENT = r"^RM (\d+(?: \d+)*) per month$"


def parse_monthly_rent(c: Column | str) -> Column:
    """``RM 1 250 per month`` to 1250 as bigint; other text or NULL gives NULL."""
    t = _col(c)
    digits = F.regexp_replace(F.regexp_extract(t, _MONTHLY_RENT, 1), " ", "")
    return F.when(t.rlike(_MONTHLY_RENT), digits.try_cast("bigint"))
