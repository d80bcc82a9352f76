"""Column functions for free text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the reports use it: ASCII space, tab, line breaks and the
# non-breaking space.
_WS = r"[\s\u00A0]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column | str) -> Column:
    """Remove white space, non-breaking spaces included, from both ends."""
    return F.regexp_replace(_col(text), rf"^{_WS}+|{_WS}+$", "")


def block_key(block: Column | str) -> Column:
    """Block address with outer white space removed and letters upper-cased."""
    return F.upper(strip_ws(block))


def category_key(category: Column | str) -> Column:
    """Category with outer white space removed, inner runs collapsed to one
    space and letters upper-cased: spellings differing only so share a key."""
    return F.upper(F.regexp_replace(strip_ws(category), rf"{_WS}+", " "))


def is_blank(text: Column | str) -> Column:
    """True for non-null text that is empty or only white space."""
    c = _col(text)
    return c.isNotNull() & c.rlike(rf"^{_WS}*$")
