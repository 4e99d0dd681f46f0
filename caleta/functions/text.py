"""String expressions for page text and name matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U): Java's \s then also matches Unicode white space such as the no-break space.
_WHITE_RUN = r"(?U)\s+"
_BR_TAG = r"(?i)<br\s*/?>"
_ANY_TAG = r"<[^>]+>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Runs of white space (no-break space included) become one space; ends are trimmed."""
    return F.trim(F.regexp_replace(_col(c), _WHITE_RUN, " "))


def html_cell_text(c: Column | str) -> Column:
    """Text of a table cell from its inner HTML.

    Each ``<br>``, ``<br/>`` or ``<br />`` (any case) becomes ``"; "`` so that
    multi-value cells stay separable; every other tag is dropped; white space
    is collapsed and trimmed. Entities are kept as written.
    """
    no_breaks = F.regexp_replace(_col(c), _BR_TAG, "; ")
    return collapse_whitespace(F.regexp_replace(no_breaks, _ANY_TAG, ""))


def absolute_url(href: Column | str, origin: str) -> Column:
    """Links starting with ``http`` (case-sensitive) stay; others get ``origin`` prefixed. Null stays null."""
    h = _col(href)
    return F.when(h.startswith("http"), h).otherwise(F.concat(F.lit(origin), h))


def split_multivalue(c: Column | str, sep: str = ";") -> Column:
    """Split on ``sep``, trim each part and drop empty parts."""
    parts = F.transform(F.split(_col(c), sep), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def contains_any(c: Column | str, needles) -> Column:
    """True when any needle is a substring of ``c`` (null ``c`` gives null)."""
    col = _col(c)
    return reduce(lambda a, b: a | b, [col.contains(F.lit(n)) for n in needles])
