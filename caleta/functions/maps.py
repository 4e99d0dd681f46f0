"""Map expressions for header-keyed table rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip_headers_to_map(headers: Column | str, cells: Column | str) -> Column:
    """Pair headers with cells by position into a map.

    Both lists are cut to the shorter one; a repeated header keeps its first
    position and its last cell, as building a Python dict from the pairs would.
    Only rows with a repeated header search their cells.
    """
    h, c = _col(headers), _col(cells)
    n = F.least(F.size(h), F.size(c))
    pairs = F.arrays_zip(F.slice(h, 1, n).alias("k"), F.slice(c, 1, n).alias("v"))
    keys = F.array_distinct(F.slice(h, 1, n))
    values = F.transform(
        keys, lambda k: F.element_at(F.filter(pairs, lambda p: p["k"] == k), -1)["v"]
    )
    return F.when(F.size(keys) == n, F.map_from_arrays(keys, F.slice(c, 1, n))).otherwise(F.map_from_arrays(keys, values))


def lookup_or(m: Column | str, key: str, default: str) -> Column:
    """``m[key]`` when the key is present (an empty value stays empty), else ``default``."""
    return F.coalesce(F.try_element_at(_col(m), F.lit(key)), F.lit(default))


def value_or_fallback(m: Column | str, first: str, fallback: str) -> Column:
    """``m[first]`` unless it is missing or empty, else ``m[fallback]`` (possibly null)."""
    primary = F.try_element_at(_col(m), F.lit(first))
    return F.when(primary.isNotNull() & (primary != F.lit("")), primary).otherwise(
        F.try_element_at(_col(m), F.lit(fallback))
    )
