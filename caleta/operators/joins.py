"""Joining a large fact table to a derived dimension.

A dimension derived from the data (stations, conflict keys, ...) has no size
known while the plan is built, so Spark's static planner would shuffle the
large side. Here the dimension is computed first (it is small after its own
partial aggregation), its row count is checked, and only a dimension under the
bound is broadcast; a larger one takes a shuffled join, where AQE's skew-join
handling splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.session import materialize

# Dimensions up to this many rows are broadcast (station-level rows are about
# a hundred bytes, so this stays well under executor memory).
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialize ``dim`` and mark it for broadcast when its row count is within ``max_rows``."""
    dim = materialize(dim)
    small = dim.count() <= max_rows
    return (F.broadcast(dim) if small else dim), small


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``fact`` joined to ``dim`` on equal, non-null keys, broadcasting ``dim`` only when its size is proven small."""
    side, _ = checked_broadcast(dim, max_rows)
    return fact.join(side, on=list(on) if not isinstance(on, str) else on, how=how)
