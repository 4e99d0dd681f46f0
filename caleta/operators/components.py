"""Connected components of a large set of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.session import materialize


def _toward_least(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to the least of its neighbourhood instead."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _between_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every linked node but the least ones themselves.

    ``links`` has two comparable columns; links of a node to itself or with a null end are ignored. The two steps
    alternate until nothing changes, which takes a number of rounds that grows with the logarithm of the longest
    chain. Every round is written to the shared checkpoint folder.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns)
    current = links.where(first != second).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    state = None
    while True:
        current = materialize(_between_smaller(_toward_least(current)).distinct())
        count, mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, mark) == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = (count, mark)
