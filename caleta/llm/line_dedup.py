"""Removing passages that other texts, or the same text, had before: three equal lines in a row.

Every three consecutive lines are hashed. A window seen more than once keeps
its first place, by document id and line; at all later places its three lines
go. Overlapping windows merge, so a long passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _digest(*values: Column) -> Column:
    """Two independent 64-bit hashes, so that even trillions of values do not meet by chance."""
    return F.struct(F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low"))


def _windows(text: Column) -> Column:
    """A digest for each line that two more lines follow; null where all three are blank."""
    def hashes(lines: Column) -> Column:
        return F.when(F.size(lines) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(lines), F.lit(WINDOW)) - WINDOW), lambda i: F.when(
                F.trim(F.concat(*[F.get(lines, i + k) for k in range(WINDOW)])) != "",
                _digest(*[F.get(lines, i + k) for k in range(WINDOW)]))))

    return F.transform(F.array(F.split(text, "\n")), hashes)[0]


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with later occurrences of repeated three-line windows cut from their text.

    Adds ``lines_removed`` (bigint), in place of a column of that name from an earlier pass. Null texts, texts of
    fewer than three lines and blank windows stay as they are. Rows equal in id and text count as one document and
    get the same result; a null id comes first.
    """
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    identity, text = F.col(f"document.`{id_column}`"), F.col(f"document.`{text_column}`")
    keyed = whole.withColumn("row_key", _digest(identity, text))
    windows = keyed.select(identity.alias("id"), "row_key", F.posexplode(_windows(text)).alias("line", "window")) \
        .where(F.col("window").isNotNull())
    place = F.struct("id", "row_key", "line")
    repeated = windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")) \
        .where("times > 1").select("window", "first")
    later = windows.join(repeated, "window").where(~place.eqNullSafe(F.col("first"))) \
        .groupBy("row_key").agg(F.collect_set("line").alias("starts"))

    def kept_text(lines: Column) -> Column:
        covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + WINDOW - 1)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return F.struct(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
                        (F.size(lines) - F.size(kept)).cast("bigint").alias("removed"))

    joined = keyed.join(later, "row_key", "left").withColumn("cut", F.when(
        F.col("starts").isNotNull(), F.transform(F.array(F.split(text, "\n")), kept_text)[0]))
    left = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(text)
    return joined.select(*[(left if c == text_column else F.col(f"document.`{c}`")).alias(c)
                           for c in documents.columns if c != "lines_removed"],
                         F.coalesce("cut.removed", F.lit(0).cast("bigint")).alias("lines_removed"))
