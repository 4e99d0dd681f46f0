"""Place names that differ by typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caleta.session import materialize

MAX_EDITS = 2


def _pieces(length: Column, cut) -> Column:
    """``cut(piece, start, size)`` for each of the even pieces that a name of ``length`` falls into."""
    def piece(i: Column) -> Column:
        start = F.floor(i * length / (MAX_EDITS + 1)).cast("int")
        return cut(i, start, F.floor((i + 1) * length / (MAX_EDITS + 1)).cast("int") - start)

    return F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), piece)


def _key(length: Column, i: Column, text: Column) -> Column:
    return F.struct(length.alias("length"), i.alias("piece"), text.alias("text"))


def _own_pieces(name: Column) -> Column:
    """The pieces of a name."""
    length = F.length(name)
    return _pieces(length, lambda i, start, size: _key(length, i, F.substring(name, start + 1, size)))


def _possible_pieces(name: Column) -> Column:
    """Every piece that a name as long or up to ``MAX_EDITS`` shorter may share with this one."""
    length = F.length(name)

    def of_length(fewer: Column) -> Column:
        return F.flatten(_pieces(length - fewer, lambda i, start, size: F.transform(
            F.filter(F.sequence(start - MAX_EDITS, start + MAX_EDITS), lambda at: (at >= 0) & (at + size <= length)),
            lambda at: _key(length - fewer, i, F.substring(name, at + 1, size)))))

    shorter = F.sequence(F.lit(0), F.least(F.lit(MAX_EDITS), length))
    return F.array_distinct(F.flatten(F.transform(shorter, of_length)))


def similar_place_names(readings: DataFrame) -> DataFrame:
    """Pairs of names of one water body that are at most two edits apart once lower-cased.

    Two edits leave at least one of a name's three pieces whole and move it by two places at most, so only names
    that share such a piece are compared. A name yields at most 45 pieces, however long it is. Each pair has its
    names' numbers of readings and the number of stations that carry both. Readings without a body or a name are
    left out.
    """
    named = readings.where(F.col("body").isNotNull() & F.col("place_name").isNotNull())
    per_station = materialize(named.groupBy("body", "place_name", "station").agg(F.count(F.lit(1)).alias("n")))
    names = per_station.groupBy("body", "place_name").agg(F.sum("n").alias("rows")) \
        .withColumn("folded", F.lower("place_name"))
    names = materialize(names)

    def side(suffix: str, pieces) -> DataFrame:
        return names.select("body", F.struct(F.col("place_name").alias("name"), "rows", "folded").alias(suffix),
                            F.explode(pieces(F.col("folded"))).alias("key"))

    edits = F.levenshtein(F.col("a.folded"), F.col("b.folded"), MAX_EDITS)
    pairs = materialize(
        side("one", _own_pieces).join(side("other", _possible_pieces), ["body", "key"])
        .where(F.col("one.name") != F.col("other.name"))
        .select("body", F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
        .withColumn("edits", edits).where("edits >= 0")
        .select("body", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "edits",
                F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b")))
    stations = per_station.where(F.col("station").isNotNull())
    shared = (
        pairs.select("body", "name_a", "name_b")
        .join(stations.select("body", F.col("place_name").alias("name_a"), "station"), ["body", "name_a"])
        .join(stations.select("body", F.col("place_name").alias("name_b"), "station"), ["body", "name_b", "station"])
        .groupBy("body", "name_a", "name_b").agg(F.count(F.lit(1)).alias("shared_stations"))
    )
    return pairs.join(shared, ["body", "name_a", "name_b"], "left").withColumn(
        "shared_stations", F.coalesce("shared_stations", F.lit(0)))
