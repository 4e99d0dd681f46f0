"""Order MinHash fingerprints, which tell how close two texts are by edit distance.

Each run of three words is numbered by its occurrence, so that repetitions
count, and hashed. The hashes fall into slots by their leading bits; in each
slot the two smallest are kept in the order in which they stand in the text,
and hashed as a pair. The more slots two texts agree in, the fewer edits part
them: moving words about changes slots, which plain MinHash would not notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS_PER_RUN = 3
SLOTS = 32
# A run is one whole number: its hash, whose leading bits name the slot, above its place in the text.
PLACE_BITS = 24
LAST_PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def order_fingerprint(text: Column) -> Column:
    """The slots of a text as an array of whole numbers.

    Words stand between spaces or line ends. A text of fewer than three words is one run; a null text counts as
    an empty one, which has one slot of its own.
    """
    words = F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" ")), " ")
    return _let(_let(words, lambda w: F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS_PER_RUN, F.lit(0))),
        lambda i: _run(F.xxhash64(*[F.get(w, i + k) for k in range(WORDS_PER_RUN)]), i)))), _slots_of_runs)


def _run(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~LAST_PLACE)).bitwiseOR(F.least(place, F.lit(LAST_PLACE)).cast("bigint"))


def _hash(run: Column) -> Column:
    return F.shiftright(run, PLACE_BITS)


def _slot(run: Column) -> Column:
    return F.shiftright(run, 64 - (SLOTS - 1).bit_length())


def _place(run: Column) -> Column:
    return run.bitwiseAND(F.lit(LAST_PLACE))


def _slots_of_runs(runs: Column) -> Column:
    """``runs`` is sorted, so equal runs stand together, in text order."""
    def all_numbered(again: Column) -> Column:
        first = F.filter(runs, lambda run, i: (i == 0) | (_hash(F.get(runs, i - 1)) != _hash(run)))
        return F.when(F.size(again) == 0, runs).otherwise(F.sort_array(F.concat(first, _numbered(again))))

    again = F.filter(runs, lambda run, i: (i > 0) & (_hash(F.get(runs, i - 1)) == _hash(run)))
    return _let(_let(again, all_numbered), _pairs)


def _numbered(again: Column) -> Column:
    """Second and later occurrences with a hash of their own, by the number of the occurrence."""
    count = F.size(again)
    starts = F.filter(F.sequence(F.lit(0), count - 1),
                      lambda i: (i == 0) | (_hash(F.get(again, i - 1)) != _hash(F.get(again, i))))
    return _let(starts, lambda at: F.flatten(F.transform(at, lambda start, j: F.transform(
        F.sequence(start, F.coalesce(F.get(at, j + 1), count) - 1),
        lambda i: _run(F.xxhash64(_hash(F.get(again, i)), i - start), _place(F.get(again, i)))))))


def _pairs(numbered: Column) -> Column:
    """One hash per slot that has a run: of its two smallest runs, in text order."""
    smallest = F.filter(numbered, lambda run, i: (i < 2) | (_slot(F.get(numbered, F.greatest(i - 2, F.lit(0)))) != _slot(run)))
    return _let(smallest, lambda runs: F.filter(F.transform(runs, lambda run, i: F.when(
        (i == 0) | (_slot(F.get(runs, i - 1)) != _slot(run)), _pair(run, F.get(runs, i + 1)))),
        lambda pair: pair.isNotNull()))


def _pair(run: Column, following: Column) -> Column:
    """A slot's hash; slots never share one, as a run's hash begins with its slot."""
    paired = following.isNotNull() & (_slot(following) == _slot(run))
    return F.when(paired & (_place(following) < _place(run)), F.xxhash64(_hash(following), _hash(run))) \
        .when(paired, F.xxhash64(_hash(run), _hash(following))).otherwise(F.xxhash64(_hash(run)))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1.

    This is the square root of the share of slots in which they agree, since a slot agrees only if both of its
    runs do.
    """
    return F.sqrt(F.size(F.array_intersect(one, other)) / F.greatest(F.size(one), F.size(other)))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: sixteen hexadecimal digits per slot."""
    return F.array_join(F.transform(fingerprint, lambda slot: F.lpad(F.hex(slot), 16, "0")), "")


def with_next_document(documents: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Each row with ``columns`` of the row after it by descending id, as ``next_<column>``; the last row gets the first.

    Ids are dealt into about as many ranges as a range has rows, so that neighbours meet without sorting
    everything in one place; the first row of each range also visits the range before. ``id_column`` holds
    whole numbers; rows without an id come last, and equal ids follow each other in any order.
    """
    key = F.col(id_column)
    low, high, count = documents.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // max(1, int(count**0.5))))
    span = F.coalesce(F.floor((key - F.lit(low or 0)) / F.lit(width)), F.lit(-1)).cast("bigint")
    order = Window.orderBy(F.desc("span"))  # over one row per range
    firsts = documents.groupBy(span.alias("span")).agg(F.max(key).alias("first_id")) \
        .withColumn("visits", F.lag("span").over(order)) \
        .withColumn("visits", F.coalesce("visits", F.min("span").over(Window.partitionBy())))
    dealt = documents.withColumn("span", span).join(F.broadcast(firsts), "span") \
        .withColumn("at", F.explode(F.when(key.eqNullSafe(F.col("first_id")), F.array(
            F.struct(F.col("span").alias("span"), F.lit(False).alias("visitor")),
            F.struct(F.col("visits").alias("span"), F.lit(True).alias("visitor"))))
            .otherwise(F.array(F.struct(F.col("span").alias("span"), F.lit(False).alias("visitor"))))))
    dealt = dealt.select(*documents.columns, F.col("at.span").alias("_span"), F.col("at.visitor").alias("_visitor"))
    neighbours = Window.partitionBy("_span").orderBy("_visitor", F.col(id_column).desc_nulls_last())
    return dealt.select("*", *[F.lead(column).over(neighbours).alias(f"next_{column}") for column in columns]) \
        .where("not _visitor").drop("_span", "_visitor")


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they are.

    The edited text has its last third replaced by the beginning of the next document (by descending id).
    Returns ``id_column``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. A null text counts as empty; equal texts have equal fingerprints.
    """
    texts = documents.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("body")) \
        .withColumn("slots", order_fingerprint(F.col("body")))
    third = F.floor(F.length("body") / 3).cast("int")
    return with_next_document(texts, id_column, ["body", "slots"]) \
        .withColumn("n_chars", F.length("body").cast("bigint")) \
        .withColumn("edited", F.concat(F.substring(F.col("body"), F.lit(1), F.length("body") - third),
                                       F.substring(F.col("next_body"), F.lit(1), third))) \
        .withColumn("edited_slots", order_fingerprint(F.col("edited"))) \
        .select(id_column, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                fingerprint_text(F.col("slots")).alias("fingerprint"),
                fingerprint_text(F.col("edited_slots")).alias("edited_fingerprint"),
                likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"),
                likeness(F.col("slots"), F.col("next_slots")).alias("near_next"))
