"""Near-duplicate documents by MinHash sketches from a single hash function.

1. A document's set holds the hashes of its runs of words; its sketch the
   smallest of them. Documents with equal sets form a class, and only one of
   each class goes on.
2. Inverted lists: the values that fewest documents have in their sketches are
   a document's keys, and documents that share a key are candidates. Similar
   sets can differ in few values, so they share one of their rarest; texts that
   merely have a passage in common differ in the rest, which is rarer.
3. In a short list every pair is a candidate. In a long list, which means a
   large group of near copies, each document is paired with a hub of the list,
   a document that has most in common with the others.
4. The sketch of the union of two sets estimates their similarity and drops
   pairs that are clearly apart; full sets decide about the rest.
5. Links join classes into components. Where documents of a long list are
   still in several components, blocks of them are compared with each other,
   near a hub or not, so that no link between components is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caleta.llm.batches import raw_texts, slices
from caleta.operators.joins import checked_broadcast
from caleta.operators.components import connected_components
from caleta.session import materialize

SKETCH = 64  # values kept of a set
SHORT_LIST = 16
# Documents of one long list, and values of their sets, that a task compares with as many others; set values that it
# holds as a table at once.
BLOCK, BLOCK_VALUES = 256, 1 << 21
VALUES_AT_ONCE = 8192
# Standard deviations that an estimate may fall short of the limit, and that sketches of similar sets may differ by.
TOLERANCE, KEY_TOLERANCE = 4, 5
HELD_WORDS = 150_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes, words_per_shingle: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of words; a shorter text is one run."""
    words = text.lower().split()
    line = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(len(line) - words_per_shingle + 1, min(len(line), 1))
    total = np.full(count, len(line) if len(line) < words_per_shingle else words_per_shingle, np.uint64)
    for k in range(min(words_per_shingle, len(line))):
        total = _mixed(total + line[k:k + count])
    return np.unique(total)


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set (null if empty) and ``sketch`` of every row."""
    def sketch(batches):
        hashes = _WordHashes()
        for batch in slices(batches):
            sets = [shingle_set(text, words, hashes) for text in raw_texts(batch, 1)]
            values = [s[:SKETCH].astype(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(values, pa.list_(pa.int64()))], names=names)

    names = ["id", "n_shingles", "digest", "sketch"]
    return documents.mapInArrow(sketch, "id bigint, n_shingles bigint, digest binary, sketch array<bigint>")


def _keys(classes: DataFrame, percent: int) -> DataFrame:
    """Every document's keys: the rarest values of its sketch, as ``id``, ``n_shingles`` and ``key``.

    There is one key more than a sketch can have values that a similar document's lacks. For sets that sketches hold in
    full that number is exact, for larger ones it is the expected one and ``KEY_TOLERANCE`` standard deviations. Values
    that no other document has come first of all, and make no lists.
    """
    limit, size = percent / 100, F.size("sketch")
    lacking = F.when(F.col("n_shingles") <= limit * SKETCH, F.floor((100 - percent) * F.col("n_shingles") / 100)) \
        .otherwise(math.ceil(SKETCH * (1 - limit) + KEY_TOLERANCE * (SKETCH * limit * (1 - limit)) ** 0.5))
    values = classes.select("id", "n_shingles", size.alias("values"), (lacking + 1).cast("int").alias("keys"),
                            F.explode("sketch").alias("key"))
    shared = values.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = values.join(shared, "key").groupBy("id", "n_shingles", "values", "keys").agg(
        F.array_sort(F.collect_list(F.struct("holders", "key"))).alias("common"))
    left = F.greatest(F.col("keys") - F.col("values") + F.size("common"), F.lit(0))
    return ranked.select("id", "n_shingles", F.explode(F.slice("common", 1, left)["key"]).alias("key"))


def _estimate(one: Column, other: Column) -> Column:
    """Similarity by the smallest values of the union: the share of them that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(one, other)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(one, other))) / F.size(union)


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs from short lists and of documents with hubs of long lists; and the long lists themselves."""
    listed = materialize(_keys(classes, percent))
    sizes = listed.groupBy("key").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    lists = materialize(listed.join(sizes, "key"))
    short = lists.where(F.col("listed") <= SHORT_LIST)
    other = short.select("key", F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))
    pairs = short.join(other, "key").where(
        (F.col("id") > F.col("b")) & (100 * F.least("n_shingles", "n_b") >= percent * F.greatest("n_shingles", "n_b")))
    long = lists.where(F.col("listed") > SHORT_LIST).groupBy("id", "n_shingles").agg(
        F.sum("listed").alias("common"), F.collect_list("key").alias("keys")) \
        .select("id", "n_shingles", "common", F.explode("keys").alias("key"))
    hubs = long.groupBy("key").agg(F.max(F.struct("common", "id")).alias("hub"))
    long = materialize(long.join(hubs, "key"))
    to_hubs = long.where("id != hub.id").select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
    return pairs.select(F.col("id").alias("a"), "b").union(to_hubs).distinct(), long


def _least_estimate(percent: int) -> float:
    """The lowest estimate at which two sets may still reach the limit."""
    limit = percent / 100
    return limit - TOLERANCE * (limit * (1 - limit) / SKETCH) ** 0.5


def _near_by_sketch(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose estimate, with its error allowed for, may reach the limit."""
    sketches = classes.select("id", "sketch")
    return pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b") \
        .where(_estimate(F.col("sketch_a"), F.col("sketch_b")) >= _least_estimate(percent)).select("a", "b")


def _full_sets(ids: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """``id`` and ``full``, the whole set as bytes, of every document in ``ids``."""
    def full_sets(batches):
        hashes = _WordHashes()
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [shingle_set(text, words, hashes).tobytes() for text in raw_texts(batch, 1)], pa.binary())],
                names=["id", "full"])

    needed, _ = checked_broadcast(ids.distinct())
    return materialize(documents.join(needed, "id", "left_semi").mapInArrow(full_sets, "id bigint, full binary")
                       .dropDuplicates(["id"]))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compare(batches):
        for batch in slices(batches):
            one, other = ([np.frombuffer(s, np.uint64) for s in batch.column(k).to_pylist()] for k in (2, 3))
            shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(one, other)]
            yield batch.select([0, 1]).filter(pa.array(
                [100 * s >= percent * (len(a) + len(b) - s) for a, b, s in zip(one, other, shared)], pa.bool_()))

    return pairs.join(sets.toDF("a", "full_a"), "a").join(sets.toDF("b", "full_b"), "b") \
        .select("a", "b", "full_a", "full_b").mapInArrow(compare, "a bigint, b bigint")


def _shared_values(sets: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many values each set of ``one`` has in common with each of ``other``; both hold places in ``sets``."""
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.zeros((len(one), len(other)), np.float32)
    for start in range(0, len(values), VALUES_AT_ONCE):
        held = (places >= start) & (places < start + VALUES_AT_ONCE)
        having = np.zeros((len(sets), VALUES_AT_ONCE), np.float32)
        having[owner[held], places[held] - start] = 1
        shared += having[one] @ having[other].T
    return shared


def _meetings(long: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The documents of every two blocks that must be compared: ``low``, ``high``, ``id``, ``component``, ``block``.

    A document stands in one block, with others of about its size that share its most connected hub: documents with
    many lists in common then meet few blocks. Two blocks meet once, if a list whose documents are in several
    components has documents of both, and their sizes allow a link.
    """
    placed = materialize(
        long.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.collect_set(F.struct("key", "hub")).alias("lists"))
        .join(components, "id", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component"), F.inline("lists")))
    several = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least != most").select("key")
    # linked documents are at most one step apart
    step = 1.0001 * math.log(100 / min(percent, 99))
    homes = materialize(placed.join(several, "key").groupBy("id", "component", "n_shingles").agg(
        F.max("hub")["id"].alias("home"), F.collect_list("key").alias("keys"))
        .withColumn("size", F.floor(F.log("n_shingles") / step)))
    needed = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_VALUES)
    parts = homes.groupBy("home", "size").agg(F.ceil(needed).alias("parts"))
    dealt = materialize(homes.join(parts, ["home", "size"]).select(
        "id", "component", "size", "keys", F.xxhash64("home", "size", F.pmod(F.xxhash64("id"), "parts")).alias("block")))
    listed = materialize(dealt.select(F.explode("keys").alias("key"), "block", "size").distinct())
    met = listed.toDF("key", "low", "size").join(listed.toDF("key", "high", "other_size"), "key") \
        .where("low <= high and abs(size - other_size) <= 1").select("low", "high").distinct()
    return met.withColumn("block", F.explode(F.array_distinct(F.array("low", "high")))) \
        .join(dealt.select("id", "component", "block"), "block").select("low", "high", "id", "component", "block")


def _links_across(long: DataFrame, components: DataFrame, classes: DataFrame, documents: DataFrame, words: int,
                  percent: int) -> DataFrame:
    """Links between components among the documents of long lists.

    Every two blocks that meet are compared in a task of their own: first by sketches, which leaves the documents
    that may have a link to another component, then by full sets. One link is returned for every two components
    that the blocks join.
    """
    least = _least_estimate(percent)

    def sides(key, table):
        inside, block = table.column("component").to_numpy(), table.column("block").to_numpy()
        return inside, np.flatnonzero(block == key[0].as_py()), np.flatnonzero(block == key[1].as_py())

    def may_link(key, table):
        inside, one, other = sides(key, table)
        sketches = [np.array(s, np.int64) for s in table.column("sketch").to_pylist()]
        sizes = np.array([len(s) for s in sketches])
        shared = _shared_values(sketches, one, other)
        union = np.minimum(sizes[one][:, None] + sizes[other] - shared, SKETCH)
        a, b = np.nonzero((shared >= least * union) & (inside[one][:, None] != inside[other]))
        return table.select(names).take(pa.array(np.union1d(one[a], other[b]), pa.int64()))

    def compare(key, table):
        inside, one, other = sides(key, table)
        ids = table.column("id").to_numpy()
        full = [np.frombuffer(s, np.uint64) for s in table.column("full").to_pylist()]
        sizes = np.array([len(s) for s in full])
        shared = _shared_values(full, one, other)
        joint = sizes[one][:, None] + sizes[other] - shared
        a, b = np.nonzero((100 * shared >= percent * joint) & (inside[one][:, None] != inside[other]))
        a, b = one[a], other[b]
        ends = np.sort(np.stack([inside[a], inside[b]], axis=1), axis=1)
        first = np.unique(ends, axis=0, return_index=True)[1]
        return pa.table({"a": ids[a[first]], "b": ids[b[first]]})

    names = ["low", "high", "id", "component", "block"]
    sketches = classes.select("id", "sketch").dropDuplicates(["id"])
    near = materialize(_meetings(long, components, percent).join(sketches, "id").select(*names, "sketch")
                       .groupBy("low", "high").applyInArrow(may_link, ", ".join(f"{name} bigint" for name in names)))
    sets = _full_sets(near.select("id"), documents, words)
    return near.join(sets, "id").select(*names, "full").groupBy("low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Documents are linked when their sets of word runs have at least ``percent`` of their union in common. Words are
    parted by ASCII white space and compared in lower case (A-Z). Returns ``id_column`` (bigint), ``n_shingles``,
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether that is the document itself).

    Null and empty texts are linked with nothing. Rows with the same id count as one document, linked with all that
    any of them is linked with. A row without an id belongs to no component and is kept.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketched = materialize(_sketches(rows, words_per_shingle))
    identified = sketched.where("id is not null and digest is not null")
    equal = identified.groupBy("digest").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    several = materialize(equal.where("copies > 1"))
    placed = identified.join(several, "digest", "left")
    # different sets with five or fewer runs are never similar enough at 80 percent and above
    classes = materialize(placed.where("(least is null or least = id) and n_shingles > 1")
                          .dropDuplicates(["id", "digest"]).select("id", "n_shingles", "sketch"))
    pairs, long = _candidates(classes, percent)
    pairs = materialize(_near_by_sketch(pairs, classes, percent))
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), rows, words_per_shingle)
    joined = connected_components(_linked(pairs, sets, percent)).toDF("id", "component")
    across = _links_across(long, joined, classes, rows, words_per_shingle, percent)
    copies = placed.where("least != id").select(F.col("id").alias("a"), F.col("least").alias("b"))
    components = connected_components(joined.union(across).union(copies)).toDF("id", "component")
    component = F.coalesce("component", "id")
    return sketched.select("id", "n_shingles").join(components, "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
