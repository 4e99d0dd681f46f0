"""Scoring texts with a class-based bigram language model.

An exchange algorithm sorts words into classes so that the class of a word says
as much as possible about the class of the next. A text's probability is then
the product of class transitions and of each word's share of its class.

All counts cover all training texts. The exchange starts with the commonest
words one by one and all others grouped by their endings. Then every word of
the lexicon moves to the class that its own neighbours make likeliest; their
counts are gathered and weighed on Spark. Rare and unseen words keep the class
of their ending, so every word has one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.llm.batches import raw_texts, slices
from caleta.session import materialize

END = b""  # the end of a text counts as a token; no word is empty
WORD_UNITS, ENDING_UNITS, CLASSES = 500, 300, 32
UNITS = WORD_UNITS + ENDING_UNITS
SWEEPS = 12
SMOOTHING = 0.1
# Words whose counts every task holds; the counts of all others are joined.
LEXICON_WORDS = 100_000
# Distinct words a task holds before it passes its counts on.
HELD_WORDS = 300_000


class _Codes(dict):
    """Codes of words: the place in the lexicon, or past its end the group of the word's ending."""

    def __init__(self, lexicon: list[bytes]):
        super().__init__(zip(lexicon, range(len(lexicon))))
        self.lexicon, self.size = lexicon, len(lexicon)

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.size + HELD_WORDS:
            self.clear()
            self.update(zip(self.lexicon, range(self.size)))
        code = self[word] = self.size + zlib.crc32(word[-2:]) % ENDING_UNITS
        return code

    def units(self) -> np.ndarray:
        """What the first exchange moves: the unit of every code."""
        endings = [WORD_UNITS + zlib.crc32(word[-2:]) % ENDING_UNITS for word in self.lexicon[WORD_UNITS:]]
        return np.array([*range(min(WORD_UNITS, self.size)), *endings, *range(WORD_UNITS, UNITS)], np.int32)


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), parted by ASCII white space, then the end."""
    return [*text.lower().split(), END]


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` (binary) and ``n`` for every distinct token of all texts."""
    def count(batches):
        held: Counter = Counter()
        for batch in slices(batches):
            held.update(chain.from_iterable(map(tokens, raw_texts(batch, 0))))
            if len(held) >= HELD_WORDS:
                yield _counted(held)
                held = Counter()
        if held:
            yield _counted(held)

    return documents.select(text_column).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
                                      names=["word", "n"])


def _commonest(counts: DataFrame) -> list:
    """At most ``LEXICON_WORDS`` of the commonest words, commonest first: all words above a count, so that no others are sent."""
    level = F.floor(F.log2("n") * 64)
    room, least = LEXICON_WORDS, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    return [] if least is None else counts.where(level >= least).orderBy(F.desc("n"), "word").collect()


@dataclass
class ClassModel:
    """A fitted model: the counts of all words, and what every task needs of it."""

    counts: DataFrame
    train_tokens: int
    distinct: int
    lexicon: list[bytes]
    lexicon_counts: np.ndarray
    code_class: np.ndarray  # of every word of the lexicon, then of every group of endings
    transitions: np.ndarray  # log10 P(class | class before)
    shares: np.ndarray  # log10 of what a word's smoothed count is divided by, for each class


def _cell_counts(documents: DataFrame, lexicon: Broadcast, size: int, cells) -> DataFrame:
    """``cell`` and ``n``: how often ``cells`` gives each number below ``size`` for the codes of neighbouring words."""
    def count(batches):
        codes, found = _Codes(lexicon.value), np.zeros(size, np.int64)
        for batch in slices(batches):
            read = chain([END], chain.from_iterable(map(tokens, raw_texts(batch, 0))))
            line = np.fromiter(map(codes.__getitem__, read), np.int32)
            np.add.at(found, cells(line[:-1], line[1:]), 1)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["cell", "n"])

    return documents.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))


def _matrix(cells: DataFrame, width: int) -> np.ndarray:
    matrix = np.zeros(width * width)
    for row in cells.collect():
        matrix[row.cell] = row.n
    return matrix.reshape(width, width)


def _transitions(between: np.ndarray) -> np.ndarray:
    smoothed = between + SMOOTHING
    return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))


def _likeliest_classes(documents: DataFrame, lexicon: Broadcast, code_class: np.ndarray, between: np.ndarray) -> np.ndarray:
    """``code_class`` after every word of the lexicon moved to the class that makes its occurrences likeliest.

    All words move at once, by the classes that their neighbours had before.
    """
    words, slots = len(lexicon.value), 2 * CLASSES

    def neighbours(one, other):
        """A word's slots count the classes after it, then those before it."""
        after = one.astype(np.int64) * slots + code_class[other]
        before = other.astype(np.int64) * slots + CLASSES + code_class[one]
        return np.concatenate([after[one < words], before[other < words]])

    transitions, mass = _transitions(between), np.log10(between.sum(axis=0) + SMOOTHING)
    weights = np.concatenate([transitions.T, transitions - mass])

    def choose(batches):
        for batch in batches:
            held = batch.column(1)
            table, seen = np.zeros((batch.num_rows, slots)), held.flatten()
            table[pc.list_parent_indices(held).to_numpy(), seen.field(0).to_numpy()] = seen.field(1).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((table @ weights).argmax(axis=1))],
                                             names=["code", "class"])

    seen = _cell_counts(documents, lexicon, words * slots, neighbours).select(
        F.floor(F.col("cell") / slots).alias("code"), F.struct(F.col("cell") % slots, "n").alias("seen"))
    moved = code_class.copy()
    for row in seen.groupBy("code").agg(F.collect_list("seen")).mapInArrow(choose, "code bigint, class bigint").collect():
        moved[row["code"]] = row["class"]
    return moved


def fit_class_model(documents: DataFrame, text_column: str = "text") -> ClassModel:
    """Count words and their neighbours in all given texts and sort the words into classes. Null texts are empty."""
    texts = documents.select(text_column)
    counts = materialize(word_counts(texts, text_column))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = _commonest(counts)
    lexicon = [bytes(row.word) for row in top]
    if END not in lexicon:
        lexicon = [END, *lexicon]
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)
    units = _Codes(lexicon).units()
    pairs = _matrix(_cell_counts(texts, shared, UNITS * UNITS, lambda one, other: units[one] * UNITS + units[other]), UNITS)
    unit_class = exchange_classes(pairs)
    member = np.eye(CLASSES)[unit_class]
    code_class = _likeliest_classes(texts, shared, unit_class[units], member.T @ pairs @ member)
    between = _matrix(_cell_counts(
        texts, shared, CLASSES * CLASSES, lambda one, other: code_class[one] * CLASSES + code_class[other]), CLASSES)

    def sizes(batches):
        codes, types, mass = _Codes(shared.value), np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            line = code_class[np.fromiter(map(codes.__getitem__, batch.column(0).to_pylist()), np.int32)]
            np.add.at(types, line, 1)
            np.add.at(mass, line, batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES)), pa.array(types), pa.array(mass)],
                                         names=["class", "types", "mass"])

    types, mass = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.mapInArrow(sizes, "class bigint, types bigint, mass bigint") \
            .groupBy("class").agg(F.sum("types").alias("types"), F.sum("mass").alias("mass")).collect():
        types[row["class"]], mass[row["class"]] = row.types, row.mass
    known = {bytes(row.word): row.n for row in top}
    return ClassModel(counts, total, distinct, lexicon, np.array([known.get(word, 0) for word in lexicon], np.float64),
                      code_class, _transitions(between), np.log10(mass + SMOOTHING * (types + 1)))


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray) -> np.ndarray:
    """The class of every unit: each in turn moves to where it most raises the likelihood of the class pairs."""
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    classes = np.zeros(len(pairs), np.int64)
    classes[order] = np.arange(len(pairs)) % CLASSES
    member = np.eye(CLASSES)[classes]
    between = member.T @ pairs @ member
    for _ in range(SWEEPS):
        moved = 0
        for unit in order[weight[order] > 0]:
            member[unit] = 0
            old, itself = classes[unit], pairs[unit, unit]
            after, before = pairs[unit] @ member, pairs[:, unit] @ member
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            diagonal = np.diagonal(between)
            rows = _entropy(between + after) - _entropy(between)
            columns = _entropy(between + before[:, None]) - _entropy(between)
            gain = rows.sum(axis=1) - np.diagonal(rows) + columns.sum(axis=0) - np.diagonal(columns) \
                + _entropy(diagonal + after + before + itself) - _entropy(diagonal)
            for sums, added in ((between.sum(axis=1), after.sum() + itself), (between.sum(axis=0), before.sum() + itself)):
                gain -= _entropy(sums + added) - _entropy(sums)
            new = int(gain.argmax())
            new = new if gain[new] > gain[old] + 1e-6 else old
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            moved += new != old
            classes[unit], member[unit, new] = new, 1
        if not moved:
            break
    return classes


def score_texts(documents: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text, under the class model and under plain smoothed word frequencies.

    Returns ``id_column``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    and ``score``. A null or empty text has one token, the end. Each row is scored for itself, repeated or not.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.lexicon_counts, model.code_class, model.transitions, model.shares))

    def score(batches):
        lexicon, counts, classes, transitions, shares = shared.value
        codes = _Codes(lexicon)
        logs = np.concatenate([np.log10(counts + SMOOTHING), np.zeros(ENDING_UNITS)])
        known = np.concatenate([counts > 0, np.zeros(ENDING_UNITS, bool)])
        for batch in slices(batches):
            owners, digests, words, times, copies, sizes, seen, word_parts, class_parts = ([] for _ in range(9))
            for owner, text in enumerate(raw_texts(batch, 1)):
                digest = hashlib.md5(text, usedforsecurity=False).digest()
                read = tokens(text)
                line = np.fromiter(map(codes.__getitem__, read), np.int32, len(read))
                path = classes[line]
                before = np.concatenate([classes[codes[END]:codes[END] + 1], path[:-1]])
                rare = Counter(read[i] for i in np.flatnonzero(line >= codes.size))
                owners += [owner] * (1 + len(rare))
                digests += [digest] * (1 + len(rare))
                words += [b" " + digest, *rare]  # no word begins with a space
                times += [0, *rare.values()]
                copies.append(1)
                sizes.append(len(read))
                seen.append(int(known[line].sum()))
                word_parts.append(float(logs[line].sum()))
                class_parts.append(float((transitions[before, path] - shares[path]).sum()))
                for part in (copies, sizes, seen, word_parts, class_parts):
                    part += [0] * len(rare)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(digests, pa.binary()),
                 pa.array(words, pa.binary()), pa.array(times, pa.int64()), pa.array(copies, pa.int64()), pa.array(sizes, pa.int64()), pa.array(seen, pa.int64()), pa.array(word_parts, pa.float64()),
                 pa.array(class_parts, pa.float64())], names=names)

    names = ["id", "digest", "word", "times", "copies", "n_tokens", "seen", "word_part", "class_part"]
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = rows.mapInArrow(
        score, f"id {rows.schema['id'].dataType.simpleString()}, digest binary, word binary, times bigint, copies bigint, "
               "n_tokens bigint, seen bigint, word_part double, class_part double")
    count = F.coalesce("n", F.lit(0))
    sums = parts.join(model.counts, "word", "left").groupBy("id", "digest").agg(
        F.sum("copies").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("seen") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("word_part") + F.col("times") * F.log10(count + SMOOTHING)).alias("words"),
        F.sum("class_part").alias("classes"))
    base = float(np.log10(model.train_tokens + SMOOTHING * (model.distinct + 1)))
    # Rows equal in id and text were added up; each gets its share.
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select(
        F.col("id").alias(id_column), (F.col("n_tokens") / F.col("copies")).cast("bigint").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("bigint").alias("n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        ((F.col("words") - F.col("n_tokens") * base) / F.col("copies")).alias("base_score"),
        ((F.col("words") + F.col("classes")) / F.col("copies")).alias("score"))
