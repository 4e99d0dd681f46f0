"""Finding benchmark items in training texts, copied or edited.

The runs of three words that fewest items share, in every stretch of an item,
are its seeds. Where a text holds a seed of an item, the item is aligned with
the surroundings (Smith-Waterman, by words), which bridges words that were
changed, added or left out. Short items must stand in the text word for word.
In scripts without spaces between words, every character counts as a word.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.llm.batches import slices, texts
from caleta.session import materialize

SEED_WORDS = 3
# A seed is rare if so many items at most have it. A stretch of so many runs without a rare one uses its rarest.
RARE = 2
STRETCH = 8
# Shorter items are not aligned but searched for as they are, since a few equal words are ordinary text.
ALIGNED_WORDS = 8
# Items compared in one pass over the documents.
ITEMS_AT_ONCE = 50_000
HELD_WORDS = 300_000
_NOT_WORD = re.compile(r"[\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]")


def words_of(text: str) -> list[str]:
    """Words as they are compared: lower case, letters and digits only."""
    return [word for part in _parts(text) if (word := _plain(part))]


def _parts(text: str) -> list[str]:
    """Words as written; characters of scripts without spaces stand alone."""
    return (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).split()


def _plain(part: str) -> str:
    return _NOT_WORD.sub("", part.lower())


class _Numbers(dict):
    """The number of every word as written; 0 if no item has it, -1 if nothing of it is compared."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, part: str) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        word = _plain(part)
        number = self[part] = self.known.get(word, 0) if word else -1
        return number


def _rarest(having: np.ndarray) -> list[int]:
    """Places of the rare runs, and of the rarest ones of every stretch that has none."""
    return [start + int(place) for start in range(0, len(having), STRETCH)
            for part in [having[start:start + STRETCH]] for place in np.flatnonzero(part <= max(RARE, part.min()))]


class _Items:
    """Benchmark items as word numbers, and where their seeds stand."""

    def __init__(self, rows: list[tuple[int, str]], common: dict[str, int]):
        """``rows`` holds items as words between single spaces; ``common`` how many have a run, if not a rare one."""
        self.numbers: dict[str, int] = {}
        self.items = []
        chosen = []
        for item, text in rows:
            words = text.split(" ")
            self.items.append((item, np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)))
            having = np.array([common.get(" ".join(words[k:k + SEED_WORDS]), 1) for k in range(len(words) - SEED_WORDS + 1)])
            chosen.append(_rarest(having) if len(words) >= ALIGNED_WORDS else [int(having.argmin())])
        self.base = np.int64(len(self.numbers) + 1)
        self.written, self.near = _Numbers(self.numbers), np.zeros(len(self.numbers) + 1, bool)
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for index, (_, line) in enumerate(self.items):
            found = self.seeds(line)
            for place in chosen[index]:
                self.places[int(found[place])].append((index, place))
        self.sorted = np.array(sorted(self.places), np.int64)

    def seeds(self, line: np.ndarray) -> np.ndarray:
        """Each run of three words as one number; 0 where a word is in no item."""
        parts = [line[k:len(line) - SEED_WORDS + 1 + k] for k in range(SEED_WORDS)]
        return np.where((parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0),
                        (parts[0] * self.base + parts[1]) * self.base + parts[2], 0)

    def matches(self, text: str, least: float) -> list[tuple[int, float, int, int]]:
        """(item, score, first word, end word) of the stretch around the best place of every item that the text holds."""
        words = _parts(text)
        line = np.fromiter(map(self.written.__getitem__, words), np.int64, len(words))
        line = line[line >= 0]
        if len(line) < SEED_WORDS or not len(self.sorted):
            return []
        runs = self.seeds(line)
        known = np.flatnonzero(runs)
        at = np.searchsorted(self.sorted, runs[known])
        known = known[self.sorted[np.minimum(at, len(self.sorted) - 1)] == runs[known]]
        starts: dict[int, set[int]] = defaultdict(set)
        for place in known.tolist():
            for index, inside in self.places[int(runs[place])]:
                starts[index].add(place - inside)
        found = []
        for index, begins in starts.items():
            item, wanted = self.items[index]
            if len(wanted) < ALIGNED_WORDS:
                exact = [b for b in begins if b >= 0 and np.array_equal(line[b:b + len(wanted)], wanted)]
                if exact:
                    found.append((item, 1.0, min(exact), min(exact) + len(wanted)))
                continue
            best, done = (0.0, 0, 0), -1
            for begin in sorted(begins):
                if begin < done:  # inside the stretch that was just aligned
                    continue
                low = max(0, begin - len(wanted) // 2)
                done = begin + len(wanted) // 2
                stretch = line[low:done + len(wanted) + len(wanted) // 2]
                self.near[stretch] = True
                shared = np.count_nonzero(self.near[wanted])
                self.near[stretch] = False
                if shared >= least * len(wanted):
                    score, end = alignment(wanted, stretch)
                    best = max(best, (score / len(wanted), low, low + end))
            if best[0] >= least:
                found.append((item, best[0], best[1], best[2]))
        return found


def alignment(wanted: np.ndarray, stretch: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score (1 per equal word, -1 per changed, added or missing one) and its end."""
    steps = np.arange(len(stretch) + 1)
    row = np.zeros(len(stretch) + 1, np.int64)
    best, end = 0, 0
    for word in wanted:
        after = np.maximum(row - 1, 0)
        after[1:] = np.maximum(after[1:], row[:-1] + np.where(stretch == word, 1, -1))
        row = np.maximum.accumulate(after + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text", least_score: float = 0.6) -> DataFrame:
    """Every benchmark item found in a document, with the alignment's score as a share of the item's words.

    Returns ``id_column``, ``item_id``, ``score`` and ``first_word`` and ``end_word`` of the stretch that was
    searched, one row per document and item. An item of which a fifth was changed still scores 0.6; one of fewer than
    eight words is found only as it is. Null and empty texts hold nothing. Items of one or two words, which any text
    may have, and those without a text are not searched for. Items are sent to the tasks in blocks of bounded number,
    with one pass over the documents for each; how rare a run of words is depends on all items, not on the block.
    """
    def plain(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([" ".join(words_of(text)) for text in texts(batch, 1)], pa.string())],
                names=["item", "text"])

    items = materialize(benchmark.select(F.col(item_column).cast("bigint"), F.col(item_text_column))
                        .mapInArrow(plain, "item bigint, text string")
                        .where(F.size(F.split("text", " ")) >= SEED_WORDS))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    block_of = F.pmod(F.xxhash64("text"), F.lit(blocks))
    runs = F.transform(F.array(F.split("text", " ")), lambda words: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(words) - SEED_WORDS + 1), lambda i: F.array_join(F.slice(words, i, SEED_WORDS), " "))))[0]
    common = materialize(items.select("text").distinct().select(block_of.alias("block"), F.explode(runs).alias("run"))
                         .groupBy("run").agg(F.count(F.lit(1)).alias("having"), F.collect_set("block").alias("blocks"))
                         .where(F.col("having") > RARE))
    kind = documents.schema[id_column].dataType.simpleString()
    names = [id_column, "item_id", "score", "first_word", "end_word"]

    def one_block(block: int) -> DataFrame:
        rows = items.where(block_of == block).collect()
        having = common.where(F.array_contains("blocks", F.lit(block).cast("bigint"))).collect()
        shared = documents.sparkSession.sparkContext.broadcast(
            ([(row.item, row.text) for row in rows], {row.run: row.having for row in having}))

        def search(batches):
            wanted = _Items(*shared.value)
            for batch in slices(batches):
                found = [(row, *match) for row, text in enumerate(texts(batch, 1))
                         for match in wanted.matches(text, least_score)]
                if found:
                    rows, item, score, first, end = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(item, pa.int64()), pa.array(score, pa.float64()),
                         pa.array(first, pa.int64()), pa.array(end, pa.int64())], names=names)

        return documents.select(id_column, text_column).mapInArrow(
            search, f"`{id_column}` {kind}, item_id bigint, score double, first_word bigint, end_word bigint")

    found = one_block(0)
    for block in range(1, blocks):
        found = found.union(one_block(block))
    return found
