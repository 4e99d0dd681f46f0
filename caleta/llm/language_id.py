"""Language identification with high-dimensional random vectors.

Every letter has a random vector of plus and minus ones. A letter triple is
the product of its letters' vectors, each shifted by its place; a text is the
sum of its triples; a language is the sum of its training texts. A text belongs
to the language whose vector makes the smallest angle with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caleta.llm.batches import slices, texts

DIMENSIONS = 512
UNDETERMINED = "und"
SYMBOLS = 128  # 0: no letter; 1-26: a-z; the rest is shared by all other letters
# Triples, and characters, that are held in memory at once.
TRIPLES_AT_ONCE = 2048
CHARS_AT_ONCE = 1 << 20
SUM_SCALE = 1_000_000  # sums are whole numbers, so that their order does not matter


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point; capitals share that of their small letters."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            small = ord(char.lower()[0])
            table[code] = small - 96 if 97 <= small <= 122 else 27 + small * 2654435761 % 2**32 % (SYMBOLS - 27)
    return table


@cache
def _letters() -> np.ndarray:
    """Three shifted copies of each symbol's random vector."""
    letters = np.random.default_rng(7).integers(0, 2, (SYMBOLS, DIMENSIONS)).astype(np.float32) * 2 - 1
    return np.stack([np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters])


def _parts(values: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and texts in groups of bounded length; long texts are cut so that no triple is lost."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(values):
        for start in range(0, max(len(text), 1), CHARS_AT_ONCE):
            part = text[max(0, start - 2):start + CHARS_AT_ONCE]
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= CHARS_AT_ONCE:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def text_vectors(values: list[str]) -> np.ndarray:
    """One vector of length 1 per text; all zeros for a text without letters."""
    out = np.zeros((len(values), DIMENSIONS), np.float32)
    first, second, third = _letters()
    slot = np.zeros(SYMBOLS**3, np.int32)
    for rows, parts in _parts(values):
        codes = np.frombuffer("\n".join(["", *parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _symbols()[codes].astype(np.int32)
        triples = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
        owner = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])[:len(triples)]
        kept = codes[1:-1] > 0  # a letter in the middle
        triples, owner = triples[kept], owner[kept]
        slot[triples] = 1
        found = np.flatnonzero(slot)
        slot[found] = np.arange(len(found))
        places = slot[triples]
        slot[found] = 0
        for low in range(0, len(found), TRIPLES_AT_ONCE):
            block = found[low:low + TRIPLES_AT_ONCE]
            inside = slice(None) if len(found) <= TRIPLES_AT_ONCE else (places >= low) & (places < low + len(block))
            counts = np.bincount(owner[inside] * len(block) + places[inside] - low, minlength=len(parts) * len(block))
            vectors = first[block // SYMBOLS**2] * second[block // SYMBOLS % SYMBOLS] * third[block % SYMBOLS]
            np.add.at(out, rows, counts.reshape(len(parts), len(block)).astype(np.float32) @ vectors)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.maximum(length, 1e-9)


def language_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """One vector per language, from every labelled text; texts or languages that are null are left out.

    Each task adds up its own texts, so that a language holding most of the
    rows costs no more than another. An empty table gives no profile.
    """
    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            vectors = text_vectors(texts(batch, 0))
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0.0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang], "total": [np.round(total * SUM_SCALE).astype(np.int64).tolist()]})

    rows = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()) \
        .select(F.col(text_column), F.col(lang_column).cast("string")) \
        .mapInArrow(add_up, "lang string, total array<bigint>") \
        .select("lang", F.posexplode("total").alias("place", "part")) \
        .groupBy("lang", "place").agg(F.sum("part").alias("part")).collect()
    profiles: dict[str, np.ndarray] = {}
    for row in rows:
        profiles.setdefault(row.lang, np.zeros(DIMENSIONS, np.float32))[row.place] = row.part / SUM_SCALE
    return {lang: profiles[lang] / max(np.linalg.norm(profiles[lang]), 1e-9) for lang in sorted(profiles)}


def identified_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score``, the cosine between text and language, 0 at least.

    A null text, one without a letter, or an empty set of profiles gives
    ``und`` and 0. Between equal cosines the first language by name wins.
    """
    names = [*profiles, UNDETERMINED]
    matrix = np.stack([*profiles.values(), np.zeros(DIMENSIONS, np.float32)]).T

    @F.pandas_udf("lang string, score double")
    def identify(series: pd.Series) -> pd.DataFrame:
        found = []
        for start in range(0, len(series), 256):
            vectors = text_vectors([t or "" for t in series.iloc[start:start + 256]])
            cosines = vectors @ matrix[:, :-1] if len(names) > 1 else np.zeros((len(vectors), 1), np.float32)
            best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
            found.append(pd.DataFrame({"lang": [names[b] for b in best], "score": np.where(
                best == len(names) - 1, 0.0, np.clip(cosines.max(axis=1), 0.0, 1.0)).astype(np.float64)}))
        return pd.concat(found) if found else pd.DataFrame({"lang": [], "score": []})

    return identify(text)


def identify_languages(documents: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` of every row, repeated rows included; see ``identified_language``."""
    found = documents.select(F.col(id_column), identified_language(F.col(text_column), profiles).alias("_found"))
    return found.select(id_column, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
