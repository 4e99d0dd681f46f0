"""Token counts by finite-state transducers compiled from a byte-level BPE tokenizer.

Counting needs no token ids, so the tokenizer is compiled into two deterministic transducers:

* one over characters finds where words start. Texts are cut into short chunks, and all chunks of a block advance
  together, each from every state it could begin in. That gives one state map per chunk; a parallel prefix scan
  composes the maps, which tells the state that every chunk really begins in;
* one over the bytes of a word says with every transition by how many tokens the count grows or shrinks. Its states
  are compiled when a word first leads to them.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.llm.batches import slices, texts

CHUNK = 128  # characters that every chunk advances by
BLOCK = 1 << 20  # characters of texts that are cut into words together
KEPT_WORDS, KEPT_STATES, KEPT_PAIRS = 300_000, 200_000, 400_000

# Symbols that the word splitter tells apart. An apostrophe and s, t, m, d, re, ve or ll are a word of their own.
E, L, RV, STMD, LETTER, NUMBER, APOSTROPHE, OTHER, SPACE, BREAK, END = range(11)
# What was read last: the end of a word, a run of letters, numbers or others; an apostrophe that starts a word, or one
# with r or v, or with l; one space or other white space, or several that end with a space or other white space.
(START, LETTERS, NUMBERS, OTHERS, QUOTE, QUOTE_RV, QUOTE_L, ONE_SPACE, ONE_BREAK, MANY_SPACE, MANY_BREAK) = range(11)

# First and last code points of the letters and numbers that Unicode 16 added, which Python may not know yet.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0))
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space for Python, but not for tokenizers


@lru_cache(1)
def _symbols() -> np.ndarray:
    """The symbol of every code point."""
    every = list(map(chr, range(0x110000)))
    table = np.full(len(every), OTHER, np.uint8)
    for is_kind, kind in ((str.isnumeric, NUMBER), (str.isalpha, LETTER), (str.isspace, BREAK)):
        table[np.fromiter(map(is_kind, every), bool, len(every))] = kind
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first:last + 1] = kind
    for chars, kind in ((SEPARATORS, OTHER), ("e", E), ("l", L), ("rv", RV), ("stmd", STMD), ("'", APOSTROPHE), (" ", SPACE)):
        table[[ord(c) for c in chars]] = kind
    return table


def _transition(state: int, symbol: int) -> tuple[int, bool, bool]:
    """The next state, and whether a word starts at the character before this one, and at this one."""
    if symbol == END:
        return START, state in (QUOTE_RV, QUOTE_L), True
    if symbol in (SPACE, BREAK):
        if state >= ONE_SPACE:
            return (MANY_SPACE if symbol == SPACE else MANY_BREAK), False, False
        return (ONE_SPACE if symbol == SPACE else ONE_BREAK), state in (QUOTE_RV, QUOTE_L), True
    if (state, symbol) in ((QUOTE, STMD), (QUOTE_RV, E), (QUOTE_L, L)):
        return START, False, False
    if state == QUOTE and symbol in (RV, L):  # one more letter decides
        return (QUOTE_RV if symbol == RV else QUOTE_L), False, False
    kind = LETTERS if symbol <= LETTER else NUMBERS if symbol == NUMBER else OTHERS
    if state in (QUOTE_RV, QUOTE_L):  # the letter after the apostrophe starts a word
        begins = kind != LETTERS
        return (QUOTE if begins and symbol == APOSTROPHE else kind), True, begins
    # the last of several spaces belongs to the word after it, and so does a single one
    joined = state in (ONE_SPACE, MANY_SPACE) or state == kind or (state == QUOTE and kind == OTHERS)
    return (QUOTE if symbol == APOSTROPHE and not joined else kind), state in (MANY_SPACE, MANY_BREAK), not joined


_TABLE = np.array([[_transition(state, symbol) for symbol in range(11)] for state in range(11)], np.uint8)
NEXT, STARTS_BEFORE, STARTS_HERE = (np.ascontiguousarray(_TABLE[:, :, k]) for k in range(3))


def entry_states(chunks: np.ndarray) -> np.ndarray:
    """The state in which each chunk (a row of symbols) begins, the first one at the start of a text."""
    maps = np.tile(np.arange(len(NEXT), dtype=np.uint8), (len(chunks), 1))
    for symbols in chunks.T:
        maps = NEXT[maps, symbols[:, None]]
    reach = 1
    while reach < len(maps):  # every map now covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    return np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Places at which words start in a line of symbols; every ``END`` counts as a word."""
    chunks = np.full((len(symbols) // CHUNK + 1, CHUNK), END, np.uint8)
    chunks.reshape(-1)[:len(symbols)] = symbols
    state = entry_states(chunks)
    here, before = np.empty(chunks.shape, bool), np.empty(chunks.shape, bool)
    for k, read in enumerate(chunks.T):
        here[:, k], before[:, k] = STARTS_HERE[state, read], STARTS_BEFORE[state, read]
        state = NEXT[state, read]
    starts = here.reshape(-1)
    starts[:-1] |= before.reshape(-1)[1:]
    return np.flatnonzero(starts[:len(symbols)])


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if it can be printed, else one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordTransducer:
    """Reads the bytes of a word; every transition carries the change in the number of its tokens.

    After any byte, the tokens of the word so far end with exactly one token: the one that merging leaves standing next
    to the tokens before it. A state holds every place at which a longer token may still begin: how far it has been
    read, the token before it and how many tokens stood there.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.children: dict[int, int] = {}
        self.tokens: dict[int, bytes] = {}
        self.longer = {0}
        for token in [bytes([b]) for b in range(256)] + [a + b for a, b in merges]:
            node = 0
            for byte in token:
                self.longer.add(node)
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.tokens[node] = token
        self.fits = lru_cache(KEPT_PAIRS)(lambda *tokens: self.merge(b"".join(tokens)) == [*tokens])
        self.count = lru_cache(KEPT_WORDS)(self.run)
        self.states: dict[tuple, dict] = {}
        self.start = {None: ((0, None, 0),)}

    def merge(self, word: bytes) -> list[bytes]:
        """The tokens of a short word, found by merging pair after pair."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def run(self, word: str) -> int:
        """The number of tokens of ``word``, in one pass over its bytes."""
        state, total = self.start, 0
        for byte in word.encode():
            state, grown = state.get(byte) or self._compile(state, byte)
            total += grown
        return total

    def _compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Add the transition of ``state`` for ``byte``."""
        last, open_places, total = None, [], 0
        for node, before, count in state[None]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            token = self.tokens.get(node)
            if last is None and token is not None and (self.fits(before, token) if before else self.fits(token)):
                last, total = token, count + 1
            if node in self.longer:
                open_places.append((node, before, count))
        key = (*((node, before, count - total) for node, before, count in open_places), (0, last, 0))
        if len(self.states) >= KEPT_STATES:
            self.states.clear()
            self.start = {None: self.start[None]}
        state[byte] = found = self.states.setdefault(key, {None: key}), total
        return found


class TokenCounter:
    """Counts tokens as the tokenizer file says."""

    def __init__(self, tokenizer: bytes):
        rules = json.loads(tokenizer)
        model, splitter = rules["model"], rules.get("pre_tokenizer") or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        unusual = [name for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
                   if model.get(name)]
        if model["type"] != "BPE" or unusual or rules.get("normalizer") or {**splitter, **plain} != splitter:
            raise ValueError("only byte-level BPE tokenizers without normalisation or added spaces are supported")
        added = rules.get("added_tokens") or []
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        letters = _byte_letters()
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.words = WordTransducer([tuple(bytes(map(letters.__getitem__, side)) for side in pair) for pair in pairs])
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names))) if names else None

    def count(self, values: list[str]) -> list[int]:
        """The number of tokens of every text."""
        totals, lines, owners, size = [0] * len(values), [], [], 0
        for k, text in enumerate(values):
            parts = self.added.split(text) if self.added else [text]
            totals[k] += len(parts) - 1
            lines += parts
            owners += [k] * len(parts)
            size += len(text)
            if size >= BLOCK or k == len(values) - 1:
                for owner, tokens in zip(owners, self._block(lines)):
                    totals[owner] += tokens
                lines, owners, size = [], [], 0
        return totals

    def _block(self, lines: list[str]) -> list[int]:
        """Tokens of every line; the lines are cut into words together."""
        block = "\n".join([*lines, ""])
        symbols = _symbols()[np.frombuffer(block.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(line) + 1 for line in lines]) - 1
        symbols[ends] = END
        starts = word_starts(symbols)
        places = starts.tolist()
        words = [block[a:b] for a, b in zip(places, [*places[1:], len(block)])]
        tokens = np.fromiter(map(self.words.count, words), np.int64, len(words))
        closing = np.searchsorted(starts, ends)
        tokens[closing] = 0
        return np.diff(np.cumsum(tokens)[closing], prepend=0).tolist()


_counters: dict[bytes, TokenCounter] = {}


def _counter(tokenizer: bytes) -> TokenCounter:
    """One counter per tokenizer and Python worker."""
    if tokenizer not in _counters:
        _counters.clear()
        _counters[tokenizer] = TokenCounter(tokenizer)
    return _counters[tokenizer]


def count_tokens(documents: DataFrame, tokenizer: bytes, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Number of tokens of every whole text, as the tokenizer file's own library gives them.

    ``tokenizer`` is the content of a byte-level BPE file (``tokenizer.json``). Tokens that the file adds, such as an
    end-of-text mark, count as one where their text occurs. Returns ``id_column``, ``n_bytes`` (in UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens). Null and empty texts have no tokens; repeated rows give repeated
    rows, and rows without an id are counted too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches):
        counter = _counter(shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counter.count(texts(batch, 2)), pa.int64())], names=names)

    names = ["id", "n_bytes", "n_tokens"]
    kind = documents.schema[id_column].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    counted = documents.select(F.col(id_column).alias("id"), size.alias("n_bytes"), F.col(text_column).alias("text")) \
        .mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
