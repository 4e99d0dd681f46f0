"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from caleta.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MARK = "<|endoftext|>"


def file_bytes() -> bytes:
    with open(FILE, "rb") as file:
        return file.read()


def by_library(texts: list[str]) -> list[int]:
    return [len(found.ids) for found in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library():
    draw = random.Random(3)
    near = list("'srvtelmd  \n\t.,!ab1 2é中ß\x1c") + [MARK, "'re", "'ll", "ing", " the", "　", "👍🏽"]
    far = [chr(c) for c in range(1, 0x110000, 61) if not 0xD800 <= c < 0xE000]
    made = ["".join(draw.choices(near, k=draw.randrange(40))) for _ in range(20_000)]
    made += ["".join(draw.choices(far, k=40)) for _ in range(3000)]
    made += ["", " " * 5000 + "x", "a" * 50_000, "theingtion" * 3000, "-" * 3000, MARK * 2]
    assert TokenCounter(file_bytes()).count(made) == by_library(made)


def test_stored_and_odd_documents(spark, sf_small):
    texts = [row.text for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect()] + [None, "", "twice", "twice"]
    rows = [(k if k % 9 else None, text, 1, "x") for k, text in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, id string")
    want = [(row[0], len((row[1] or "").encode()), n, n > 512)
            for row, n in zip(rows, by_library([text or "" for text in texts]))]
    assert sorted(map(tuple, count_tokens(made, file_bytes()).collect()), key=repr) == sorted(want, key=repr)
    assert count_tokens(made.limit(0), file_bytes()).collect() == []


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file, pytest.raises(ValueError):
        TokenCounter(file.read())
