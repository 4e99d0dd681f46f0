"""The manifest against a plain recursive tree over small tables."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from caleta.llm.manifest import dataset_manifest, proof_digest, root_from_path, row_digest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, of string, place string, path string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of every leaf from the bottom up."""
    level, places, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof, place in zip(proofs, places):
            proof.extend(level[place ^ 1:][:1])
        level, places = [digest("".join(level[k:k + 2])) for k in range(0, len(level), 2)], [p // 2 for p in places]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_a_plain_tree(spark, levels):
    langs = [None, "", "de", "en", "en", "en", "en", "é"]
    rows = [(k * 37 % 50 if k else None, None if k % 5 == 0 else "src", langs[k * k % 8], None if k % 7 == 0 else k,
             [None, "", "ünï", "plain", "long " * 30_000][k % 5]) for k in range(45)]
    rows += [rows[3], rows[3], (*rows[4][:4], "another text under a known id")]
    made = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(3)

    groups = {lang: sorted((row for row in rows if row[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
              for lang in sorted(set(langs), key=lambda lang: (lang is not None, (lang or "").encode()))}
    groups = {lang: own for lang, own in groups.items() if own}
    trees = {lang: tree([leaf(row) for row in own]) for lang, own in groups.items()}
    root, tops = tree([top for top, _ in trees.values()])
    want = [(row[0], leaf(row), trees[lang][0], root, digest("".join(proof + above)), row[3] != 9)
            for (lang, own), above in zip(groups.items(), tops) for row, proof in zip(own, trees[lang][1])]

    received = row_digest("doc_id", "source", "lang", F.when(F.col("n_chars") == 9, 10).otherwise(F.col("n_chars")), "text")
    found = dataset_manifest(made, received, block_levels=levels)  # small blocks make several layers
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(), root_from_path("received") == F.col("root"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "a", "x", "y", "z")], SCHEMA)
    row = dataset_manifest(one).first()
    assert row.leaf == row.subroot == row.root == leaf((1, "s", "en", 1, "a")) and row.path == []
    assert dataset_manifest(one.limit(0)).collect() == []
