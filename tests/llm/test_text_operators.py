"""Operators on small tables with odd rows, against plain restatements of what they promise."""

from __future__ import annotations

import math
import os
import random
import re
import struct
import textwrap
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caleta.llm.class_lm import fit_class_model, score_texts, tokens
from caleta.llm.decontamination import find_benchmark_leaks
from caleta.llm.language_id import identify_languages, language_profiles
from caleta.llm.licenses import KNOWN_LICENSES, common_licenses, known_licenses, scan_licenses
from caleta.llm.line_dedup import drop_repeated_lines
from caleta.llm.near_duplicates import near_duplicates
from caleta.llm.order_minhash import fingerprint_edits
from caleta.llm.personal_data import find_personal_data, find_spans
from caleta.llm.quality import fit_quality, score_quality
from caleta.llm.sentencepiece import PieceCodec, decode_documents, encode_documents
from caleta.operators.components import connected_components
from corpus_pipeline import keep_known_languages

SCHEMA = "doc_id bigint, text string, lang string, id bigint, row_key string, window string, a string, b string"
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i * i % 397] for i in range(60_000))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty, repeated and very long texts, and columns named like the operators' own."""
    rows = [(1, None, None), (2, "", "en"), (3, " \n\n\n\n ", None), (4, "one", "en"), (4, "one", "en"),
            (None, "a text without an id, but with words", "en"), (5, LONG, "en"), (6, LONG, None), (7, "?!*", "en"),
            (8, "één woord über été", "nl")]
    return spark.createDataFrame([(*r, 9, "x", "y", "z", "z") for r in rows], SCHEMA)


def model_bytes() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """A small unigram model file, made up for the test."""
    def field(number: int, value) -> bytes:
        if isinstance(value, bytes):
            return bytes([number << 3 | 2, len(value)]) + value
        return bytes([number << 3 | 5]) + struct.pack("<f", value) if isinstance(value, float) else bytes([number << 3, value])

    body = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    return body + field(2, field(3, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))


def test_merge_model_gives_the_ids_of_the_installed_library():
    import sentencepiece

    data = model_bytes()
    codec, library = PieceCodec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in ["", " ", "  two  spaces ", "line\n\nbreaks\n", "été 日本語 😀", "<s> x </s>", "aaaaaaaaaaaaa", LONG[:5000]]:
        ids = memoryview(codec.encode(text)).cast("i").tolist() if text else []
        assert ids == library.encode(text)
        assert codec.decode(codec.encode(text)) == text


def test_unigram_model_takes_the_best_scored_pieces():
    import sentencepiece

    data = piece_model([("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.5, 1), ("ab", -3.0, 1),
                        ("▁a", -2.2, 1), ("ba", -2.9, 1), ("bab", -7.5, 1)])
    codec, library = PieceCodec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in ["ab", "abab", "babab ab", "a b ab ba", "aabbab"]:
        assert memoryview(codec.encode(text)).cast("i").tolist() == library.encode(text)


def test_encoding_round_trip(spark, odd):
    encoded = encode_documents(odd, model_bytes())
    assert encoded.where("not round_trip").count() == 0 and encoded.count() == odd.count()
    back = {(r.doc_id, r.text) for r in decode_documents(encoded, model_bytes()).collect()}
    assert back == {(r.doc_id, r.text or "") for r in odd.collect()}
    assert encode_documents(odd.limit(0), model_bytes()).count() == 0


def test_personal_data_matches_plain_patterns(odd):
    # made-up addresses and numbers
    text = "a@b@c.de x.y@z.com, 4111 1111 1111 1111 1.2.3.4.5.6.7.8 999.1.1.1 +1 (202) 555-0100 token = \"0123456789abcdef01\""
    spans = find_spans(text)
    assert [text[s:e] for s, k, e in spans if k == "email"] == [m.group() for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [text[s:e] for s, k, e in spans if k == "ip"] == ["1.2.3.4", "5.6.7.8"]
    assert [text[s:e] for s, k, e in spans if k == "phone"] == ["+1 (202) 555-0100"]
    assert [text[s:e] for s, k, e in spans if k == "secret"] == ["0123456789abcdef01"]
    assert find_spans("1" * 200_000) == []
    found = find_personal_data(odd).collect()
    assert len(found) == odd.count() and all(r.spans == "" for r in found)


def test_secrets_by_cue():
    # made-up passwords and keys
    key = "0123456789abcdef01"
    for text, value in [("password=Summer2024", "Summer2024"), ("PassWord: 'p4$$w*rd!'", "p4$$w*rd!"), (f"apiKey={key}", key),
                        (f"api-key: {key}", key), (f"ACCESS KEY = {key}", key), ("the password: hunter2.", "hunter2")]:
        assert [text[s:e] for s, k, e in find_spans(text) if k == "secret"] == [value]
    assert find_spans("password: required, token: abc123") == []


def test_near_duplicates_by_brute_force(spark, odd):
    base = [f"t{i}" for i in range(120)]
    rows = [(100 + k, " ".join(base[:k] + ["changed"] + base[k + 1:])) for k in range(40)]
    rows += [(200, " ".join(base)), (201, " ".join(base)), (202, " ".join(base[:60])), (203, " ".join(base[:59]))]
    sets = {i: {tuple(t.split()[j:j + 3]) for j in range(len(t.split()) - 2)} for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words_per_shingle=3, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == label

    strange = near_duplicates(odd).collect()
    assert len(strange) == odd.count()
    assert {(r.doc_id, r.component_id, r.kept) for r in strange} == {
        (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (None, None, True), (5, 5, True), (6, 5, False),
        (7, 7, True), (8, 8, True)}
    assert near_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_among_texts_of_shared_passages(spark):
    # made-up texts, each of three of ten passages: all lists are long, and most of a list is unlike its hub
    passages = [" ".join(f"p{p}w{i}" for i in range(100)) for p in range(10)]
    choices = list(combinations(range(10), 3))
    rows = [(n, " ".join(passages[p] for p in choices[n % 120]) + f" end{n}") for n in range(1500)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words_per_shingle=3, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {n: n % 120 for n in range(1500)}


def test_connected_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 90: 80}


def test_repeated_lines_go_after_their_first_place(spark, odd):
    text = "a\nb\nc\nd"
    rows = [(1, f"x\n{text}"), (2, f"{text}\ny"), (3, "b\nc"), (4, f"{text}\n{text}"), (4, f"{text}\n{text}")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in found] == [(f"x\n{text}", 0), ("y", 4), ("b\nc", 0), ("", 8), ("", 8)]
    kept = drop_repeated_lines(odd)
    assert kept.columns == [*odd.columns, "lines_removed"]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(r.doc_id, r.text) for r in odd.collect()}
    assert drop_repeated_lines(odd.limit(0)).count() == 0


def test_licence_scan_ignores_case_punctuation_and_copyright_lines(spark, odd):
    mit = KNOWN_LICENSES["MIT"][1]
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(",", "")), (2, "code\nreleased under the MIT Licence!\n"),
            (3, mit + " and more")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == {(1, 0, "MIT"), (2, 2, "MIT")}
    assert scan_licenses(odd).count() == 0


def test_full_licences_with_and_without_title(spark):
    texts = common_licenses()
    gpl, bsd = texts["GPL-3.0"][1], texts["BSD-2-Clause"][0]
    rows = [(1, "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + KNOWN_LICENSES["MIT"][1]), (2, gpl),
            (3, gpl.split("\n\n", 1)[1]), (4, "Copyright 2020 A. Person\n" + bsd), (5, texts["Apache-2.0"][2]),
            (6, texts["MPL-2.0"][0]), (7, texts["LGPL-2.1"][0])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.license for r in scan_licenses(documents).where("line = 0").collect()}
    assert found == {1: "MIT", 2: "GPL-3.0", 3: "GPL-3.0", 4: "BSD-2-Clause", 5: "Apache-2.0", 6: "MPL-2.0", 7: "LGPL-2.1"}
    own = scan_licenses(spark.createDataFrame([(1, "Do as you like.")], "doc_id bigint, text string"),
                        known_licenses(spark, {"own": ["do as you like"]}))
    assert [r.license for r in own.where("line = 0").collect()] == ["own"]


def test_licences_are_found_at_any_line_width(spark):
    texts = common_licenses()
    known = {"MIT": KNOWN_LICENSES["MIT"][1], "ISC": KNOWN_LICENSES["ISC"][0], "BSD-3-Clause": texts["BSD-3-Clause"][0],
             "Apache-2.0": texts["Apache-2.0"][2], "GPL-3.0": texts["GPL-3.0"][1]}
    rows = []  # made-up notices above licences that are wrapped anew
    for name, text in known.items():
        for width in (60, 66, 72, 80, 100, 5000):
            wrapped = "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n"))
            rows += [(f"{name} {width} {n}", notice + wrapped) for n, notice in enumerate(
                # the GPL has a notice of its own
                ["", "Copyright (c) 2020 A. Person\n\n", "Copyright A. Person\nAll rights reserved.\n\n"][:1 if name == "GPL-3.0" else 3])]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).where("line = 0").collect()
    assert sorted(r.doc_id for r in found) == sorted(key for key, _ in rows)
    assert all(r.doc_id.split()[0] == r.license for r in found)


def test_lines_are_removed_again_in_a_second_pass(spark, odd):
    rows = [(1, "a\nb\nc", 7, "x", "y"), (2, "a\nb\nc\nd", None, "x", "y")]
    once = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string, lines_removed bigint, _starts string, _cut string"))
    assert once.columns == ["doc_id", "text", "_starts", "_cut", "lines_removed"]
    assert sorted((r.doc_id, r.text, r.lines_removed) for r in once.collect()) == [(1, "a\nb\nc", 0), (2, "d", 3)]
    assert sorted((r.doc_id, r.lines_removed) for r in drop_repeated_lines(once).collect()) == [(1, 0), (2, 0)]


def test_repeated_lines_by_brute_force(spark):
    draw = random.Random(4)
    rows = [(n, "\n".join(draw.choices("abc ", k=draw.randrange(9)))) for n in range(60)]
    seen, want = set(), {}
    for n, text in rows:
        lines = text.split("\n")
        cut = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if "".join(window).strip(" "):
                cut |= set(range(i, i + 3)) if window in seen else set()
                seen.add(window)
        want[n] = ("\n".join(line for i, line in enumerate(lines) if i not in cut), len(cut))
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: (r.text, r.lines_removed) for r in found.collect()} == want


def test_quality_is_learnt_from_long_texts_too(spark):
    # made-up texts: all good ones are long, all junk is short
    draw = random.Random(1)
    rows = [(n, " ".join(draw.choices(WORDS[:50], k=30_000 if n % 8 == 0 else 4_000)), 1) for n in range(40)]
    rows += [(n, "".join(draw.choices("#$%&/!?*+~", k=600)), 0) for n in range(40, 80)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scored = {r.doc_id: r.predicted for r in score_quality(labelled, fit_quality(labelled, labelled)).collect()}
    assert scored == {n: quality for n, _, quality in rows}


def test_order_fingerprints(spark, odd):
    words = [WORDS[i**3 % 397] for i in range(600)]
    moved = words[300:] + words[:300]
    rows = [(3, " ".join(words)), (2, " ".join(words)), (1, " ".join(reversed(words))), (0, " ".join(moved))]
    found = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[3].fingerprint == found[2].fingerprint and found[3].near_next == 1.0
    assert found[2].near_next < 0.2
    assert 0 < found[0].near_next < 0.95  # the same runs of words in another order
    strange = fingerprint_edits(odd).collect()
    assert len(strange) == odd.count() and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in strange)
    assert fingerprint_edits(odd.limit(0)).count() == 0


def test_leaks_are_found_through_edits(spark, odd):
    item = " ".join(WORDS[50:80])
    edited = " ".join(w if i % 7 else "other" for i, w in enumerate(item.split()))
    documents = spark.createDataFrame([(1, f"before {item.upper()}. after"), (2, f"before {edited} after"),
                                       (3, " ".join(reversed(item.split())))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {r.doc_id: r.score for r in find_benchmark_leaks(documents, benchmark).collect()}
    assert set(found) == {1, 2} and found[1] == 1.0 and 0.6 <= found[2] < 1
    assert find_benchmark_leaks(odd, benchmark).where("doc_id < 5 or doc_id > 6").count() == 0
    assert find_benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_leaks_of_shared_passages_short_and_unspaced_items(spark):
    passage = " ".join(WORDS[100:140])  # made-up items: one passage with five questions, short ones, one in Chinese
    items = [(n, f"{passage} question{n} asks this{n} or that{n}") for n in range(5)]
    items += [(10, "Who wrote the long poem?"), (11, "水在标准大气压下的沸点是多少摄氏度"), (12, "天空为什么是蓝色"), (13, "yes")]
    documents = [(1, f"before {passage} after"), (2, "They ask: who wrote the long poem"), (3, "who wrote the poem, yes"),
                 (4, "问题:水在标准大气压下的沸点是多少摄氏度?答案"), (5, "请问天空为什么是蓝色?"), (6, "天空是蓝色")]
    found = find_benchmark_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"),
                                 spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {*((1, n) for n in range(5)), (2, 10), (4, 11), (5, 12)}


def test_texts_with_letters_stay_when_no_language_is_labelled(spark, odd):
    documents = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, documents, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["4", "4", "5", "6", "8", "None"]


def test_class_model_counts_and_scores(spark, odd):
    model = fit_class_model(odd)
    found = score_texts(odd, model).collect()
    assert len(found) == odd.count()
    total = sum(len(tokens((r.text or "").encode())) for r in odd.collect())
    assert {r.train_tokens for r in found} == {total} and all(r.n_known == r.n_tokens for r in found)
    assert {r.n_tokens for r in found if r.doc_id in (1, 2, 3)} == {1}
    assert score_texts(odd.limit(0), model).count() == 0


def test_class_model_scores_stay_with_their_documents(spark):
    draw = random.Random(3)
    rows = [(f"d{n}", " ".join(draw.choices(WORDS, k=n % 50))) for n in range(200)]
    documents = spark.createDataFrame([*rows, rows[7]], "name string, body string")
    model = fit_class_model(documents.where("name < 'd5'"), "body")
    counts = Counter(token for name, text in [*rows, rows[7]] if name < "d5" for token in tokens(text.encode()))
    total = sum(counts.values())
    want = {name: sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text.encode())) for name, text in rows}
    plain = score_texts(documents, model, "name", "body").collect()
    shuffled = score_texts(documents.repartition(7), model, "name", "body").collect()
    assert len(plain) == len(shuffled) == 201
    assert all(math.isclose(r.base_score, want[r.name], rel_tol=1e-9) for r in plain + shuffled)
    scores = {r.name: r.score for r in plain}
    assert all(math.isclose(r.score, scores[r.name], rel_tol=1e-9) for r in shuffled)


def test_held_out_languages_quality_and_probability(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(documents.where(held_out), language_profiles(documents.where(~held_out)))
    right = found.join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    labelled = documents.join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
    scored = score_quality(labelled.where(held_out), fit_quality(*[labelled.where(~held_out)] * 2)).join(labelled, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    probable = score_texts(documents.where(held_out), fit_class_model(documents.where(~held_out)))
    assert probable.agg(F.avg((F.col("score") > F.col("base_score")).cast("int"))).first()[0] > 0.9


def test_classifiers_take_odd_rows(odd):
    found = {(r.doc_id, r.lang_pred) for r in identify_languages(odd, language_profiles(odd)).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (7, "und"), (8, "nl")} <= found
    assert {r.lang_pred for r in identify_languages(odd, language_profiles(odd.limit(0))).collect()} == {"und"}
    model = fit_quality(odd, odd.withColumn("quality", F.lit(1)))
    assert all(r.score > 0.7 for r in score_quality(odd, model).collect())
