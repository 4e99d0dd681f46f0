"""Each operator applied to a whole stored table: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caleta.llm.class_lm import fit_class_model, score_texts
from caleta.llm.decontamination import find_benchmark_leaks
from caleta.llm.language_id import identify_languages, language_profiles
from caleta.llm.licenses import scan_licenses
from caleta.llm.line_dedup import drop_repeated_lines
from caleta.llm.near_duplicates import near_duplicates
from caleta.llm.order_minhash import fingerprint_edits
from caleta.llm.personal_data import find_personal_data
from caleta.llm.quality import fit_quality, score_quality
from caleta.llm.sentencepiece import encode_documents
from caleta.llm.token_counts import count_tokens
from caleta.sources.tables import read_table

TOKENIZER_FILE, COUNTED_TOKENIZER_FILE = "piece_bpe_32k.model", "byte_bpe_50k.json"


def fold(folds: int) -> Column:
    """The fold a document is in, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_model(path: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """A tokenizer file, by default the SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, for training, with a check that they decode to the text."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_model())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to judge the scores by."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(4) != 2).select("doc_id", "quality")
    model = fit_quality(documents, labels)
    return score_quality(documents, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, copied or edited, so that they can be left out of training."""
    return find_benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class-based model; a tenth of the documents is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(documents, fit_class_model(documents.where(fold(10) != 0))).select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their runs of three words."""
    return near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3, percent=85)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited version of it."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences among whole documents and their lines."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from the profiles."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents, language_profiles(documents.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_model(name=COUNTED_TOKENIZER_FILE))
