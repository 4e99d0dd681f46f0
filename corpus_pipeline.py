"""From stored documents to training tokens: five stages, each on what the one before kept.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again
for the next. All but the last return the columns of documents.

Run it with ``run(spark, folder)``; the result holds the tokens of the documents that were kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caleta.llm.decontamination import find_benchmark_leaks
from caleta.llm.language_id import UNDETERMINED, identified_language, language_profiles
from caleta.llm.line_dedup import drop_repeated_lines
from caleta.llm.near_duplicates import near_duplicates
from caleta.llm.queries import tokenizer_model
from caleta.llm.sentencepiece import encode_documents
from caleta.operators.joins import checked_broadcast
from caleta.session import run_folder
from caleta.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told. Null texts and texts without a letter go.

    If no document has a language to learn from, every text with a letter stays.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identified_language(F.col("text"), profiles)["lang"] != UNDETERMINED)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing else go."""
    cut = drop_repeated_lines(docs)
    return cut.where("lines_removed = 0 or trim(text) != ''") \
        .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                    .cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; documents without an id stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return _without(docs, dropped)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, leaks.select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(docs, tokenizer_model())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but those whose id is in ``dropped``, which is sent to all tasks if it is small."""
    side, _ = checked_broadcast(dropped)
    return docs.join(side, "doc_id", "left_anti")


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is kept in the shared folder of the session."""
    target = run_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
