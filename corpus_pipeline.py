"""Prepares the documents table for training, from raw texts to packed sequences.

Each stage takes the documents that the one before it kept, and all but the last return
them with the same columns. ``run`` stores every stage's result in the shared folder, so
a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.decontaminate import find_leaks
from newsflow.llm.language import UNKNOWN, identify_languages, learn_languages
from newsflow.llm.near import near_duplicates
from newsflow.llm.packing import pack_documents
from newsflow.llm.repeats import remove_repeats
from newsflow.llm.storage import stored
from newsflow.llm.tokens import tokenizer_file

LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those that no learned language explains better than all others together.

    Where a document has no language yet, the predicted one is filled in. If no document has
    one, there is nothing to learn from, and only texts without letters go.
    """
    model = learn_languages(docs)
    if not model["languages"]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return (found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates (five words, 80 %) the document with the smallest id stays."""
    copies = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; documents with nothing left go."""
    cut = remove_repeats(docs)
    return (cut.filter("n_removed = 0 or n_removed < n_words")
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage like a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
