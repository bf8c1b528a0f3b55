"""Corpus pipeline: from raw documents to packed training sequences in five stages.

Each stage takes the documents that the one before kept, as written Parquet,
and returns those it keeps with their own columns; the last returns the places
of their tokens in sequences. Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.llm.decontamination import find_items
from pageledger.llm.jobs import documents, tokenizer_file
from pageledger.llm.language import FLAT_BITS, UNDETERMINED, identify, train
from pageledger.llm.near_duplicates import near_duplicate_groups
from pageledger.llm.packing import pack
from pageledger.llm.repeated_lines import drop_repeated_lines
from pageledger.llm.staging import staged

LEAST_ITEM_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that no language's model codes better than a flat code."""
    found = docs.select(F.struct("*").alias("row"), identify(train(docs), docs)("text").alias("found"))
    known = (F.col("found.lang") != UNDETERMINED) & (F.col("found.bits_per_byte") < FLAT_BITS)
    return found.where(known).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier ones; drop documents of which nothing is left."""
    cut = drop_repeated_lines(docs).where(F.trim(F.translate("text", "\n", " ")) != "")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of its rows if they repeat with the same text.

    Documents with a null id are dropped: this stage and the next tell documents apart by their ids.
    """
    first = near_duplicate_groups(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark with at least ``LEAST_ITEM_WORDS`` words.

    Shorter items ("yes", "New York") occur in any text, so they say nothing about leaks.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_items(docs, items, least_words=LEAST_ITEM_WORDS).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining documents in training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
