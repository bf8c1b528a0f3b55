"""Named corpus jobs: ``(spark, tables_dir) -> DataFrame``, over whole tables.

``tables_dir`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ...),
``benchmark.parquet`` (``item_id``, ``text``), ``pages.parquet``
(``page_id``, ``url``, ``html``) and ``embeddings.parquet`` (``vec_id``,
``embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.llm.decontamination import find_items
from pageledger.llm.language import identify, train
from pageledger.llm.licences import known_digests, scan_licences
from pageledger.llm.main_text import extract_main_text
from pageledger.llm.near_duplicates import near_duplicate_groups
from pageledger.llm.packing import pack
from pageledger.llm.personal_data import joined, personal_data
from pageledger.llm.repeated_lines import drop_repeated_lines
from pageledger.llm.repeated_passages import drop_repeated_passages
from pageledger.llm.staging import staged
from pageledger.llm.url_filter import judge_urls
from pageledger.llm.whitening import fit_whitening, identity_error, is_finite_vector, scores

# Hosts and folders with their verdicts; the longest that fits a URL counts.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id: a third of them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in documents, with few edits allowed."""
    return find_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, tables_dir)
    held_out = is_held_out(F.col("doc_id"))
    found = identify(train(docs.where(~held_out)), docs)("text")
    rows = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the rule-based spans, and all spans."""
    found = documents(spark, tables_dir).select("doc_id", personal_data("text").alias("found"))
    base = F.col("found.base")
    kinds = F.transform(base, lambda span: span["kind"])
    counts = {f"n_{kind}": F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long") for kind in ("email", "ip", "card", "phone")}
    rows = found.withColumns(counts).withColumns({"base_sha256": F.sha2(joined(base), 256), "spans": joined(F.col("found.all"))})
    return rows.drop("found")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that documents consist of or name in a line."""
    return scan_licences(documents(spark, tables_dir), known_digests(spark))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every web page."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack(documents(spark, tables_dir), tokenizer_file())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicate_groups(documents(spark, tables_dir))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return drop_repeated_lines(documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every embedding on the eight strongest components, scaled to unit variance.

    Entries count in steps of 1/1024, so means and distances from them are exact.
    ``deviation`` is the squared distance from the mean times the squared number
    of vectors; it is null where it exceeds a long, which takes about a million vectors.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(is_finite_vector(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    vectors = staged(rows.select("vec_id", steps.alias("vector")), "vectors")
    fitted = fit_whitening(vectors, "vector")
    error = identity_error(vectors, "vector", fitted)
    sums = F.array(*(F.lit(total) for total in fitted.sums)).cast("array<long>")
    distances = F.zip_with("vector", sums, lambda x, total: (x * fitted.count - total).cast("decimal(19,0)"))
    squares = F.aggregate(distances, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*(F.lit(float(e / fitted.total_variance)) for e in fitted.variances)).cast("array<double>")
    scored = vectors.select("vec_id", squares.try_cast("long").alias("deviation"), scores(fitted)(F.col("vector")).alias("scores"))
    return scored.select("vec_id", "deviation", F.posexplode("scores").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those in passages that occur earlier, and a digest of the text that is left."""
    kept = drop_repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
