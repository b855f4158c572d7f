"""The operators applied to a folder of tables.

Every function takes (spark, base_dir) and returns a DataFrame over the whole
table that it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm import decontaminate, licenses, line_dedup, mixing, near_dedup, quality, resample, rules, toxicity, urls, warc
from venuescope.session import scratch_path

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]

#: Expected severity from which a document counts as toxic.
TOXIC = 0.5
#: Least probability of a document that counts as good.
GOOD = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 % or more."""
    return near_dedup.near_duplicates(table(spark, base_dir, "documents"), width=2)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block for every crawled page, by rule or by its spelling."""
    return urls.filter_urls(table(spark, base_dir, "pages"), URL_RULES)


def boilerplate_free_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that many pages of their source share."""
    return line_dedup.drop_boilerplate_lines(table(spark, base_dir, "documents")).select("doc_id", "source", "n_lines", "n_dropped", "text")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    docs = table(spark, base_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    mixed, _ = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.distance")


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.OrdinalModel:
    grades = table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_toxicity(table(spark, base_dir, "documents"), grades)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, base_dir))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC).alias("toxic"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is good. A fifth of the labels, by document
    id, is held out from training to measure the classifier."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, table(spark, base_dir, "labels").filter(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that pass the plain limits and resemble their own kind."""
    return rules.quality_rules(table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that documents name or declare."""
    return licenses.scan_licenses(table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "license.*")


def page_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives every crawled page and lists the captures found in the archives."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, base_dir, "pages"), path)
    return warc.capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset"
    )


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draws a quarter of the documents, those most like the benchmark's texts."""
    return resample.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
