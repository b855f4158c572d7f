"""From raw documents to a training mix.

    run(spark, base_dir)

takes the folder's `documents` through five stages. Each one works on all that
the stage before kept, and its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm import decontaminate, line_dedup, mixing, near_dedup, toxicity
from venuescope.llm.jobs import TOXIC, table
from venuescope.llm.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents whose expected toxicity grade is too high."""
    grades = table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, grades))
    return scored.filter(F.col("severity") < TOXIC).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without boilerplate lines, and without documents that had nothing else."""
    left = line_dedup.drop_boilerplate_lines(docs).filter((F.col("n_dropped") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    found = decontaminate.find_leaks(docs, table(spark, base_dir, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, "corpus")
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = ws.table(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
