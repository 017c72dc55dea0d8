"""From raw documents to tokens: a corpus pipeline whose stages are stored in between.

`run(spark, root)` reads `<root>/documents.parquet`, applies the stages in
order and returns the last one's result.  Each stage is a function of
(spark, docs, root) and works on all rows that the stage before it kept.  Its
result is written to the shared checkpoint folder and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm import bpe, lines, mixing, simhash, toxicity
from estate.llm.common import short_batches
from estate.llm.queries import SOURCE_WEIGHTS, ranks_path, toxicity_model
from estate.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.clean(docs, toxicity_model(spark, root))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that match an earlier line of the corpus."""
    return lines.deduplicated(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.representatives(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mixed(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document and the text that they decode to: doc_id, n_tokens, ids, starts (character offsets), text."""
    path = ranks_path()
    decoded = bpe.decode(bpe.encode(docs, path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "starts", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs, folder = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"), work_dir(spark, "pipeline")
    for name, stage in STAGES:
        with short_batches(spark):
            stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
