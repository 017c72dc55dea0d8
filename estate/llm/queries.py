"""The corpus operators applied to stored tables: functions of (spark, root), where `root` holds `<table>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm import bpe, exact, infill, language, lines, mixing, nearest, simhash, substrings, toxicity, urls, warc
from estate.llm.common import fold, table
from estate.session import work_dir

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = [
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
]
RANKS = "byte_bpe_50k.tiktoken"


def ranks_path(folder: str | None = None) -> str:
    """The rank file in `folder`, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """A model of the labels, a fifth of the documents held out."""
    docs = table(spark, root, "documents", "doc_id", "text").filter(fold("doc_id", 5) != 0)
    return toxicity.fit(docs, table(spark, root, "labels", "doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic: doc_id, held_out, score, predicted."""
    scored = toxicity.scored(table(spark, root, "documents", "doc_id", "text"), toxicity_model(spark, root))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes: doc_id, size, source_size, target, taken, copies."""
    mix = mixing.mix(table(spark, root, "documents", "doc_id", "text", "source"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at most 2 bits apart: doc_id, fingerprint, component_id."""
    found = simhash.groups(table(spark, root, "documents", "doc_id", "text"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    folder = work_dir(spark, "warc")
    warc.write(table(spark, root, "pages", "page_id", "url", "html"), folder)
    return warc.read(spark, folder).select(
        warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to").alias("refers_to"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts and the one that stays: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact.groups(table(spark, root, "documents", "doc_id", "text"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of them: doc_id, held_out, lang_pred, score."""
    docs = table(spark, root, "documents", "doc_id", "text", "lang")
    filters = language.fit(docs.filter(F.coalesce(fold("doc_id", 3) != 1, F.lit(True))))
    found = language.identified(docs, filters)
    return found.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rules allow or block each page's url: page_id, host, path, rule, verdict."""
    return urls.judge(table(spark, root, "pages", "page_id", "url"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products for every twentieth embedding, in units of 1/64: query_id, rank, vec_id, score."""
    infinite = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table(spark, root, "embeddings", "vec_id", "embedding").filter(~F.exists("embedding", infinite))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return nearest.top(vectors, vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"), k=20)


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one: doc_id, text, n_lines left."""
    out = lines.deduplicated(table(spark, root, "documents", "doc_id", "text"))
    return out.withColumn("n_lines", F.size(F.split("text", "\n")))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document with digests of its ids, of the characters where they begin and of the bytes they decode to."""
    path = ranks_path()
    decoded = bpe.decode(bpe.encode(table(spark, root, "documents", "doc_id", "text"), path), path)
    digest = lambda numbers: F.sha2(F.array_join(F.col(numbers).cast("array<string>"), " "), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"), F.xxhash64("starts").alias("starts_xxh64"))


def infilled(spark: SparkSession, root: str) -> DataFrame:
    """Half of the documents rearranged for fill-in-the-middle training, as digests of each output and of the text restored from it."""
    return infill.digests(infill.pieces(table(spark, root, "documents", "doc_id", "text")))


def without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each document without strings of 50 bytes that an earlier one holds: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    cut = substrings.without_repeats(table(spark, root, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
