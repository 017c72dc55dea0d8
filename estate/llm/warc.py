r"""Writing web pages to WARC archives and reading archives of any size back in parallel.

Archives are uncompressed.  Spark's text sink writes them: a row is one record
and the line separator its closing CRLF CRLF.  To read, the text source cuts
the files at every `CRLF CRLF WARC/1.`, in as many tasks as there are blocks.
Such a place may be a record's beginning or just bytes of a payload, which a
task cannot tell.  So each task emits, for every candidate, the offset where
the candidate's own length says that the next record begins.  Pointer jumping
from the start of each file follows these links, first inside each block, then
from block to block in a logarithmic number of steps, and only the candidates
that it reaches are records.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate.llm.common import kept
from estate.operators.lookup import small

VERSION, END = "WARC/1.", "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_KEY = ["file", "block"]


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits are four digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _size(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def write(pages: DataFrame, path: str, least: int = 0) -> None:
    """Writes one record per row of `pages` (page_id, url, html) to archive files in the new folder `path`.

    Of rows with equal payloads of `least` bytes or more, those with the
    smallest page_id are responses.  The others are revisits, which carry the
    response's HTTP header and id but not the payload.  NULL html is an empty
    payload.
    """
    payload = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("content", F.sha2("payload", 256))
    firsts = rows.groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    # only contents that repeat are looked up, so payloads stay where they are unless very many of those do
    firsts = small(kept(firsts.select("content", "first", F.lit(True).alias("repeats"))))
    rows = rows.join(firsts, "content", "left").withColumn("first", F.when(F.col("repeats"), F.col("first")).otherwise(F.col("page_id")))
    revisit = (_size(F.col("payload")) >= least) & ~F.col("page_id").eqNullSafe(F.col("first"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    _size(F.col("payload")).cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(f"{VERSION}1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"), F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), sha1_base32(F.col("payload")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name("first"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), _size(block).cast("string"),
        F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Files read inside are split alike each time, even if executors come or go in between."""
    setting = "spark.sql.files.minPartitionNum"
    usual = spark.conf.get(setting, None)
    spark.conf.set(setting, usual or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(setting) if usual is None else spark.conf.set(setting, usual)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the places where a record may begin, numbered in file order within its block."""
    found = spark.read.option("lineSep", END + VERSION).text(path)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("number"), "value")


def _field(head: Column, name: str) -> Column:
    """A header field's value; NULL if there is none."""
    value = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _candidates(segments: DataFrame) -> DataFrame:
    """Header fields and lengths of each segment taken as a record; `payload` columns hold where it is whole."""
    head = F.substring_index("value", END, 1)
    body = F.substr(F.col("value").cast("binary"), F.col("head_size") + 1, F.col("length"))
    http = F.when(_field(F.col("head"), "Content-Type").contains("msgtype=response"),
                  F.substring_index(F.col("body").cast("string"), END, 1))
    rows = segments.withColumn("head", F.concat(F.lit("\r\n"), head))
    rows = rows.withColumns({"head_size": (_size(head) + len(END)).cast("int"),
                             "length": _field(F.col("head"), "Content-Length").cast("int")})
    rows = rows.withColumn("body", body).withColumn("http", F.concat(F.lit("\r\n"), http))
    rows = rows.withColumn("payload", F.when(F.col("http").isNull(), F.col("body")).otherwise(
        F.substr("body", (_size(F.col("http")) - 2 + len(END) + 1).cast("int"))))
    return rows.select(
        *_KEY, "number", _size(F.col("value")).alias("size"), "head_size", "length",
        (F.col("head_size") + F.col("length") <= _size(F.col("value"))).alias("whole"),
        _field(F.col("head"), "WARC-Record-ID").alias("record_id"), _field(F.col("head"), "WARC-Type").alias("record_type"),
        _field(F.col("head"), "WARC-Refers-To").alias("refers_to"), _field(F.col("head"), "WARC-Target-URI").alias("url"),
        F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        _field(F.col("http"), "Content-Length").cast("long").alias("stated_bytes"),
        _size(F.col("payload")).alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"))


def _located(rows: DataFrame) -> DataFrame:
    """`rows` with `start`, the offset in the file of the candidate record, and `next`, where the following one should be."""
    each = F.col("size") + len(END + VERSION)
    inside = Window.partitionBy(*_KEY).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*_KEY).agg(F.sum(each).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*_KEY, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    at = F.col("base") + F.coalesce(F.sum(each).over(inside), F.lit(0))
    # the separator took `WARC/1.` from every segment but the one at the beginning of the file
    begun = F.when(F.col("at") == 0, 0).otherwise(F.col("at") - len(VERSION))
    return (rows.join(blocks, _KEY).withColumn("at", at).withColumn("start", begun)
            .withColumn("next", F.col("at") + F.col("head_size") + F.col("length") + len(END)))


def _inner_links(links: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The candidates of one block in order, and the position of each one's successor; itself if that is elsewhere."""
    links = links.sort_values("start")
    starts, nexts = links["start"].to_numpy(), links["next"].to_numpy()
    to = np.minimum(np.searchsorted(starts, nexts), len(starts) - 1)
    return links, np.where(starts[to] == nexts, to, np.arange(len(starts)))


def _leave(links: pd.DataFrame) -> pd.DataFrame:
    """Where the chain that begins at each candidate leaves the block."""
    links, to = _inner_links(links)
    while (to != to[to]).any():
        to = to[to]
    return pd.DataFrame({"file": links["file"], "start": links["start"], "exit": links["next"].to_numpy()[to]})


def _reach(links: pd.DataFrame) -> pd.DataFrame:
    """The candidates on a chain from one that is marked as entered."""
    links, to = _inner_links(links)
    on = links["entered"].to_numpy(bool).copy()
    while True:
        on[to[on]] = True
        if (to == to[to]).all():
            return links.loc[on, ["file", "start"]]
        to = to[to]


def _records(candidates: DataFrame) -> DataFrame:
    """The candidates that can be reached from the beginning of their file."""
    links = candidates.select(*_KEY, "start", "next")
    hops = links.groupBy(*_KEY).applyInPandas(_leave, "file string, start long, exit long")
    entries = kept(hops.select("file", F.col("exit").alias("start")).union(links.select("file", F.lit(0).cast("long"))).distinct())
    hops = kept(hops.join(entries, ["file", "start"]))
    entered, count = kept(hops.filter("start = 0").select("file", "start")), -1
    while count != (count := entered.count()):
        further = entered.join(hops, ["file", "start"]).select("file", F.col("exit").alias("start"))
        entered = kept(entered.union(further).distinct())
        then = hops.select("file", F.col("start").alias("exit"), F.col("exit").alias("beyond"))
        hops = kept(hops.join(then, ["file", "exit"], "left").select("file", "start", F.coalesce("beyond", "exit").alias("exit")))
    marked = links.join(entered.withColumn("entered", F.lit(True)), ["file", "start"], "left").fillna(False, "entered")
    reached = marked.groupBy(*_KEY).applyInPandas(_reach, "file string, start long")
    return candidates.join(reached, ["file", "start"])


def _joined(segments: DataFrame, places: DataFrame, broken: DataFrame) -> DataFrame:
    """The records whose payload was cut at what looked like a beginning, read again from their segments put together."""
    spans = broken.select("file", "start", "next")
    # only the blocks that a record touches can hold its segments
    blocks = places.groupBy(*_KEY).agg(F.min("at").alias("low"), F.max("at").alias("high"))
    touched = spans.join(blocks, "file").filter("low < next and high >= start").drop("low", "high")
    inside = (places.select(*_KEY, "number", "at").join(touched, _KEY).filter("at >= start and at < next")
              .join(segments, [*_KEY, "number"]))
    parts = F.array_sort(F.collect_list(F.struct("at", "value")))
    whole = inside.groupBy("file", "start", "next").agg(F.array_join(parts["value"], END + VERSION).alias("value"))
    read_again = _candidates(whole.select("file", F.lit(0).alias("block"), F.col("start").alias("number"), "value"))
    return read_again.select("file", F.col("number").alias("start"), "payload_bytes", "payload_digest")


def read(spark: SparkSession, path: str) -> DataFrame:
    """(file, start, record_id, record_type, refers_to, url, payload_bytes, payload_digest) of every record below `path`.

    Size and SHA-1 digest are computed from the payload that was read; of a
    revisit they are those that its headers state for the full payload.
    """
    with _same_splits(spark):
        segments = _segments(spark, path)
        places = kept(_located(kept(_candidates(segments))))
        records = kept(_records(places.filter("next is not null")))
        broken = records.filter("not whole")
        cut = broken.count()
        if cut:
            whole = kept(_joined(segments, places, broken))
            if whole.count() != cut:
                raise RuntimeError(f"archives below {path} changed while they were read")
            records = records.filter("whole").unionByName(
                broken.drop("payload_bytes", "payload_digest").join(whole, ["file", "start"]))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "file", "start", "record_id", "record_type", "refers_to", "url",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"))


def page_id(name: str) -> Column:
    """The page_id in a record's id."""
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
