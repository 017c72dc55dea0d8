"""Allow and block lists for URLs, decided by a Bloom filter cascade.

The first filter of a cascade holds the listed keys.  The second holds the keys
of the corpus that the first reports by mistake, the third the listed keys that
the second reports by mistake, and so on until no mistake is left.  As every
key that can be asked for took part, the answers are exact, and a scan of any
number of pages needs no join.  The first filter is sized for about as many
mistakes as there are listed keys, so the cascade grows with the list and only
with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate.llm.common import kept


class Rule(NamedTuple):
    verdict: str  # allow or block
    prefix: str  # host and beginning of the path, such as example.org/en/


class Level(NamedTuple):
    words: DataFrame  # one row with the filter's bits in an array of 64-bit words
    bits: int
    hashes: int


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _positions(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _level(keys: DataFrame, number: int, count: int, chance: float) -> Level:
    """A Bloom filter of `keys` that reports other keys with probability `chance`."""
    hashes = max(1, math.ceil(-math.log2(chance)))
    bits = 64 * math.ceil(max(1, count) * hashes / math.log(2) / 64)
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), number, bits, hashes))).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("word"))
    every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "place").join(words, "place", "left")
    row = every.agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("word", F.lit(0)).alias("word")))).alias("all"))
    return Level(kept(row.select(F.col("all.word").alias("words"))), bits, hashes)


def _reports(level: Level, number: int, key: Column) -> Column:
    words, found = level.words.scalar(), F.lit(True)
    for at in _positions(key, number, level.bits, level.hashes):
        word = F.get(words, F.floor(at / 64).cast("int"))
        found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
    return found


def cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell which keys of `universe` are in `listed`; both have one column `key`."""
    inside, outside, levels = kept(listed.distinct()), universe, []
    size, others = inside.count(), universe.count()
    while size:
        number = len(levels)
        # half of the mistakes of later filters go on to the next
        chance = min(0.5, 0.7 * size / max(1, others)) if not levels else 0.5
        levels.append(_level(inside, number, size, chance))
        wrong = outside.filter(_reports(levels[-1], number, F.col("key"))).distinct()
        wrong = kept(wrong.join(inside, "key", "left_anti"))  # the listed keys themselves are no mistakes
        inside, outside = wrong, inside
        size, others = wrong.count(), size
    return levels


def contains(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed: the first filter without it decides, else the last."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        answer = F.when(_reports(levels[number], number, key), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def judge(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of `pages`.

    A rule fits its host and all subdomains if the path begins with the rule's.
    The longest fitting rule decides; `rule` is NULL and the verdict `default`
    where none fits, as for NULL urls and those without `://`.  If a prefix is
    listed twice, block wins.
    """
    spark = pages.sparkSession
    listed = {r.prefix: r.verdict for r in sorted(rules)}
    parsed = pages.select("page_id", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
                          F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"))
    if not listed:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # a url can only fit a rule with as many host labels and path characters as one of its own keys
    shapes = sorted({(p.split("/", 1)[0].count(".") + 1, len(p) - p.index("/")) for p in listed})
    keys = F.array(*[F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
                     for labels, length in shapes])
    parsed = parsed.withColumn("keys", keys)
    table = spark.createDataFrame(list(listed.items()), "key string, verdict string")
    known = cascade(table.select("key"), parsed.select(F.explode("keys").alias("key")))
    blocked = cascade(table.filter("verdict = 'block'").select("key"), table.select("key"))
    fitting = [F.when(contains(known, F.col("keys")[i]), F.struct(F.length(F.col("keys")[i]).alias("length"),
                                                                  F.col("keys")[i].alias("key"))) for i in range(len(shapes))]
    longest = F.array_max(F.array(*fitting))["key"]
    verdict = (F.when(F.col("rule").isNull(), default).when(contains(blocked, F.col("rule")), "block").otherwise("allow"))
    return parsed.withColumn("rule", longest).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
