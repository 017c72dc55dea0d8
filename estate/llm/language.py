"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams typical of it.  The filters
are stored sliced: for every 64 languages one bit mask per filter position.  Looking up
an n-gram's positions and combining their masks with AND returns all languages
that contain it at once.  A text's n-grams are counted per language, the hits
that the filter gives by chance are taken off, and the language that contains
the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.llm import words
from estate.llm.common import kept, slices, sums

POSITIONS = 1 << 20
HASHES = 2
SIZES = (1, 2, 3, 4)
# The training sample: at most this many texts of each language, of at most this many characters each.
MAX_DOCUMENTS = 2_000
MAX_CHARS = 20_000
# An n-gram is typical of a language if it makes up at least this share of the language's n-grams...
LEAST_SHARE = 2e-6
# ...and its share there is at least this fraction of its share in the language that uses it most.
LEAST_FRACTION = 0.25
MASK = 64  # languages in a mask


class Filters(NamedTuple):
    languages: list[str]
    masks: np.ndarray  # (mask, position) table: bit b of mask m is set if language 64 m + b has the position
    chance: np.ndarray  # share of absent n-grams that the filter of each language reports by mistake


def _positions(hashes: np.ndarray) -> list[np.ndarray]:
    """Filter positions of each n-gram, from separate bits of its hash."""
    return [((hashes >> np.uint64(20 * k)) % np.uint64(POSITIONS)).astype(np.int64) for k in range(HASHES)]


def counted(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often the texts of each language hold each n-gram, by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                split = words.split(batch.column("text").filter(pc.equal(langs, lang)))
                owner, hashes = words.ngrams(words.letters(split.distinct), SIZES)
                gram, inverse = np.unique(hashes, return_inverse=True)
                n = np.bincount(inverse, np.bincount(split.codes, minlength=len(split.distinct))[owner]).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)],
                                      names=["lang", "gram", "n"])

    found = docs.select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_chars: int = MAX_CHARS) -> Filters:
    """Filters of the languages named in `lang`, from a sample of whole texts that is the same in every run.

    Rows with a NULL text or lang are not used.
    """
    known = docs.select("text", "lang").filter(F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    totals = known.groupBy("lang").count().orderBy("lang").collect()
    # by hash, so that sources and times are mixed; at most two in a thousand over the limit on average
    share = F.create_map(*[F.lit(x) for t in totals for x in (t["lang"], max_documents / t["count"])]) if totals else None
    sample = known if share is None else known.filter(
        (F.xxhash64("text", F.lit("sample")) / 2.0 ** 64 + 0.5) < F.element_at(share, F.col("lang")))
    grams = kept(counted(sample))
    sizes = {r["lang"]: r["n"] for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(sizes)
    masks = np.zeros((-(-len(languages) // MASK), POSITIONS), np.uint64)
    if languages:
        total = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
        rated = grams.withColumn("share", F.col("n") / total).filter(F.col("share") >= LEAST_SHARE)
        most = rated.groupBy("gram").agg(F.max("share").alias("most"))
        # at most 1 / LEAST_SHARE n-grams of a language can have that share, so the filters have a bounded size
        typical = kept(rated.join(most, "gram").filter(F.col("share") >= LEAST_FRACTION * F.col("most")).select("lang", "gram"))
        for i, lang in enumerate(languages):  # one by one, so memory does not grow with their number
            rows = typical.filter(F.col("lang") == lang).select("gram").toPandas()
            for at in _positions(rows["gram"].to_numpy(np.int64).view(np.uint64)):
                masks[i // MASK, at] |= np.uint64(1 << i % MASK)
    full = [float(np.mean((masks[i // MASK] >> np.uint64(i % MASK)) & np.uint64(1))) for i in range(len(languages))]
    return Filters(languages, masks, np.array(full) ** HASHES)


def shares(texts: pa.Array, filters: Filters) -> np.ndarray:
    """(text, language) table: estimated share of the text's n-grams that the language has, from 0 to 1."""
    split = words.split(texts)
    owner, hashes = words.ngrams(words.letters(split.distinct), SIZES)
    masks = np.bitwise_and.reduce([filters.masks[:, at] for at in _positions(hashes)])
    grams = np.bincount(owner, minlength=len(split.distinct))
    total = np.maximum(sums(grams[split.codes], split.starts), 1)
    out = np.zeros((len(texts), len(filters.languages)))
    for i, chance in enumerate(filters.chance):
        hits = np.bincount(owner, (masks[i // MASK] >> np.uint64(i % MASK)) & np.uint64(1), len(split.distinct)).astype(np.int64)
        out[:, i] = (sums(hits[split.codes], split.starts) / total - chance) / max(1 - chance, 1e-9)
    return np.clip(out, 0, 1)


def identified(docs: DataFrame, filters: Filters) -> DataFrame:
    """(doc_id, lang_pred, score) of every row.

    `score` is the winner's part of all languages' shares.  Texts that are
    NULL or have no letter are `und` with score 0; a tie, also one where no
    language has any n-gram, goes to the first language in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        for batch in slices(batches, "text"):
            table = shares(batch.column("text"), shared.value)
            there = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            there = there & (len(names) > 1)
            best = np.where(there, table.argmax(1) if len(names) > 1 else 0, len(names) - 1)
            top = table.max(1, initial=0)
            score = np.where(there, top / np.maximum(table.sum(1), 1e-12), 0.0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
