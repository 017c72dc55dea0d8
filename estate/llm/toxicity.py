"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams and of the whole
word, a text the mean of its words, and a softmax layer turns that mean into
two class probabilities.  Vectors and layer are trained together.  A
misspelled insult shares most n-grams, and so most of its vector, with the
spelling that was seen in training.

As everything up to the softmax is linear, a trained model folds into one
number per n-gram bucket.  That table has a fixed size and goes to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.llm import words
from estate.llm.common import slices

BUCKETS = 1 << 20
SIZES = (3, 4, 5, 6)
DIMENSIONS = 8
SUBWORDS = 10_000  # those that differ most between the labels are learned, the others stay zero
EPOCHS = 200
RATE = 0.05
DECAY = 1e-4
SCALE = 100.0  # a text's mean is small where few of its words matter; this keeps steps on the vectors even
POWER = 0.5  # a word that a text repeats n times weighs n ** POWER
# The training sample: at most this many labelled texts, of at most this many characters each.
MAX_DOCUMENTS = 4_000
MAX_CHARS = 20_000
SLICE_BYTES = 2 << 20  # text scored at once; the arrays of its words take many times as much
PART = 64  # texts whose subwords are held at once while the sample is read
WORDS_AT_ONCE = 8_192  # distinct words whose subwords are held at once while texts are scored


class Model(NamedTuple):
    weight: np.ndarray  # log-odds of each bucket
    bias: float


def _features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, bucket, share): the subwords of each distinct word, their shares adding up to 1."""
    plain = words.letters(distinct)
    owner, hashes = words.ngrams(plain, SIZES)
    whole = np.array([hash_word(w) for w in plain.to_pylist()], np.uint64)
    owner = np.concatenate([owner, np.arange(len(whole))])
    buckets = (np.concatenate([hashes, whole]) % np.uint64(BUCKETS)).astype(np.int64)
    return owner, buckets, (1 / np.bincount(owner, minlength=len(whole)))[owner].astype(np.float32)


def hash_word(word: str) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(word)


def _weights(split: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, weight) of the distinct words of each text, the weights of a text adding up to 1."""
    lengths = np.diff(split.starts)
    pair, count = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(split.distinct) + split.codes, return_counts=True)
    doc, code = np.divmod(pair, max(1, len(split.distinct)))
    weight = count ** POWER
    return doc, code, weight / np.bincount(doc, weight, len(lengths))[doc]


def _bags(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, bucket, value): the share of each subword in the mean of each text, for some texts at a time."""
    for i in range(0, len(texts), PART):
        part = words.split(pa.array(texts[i:i + PART], pa.string()))
        doc, code, weight = _weights(part)
        word, bucket, share = _features(part.distinct)
        order = np.argsort(word, kind="stable")
        first = np.searchsorted(word[order], np.arange(len(part.distinct) + 1))
        size = np.diff(first)[code]
        at = order[np.repeat(first[code] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        cell, inverse = np.unique(np.repeat(doc, size) * BUCKETS + bucket[at], return_inverse=True)
        yield cell // BUCKETS + i, cell % BUCKETS, np.bincount(inverse, np.repeat(weight, size) * share[at])


def train(texts: list[str | None], labels: list[int]) -> Model:
    """Fits vectors and softmax to texts labelled 0 or 1. Without both labels every text gets the labels' mean."""
    y = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 8.0 * (2 * float(y.mean()) - 1) if len(y) else -8.0)
    # the sample is read twice, so that only the cells of learned subwords are ever held together
    used = np.sort(np.argsort(-_strength(texts, y == 1), kind="stable")[:SUBWORDS])
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    cells = [(doc[known], place[bucket[known]], SCALE * value[known]) for doc, bucket, value in _bags(texts) for known in [place[bucket] >= 0]]
    doc, bucket, value = map(np.concatenate, zip(*cells))

    random = np.random.default_rng(0)
    vectors, layer = random.normal(0, 0.02, (len(used), DIMENSIONS)), random.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.log(np.array([1 - y.mean(), y.mean()]))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, layer, bias)]
    for step in range(1, EPOCHS + 1):
        logits = np.stack([np.bincount(doc, value * c[bucket], len(y)) for c in (vectors @ layer).T], 1) + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        slope = (odds / odds.sum(1, keepdims=True) - np.stack([1 - y, y], 1)) / len(y)
        # the classes' slopes are opposite, so one sum per bucket serves both
        pull = np.bincount(bucket, value * slope[doc, 1], len(used))
        pull = np.stack([-pull, pull], 1)
        slopes = (pull @ layer.T + DECAY * vectors, vectors.T @ pull + DECAY * layer, slope.sum(0))
        for weights, (mean, square), s in zip((vectors, layer, bias), moments, slopes):  # Adam
            mean += 0.1 * (s - mean)
            square += 0.001 * (s * s - square)
            weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weight = np.zeros(BUCKETS, np.float32)
    weight[used] = SCALE * (vectors @ (layer[:, 1] - layer[:, 0]))
    return Model(weight, float(bias[1] - bias[0]))


def _strength(texts: list[str | None], toxic: np.ndarray) -> np.ndarray:
    """How many standard errors the mean value of each bucket differs between the two labels."""
    sums, squares = np.zeros((2, BUCKETS)), np.zeros((2, BUCKETS))
    for doc, bucket, value in _bags(texts):
        for label in (0, 1):
            rows = toxic[doc] == label
            np.add.at(sums[label], bucket[rows], value[rows])
            np.add.at(squares[label], bucket[rows], value[rows] ** 2)
    n = np.array([(~toxic).sum(), toxic.sum()])[:, None]
    means = sums / n
    errors = (squares / n - means ** 2) / n
    return np.abs(means[1] - means[0]) / np.sqrt(np.maximum(errors.sum(0), 0) + 1e-18)


def probabilities(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of label 1 for each text; NULL and blank texts get that of a text without known subwords."""
    split = words.split(texts)
    of_word = np.zeros(len(split.distinct))
    for i in range(0, len(of_word), WORDS_AT_ONCE):
        part = split.distinct.slice(i, WORDS_AT_ONCE)
        word, bucket, share = _features(part)
        of_word[i:i + len(part)] = np.bincount(word, model.weight[bucket] * share, len(part))
    doc, code, weight = _weights(split)
    mean = np.bincount(doc, weight * of_word[code], len(texts))
    return 1 / (1 + np.exp(-np.clip(mean + model.bias, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS, max_chars: int = MAX_CHARS) -> Model:
    """A model of `labels` (doc_id, toxic), trained on at most `max_documents` whole texts of up to `max_chars` characters.

    The sample is the same in every run: it is drawn by doc_id, before any
    text is moved.  Rows with a NULL text or label are not used, and a doc_id
    with both labels counts as toxic.
    """
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.filter(F.length("text") <= max_chars)
    chosen = short.select("doc_id").join(known, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    # at most `max_documents` ids, so they can be broadcast
    sample = short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["toxic"].astype(int).tolist())


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, predicted) of every row: probability of label 1, and 1 if that is 0.5 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            score = probabilities(batch.column("text"), shared.value)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")


def clean(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` that the model does not call toxic, with all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, place, SLICE_BYTES):
            yield part.filter(pa.array(probabilities(part.column(place), shared.value) < 0.5))

    return docs.mapInArrow(run, docs.schema)
