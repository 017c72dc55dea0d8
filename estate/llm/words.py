"""Words of a batch of texts and their character n-grams, vectorized over the distinct words of the batch."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 256


class Words(NamedTuple):
    codes: np.ndarray  # index into `distinct` of every word, text by text
    starts: np.ndarray  # position in `codes` where each text begins; ends with the number of words
    distinct: pa.Array


def split(texts: pa.Array) -> Words:
    """Lower-cased words between white space.  NULL and blank texts have none."""
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    flat = lists.flatten().dictionary_encode()
    codes, starts = flat.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    # a blank text splits into one empty word
    full = pc.binary_length(flat.dictionary).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        there = full[codes]
        starts = np.concatenate([[0], np.cumsum(there)])[starts]
        codes = codes[there]
    return Words(codes, starts, flat.dictionary)


def hashed(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes of all words at a time; long words are hashed one by one."""
    from xxhash import xxh3_64_intdigest

    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    at, left = ends[:-1], np.diff(ends)
    data = np.concatenate([np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    hashes = mix(left.astype(np.uint64) + _PRIME)
    long = np.flatnonzero(left > LONG_WORD)
    open_words = np.flatnonzero((left > 0) & (left <= LONG_WORD))
    while len(open_words):
        part = eights[at[open_words]].view("<u8").ravel()
        rest = np.minimum(left[open_words], 8).astype(np.uint64)
        part &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - rest * np.uint64(8))
        hashes[open_words] = mix(hashes[open_words] ^ part)
        at, left = at + 8, left - 8
        open_words = open_words[left[open_words] > 0]
    for i in long.tolist():
        hashes[i] = xxh3_64_intdigest(words[i].as_py())
    return hashes


def letters(words: pa.Array) -> pa.Array:
    """The words without anything but letters, so `word,` and `word%%%` are the same word."""
    return pc.replace_substring_regex(words, r"[^\p{L}\p{M}]+", "")


def ngrams(words: pa.Array, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """(word index, 64-bit hash) of each character n-gram of `<word>`, the marks telling starts and ends of words."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))  # characters up to the word's end
    value, owners, hashes = np.zeros(len(chars), np.uint64), [], []
    for n in range(1, max(sizes) + 1):
        value = value[: len(chars) - n + 1] * _PRIME + chars[n - 1 :] if len(chars) >= n else value[:0]
        if n in sizes:
            whole = left[: len(value)] >= n
            owners.append(owner[: len(value)][whole])
            hashes.append(mix(value[whole] + np.uint64(n)))
    return np.concatenate(owners), np.concatenate(hashes)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits, so any of them can serve as a bucket number."""
    x = (x ^ (x >> np.uint64(32))) * _PRIME
    return (x ^ (x >> np.uint64(29))) * _PRIME ^ (x >> np.uint64(32))
