"""Byte-level BPE encoding and decoding with the vocabulary of a rank file.

A rank file lists base64-coded byte strings with their ids; a lower id merges
first.  The `tokenizers` library works on characters, so every byte is mapped
to a printable character on the way in and back on the way out.

Texts are split at single spaces into stretches that no match of the split
pattern crosses; each distinct stretch of a slice of texts is tokenized once,
and the ids of whole texts are put together from those.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from estate.llm.common import ranges, slices

# Ids take several times the memory of their text, so these slices are small.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 250

# Split pattern of the byte-level vocabularies: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_chars() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Byte string of each id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class _Encoder:
    """The tokenizer of one Python worker, with the ids of the stretches it has met lately."""

    KNOWN = 200_000  # stretches kept; beyond it the memory is emptied and fills anew
    JOINED = 1_000  # stretches tokenized as one text, told apart again by the offsets

    def __init__(self, tokens: tuple[bytes, ...]):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        chars = byte_chars()
        as_text = ["".join(chars[b] for b in t) for t in tokens]
        vocab = {t: i for i, t in enumerate(as_text) if t}
        # a pair merges when its joined bytes are a token, in the order of the ranks
        merges = [(t[:k], t[k:]) for t in as_text for k in range(1, len(t)) if t[:k] in vocab and t[k:] in vocab]
        self.tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = self.begins = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int64)

    def index(self, texts: list[str]) -> np.ndarray:
        """Position of each text in `counts`; its ids and character offsets lie in `ids` and `begins` in that order."""
        if len(self.known) > self.KNOWN:
            self.forget()
        new = [t for t in texts if t not in self.known]
        # only these can stand side by side without changing how each is split
        plain = [t for t in new if t[:1] == " " and t[1:] and t[1:].strip() == t[1:]]
        other = [t for t in new if t[:1] != " " or not t[1:] or t[1:].strip() != t[1:]]
        groups = [plain[i:i + self.JOINED] for i in range(0, len(plain), self.JOINED)] + [[t] for t in other]
        ids, begins, counts = [self.ids], [self.begins], [self.counts]
        for group, coded in zip(groups, self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)):
            starts = np.cumsum([0, *map(len, group)])
            at = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded))
            owner = np.searchsorted(starts, at, "right") - 1
            ids.append(np.array(coded.ids, np.int32))
            begins.append((at - starts[owner]).astype(np.int32))
            counts.append(np.bincount(owner, minlength=len(group))[:len(group)])
        self.known.update(zip(chain(plain, other), range(len(self.known), len(self.known) + len(new))))
        self.ids, self.begins, self.counts = map(np.concatenate, (ids, begins, counts))
        return np.fromiter(map(self.known.__getitem__, texts), np.int64, len(texts))


_encoder = lru_cache(maxsize=1)(_Encoder)


def stretches(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct stretches, index of each stretch of the texts in order, number of stretches of each text).

    A text is cut before every space, except between two white-space
    characters, where a match of the pattern may go on.
    """
    lists = pc.split_pattern(texts, " ")
    flat = lists.flatten().dictionary_encode()
    codes, words = flat.indices.to_numpy().astype(np.int64), flat.dictionary
    first = lists.offsets.to_numpy().astype(np.int64)
    first = first - first[0]
    blank = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"
    opens = pc.match_substring_regex(words, f"^({blank}|$)").to_numpy(zero_copy_only=False)
    closes = pc.match_substring_regex(words, f"({blank}|^)$").to_numpy(zero_copy_only=False)
    cut = np.ones(len(codes), bool)
    cut[1:] = ~(closes[codes[:-1]] & opens[codes[1:]])
    cut[first[:-1]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(codes))
    words = words.to_pylist()
    found = {" " + w: i for i, w in enumerate(words)}
    index, leads = codes[starts], np.isin(starts, first[:-1])
    for k in np.flatnonzero(leads | (ends - starts > 1)).tolist():  # those that are not one word after a space
        text = ("" if leads[k] else " ") + " ".join(words[c] for c in codes[starts[k]:ends[k]].tolist())
        index[k] = found.setdefault(text, len(found))
    return list(found), index, np.diff(np.searchsorted(starts, first))


def encode_texts(texts: pa.Array, tokens: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, character offset in its text where each token begins, number of tokens of each text)."""
    distinct, index, per_text = stretches(texts)
    encoder = _encoder(tokens)
    known = encoder.index(distinct)[index]
    counts = encoder.counts[known]
    from_token = ranges((np.cumsum(encoder.counts) - encoder.counts)[known], counts)
    widths = np.fromiter(map(len, distinct), np.int64, len(distinct))[index]
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    at = np.concatenate([[0], np.cumsum(widths)])
    at = at[:-1] - np.repeat(at[bounds[:-1]], per_text)  # of each stretch in its text
    return (encoder.ids[from_token], encoder.begins[from_token] + np.repeat(at, counts).astype(np.int32),
            np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds]))


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", offsets: bool = True) -> DataFrame:
    """(key, ids, starts) of every row: token ids of the whole text and the character where each token begins.

    Without `offsets` there is no column `starts`.
    A character split over tokens is the start of each of them.  NULL and
    empty texts have no tokens.  Repeated rows are encoded each for itself.
    """
    spark = docs.sparkSession
    tokens = spark.sparkContext.broadcast(tuple(read_ranks(ranks_path)))  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, starts, counts = encode_texts(pc.fill_null(batch.column("text"), ""), tokens.value)
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in ([ids, starts] if offsets else [ids])]
            yield pa.record_batch([batch.column("key"), *lists], names=[key, "ids", "starts"][:1 + len(lists)])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, ids array<int>" + ", starts array<int>" * offsets)


def decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    ends = pc.subtract(ids.offsets, ids.offsets[0])  # a slice begins anywhere in its values
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), b"")
    return pc.if_else(pc.is_null(ids), pa.scalar(None, pa.binary()), joined)


def decode(coded: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """(key, ids, bytes, text) of every row with an `ids` column, and `starts` if the rows have it.

    `bytes` are exact.  `text` has U+FFFD where ids begin or end inside a
    character, as a window cut from a longer text may.  NULL ids give NULLs.
    """
    tokens = coded.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks_path)))
    carried = ["ids", *(["starts"] if "starts" in coded.columns else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens.value, pa.binary())
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            data = decode_ids(batch.column("ids"), table)
            try:
                text = data.cast(pa.string())
            except pa.ArrowInvalid:  # some list cuts a character
                text = pa.array([None if b is None else b.decode("utf-8", "replace") for b in data.to_pylist()], pa.string())
            yield pa.record_batch([batch.column("key"), *map(batch.column, carried), data, text], names=[key, *carried, "bytes", "text"])

    rows = coded.select(coded[key].alias("key"), *carried)
    lists = ", ".join(f"{c} array<int>" for c in carried)
    return rows.mapInArrow(run, f"`{key}` {dict(coded.dtypes)[key]}, {lists}, bytes binary, text string")
