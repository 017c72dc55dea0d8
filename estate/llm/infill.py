"""Fill-in-the-middle training texts: some documents are rearranged so that their middle comes last.

A document is cut into words with the white space before them, and two of the
cuts, drawn from its doc_id, split it into prefix, middle and suffix.  Its
output is emitted as pieces of whole words, keyed by document and place in the
output.  One shuffle deals the pieces by document and sorts them by place, so
each task streams the outputs piece by piece into running digests; a document
never has to fit in memory again.  The pieces, told apart by the markers in the
output alone, are put back into the order of the text: at once if the document
is short, else by a second sort of the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from operator import itemgetter
from struct import unpack_from

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.llm.common import numbered, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # of the parts in the text
PIECE_BYTES = 1 << 16
HELD_BYTES = 1 << 20  # longer outputs are restored by a sort, not in memory
_SECTION = 1 << 40  # places of one part stay below this

_ABOUT = "key {key}, doc_id {doc_id}, n long, form string, prefix_chars long, middle_chars long, parts long, place long"


def units(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Where each unit of each UTF-8 text ends: a word with the white space before it, or white space at the end."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    starts = np.cumsum([0, *map(len, texts)])
    ending = np.zeros(len(data) + 1, bool)
    ending[1:-1] = space[1:] > space[:-1]
    ending[starts[1:]] = True
    ending[0] = False  # only empty texts end there
    ends = np.flatnonzero(ending)
    first = np.searchsorted(ends, starts, "right").tolist()
    for start, a, b in zip(starts.tolist(), first, first[1:]):
        yield ends[a:b] - start


def draws(doc_id, seed: int) -> tuple[int, ...]:
    """Four numbers of 32 bits that depend only on the seed and the doc_id (NULL counts as an empty text)."""
    return unpack_from(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest())


def _characters(data: bytes) -> int:
    return len(data) if data.isascii() else int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def _cut(data: bytes, ends: np.ndarray, begin: int, end: int) -> Iterator[bytes]:
    """data[begin:end] in pieces of whole units; only a unit over PIECE_BYTES is split."""
    while end - begin > PIECE_BYTES:
        near = int(ends[np.searchsorted(ends, begin + PIECE_BYTES, "right") - 1])
        near = near if begin < near <= begin + PIECE_BYTES else begin + PIECE_BYTES
        yield data[begin:near]
        begin = near
    yield data[begin:end]


def arranged(doc_id, data: bytes, ends: np.ndarray, seed: int, rate: int,
             suffix_first: int) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """(units, form, characters of prefix and middle, pieces in output order) of one document whose units end at `ends`."""
    n = len(ends)
    first, second, change, order = draws(doc_id, seed)
    if not data or change % 100 >= rate or (b"<" in data and any(m in data for m in ORDER)):
        return n, "plain", None, None, list(_cut(data, ends, 0, len(data)))
    a, b = (int(ends[u - 1]) if u else 0 for u in sorted((first % (n + 1), second % (n + 1))))
    parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(data))}
    form, shown = ("spm", (SUFFIX, PREFIX, MIDDLE)) if order % 100 < suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    pieces = []
    for marker in shown:
        head, *rest = _cut(data, ends, *parts[marker])
        pieces += [marker + head, *rest]
    return n, form, _characters(data[:a]), _characters(data[a:b]), pieces


def pieces(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The output of every row of `docs` in pieces: key, doc_id, n, form, prefix_chars, middle_chars, parts, place, piece.

    `rate` percent of the documents are rearranged, `suffix_first` percent of
    those as `<S>`suffix`<P>`prefix`<M>`middle (form spm), the others as
    `<P>`prefix`<S>`suffix`<M>`middle (psm).  Empty and NULL texts and texts
    that hold a marker stay plain.  A document has `parts` pieces, at least
    one.  Rows with a NULL or repeated doc_id are documents of their own,
    told apart by `key`.
    """
    rows = numbered(docs.select(docs["doc_id"], docs["text"])).select(F.col("doc_id").alias("key"), "row.*")
    types = dict(rows.dtypes)
    schema = _ABOUT.format_map(types) + ", piece binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            for key, doc_id, text, ends in zip(batch.column("key").to_pylist(), batch.column("doc_id").to_pylist(), texts, units(texts)):
                *about, found = arranged(doc_id, text, ends, seed, rate, suffix_first)
                out += [(key, doc_id, *about, len(found), i, piece) for i, piece in enumerate(found)]
            yield _batch(out, arrow)

    arrow = _arrow(rows, schema)
    return rows.mapInArrow(run, schema)


def _arrow(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def in_output_order(found: DataFrame) -> DataFrame:
    """The pieces with each document's in one partition, sorted by their place in its output."""
    return found.repartition("key").sortWithinPartitions("key", "place")


def digests(found: DataFrame) -> DataFrame:
    """One row per document of `pieces`: its columns without the text, output_sha256 and restored_sha256.

    The restored text is rebuilt from the output and its form.
    """
    about = [c for c in found.columns if c != "piece"]
    types = dict(found.dtypes)
    middle = _ABOUT.format_map(types) + ", piece binary, output_sha256 string, restored_sha256 string"
    final = _ABOUT.format_map(types) + ", output_sha256 string, restored_sha256 string"
    middle_arrow, final_arrow = _arrow(found, middle), _arrow(found, final)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, digest, section, held, size = 0, None, 0, [], 0
        for batch in slices(batches, "piece"):
            out = []
            for *row, piece in zip(*[batch.column(c).to_pylist() for c in [*about, "piece"]]):
                form, parts, place = row[3], row[6], row[7]
                if not seen:
                    digest, section, held, size = sha256(), 0, [], 0
                digest.update(piece)
                if form != "plain" and piece[:3] in ORDER:
                    section, piece = ORDER[piece[:3]], piece[3:]
                seen = (seen + 1) % parts
                whole = None if seen else digest.hexdigest()
                held.append((*row[:7], section * _SECTION + place, piece, whole, None))
                size += len(piece)
                if size > HELD_BYTES:
                    out += held
                    held = []
                elif whole:
                    text = b"".join(p[8] for p in sorted(held, key=itemgetter(7)))
                    out.append((*row, None, whole, sha256(text).hexdigest()))
            yield _batch(out, middle_arrow)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, digest, output = 0, None, None
        for batch in slices(batches, "piece"):
            out = []
            for *row, piece, whole, text in zip(*[batch.column(c).to_pylist() for c in [*about, "piece", "output_sha256", "restored_sha256"]]):
                if text:
                    out.append((*row, whole, text))
                    continue
                if not seen:
                    digest, output = sha256(), None
                digest.update(piece)
                output = output or whole
                seen = (seen + 1) % row[6]
                if not seen:
                    out.append((*row, output, digest.hexdigest()))
            yield _batch(out, final_arrow)

    streamed = in_output_order(found).mapInArrow(outputs, middle)
    return streamed.sortWithinPartitions("key", "place").mapInArrow(restored, final).drop("key", "parts", "place")


def texts(found: DataFrame) -> DataFrame:
    """(doc_id, form, output) of every document of `pieces`, its output as one text."""
    schema = f"doc_id {dict(found.dtypes)['doc_id']}, form string, output string"
    arrow = _arrow(found, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in slices(batches, "piece"):
            out = []
            for doc_id, form, count, piece in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "form", "parts", "piece")]):
                parts.append(piece)
                if len(parts) == count:
                    out.append((doc_id, form, b"".join(parts).decode()))
                    parts = []
            yield _batch(out, arrow)

    return in_output_order(found).mapInArrow(run, schema)
