"""Removal of repeated strings against a plain version."""

import random

from estate.llm import substrings


def _plain(rows):
    seen, out = {}, {}
    for doc_id, text in rows:
        data, n = (text or "").encode(), len((text or "").encode())
        hit = bytearray(n)
        for i in range(n - 49):
            if seen.setdefault(data[i:i + 50], doc_id) < doc_id:
                hit[i:i + 50] = b"\1" * 50
        out[doc_id] = (n, [[i, next((j for j in range(i, n) if not hit[j]), n)] for i in range(n) if hit[i] and not (i and hit[i - 1])],
                       bytes(c for c, h in zip(data, hit) if not h))
    return out


def _found(spark, rows):
    docs = spark.createDataFrame([(i, t, "m", 1) for i, t in rows], "doc_id long, text string, marks string, near int")
    return {r["doc_id"]: (r["n_bytes"], r["spans"], bytes(r["kept"])) for r in substrings.without_repeats(docs).collect()}


def test_kept_bytes_equal_a_plain_version(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcé") for _ in range(3))
    passages = [" ".join(word() for _ in range(n)) for n in (10, 12, 13, 14, 40, 200)]
    texts = ["".join(pick.choice([*passages, word(), " ", "a" * 30]) for _ in range(pick.randint(0, 12))) for _ in range(150)]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "yx" * 40, "x" * 500, passages[5]] + [passages[5]] * 60
    pick.shuffle(texts)
    rows = list(enumerate(texts, -20))
    assert _found(spark, rows) == _plain(rows)


def test_long_texts_are_hashed_in_segments_without_a_seam(spark):
    pick = random.Random(7)
    size = substrings.SEGMENT
    long = "".join(map(chr, pick.choices(range(97, 123), k=2 * size + 500)))
    rows = [(1, long), (2, "A" + long[size - 25:size + 25] + "B" + long[2 * size - 60:2 * size + 60]), (3, "C" * 100 + long)]
    found = _found(spark, rows)
    assert found[1][1] == [] and found[2][1] == [[1, 51], [52, 172]]
    assert found[3][1] == [[100, len(long) + 100]] and found[3][2] == b"C" * 100


def test_rows_with_repeated_or_no_id_and_no_rows(spark):
    text = "the same sentence of more than fifty bytes stands in all of these"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(bytes(r["kept"]) for r in substrings.without_repeats(docs).collect()) == [b"", b"", b"", text.encode()]
    assert substrings.without_repeats(docs.limit(0)).count() == 0
