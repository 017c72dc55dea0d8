"""The conversation trie and fill-in-the-middle texts against plain reference versions."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from estate.llm import conversations, infill

# made-up chat turns
TURNS = "conv_id long, turn int, role string, text string, path string, depth long"


def _sha(text):
    return sha256(text.encode()).hexdigest()


def _plain_trie(convs):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             _sha(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(n)))) for n, m in members.items()}


@pytest.mark.parametrize("batch", [3, 10_000])
def test_trie_equals_a_plain_one(spark, batch):
    pick = random.Random(4)
    convs = {c: [(pick.choice(["user", ""]), pick.choice(["a", "bcé", ""])) for _ in range(pick.randint(0, 5))] for c in range(-20, 120)}
    convs |= {c: [("user", "a")] * 3 for c in range(200, 400)}  # a third and more are copies
    convs[500] = [("user", "a")] * 300
    rows = [(c, t or None, r or None, x or None, "p", 1) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    pick.shuffle(rows)
    members = spark.createDataFrame([(c, "m") for c in [*convs, None, 0]], "conv_id long, text string")
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = [tuple(r) for r in conversations.trie(spark.createDataFrame(rows + [(None, 1, "user", "a", "p", 1)], TURNS), members).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert len(got) == len(set(got)) and set(got) == _plain_trie(convs)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversations.trie(none).count() == 0
    members = spark.createDataFrame([(7,), (3,)], "conv_id long")
    assert [tuple(r) for r in conversations.trie(none, members).collect()] == [(3, 0, None, 2, 0, 1, 0, _sha("3,7"))]


def _plain_output(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = _sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_and_restore_the_text(spark):
    pick = random.Random(5)
    parts = ["word", "é日", " ", "\n", "\x0b", "\xa0", "<P", ">", "<S", "👍"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " \t", "a <M> b"] + [pick.choice("ab") * 200_000 + " é" * 100_000 for _ in range(6)]
    rows = [(i, t, "k", 1) for i, t in enumerate(texts)] + [(5, "again", "k", 1), (None, "no id here", "k", 1), (None, None, "k", 1)]
    found = infill.pieces(spark.createDataFrame(rows, "doc_id long, text string, key string, n int"))
    want = [_plain_output(d, t) for d, t, *_ in rows]
    digests = [tuple(r) for r in infill.digests(found).collect()]
    assert sorted(digests, key=repr) == sorted(((*w[:5], _sha(w[5]), _sha(r[1] or "")) for w, r in zip(want, rows)), key=repr)
    outputs = [tuple(r) for r in infill.texts(found).collect()]
    assert sorted(outputs, key=repr) == sorted(((w[0], w[2], w[5]) for w in want), key=repr)


def test_units_of_many_texts_are_found_at_once():
    texts = ["", " a b ", "", "é\x0b\xa0 x", "\n\t", "a", " b", ""]
    want = [[len("".join(found[:i + 1]).encode()) for i in range(len(found))]
            for found in (re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", t) for t in texts)]
    assert [ends.tolist() for ends in infill.units([t.encode() for t in texts])] == want
    assert [ends.tolist() for ends in infill.units([b"", b""])] == [[], []]


def test_outputs_too_long_to_hold_are_restored_as_well(spark):
    long = "é word\n" * (infill.HELD_BYTES // 8 + 1_000)
    rows = [(i, f"{i} {long if i % 2 else 'short text'}") for i in range(40)]
    want = [_plain_output(*r) for r in rows]
    assert {w[2] for w in want[1::2]} == {"plain", "psm", "spm"}
    got = infill.digests(infill.pieces(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert sorted(map(tuple, got)) == [(*w[:5], _sha(w[5]), _sha(r[1])) for w, r in zip(want, rows)]


def test_no_documents_give_no_output(spark):
    assert infill.digests(infill.pieces(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
