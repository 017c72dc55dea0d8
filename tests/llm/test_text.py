"""Tokens, fingerprints, exact duplicates, lines, toxicity and languages against plain reference versions."""

import os
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from estate.llm import bpe, exact, language, lines, mixing, simhash, toxicity, words
from estate.llm.common import ROWS_AT_ONCE
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, row string, score double"  # with names that the operators use too
ODD = ["", None, " \n ", "a", "Café ﬁn 日本 👍🏽", "x  y\n\n   z \t", "<|endoftext|> don't", "word " * 30_000]


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(i, t, f"s{i % 3}", "r", 0.5) for i, t in enumerate(texts, first)], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(bpe.read_ranks(path)) if t}
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "the", "'s", "é", "　", "\xa0", "12", "!?", "\x85", "\r\n"]
    texts = ODD + ["".join(pick.choice(parts) for _ in range(pick.randint(0, 20))) for _ in range(500)]
    coded = bpe.encode(_docs(spark, texts), path)
    decoded = _by_id(bpe.decode(coded, path))
    for i, text in enumerate(texts):
        assert list(decoded[i]["ids"]) == reference.encode_ordinary(text or "")
        assert bytes(decoded[i]["bytes"]) == (text or "").encode() and decoded[i]["text"] == (text or "")
        assert list(decoded[i]["starts"]) == reference.decode_with_offsets(list(decoded[i]["ids"]))[1]


def test_decoding_part_of_a_character_gives_a_replacement(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    half = bpe.read_ranks(path).index("é".encode()[:1])
    row = bpe.decode(spark.createDataFrame([(1, [half]), (2, None)], "doc_id long, ids array<int>"), path).orderBy("doc_id").collect()
    assert row[0]["text"] == "�" and row[1]["bytes"] is None


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, distance):
    pick = random.Random(2)
    base = [" ".join(pick.choice("abcdefghij") for _ in range(200)) for _ in range(8)]
    texts = ODD + [b[:-k] if k else b for b in base for k in (0, 0, 2, 4, 8)]
    found = _by_id(simhash.groups(_docs(spark, texts), 3, distance))
    prints = [_fingerprint(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:  # spreads the smallest id along links
        parent = [min(p for p, other in zip(parent, prints) if (mine ^ other).bit_count() <= distance) for mine in prints]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == parent
    kept = simhash.representatives(_docs(spark, texts), 3, distance)
    assert kept.columns == _docs(spark, []).columns and {r["doc_id"] for r in kept.collect()} == set(parent)


def test_exact_duplicates_equal_grouping_by_text(spark):
    long = "".join(random.Random(3).choice("abc de\n") for _ in range(50_000))
    texts = ODD + [long, long, long[:-1] + "!", "!" + long[1:], "a", "a "]
    found = _by_id(exact.groups(_docs(spark, texts)))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
        assert found[i]["text_sha256"] == sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("frequent, crowd", [(200, lines.CROWD), (3, lines.CROWD), (200, 5)])
def test_repeated_lines_equal_all_pairs(spark, frequent, crowd):
    pick = random.Random(4)
    line = lambda: " ".join(f"w{pick.randrange(pick.choice([6, 10, 30]))}" for _ in range(pick.choice([1, 4, 5, 6, 9, 12, 20])))
    texts = ODD[:-1] + ["\n".join(line() for _ in range(pick.randint(0, 8))) for _ in range(150)]
    earlier, firsts = [], set()
    for i, text in enumerate(texts):
        for j, words in enumerate(line.lower().split() for line in (text or "").split("\n")):
            if len(words) >= lines.LEAST_WORDS:
                words = set(words)
                if not any(5 * len(words & e) >= 4 * len(words | e) for e in earlier):
                    firsts.add((i, j))
                earlier.append(words)
    assert {tuple(r) for r in lines.firsts(_docs(spark, texts), frequent, crowd).collect()} == firsts


def test_lines_of_one_template_do_not_all_meet(spark, monkeypatch):
    largest = spark.sparkContext.accumulator(0)
    pairs = lines._pairs

    def watched(entries, low, high):
        largest.add(max(0, (entries.groupBy("key").count().agg(F.max("count")).first()[0] or 0) - largest.value))
        return pairs(entries, low, high)

    monkeypatch.setattr(lines, "_pairs", watched)
    page = F.concat(F.lit("Page "), F.col("id"), F.lit(" of the complete new product catalogue"))
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), page.alias("text"))
    assert lines.firsts(docs).count() == 3_000
    assert 0 < largest.value <= 1.2 * lines.CROWD


def test_matching_lines_meet_only_where_enough_words_are_left(spark, monkeypatch):
    formed, pairs = [], lines._pairs

    def watched(entries, low, high):
        formed.append(pairs(entries, low, high).count())
        return pairs(entries, low, high)

    monkeypatch.setattr(lines, "_pairs", watched)
    # made-up lines of 40 words, each twice but for its last word
    texts = [" ".join(f"w{i}x{j}" for j in range(39)) + f" {last}{i}" for i in range(50) for last in "ab"]
    assert lines.firsts(_docs(spark, texts)).count() == 50
    assert formed[0] <= 50 * 5  # 36 words must be shared, so a line's fifth is the last where they can begin


def test_removing_lines_sends_few_texts_at_a_time_to_python(spark, monkeypatch):
    sizes, counted, name = [], lines.counted, "spark.sql.execution.arrow.maxRecordsPerBatch"
    monkeypatch.setattr(lines, "counted", lambda docs: sizes.append(int(spark.conf.get(name))) or counted(docs))
    lines.deduplicated(_docs(spark, ["one two", "two one"]))
    assert sizes == [ROWS_AT_ONCE] and int(spark.conf.get(name)) > ROWS_AT_ONCE


def test_hashes_depend_on_the_word_alone():
    texts = ["", "a", "b", "ab", "ba", "é", "abcdefgh", "abcdefghi", "x" * 256, "x" * 257, "x" * 5_000, *(f"w{i}" for i in range(50_000))]
    hashes = words.hashed(pa.array(texts))
    assert len(set(hashes.tolist())) == len(texts)
    assert (words.hashed(pa.array(texts[::-1]))[::-1] == hashes).all() and (words.hashed(pa.array(texts).slice(3)) == hashes[3:]).all()


def test_removing_lines_keeps_rows_columns_and_blank_lines(spark):
    docs = _docs(spark, ["one two three four five\nend", "end\n \nONE two three four five\nEnd of it", None, ""])
    out = lines.deduplicated(docs)
    assert out.columns == docs.columns
    assert {i: r["text"] for i, r in _by_id(out).items()} == {0: "one two three four five\nend", 1: " \nEnd of it", 2: None, 3: ""}


def test_rows_without_an_id_of_their_own_are_documents_too(spark):
    texts = ["the cat sat on the mat", "rain falls mainly in spring here", "seven ships left port at dawn", "old maps show another coast line"]
    ids = [None, None, 7, 7]
    docs = spark.createDataFrame([(i, t, "s", "r", 0.5) for i, t in zip(ids, texts)], SCHEMA)
    assert sorted(r["text"] for r in simhash.representatives(docs).collect()) == sorted(texts)
    twice = docs.union(docs)
    assert sorted(r["text"] for r in simhash.representatives(twice).collect()) == sorted(texts)
    assert sorted(r["text"] for r in lines.deduplicated(twice).collect()) == [""] * 4 + sorted(texts)
    planned = sum(r["copies"] for r in mixing.mix(docs, [1.0], share=0.5).collect())
    assert mixing.mixed(docs, [1.0], share=0.5).count() == planned < 4


def test_toxicity_generalizes_to_misspellings(spark):
    pick = random.Random(5)
    plain = lambda: " ".join("".join(pick.choice(["ka", "to", "mi", "re", "su"]) for _ in range(3)) for _ in range(40))
    # insults made up for the test
    texts = [plain() + (" you grobnik" if i % 3 == 0 else "") for i in range(300)]
    model = toxicity.train(texts, [int(i % 3 == 0) for i in range(300)])
    docs = _docs(spark, [plain() + " you grobnikk", plain(), None, ""])
    scores = _by_id(toxicity.scored(docs, model))
    assert scores[0]["predicted"] == 1 and [scores[i]["predicted"] for i in (1, 2, 3)] == [0, 0, 0]
    clean = toxicity.clean(docs, model)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {1, 2, 3}


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet")
    found = language.identified(docs.filter("doc_id % 3 = 1"), language.fit(docs.filter("doc_id % 3 != 1")))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = _by_id(language.identified(_docs(spark, [None, "", "12 !?"]), language.fit(docs)))
    assert {r["lang_pred"] for r in odd.values()} == {"und"}


def test_more_languages_than_bits_in_a_mask(spark):
    pick = random.Random(6)
    # languages made up for the test, each with two letters of its own
    texts = [" ".join("".join(pick.choice([chr(0x4E00 + 2 * i), chr(0x4E01 + 2 * i)]) for _ in range(4)) for _ in range(20))
             for i in range(70)]
    docs = _docs(spark, texts).withColumn("lang", F.format_string("l%02d", "doc_id"))
    found = _by_id(language.identified(docs, language.fit(docs)))
    assert [found[i]["lang_pred"] for i in range(70)] == [f"l{i:02d}" for i in range(70)]


def test_empty_tables(spark):
    none = _docs(spark, []).withColumn("lang", F.lit("en"))
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (simhash.groups(none), exact.groups(none), lines.deduplicated(none), toxicity.scored(none, model),
                   language.identified(none, language.fit(none))):
        assert result.count() == 0


def test_scoring_many_different_words_takes_little_memory():
    # made-up words, all different
    texts = pa.array([" ".join(f"w{i * 1_000 + j:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for j in range(1_000)) for i in range(150)])
    model = toxicity.Model(np.random.default_rng(1).normal(size=toxicity.BUCKETS).astype(np.float32), 0.1)
    tracemalloc.start()
    together = toxicity.probabilities(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
    alone = np.concatenate([toxicity.probabilities(texts.slice(i, 1), model) for i in range(len(texts))])
    assert np.allclose(together, alone)


def test_pipeline_sends_few_texts_at_a_time_to_python(spark, tmp_path, monkeypatch):
    def sizes(spark, docs, root):
        return docs.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.num_rows])], names=["rows"]) for b in batches), "rows long")

    spark.range(5_000).selectExpr("id as doc_id", "'text' as text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = [r["rows"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(rows) == 5_000 and max(rows) <= 1_000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
