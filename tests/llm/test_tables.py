"""Mixing, archives, URL rules and vector search against plain reference versions."""

import base64
import hashlib
import random

import pytest

from estate.llm import mixing, nearest, urls, warc


def test_mix_meets_its_targets(spark):
    pick = random.Random(1)
    rows = [(i, "w " * pick.randint(0, 60), pick.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "w", None), (1002, "w " * 500, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, [5.0, 2.0, 1.0]).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert by_source["target"].sum() == pytest.approx(1.5 * found["size"].sum())
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.02 * by_source["target"] + 60).all()
    again = mixing.mix(docs.repartition(7), [5.0, 2.0, 1.0]).toPandas()
    assert dict(zip(found["doc_id"], found["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    assert mixing.mixed(docs, [5.0, 2.0, 1.0]).count() == found["copies"].sum()
    assert mixing.mix(docs.limit(0), [1.0]).count() == 0


@pytest.mark.parametrize("cores", [None, 64])
def test_archives_round_trip_with_records_inside_payloads(spark, scratch, monkeypatch, cores):
    find_records = warc._records

    def with_more_cores(candidates):
        # executors that join after the first pass over the files
        if cores:
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
        return find_records(candidates)

    monkeypatch.setattr(warc, "_records", with_more_cores)
    # a page that holds what looks like archive records, made up for the test
    fake = ("x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 5\r\n\r\nhello"
            "\r\n\r\nWARC/1.0\r\nContent-Length: 99999\r\n\r\nab\r\n\r\nWARC/1.é")
    payloads = [fake, fake, None, "", "é" * 50, fake + "z", "b\r\n\r\n", "\r\n\r\nWARC/1."] * 5
    pages = spark.createDataFrame([(i, f"http://é/{i}\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000" if not cores else "100m")  # many blocks in each file, by size or by cores
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        warc.write(pages.coalesce(2), f"{scratch}/archive-{cores}")
        found = {r["id"]: r for r in warc.read(spark, f"{scratch}/archive-{cores}").select(
            "*", warc.page_id("record_id").alias("id"), warc.page_id("refers_to").alias("first")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert len(found) == len(payloads)
    for i, payload in enumerate(payloads):
        data, first = (payload or "").encode(), min(j for j, p in enumerate(payloads) if (p or "") == (payload or ""))
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (found[i]["record_type"], found[i]["first"]) == (("response", None) if i == first else ("revisit", first))


def test_url_rules(spark):
    rules = [urls.Rule("allow", "org/"), urls.Rule("block", "example.org/en/1"), urls.Rule("block", "com/de/")]
    cases = {
        "http://A.Example.ORG/en/12?x=/": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://x.com?/de/": ("x.com", "", None, "allow"),
        "http://notcom/de/": ("notcom", "/de/", None, "allow"),
        "x.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in urls.judge(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    assert urls.judge(pages.limit(0), rules).count() == 0 and urls.judge(pages, []).filter("rule is not null").count() == 0


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 100)
    monkeypatch.setattr(nearest, "BLOCK", 10)
    pick = random.Random(2)
    vectors = {i: [pick.randint(-3, 3) for _ in range(4)] for i in range(1500)}  # many ties
    rows = spark.createDataFrame([*vectors.items(), (9999, None), (3, vectors[3])], "vec_id long, vector array<long>")
    found = {}
    for r in nearest.top(rows, rows.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"), 7).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert set(found) == {i for i in vectors if i % 50 == 0}
    for q, best in found.items():
        assert best == sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
    assert nearest.top(rows.limit(0), rows.limit(0).withColumnRenamed("vec_id", "query_id"), 7).count() == 0


def test_no_pages_give_no_records(spark, scratch):
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/no-pages")
    assert warc.read(spark, f"{scratch}/no-pages").count() == 0


def test_scores_too_large_for_a_long_tie_at_its_limit(spark):
    rows = spark.createDataFrame([(1, [1]), (2, [2**62]), (3, [2**61]), (4, [-(2**62)]), (5, [0])], "vec_id long, vector array<long>")
    found = nearest.top(rows, rows.filter("vec_id = 2").withColumnRenamed("vec_id", "query_id"), 4).orderBy("rank").collect()
    limit = int(nearest.LARGEST)
    assert [(r["vec_id"], r["score"]) for r in found] == [(3, limit), (1, 2**62), (5, 0), (4, -limit)]
