"""Apartment records, credits, repaired references: stored outputs and lists against plain versions."""

from collections import defaultdict

from pyspark.sql import functions as F

from estate import jobs
from estate.sources import snapshots
from tests.conftest import data_dir, spark_rows


def test_credit_is_used_up_or_left(spark, scratch):
    for sample in ("sf0.01", "odd"):
        root, out = f"{data_dir()}/{sample}", f"{scratch}/credits-{sample}"
        covered = jobs.apply_account_credits(spark, root, out).groupBy("apartment_no").agg(F.sum("covered").alias("covered"))
        left = {r["apartment_no"]: r["credit_left"] for r in snapshots.read_output(spark, out, "credit").collect()}
        used = {r["apartment_no"]: r["covered"] for r in covered.collect()}
        apartments = {r[0] for r in spark.read.parquet(f"{root}/apartment.parquet").select("apartment_no").collect()}
        credit = defaultdict(int)
        for r in jobs.reconcile_payments(spark, root).filter("balance < 0").collect():
            credit[r["apartment_no"]] -= r["balance"]
        assert set(left) == apartments and any(credit.values())
        assert all(left[a] + used.get(a, 0) == credit[a] for a in apartments)


def test_records_hold_all_that_belongs_to_an_apartment(spark):
    for sample in ("sf0.001", "odd"):
        root = f"{data_dir()}/{sample}"
        read = lambda name, *columns: spark.read.parquet(f"{root}/{name}.parquet").select(*columns).distinct().collect()
        residents, lots, due, balance = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(int)
        for r in read("person", "apartment_no", "person_id", "person_name", "phone"):
            residents[r[0]].append(tuple(r[1:]))
        for r in read("parking", "apartment_no", "lot_id"):
            lots[r[0]].append(r[1])
        bills = {r[0]: r for r in read("monthly_bill", "bill_id", "bill_date", "service_id")}
        for r in jobs.reconcile_payments(spark, root).collect():
            balance[r["apartment_no"]] += r["balance"] or 0
            if (r["balance"] or 0) > 0:
                due[r["apartment_no"]].append((*bills[r["bill_id"]], r["balance"]))
        names = dict(map(tuple, read("building", "building_id", "building_name")))
        want = {a: (names.get(b), sorted(residents[a], key=lambda x: x[0]), sorted(lots[a]), sorted(due[a], key=lambda x: x[0]), balance[a])
                for a, b in read("apartment", "apartment_no", "building_id")}
        got = {r[0]: (r[1], [tuple(x) for x in r[2]], list(r[3]), [tuple(x) for x in r[4]], r[5])
               for r in jobs.apartment_records(spark, root).collect()}
        assert got == want


def test_repaired_tables_keep_all_rows_and_need_no_second_repair(spark, scratch):
    root, out = f"{data_dir()}/odd", f"{scratch}/repaired"
    found = jobs.repair_references(spark, root, out).collect()
    repaired = {(r["table_name"], r["column_name"], r["value"]): r["repaired_value"] for r in found if r["repaired_value"]}
    assert repaired and len(repaired) < len(found)
    for table in sorted({r["table_name"] for r in found}):
        raw, new = spark.read.parquet(f"{root}/{table}.parquet"), snapshots.read_output(spark, out, table)
        raw = raw.drop("ssn")
        fixed = [tuple(repaired.get((table, c, v), v) for c, v in r.asDict().items()) for r in raw.collect()]
        assert sorted(fixed, key=repr) == sorted(map(tuple, new.select(raw.columns).collect()), key=repr)
        assert "ssn" not in new.columns
