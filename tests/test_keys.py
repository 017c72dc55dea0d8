"""Repeated keys and bills are found in parts whose size does not grow with the table."""

import datetime as dt

from pyspark.sql import functions as F

from estate.model import SPECS
from estate.plans import checks


def test_repeated_keys_are_counted_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(checks, "ROWS_AT_ONCE", 50)
    spec = SPECS["guest"]
    kinds = {f.name: f.dataType for f in spec.schema.fields}
    numbers = spark.range(400).select((F.col("id") % 300).alias("key"), (F.col("id") % 200).alias("person"))
    numbers = numbers.unionByName(spark.range(3).select(F.lit(None).cast("long").alias("key"), F.lit(1).alias("person")))
    known = {spec.key[0]: F.col("key"), "person_id": F.col("person")}
    guests = numbers.select(*[known.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in spec.columns])
    found = checks.key_conflicts(guests, "guest").withColumn("part", F.spark_partition_id()).collect()
    # keys 0 to 99 are held by rows i and i + 300, whose persons i and i + 100 differ
    assert sorted((int(r["row_key"]), r["row_count"], r["distinct_rows"]) for r in found) == [(i, 2, 2) for i in range(100)]
    assert len({r["part"] for r in found}) > 4


def test_bills_without_running_contract_are_compared_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(checks, "ROWS_AT_ONCE", 50)
    t = {"contractor": spark.createDataFrame([("c", dt.date(2020, 1, 1))], "contractor_id string, contract_end date"),
         "service": spark.createDataFrame([("s0", "c"), ("s1", "c")], "service_id string, contractor_id string"),
         "monthly_bill": spark.range(1_000).selectExpr("id % 700 as bill_id", "concat('s', id % 700 % 2) as service_id")}
    found = checks.check_contract(t, dt.date(2025, 1, 1)).withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r["bill_id"], r["reason"]) for r in found) == [(i, "expired") for i in range(700)]
    assert len({r["part"] for r in found}) > 10
