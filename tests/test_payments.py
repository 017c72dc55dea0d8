"""Payments, notices, late-payment risk and merged residents: sums, reruns and held-out accuracy."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from estate import jobs
from estate.functions import protect
from estate.plans import payments
from estate.sources import snapshots
from tests.conftest import data_dir, spark_rows


def test_paid_and_set_aside_amounts_add_up_to_all_payments(spark, scratch):
    for sample in ("sf0.01", "odd"):
        root, out = f"{data_dir()}/{sample}", f"{scratch}/reconcile-{sample}"
        paid = jobs.reconcile_payments(spark, root, out).agg(F.sum("paid")).first()[0]
        aside = snapshots.read_output(spark, out, "quarantine")
        every = spark.read.parquet(f"{root}/payment.parquet").distinct()
        assert paid + (aside.agg(F.sum("amount")).first()[0] or 0) == every.agg(F.sum("amount")).first()[0]
        assert {r[0] for r in aside.select("reason").distinct().collect()} == {"unknown_bill", "no_date", "no_amount"}
        assert aside.drop("reason").exceptAll(every.select(aside.drop("reason").columns)).isEmpty()


def test_a_rerun_adds_no_notice_and_a_later_run_only_new_ones(spark, scratch):
    root, out = f"{data_dir()}/sf0.001", f"{scratch}/outbox"
    first = jobs.resident_notifications(spark, root, out)
    assert jobs.resident_notifications(spark, root, out).count() == first.count() > 0
    assert spark_rows(snapshots.read_if_stored(spark, out, "outbox")) == spark_rows(first)
    jobs.resident_notifications(spark, root, out, as_of=dt.date(2025, 8, 1))
    keys = snapshots.read_if_stored(spark, out, "outbox").groupBy("person_id", "kind", "subject").count()
    assert keys.filter("count > 1").isEmpty() and keys.count() > first.count()


def test_rows_of_an_unfinished_append_are_never_read(spark, scratch):
    out = f"{scratch}/unfinished"
    assert snapshots.read_if_stored(spark, out, "a") is None
    snapshots.append(spark, out, {"a": spark.range(3), "b": spark.range(1)})
    spark.range(9).write.parquet(f"{snapshots.version_path(out, snapshots.new_version())}/a")
    snapshots.append(spark, out, {"a": spark.range(3, 5)})
    assert spark_rows(snapshots.read_if_stored(spark, out, "a")) == [(i,) for i in range(5)]
    assert snapshots.read_if_stored(spark, out, "b").count() == 1


def test_risk_beats_a_constant_forecast(spark):
    root = f"{data_dir()}/sf0.01"
    t = jobs._t(spark, root, "monthly_bill", "service", "payment", "apartment")
    b = payments._amounts(t).filter("total_amount > 0").checkpoint()
    outcome = payments._outcomes(t, b, 30).select("bill_id", "late")
    before = payments._outcomes(t, b.filter("date_add(cast(submitted_at as date), 30) < date '2025-01-01'"), 30)
    constant = before.agg(F.avg("late")).first()[0]
    risk = jobs.late_payment_risk(spark, root)
    own, plain, rows = risk.join(outcome, "bill_id").agg(
        F.avg((F.col("late_risk") - F.col("late")) ** 2), F.avg((constant - F.col("late")) ** 2), F.count("*")).first()
    assert rows == risk.count() == b.filter("date_trunc('month', submitted_at) = '2025-01-01'").count() >= 500
    assert own < 0.95 * plain
    assert risk.filter("late_risk between 0 and 1").count() == rows


def test_risk_without_history_or_payments(spark):
    at = dt.datetime(2025, 1, 5)
    t = {
        "monthly_bill": spark.createDataFrame([(1, "A", "S1", at), (1, "A", "S1", at), (2, None, "S1", at), (3, "A", "S0", at)],
                                              "bill_id long, apartment_no string, service_id string, submitted_at timestamp_ntz"),
        "service": spark.createDataFrame([("S1", Decimal("5"))], "service_id string, cost decimal(19,4)"),
        "payment": spark.createDataFrame([], "payment_id long, bill_id long, paid_at timestamp_ntz, amount decimal(19,4)"),
        "apartment": spark.createDataFrame([("A",)], "apartment_no string"),
    }
    assert spark_rows(payments.late_payment_risk(t, dt.date(2025, 1, 1), 30)) == [(1, 0.5), (2, 0.5)]


def test_merged_residents_leave_no_reference_behind(spark, scratch):
    root, out = f"{data_dir()}/odd", f"{scratch}/merged"
    merged = {r["person_id"]: r["kept_person_id"] for r in jobs.merge_duplicate_residents(spark, root, out).collect()}
    raw = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("person", "community_event", "event_attendee", "guest", "room_booking")}
    new = {n: snapshots.read_output(spark, out, n) for n in raw}
    assert merged and len({snapshots.latest_version(spark, out, n) for n in raw}) == 1
    people = {r["person_id"]: r["ssn"] for r in raw["person"].collect()}
    ring = jobs.demo_keyring(spark)
    stored = new["person"].select("person_id", protect.decrypt("ssn_cipher", ring, jobs.CIPHER_KEY_ID).alias("ssn")).collect()
    assert {r["person_id"]: r["ssn"] for r in stored} == {p: s for p, s in people.items() if p not in merged}
    assert "ssn" not in new["person"].columns
    for name, column in [("community_event", "organizer_id"), ("guest", "person_id"), ("room_booking", "person_id")]:
        moved = [tuple(merged.get(v, v) if c == column else v for c, v in r.asDict().items()) for r in raw[name].collect()]
        assert sorted(moved, key=repr) == sorted(map(tuple, new[name].collect()), key=repr)
    family = set(merged) | set(merged.values())
    pairs = [tuple(r) for r in raw["event_attendee"].select("person_id", "event_id").collect()]
    want = [p for p in pairs if p[0] not in family] + list({(merged.get(p, p), e) for p, e in pairs if p in family})
    assert sorted(want) == sorted(tuple(r) for r in new["event_attendee"].select("person_id", "event_id").collect())


def test_paid_off_bills_are_summed_where_the_join_left_them(spark, capsys):
    """A reversal reopens a bill; made-up payments."""
    t = {
        "monthly_bill": spark.sql("select * from values (1L, 'a', 's', timestamp_ntz'2024-01-01 00:00:00'), (2L, 'a', 's', timestamp_ntz'2024-01-02 00:00:00')"
                                  " as b(bill_id, apartment_no, service_id, submitted_at)"),
        "service": spark.sql("select 's' as service_id, cast(10 as decimal(19,4)) as cost"),
        "payment": spark.sql("select payment_id, bill_id, to_timestamp_ntz(day) as paid_at, cast(amount as decimal(19,4)) as amount from values"
                             " (1L, 1L, '2024-02-01', 10), (2L, 1L, '2024-02-02', -4), (3L, 1L, '2024-02-03', 5), (4L, 2L, '2024-02-01', 9)"
                             " as p(payment_id, bill_id, day, amount)"),
    }
    t["payment"] = t["payment"].unionByName(spark.sql("select 5L as payment_id, 1L as bill_id, to_timestamp_ntz('2024-02-04') as paid_at, cast(2 as decimal(19,4)) as amount"))
    found = payments.paid_off_bills(t)
    assert [(r["bill_id"], r["paid_off_at"].isoformat()) for r in found.collect()] == [(1, "2024-02-03T00:00:00")]
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "rangepartitioning" not in plan and "ExistingRDD" not in plan
