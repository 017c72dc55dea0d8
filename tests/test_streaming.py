"""Streaming jobs give the batch result however the input is split and however often they restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from estate import jobs
from estate.functions import protect
from estate.model import SPECS
from estate.plans import billing, loading
from estate.sources import read_tables, snapshots
from estate.streaming import bills, people
from estate.streaming.sources import stream_table
from tests.conftest import data_dir, spark_rows

SAMPLE = "sf0.001"


def _root():
    return f"{data_dir()}/{SAMPLE}"


def _split(name: str, parts: int) -> list[str]:
    """Copies of table `name` cut into `parts` consecutive files, in the table's own (arrival) order."""
    table = pq.read_table(f"{_root()}/{name}.parquet")
    out = tempfile.mkdtemp(prefix=f"estate-split-{name}-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _staged(files: list[str], upto: int) -> str:
    """A landing folder holding the first `upto` files (hard links, so no data is copied)."""
    folder = tempfile.mkdtemp(prefix="estate-landing-")
    for f in files[:upto]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    return folder


def _run_in_two_stops(spark, name, start, files):
    """Run the query over the first half of the files, stop, then restart it over all of them."""
    store = tempfile.mkdtemp(prefix="estate-store-")
    landing = _staged(files, len(files) // 2)
    q = start(stream_table(spark, landing, name, max_files_per_trigger=1), store, f"{store}/_ckpt")
    q.awaitTermination()
    for f in files[len(files) // 2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    q = start(stream_table(spark, landing, name, max_files_per_trigger=2), store, f"{store}/_ckpt")
    q.awaitTermination()
    return store


def test_bill_intake_equals_batch_validation_across_restarts(spark):
    t = read_tables(spark, _root(), ["monthly_bill", "apartment", "service", "contractor"])
    files = _split("monthly_bill", 6)
    store = _run_in_two_stops(spark, "monthly_bill",
                              lambda s, st, ck: bills.start_bill_intake(s, t, jobs.AS_OF, st, ck), files)
    got = bills.intake_result(spark, store)
    want = loading.validate_bills(t["monthly_bill"], t, jobs.AS_OF).drop("submitted_at")
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_running_service_counts_equal_batch_counts(spark):
    t = read_tables(spark, _root(), ["monthly_bill", "service", "apartment"])
    files = _split("monthly_bill", 5)
    store = _run_in_two_stops(spark, "monthly_bill",
                              lambda s, st, ck: bills.start_service_counts(s, t["service"], st, ck), files)
    want = billing.service_frequency(t).select("service_id", "times_used")
    assert spark_rows(bills.service_counts(spark, store)) == spark_rows(want)
    newest = snapshots.version_path(store, snapshots.latest_version(spark, store, "service_counts"))
    assert spark_rows(spark.read.parquet(f"{newest}/service_counts")) == spark_rows(want)  # the stored table itself is current


def test_running_apartment_spend_equals_batch_totals(spark):
    t = read_tables(spark, _root(), ["monthly_bill", "service", "apartment"])
    files = _split("monthly_bill", 4)
    store = _run_in_two_stops(
        spark, "monthly_bill",
        lambda s, st, ck: bills.start_apartment_spend(s, t["apartment"], t["service"], st, ck), files)
    billed = t["monthly_bill"].select("apartment_no").distinct()
    want = billing.apartment_service_total(t).join(billed, "apartment_no", "left_semi").select(
        "apartment_no", "service_total")
    assert spark_rows(bills.apartment_spend(spark, store)) == spark_rows(want)


def test_late_bill_alerts_fire_once_per_late_bill(spark):
    t = read_tables(spark, _root(), ["monthly_bill"])
    files = _split("monthly_bill", 4)
    store = _run_in_two_stops(spark, "monthly_bill",
                              lambda s, st, ck: bills.start_late_bill_alerts(s, st, ck), files)
    got = bills.late_bill_alerts(spark, store)
    assert got.count() == got.select("bill_id").distinct().count()
    assert spark_rows(got) == spark_rows(billing.late_bill_arrivals(t))


def test_people_intake_equals_batch_ingest(spark):
    t = read_tables(spark, _root(), ["person", "apartment"])
    ring = jobs.demo_keyring(spark)
    files = _split("person", 4)
    store = _run_in_two_stops(
        spark, "person",
        lambda s, st, ck: people.start_people_intake(s, t["apartment"], ring, jobs.CIPHER_KEY_ID,
                                                     jobs.TOKEN_KEY_ID, st, ck), files)
    got = people.intake_result(spark, store)
    want = loading.validate_people(t["person"], t["apartment"], ring, jobs.CIPHER_KEY_ID, jobs.TOKEN_KEY_ID)

    def plain(df):
        return df.select("person_id", "person_name", "phone", "apartment_no", "ssn_token", "accepted", "rule",
                         protect.decrypt("ssn_cipher", ring, jobs.CIPHER_KEY_ID).alias("ssn"))

    assert spark_rows(plain(got)) == spark_rows(plain(want))


def test_unsorted_folder_tables_stream_like_their_batch_jobs(spark):
    root = tempfile.mkdtemp(prefix="estate-folder-")
    for name in SPECS:
        os.symlink(f"{_root()}/{name}.parquet", f"{root}/{name}.parquet") if name != "monthly_bill" else (
            spark.read.parquet(f"{_root()}/{name}.parquet").orderBy(F.rand(1)).repartition(4)
            .write.parquet(f"{root}/{name}.parquet"))
    for at in (root, _root()):
        late = jobs.late_bill_arrivals(spark, at)
        assert spark_rows(jobs.stream_late_bill_alerts(spark, at).select(*late.columns)) == spark_rows(late)
    used = jobs.service_frequency(spark, root).select("service_id", "times_used")
    assert spark_rows(jobs.stream_service_frequency(spark, root)) == spark_rows(used)


def test_paid_bills_whatever_arrives_first(spark):
    """Payments before their bill, reversals, re-sent rows and a restart; compared with the batch result."""
    from estate.plans.payments import paid_off_bills
    from estate.streaming.payments import paid_bills, start_paid_bills
    t = read_tables(spark, _root(), ["monthly_bill", "payment", "service"])
    store = tempfile.mkdtemp(prefix="estate-store-")
    bill_files, payment_files = _split("monthly_bill", 2), _split("payment", 3)
    landing = {name: tempfile.mkdtemp(prefix="estate-landing-") for name in ("monthly_bill", "payment")}
    steps = [{"payment": payment_files[1:]}, {"monthly_bill": bill_files}, {"payment": [payment_files[0]]}]
    for i, step in enumerate(steps):
        for name, files in step.items():
            for f in files:
                os.link(f, os.path.join(landing[name], f"{i}-{os.path.basename(f)}"))
        if i == 2:  # both tables send a part again
            os.link(bill_files[0], os.path.join(landing["monthly_bill"], "again.parquet"))
            os.link(payment_files[1], os.path.join(landing["payment"], "again.parquet"))
        start_paid_bills(*[stream_table(spark, landing[n], n) for n in landing], t["service"], store, f"{store}/_ckpt").awaitTermination()
    want = spark_rows(paid_off_bills(t).select("bill_id", "apartment_no", "total_amount", "paid_off_at"))
    assert want and spark_rows(paid_bills(spark, store).select("bill_id", "apartment_no", "total_amount", "paid_off_at")) == want
