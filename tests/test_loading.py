"""Loading jobs against brute-force pandas versions, and the guarantees of the write paths."""

import datetime as dt
import hashlib
import hmac
import re
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from estate import jobs
from estate.functions import protect
from estate.model import SPECS, load_order
from estate.plans import billing, common, loading, refresh
from estate.sources import read_tables, snapshots
from estate.sources.tables import read_if_written
from tests.conftest import data_dir, spark_rows

TIME = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
PHONE = re.compile(r"[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}")
AS_OF = pd.Timestamp(jobs.AS_OF)


def _null(v):
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT


def brute_load(root):
    """Per table: (rows_in, accepted, rejected, repeated), following the declared rules row by row."""
    raw = {n: pd.read_parquet(f"{root}/{n}.parquet") for n in SPECS}
    services = {r.service_id: r.contractor_id for r in raw["service"].itertuples()}
    ends = {r.contractor_id: r.contract_end for r in raw["contractor"].itertuples()}
    accepted_keys = {}
    out = {}
    for name in load_order():
        spec = SPECS[name]
        df = raw[name]
        rows = {}
        for rec in df.itertuples(index=False):
            t = tuple(None if _null(v) else v for v in rec)
            rows[t] = rows.get(t, 0) + 1
        cols = spec.columns
        keyed = {}
        for t in rows:
            k = tuple(t[cols.index(c)] for c in spec.key)
            keyed.setdefault(k, []).append(t)
        good = []
        for t in rows:
            r = dict(zip(cols, t))
            bad = any(r[c] is None for c in spec.required)
            bad |= any(r[c] is not None and len(r[c]) > n for c, n in spec.lengths.items())
            bad |= any(r[c] is not None and not TIME.fullmatch(r[c]) for c in spec.times)
            k = tuple(r[c] for c in spec.key)
            bad |= all(v is not None for v in k) and len(keyed[k]) > 1
            if name == "person":
                bad |= r["phone"] is None or not PHONE.fullmatch(r["phone"])
            if name == "monthly_bill" and r["service_id"] is not None:
                c = services.get(r["service_id"], "\0missing")
                end = ends.get(c, "\0missing")
                bad |= c == "\0missing" or isinstance(end, str) or _null(end) or pd.Timestamp(end) <= AS_OF
            for ref in spec.references:
                v = r[ref.column]
                bad |= v is not None and v not in accepted_keys[(ref.parent, ref.parent_column)]
            if not bad:
                good.append(r)
        if name == "person":
            first = {}
            for r in good:
                tok = hmac.new(jobs.DEMO_KEYS[jobs.TOKEN_KEY_ID], r["ssn"].encode(), hashlib.sha256).hexdigest()
                r["_tok"] = tok
                first[tok] = min(first.get(tok, r["person_id"]), r["person_id"])
            good = [r for r in good if first[r["_tok"]] == r["person_id"]]
        for child in SPECS.values():
            for ref in child.references:
                if ref.parent == name:
                    accepted_keys[(name, ref.parent_column)] = {r[ref.parent_column] for r in good}
        n_in = sum(rows.values())
        out[name] = (n_in, len(good), len(rows) - len(good), n_in - len(rows))
    return out


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_load_dataset_matches_brute_force(spark, sample):
    root = f"{data_dir()}/{sample}"
    out = tempfile.mkdtemp(prefix="estate-load-")
    summary, version = loading.load_dataset(read_tables(spark, root), out, jobs.AS_OF, jobs.demo_keyring(spark),
                                            jobs.CIPHER_KEY_ID, jobs.TOKEN_KEY_ID)
    got = {r.table_name: (r.rows_in, r.accepted, r.rejected, r.repeated) for r in summary.collect()}
    assert got == brute_load(root)
    base = snapshots.version_path(out, version)
    stored = spark.read.parquet(f"{base}/person")
    assert "ssn" not in stored.columns and {"ssn_cipher", "ssn_token"} <= set(stored.columns)
    assert stored.count() == got["person"][1]
    q = spark.read.parquet(f"{base}/quarantine")
    assert q.count() == sum(v[2] for v in got.values())
    assert snapshots.latest_version(spark, out) == version


def test_nightly_refresh_outputs_and_rerun(spark):
    root = f"{data_dir()}/sf0.001"
    out = tempfile.mkdtemp(prefix="estate-refresh-")
    t = read_tables(spark, root)
    args = (jobs.AS_OF, jobs.demo_keyring(spark), jobs.CIPHER_KEY_ID, jobs.TOKEN_KEY_ID)
    first, v1 = refresh.nightly_refresh(t, out, *args)
    counts = {r.output_name: r.row_count for r in first.collect()}
    brute = brute_load(root)
    for name, (_, acc, _, _) in brute.items():
        assert counts[name] == acc
    assert counts["quarantine"] == sum(v[2] for v in brute.values())
    base = snapshots.version_path(out, v1)
    accepted = {n: spark.read.parquet(f"{base}/{n}") for n in SPECS}
    assert spark_rows(spark.table("highest_spending")) == spark_rows(billing.highest_spending(accepted))
    second, v2 = refresh.nightly_refresh(t, out, *args)
    assert v2 > v1 and snapshots.latest_version(spark, out) == v2
    assert {r.output_name: r.row_count for r in second.collect()} == counts


def test_append_bills_raise_mode_writes_nothing(spark):
    root = f"{data_dir()}/sf0.001"
    t = read_tables(spark, root)
    store = tempfile.mkdtemp(prefix="estate-append-")
    with pytest.raises(loading.ValidationError):
        loading.append_bills(t["monthly_bill"], t, jobs.AS_OF, store, mode="raise")
    assert snapshots.read_if_stored(spark, store, "monthly_bill") is None


def test_append_bills_quarantine_then_reappend_rejects_stored_ids(spark):
    root = f"{data_dir()}/sf0.001"
    t = read_tables(spark, root)
    store = tempfile.mkdtemp(prefix="estate-append-")
    first = loading.append_bills(t["monthly_bill"], t, jobs.AS_OF, store, mode="quarantine")
    n_ok = first.filter("accepted").count()
    assert snapshots.read_output(spark, store, "monthly_bill").count() == n_ok
    assert snapshots.read_output(spark, store, "quarantine").count() == first.count() - n_ok
    again = loading.append_bills(t["monthly_bill"], t, jobs.AS_OF, store, mode="quarantine")
    assert again.filter("accepted").count() == 0
    assert again.filter("rule = 'primary_key'").count() == n_ok


def test_valid_batch_appends_in_raise_mode(spark):
    root = f"{data_dir()}/sf0.001"
    t = read_tables(spark, root)
    ok = loading.validate_bills(t["monthly_bill"], t, jobs.AS_OF).filter("accepted").drop("accepted", "rule")
    store = tempfile.mkdtemp(prefix="estate-append-")
    loading.append_bills(ok, t, jobs.AS_OF, store, mode="raise")
    assert snapshots.read_output(spark, store, "monthly_bill").count() == ok.count()


def test_delete_services_never_deletes_referenced_ones(spark):
    root = f"{data_dir()}/sf0.01"
    t = read_tables(spark, root)
    out = tempfile.mkdtemp(prefix="estate-delete-")
    res = loading.delete_services(t, F.col("cost") >= 300, out)
    kept = snapshots.read_output(spark, out, "service")
    deleted = {r.service_id for r in res.filter("deleted").collect()}
    referenced = {r.service_id for r in t["monthly_bill"].select("service_id").distinct().collect()}
    assert not deleted & referenced
    assert kept.count() == t["service"].count() - len(deleted)
    assert kept.join(res.filter("deleted"), "service_id", "left_semi").count() == 0


def test_delete_everything_is_refused_while_bills_exist(spark):
    t = read_tables(spark, f"{data_dir()}/sf0.001")
    out = tempfile.mkdtemp(prefix="estate-delete-")
    res = loading.delete_services(t, F.lit(True), out)
    billed = t["monthly_bill"].join(t["service"], "service_id", "left_semi").select("service_id").distinct().count()
    assert res.filter(~F.col("deleted")).count() == billed
    assert snapshots.read_output(spark, out, "service").count() == t["service"].count() - res.filter("deleted").count()


def test_export_statements_replaces_only_rewritten_months(spark):
    root = f"{data_dir()}/sf0.001"
    t = read_tables(spark, root)
    out = tempfile.mkdtemp(prefix="estate-export-") + "/statements"
    written = refresh.export_monthly_statements(t, out)
    back = spark.read.parquet(out)
    want = billing.monthly_statement(t)
    assert spark_rows(back.select(*want.columns)) == spark_rows(want)
    assert written.count() == want.select("bill_month").distinct().count()
    month = want.agg(F.min("bill_month")).first()[0]
    only = spark.createDataFrame([(month,)], "bill_month date")
    # recompute one month after a price change: only that month's folder may change
    cheaper = dict(t)
    cheaper["service"] = t["service"].withColumn("cost", F.lit(1).cast("decimal(19,4)"))
    refresh.export_monthly_statements(cheaper, out, months=only)
    back = spark.read.parquet(out)
    assert back.filter(F.col("bill_month") != F.lit(month)).exceptAll(
        want.filter(F.col("bill_month") != F.lit(month)).select(*back.columns)).count() == 0
    changed = back.filter(F.col("bill_month") == F.lit(month))
    assert {r.amount for r in changed.collect()} != {r.amount for r in want.filter(
        F.col("bill_month") == F.lit(month)).collect()}


def test_a_service_held_by_differing_rows_gives_each_bill_one_row(spark):
    # service s1 has two differing rows: one with a running contract, one with an expired one
    t = {
        "apartment": spark.createDataFrame([("A1", 1, 2)], SPECS["apartment"].schema),
        "contractor": spark.createDataFrame([("c_run", dt.date(2030, 1, 1)), ("c_old", dt.date(2020, 1, 1))],
                                            SPECS["contractor"].schema),
        "service": spark.createDataFrame(
            [("s1", "cleaning", 10, "c_run"), ("s1", "cleaning", 10, "c_old"), ("s2", "repair", 5, "c_run")],
            "service_id string, service_name string, cost int, contractor_id string").select(
            "service_id", "service_name", F.col("cost").cast("decimal(19,4)"), "contractor_id"),
    }
    batch = spark.createDataFrame(
        [(1, dt.date(2024, 5, 1), "A1", "s1", dt.datetime(2024, 5, 2)),
         (1, dt.date(2024, 5, 1), "A1", "s1", dt.datetime(2024, 5, 2)),
         (2, dt.date(2024, 5, 1), "A1", "s2", dt.datetime(2024, 5, 2))], SPECS["monthly_bill"].schema)
    rows = loading.validate_bills(batch, t, jobs.AS_OF).collect()
    assert sorted(((r.bill_id, r.rule) for r in rows), key=repr) == [(1, "contract"), (2, None)]
    flags = loading.contract_flags(t, jobs.AS_OF)
    assert sorted((r.service_id, r._contract) for r in flags.collect()) == [("s1", "expired"), ("s2", None)]


def test_only_a_missing_path_counts_as_nothing_stored(spark, scratch):
    assert read_if_written(spark, f"{scratch}/never-written") is None
    broken = f"{scratch}/broken.parquet"
    with open(broken, "w") as f:
        f.write("this is made up for the test and no Parquet file")
    with pytest.raises(Exception):
        read_if_written(spark, broken)


def test_a_version_with_one_table_leaves_the_others_readable(spark, scratch):
    root = f"{scratch}/versions"
    for version, tables in (("1", ["building", "service"]), ("2", ["service"])):
        for name in tables:
            spark.createDataFrame([(version,)], "version string").write.parquet(f"{root}/v={version}/{name}")
        snapshots.commit(spark, root, version, tables)
    assert snapshots.read_output(spark, root, "building").first()["version"] == "1"
    assert snapshots.read_output(spark, root, "service").first()["version"] == "2"


def test_an_exported_month_without_bills_is_emptied(spark, scratch):
    apartment = spark.createDataFrame([("A", 1, 1)], SPECS["apartment"].schema)
    service = spark.createDataFrame([("S1", "Cleaning", Decimal(5), "C")], SPECS["service"].schema)
    when = dt.datetime(2024, 5, 1)
    bills = [(i, dt.date(2024, i, 1), "A", "S1", when) for i in (1, 2)]
    for kept in (bills, bills[1:]):
        t = {"apartment": apartment, "service": service, "monthly_bill": spark.createDataFrame(kept, SPECS["monthly_bill"].schema)}
        refresh.export_monthly_statements(t, f"{scratch}/statements").collect()
        assert spark.read.parquet(f"{scratch}/statements").count() == len(kept)


def test_distinct_rows_count_copies_and_mark_keys_of_different_rows(spark, monkeypatch):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, "b"), (3, "b"), (None, "a"), (None, "a"), (None, "b")]
    raw = spark.createDataFrame(rows, "key long, value string")
    want = {(1, "a", 1, False), (2, "a", 2, False), (3, "a", 1, True), (3, "b", 2, True), (None, "a", 2, False), (None, "b", 1, False)}
    for most in (loading.REPEATED_KEYS, 1):
        monkeypatch.setattr(loading, "REPEATED_KEYS", most)
        found = [tuple(r) for r in loading.distinct_rows(raw, ["key", "value"], ["key"]).collect()]
        assert len(found) == len(want) and set(found) == want


def test_reports_over_rows_with_own_keys_do_not_group_whole_bills(spark, capsys):
    bills = spark.range(5).selectExpr("id as bill_id", "'s' as service_id")
    common.bills(common.KeyedTables(monthly_bill=bills), ["service_id"]).explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert common.bills({"monthly_bill": bills.union(bills)}, ["service_id"]).count() == 5
