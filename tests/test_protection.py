"""SSN protection: round trips, keyed tokens, key hygiene in plans, uniqueness and ingest."""

import hashlib
import hmac
import io
import contextlib
import tempfile

from pyspark.sql import functions as F

from estate import jobs
from estate.functions import protect
from estate.plans import checks, loading
from estate.sources import read_tables
from estate.sources.snapshots import read_output
from tests.conftest import data_dir

# Keys made up for the tests.
TEST_KEYS = {"c1": b"0123456789abcdef", "c2": b"fedcba9876543210", "tok": b"test-token-key"}


def _plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


def test_encrypt_round_trip_and_wrong_key(spark):
    ring = protect.keyring(spark, TEST_KEYS)
    # made-up SSNs, including odd forms
    df = spark.createDataFrame([(1, "900-12-3456"), (2, "900123456"), (3, "900-12-3456"), (4, None)],
                               "id long, ssn string")
    enc = df.select("id", "ssn", protect.encrypt("ssn", ring, "c1").alias("c")).checkpoint()
    rows = enc.select("id", "ssn", protect.decrypt("c", ring, "c1").alias("back"),
                      protect.try_decrypt("c", ring, "c2").alias("wrong"), "c").collect()
    for r in rows:
        assert r.back == r.ssn
        assert r.wrong is None or r.wrong != r.ssn
    same = [r.c for r in rows if r.ssn == "900-12-3456"]
    assert same[0] != same[1]  # randomized


def test_token_is_hmac_sha256_of_exact_text(spark):
    ring = protect.keyring(spark, TEST_KEYS)
    texts = ["900-12-3456", "900123456", "900-12-3456 ", "é"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.t for r in df.select("s", protect.token("s", ring, "tok").alias("t")).collect()}
    for t in texts:
        assert got[t] == hmac.new(TEST_KEYS["tok"], t.encode(), hashlib.sha256).hexdigest()


def test_keys_never_appear_in_plans(spark):
    root = f"{data_dir()}/sf0.001"
    ring = jobs.demo_keyring(spark)
    t = read_tables(spark, root, ["person", "apartment"])
    df = loading.validate_people(t["person"], t["apartment"], ring, jobs.CIPHER_KEY_ID, jobs.TOKEN_KEY_ID)
    df.count()
    text = _plan_text(df)
    for key in jobs.DEMO_KEYS.values():
        assert key.decode() not in text
        assert key.hex() not in text.lower()
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_encrypt_ssn_job_decrypts_to_every_ssn(spark):
    root = f"{data_dir()}/odd"
    ring = jobs.demo_keyring(spark)
    got = jobs.encrypt_ssn(spark, root).select("person_id", protect.decrypt("ssn_cipher", ring, jobs.CIPHER_KEY_ID)
                                               .alias("ssn"))
    want = read_tables(spark, root, ["person"])["person"].select("person_id", "ssn").distinct().filter("ssn IS NOT NULL")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rotation_moves_ciphers_to_the_new_key(spark):
    ring = jobs.demo_keyring(spark)
    root = f"{data_dir()}/sf0.001"
    stored = jobs.encrypt_ssn(spark, root).checkpoint()
    rotated = loading.rotate_ssn_key(stored, ring, jobs.CIPHER_KEY_ID, jobs.NEXT_CIPHER_KEY_ID).checkpoint()
    pair = stored.select("person_id", protect.decrypt("ssn_cipher", ring, jobs.CIPHER_KEY_ID).alias("old")).join(
        rotated.select("person_id", protect.decrypt("ssn_cipher", ring, jobs.NEXT_CIPHER_KEY_ID).alias("new"),
                       protect.try_decrypt("ssn_cipher", ring, jobs.CIPHER_KEY_ID).alias("stale")), "person_id")
    rows = pair.collect()
    assert len(rows) == stored.count()
    assert all(r.old == r.new and (r.stale is None or r.stale != r.old) for r in rows)


def test_unique_ssn_matches_brute_force(spark):
    root = f"{data_dir()}/odd"
    ring = jobs.demo_keyring(spark)
    got = {r.person_id: (r.ssn_token, r.kept_person_id)
           for r in checks.check_unique_ssn(read_tables(spark, root, ["person"]), ring, jobs.TOKEN_KEY_ID).collect()}
    people = {(r.person_id, r.ssn) for r in spark.read.parquet(f"{root}/person.parquet").collect() if r.ssn is not None}
    first = {}
    for pid, ssn in people:
        tok = hmac.new(jobs.DEMO_KEYS[jobs.TOKEN_KEY_ID], ssn.encode(), hashlib.sha256).hexdigest()
        first[tok] = min(first.get(tok, pid), pid)
    want = {}
    for pid, ssn in people:
        tok = hmac.new(jobs.DEMO_KEYS[jobs.TOKEN_KEY_ID], ssn.encode(), hashlib.sha256).hexdigest()
        if first[tok] < pid:
            want[pid] = (tok, first[tok])
    assert got == want


def test_ingest_people_rules_and_storage(spark):
    root = f"{data_dir()}/odd"
    t = read_tables(spark, root, ["person", "apartment"])
    store = tempfile.mkdtemp(prefix="estate-ingest-")
    ring = jobs.demo_keyring(spark)
    out = loading.ingest_people(t["person"], t["apartment"], ring, jobs.CIPHER_KEY_ID, jobs.TOKEN_KEY_ID, store)
    rows = {r.person_id: r for r in out.collect()}
    raw = {r.person_id: r for r in t["person"].collect()}
    apts = {r.apartment_no for r in t["apartment"].collect()}
    import re
    phone = re.compile(r"[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}")
    early = {}
    for pid, r in raw.items():
        rule = None
        if r.ssn is None or r.person_name is None or r.apartment_no is None:
            rule = "not_null"
        elif len(r.ssn) > 11 or len(r.person_name) > 255 or (r.phone and len(r.phone) > 12) or len(r.apartment_no) > 12:
            rule = "length"
        elif r.phone is None or not phone.fullmatch(r.phone):
            rule = "phone"
        elif r.apartment_no not in apts:
            rule = "foreign_key"
        early[pid] = rule
    first = {}
    for pid, r in raw.items():
        if early[pid] is None:
            tok = hmac.new(jobs.DEMO_KEYS[jobs.TOKEN_KEY_ID], r.ssn.encode(), hashlib.sha256).hexdigest()
            first[tok] = min(first.get(tok, pid), pid)
    for pid, r in raw.items():
        want = early[pid]
        if want is None:
            tok = hmac.new(jobs.DEMO_KEYS[jobs.TOKEN_KEY_ID], r.ssn.encode(), hashlib.sha256).hexdigest()
            want = "unique_ssn" if first[tok] < pid else None
        assert rows[pid].rule == want, pid
        assert rows[pid].accepted == (want is None)
    stored = read_output(spark, store, "person")
    assert "ssn" not in stored.columns
    assert stored.count() == sum(1 for r in rows.values() if r.accepted)
    back = stored.select("person_id", protect.decrypt("ssn_cipher", ring, jobs.CIPHER_KEY_ID).alias("ssn")).collect()
    assert all(raw[r.person_id].ssn == r.ssn for r in back)
