"""Validated loading: appends, resident ingest, full dataset loads, deletes and ids.

Validation is lazy in Spark: an unused check column is pruned and never runs.
Every job here therefore evaluates its rules once into a checkpointed table in
the shared checkpoint folder, runs actions on that table (counts, the
raise-on-violation test) and writes from the same rows.  Randomized SSN
ciphertext is produced once before that checkpoint, and the plaintext SSN is
dropped before anything is stored.

Foreign keys are checked in two steps: the distinct referenced values are
compared with the parent keys (a partial aggregate), and only the orphan values,
broadcast when few, are joined back to the rows.  A hot apartment or service
therefore never concentrates a shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions import protect
from estate.functions.rules import key_text, phone_ok, time_ok
from estate.model import SPECS, load_levels
from estate.operators.identity import assign_sequence
from estate.operators.lookup import in_values, is_small, missing_values, small
from estate.plans.checks import contract_reasons
from estate.plans.common import Tables
from estate.session import ensure_checkpoint_dir, side_by_side
from estate.sources import snapshots


REPEATED_KEYS = 2_000_000  # so many keys without further columns can be broadcast


class ValidationError(ValueError):
    """Raised when a batch validated in mode 'raise' holds a rejected row; nothing was written."""


def _first(rules: list[tuple[F.Column, str]]) -> F.Column:
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def with_orphan_flag(df: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """`df` with boolean `flag`: True when non-null `column` matches none of `parent_keys` (one column)."""
    parent_column = parent_keys.columns[0]
    return in_values(df, column, missing_values(df, column, parent_keys, parent_column), flag)


def with_repeated_key_flag(rows: DataFrame, key: list[str], flag: str) -> DataFrame:
    """`rows` with boolean `flag`: True when every `key` column is set and another row has the same key.

    Keys are counted with a partial aggregate, so a hot key collapses before
    the shuffle; only the repeated keys are checkpointed and joined back
    behind a size check, and no key's rows are gathered into one task.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    repeated = (rows.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(*key, F.lit(True).alias(flag)).checkpoint())
    out = rows.join(small(repeated), key, "left")
    return out.select(*rows.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def distinct_rows(raw: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """Distinct rows of `raw` with `_copies` and `_pk`: True when another, different row has the same complete key.

    A row whose key occurs once has no copy, so only the keys are shuffled to
    count them, and whole rows only where a key is missing or repeated.  If
    more than `REPEATED_KEYS` keys are repeated, all rows are grouped.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    repeated = (raw.filter(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(*key, F.lit(True).alias("_again")).checkpoint())
    if not is_small(repeated, REPEATED_KEYS):
        return with_repeated_key_flag(raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), key, "_pk")
    marked = raw.select(*columns).join(F.broadcast(repeated), key, "left")
    alone = complete & F.col("_again").isNull()
    single = marked.filter(alone).select(*columns, F.lit(1).cast("long").alias("_copies"), F.lit(False).alias("_pk"))
    others = marked.filter(~alone).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return single.unionByName(with_repeated_key_flag(others, key, "_pk"))


def contract_flags(t: Tables, as_of: dt.date) -> DataFrame:
    """One row per known service_id: `_contract`, a reason its contract is not running (NULL if running).

    A service_id held by several rows fails when any of them fails, so a bill
    joined to this table keeps exactly one row.
    """
    per = contract_reasons(t, as_of).groupBy("service_id").agg(F.min("reason").alias("_contract"))
    return small(per.withColumn("_svc_known", F.lit(True)))


def _length_rules(spec_cols: dict[str, int]) -> F.Column:
    conds = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in spec_cols.items()]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


# ---------------------------------------------------------------- bills

def validate_bills(batch: DataFrame, t: Tables, as_of: dt.date, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct bill_id of `batch` with `accepted` and the first failing `rule`.

    Rules in order: not_null (bill_date, apartment_no or service_id NULL),
    foreign_key (apartment or service unknown, exact match), contract (the
    service's contract is unknown, has no end or ends on or before `as_of`),
    primary_key (the bill_id is already stored).
    """
    b = batch.select("bill_id", "bill_date", "apartment_no", "service_id", "submitted_at").distinct()
    b = with_orphan_flag(b, "apartment_no", t["apartment"].select("apartment_no"), "_bad_apt")
    b = with_orphan_flag(b, "service_id", t["service"].select("service_id"), "_bad_svc")
    b = b.join(contract_flags(t, as_of).drop("_svc_known"), "service_id", "left")
    if stored is not None:
        known = stored.select("bill_id").distinct().withColumn("_stored", F.lit(True))
        b = b.join(known, "bill_id", "left")
    else:
        b = b.withColumn("_stored", F.lit(None).cast("boolean"))
    rule = _first([
        (F.col("bill_date").isNull() | F.col("apartment_no").isNull() | F.col("service_id").isNull(), "not_null"),
        (F.col("_bad_apt") | F.col("_bad_svc"), "foreign_key"),
        (F.col("_contract").isNotNull(), "contract"),
        (F.coalesce(F.col("_stored"), F.lit(False)), "primary_key"),
    ])
    return b.select("bill_id", "bill_date", "apartment_no", "service_id", "submitted_at",
                    rule.isNull().alias("accepted"), rule.alias("rule"))


def append_bills(batch: DataFrame, t: Tables, as_of: dt.date, store: str, mode: str = "raise") -> DataFrame:
    """Validate `batch` and append it to the bill table under `store`.

    mode 'raise': any rejected bill raises `ValidationError` and nothing is
    appended.  mode 'quarantine': accepted bills are added to table
    `monthly_bill` under `store` and rejected ones, with their rule, to
    `quarantine`, both in one commit, so a run that was stopped can simply be
    repeated.  Returns one row per distinct bill of the batch.
    """
    if mode not in ("raise", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    stored = snapshots.read_if_stored(spark, store, "monthly_bill")
    checked = validate_bills(batch, t, as_of, stored).checkpoint()
    if mode == "raise" and not checked.filter(~F.col("accepted")).isEmpty():
        raise ValidationError("batch holds rejected bills; nothing appended")
    cols = SPECS["monthly_bill"].columns
    rejected = checked.filter(~F.col("accepted")).select(
        F.lit("monthly_bill").alias("table_name"), F.col("bill_id").cast("string").alias("row_key"), "rule", *cols)
    snapshots.append(spark, store, {"monthly_bill": checked.filter("accepted").select(*cols), "quarantine": rejected})
    return checked.select("bill_id", "bill_date", "apartment_no", "service_id", "accepted", "rule")


# ---------------------------------------------------------------- people

PERSON_LIMITS = {"ssn": 11, "person_name": 255, "phone": 12, "apartment_no": 12}


def protect_people(people: DataFrame, ring: DataFrame, cipher_key_id: str, token_key_id: str) -> DataFrame:
    """People with `ssn_cipher` and `ssn_token` in place of the plaintext `ssn` (NULL stays NULL).

    Flags that need the plaintext (`_ssn_null`, `_ssn_long`) are computed here,
    so nothing downstream ever sees it.
    """
    return people.select(
        *[c for c in people.columns if c != "ssn"],
        protect.encrypt("ssn", ring, cipher_key_id).alias("ssn_cipher"),
        protect.token("ssn", ring, token_key_id).alias("ssn_token"),
        F.col("ssn").isNull().alias("_ssn_null"),
        F.coalesce(F.length("ssn") > PERSON_LIMITS["ssn"], F.lit(False)).alias("_ssn_long"))


def validate_people(raw: DataFrame, apartments: DataFrame, ring: DataFrame, cipher_key_id: str,
                    token_key_id: str, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct person_id with cipher, token, `accepted` and the first failing `rule`.

    Rules in order: not_null (ssn, person_name or apartment_no NULL), length,
    phone, foreign_key (apartment unknown), unique_ssn (a lower person_id that
    passes the earlier rules, or an already stored person, has the same token),
    primary_key (the person_id is already stored).
    """
    p = raw.select("person_id", "ssn", "person_name", "phone", "apartment_no").distinct()
    p = protect_people(p, ring, cipher_key_id, token_key_id)
    p = with_orphan_flag(p, "apartment_no", apartments.select("apartment_no"), "_bad_apt")
    early = _first([
        (F.col("_ssn_null") | F.col("person_name").isNull() | F.col("apartment_no").isNull(), "not_null"),
        (F.col("_ssn_long") | _length_rules({k: v for k, v in PERSON_LIMITS.items() if k != "ssn"}), "length"),
        (~phone_ok("phone"), "phone"),
        (F.col("_bad_apt"), "foreign_key"),
    ])
    p = p.withColumn("_early", early)
    passing = p.filter(F.col("_early").isNull()).select("ssn_token", "person_id")
    holders = passing.groupBy("ssn_token").agg(F.min("person_id").alias("_holder"))
    p = p.join(holders, "ssn_token", "left")
    dup = F.col("_holder").isNotNull() & (F.col("_holder") < F.col("person_id"))
    if stored is not None:
        st = stored.select("ssn_token").filter(F.col("ssn_token").isNotNull()).distinct().withColumn(
            "_tok_stored", F.lit(True))
        ids = stored.select("person_id").distinct().withColumn("_id_stored", F.lit(True))
        p = p.join(st, "ssn_token", "left").join(ids, "person_id", "left")
        dup = dup | F.coalesce(F.col("_tok_stored"), F.lit(False))
        id_taken = F.coalesce(F.col("_id_stored"), F.lit(False))
    else:
        id_taken = F.lit(False)
    rule = F.coalesce(F.col("_early"), F.when(dup, F.lit("unique_ssn")), F.when(id_taken, F.lit("primary_key")))
    return p.select("person_id", "person_name", "phone", "apartment_no", "ssn_cipher", "ssn_token",
                    rule.isNull().alias("accepted"), rule.alias("rule"))


def ingest_people(raw: DataFrame, apartments: DataFrame, ring: DataFrame, cipher_key_id: str, token_key_id: str,
                  store: str) -> DataFrame:
    """Register residents: encrypt and tokenize SSNs, validate, add accepted people to table `person` under `store`.

    Rejected submissions go to `quarantine` with their rule in the same commit.  No
    plaintext SSN is written anywhere, including checkpoints.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    stored = snapshots.read_if_stored(spark, store, "person")
    checked = validate_people(raw, apartments, ring, cipher_key_id, token_key_id, stored).checkpoint()
    cols = stored_columns("person")
    rejected = checked.filter(~F.col("accepted")).select(
        F.lit("person").alias("table_name"), F.col("person_id").cast("string").alias("row_key"), "rule", *cols)
    snapshots.append(spark, store, {"person": checked.filter("accepted").select(*cols), "quarantine": rejected})
    return checked


# ---------------------------------------------------------------- whole dataset

def check_table(name: str, raw: DataFrame, accepted: dict[str, DataFrame], as_of: dt.date, t_raw: Tables,
                ring: DataFrame | None = None, cipher_key_id: str = "", token_key_id: str = "") -> DataFrame:
    """Distinct rows of `raw` with `_copies` and `rule` (NULL when accepted); the keys are needed for persons only."""
    spec = SPECS[name]
    rows = distinct_rows(raw, spec.columns, list(spec.key))
    required = [c for c in spec.required]
    if name == "person":
        rows = protect_people(rows, ring, cipher_key_id, token_key_id)
        nulls = F.col("_ssn_null")
        for c in required:
            if c != "ssn":
                nulls = nulls | F.col(c).isNull()
        lengths = F.col("_ssn_long") | _length_rules({c: n for c, n in spec.lengths.items() if c != "ssn"})
    else:
        nulls = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        lengths = _length_rules(spec.lengths)
    times = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & ~time_ok(c) for c in spec.times], F.lit(False))
    fk_flags = []
    for i, r in enumerate(spec.references):
        flag = f"_fk{i}"
        rows = with_orphan_flag(rows, r.column, accepted[r.parent].select(r.parent_column), flag)
        fk_flags.append(F.col(flag))
    fk = reduce(lambda a, b: a | b, fk_flags, F.lit(False))
    rules = [(nulls, "not_null"), (lengths, "length"), (times, "time"), (F.col("_pk"), "primary_key")]
    if name == "person":
        rules.append((~phone_ok("phone"), "phone"))
    if name == "monthly_bill":
        rows = rows.join(contract_flags(t_raw, as_of), "service_id", "left")
        bad_contract = F.col("service_id").isNotNull() & (F.col("_svc_known").isNull()
                                                          | F.col("_contract").isNotNull())
        rules.append((bad_contract, "contract"))
    rules.append((fk, "foreign_key"))
    rows = rows.withColumn("rule", _first(rules))
    if name == "person":
        passing = rows.filter(F.col("rule").isNull()).select("ssn_token", "person_id")
        holders = passing.groupBy("ssn_token").agg(F.min("person_id").alias("_holder"))
        rows = rows.join(holders, "ssn_token", "left").withColumn(
            "rule", F.coalesce(F.col("rule"), F.when(F.col("_holder") < F.col("person_id"), F.lit("unique_ssn"))))
    return rows


def stored_columns(name: str) -> list[str]:
    cols = SPECS[name].columns
    if name == "person":
        return ["person_id", "ssn_cipher", "ssn_token"] + [c for c in cols if c not in ("person_id", "ssn")]
    return cols


def _load_table(name: str, t: Tables, accepted: dict[str, DataFrame], base: str, as_of: dt.date, ring: DataFrame,
                cipher_key_id: str, token_key_id: str) -> tuple[DataFrame, tuple[str, int, int, int, int]]:
    spark = t[name].sparkSession
    staged = f"{base}/_checked/{name}"
    check_table(name, t[name], accepted, as_of, t, ring, cipher_key_id, token_key_id).write.parquet(staged)
    checked = spark.read.parquet(staged)
    checked.filter(F.col("rule").isNull()).select(*stored_columns(name)).write.parquet(f"{base}/{name}")
    (checked.filter(F.col("rule").isNotNull())
     .select(key_text(list(SPECS[name].key)).alias("row_key"), "rule",
             F.to_json(F.struct(*stored_columns(name)), {"ignoreNullFields": "false"}).alias("row"))
     .write.parquet(f"{base}/quarantine/table_name={name}"))
    counts = checked.agg(
        F.sum("_copies").alias("rows_in"),
        F.count(F.when(F.col("rule").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("rule").isNotNull(), 1)).alias("rejected"),
        F.sum(F.col("_copies") - 1).alias("repeated")).first()
    row = (name, *[int(counts[c] or 0) for c in ["rows_in", "accepted", "rejected", "repeated"]])
    return spark.read.parquet(f"{base}/{name}"), row


def load_into(t: Tables, base: str, as_of: dt.date, ring: DataFrame, cipher_key_id: str,
              token_key_id: str) -> list[tuple[str, int, int, int, int]]:
    """Load all tables parents first into folder `base`; return (table, rows_in, accepted, rejected, repeated).

    A row is rejected by its own table's rules or when a non-null reference
    matches no accepted parent row, so rejections cascade to children.  Exact
    copies count once; the rest are `repeated`.  Accepted rows are written typed
    to `<base>/<table>`, rejected ones with key, rule and the
    whole row as JSON to `<base>/quarantine/table_name=<table>` (read
    `<base>/quarantine` for all of them), so they can be repaired from there.  Each table's checked rows are written once to
    `<base>/_checked/<table>` (without plaintext SSNs) and both outputs and
    counts are read from there.  Children are checked against the parent rows
    read back from storage, which also cuts the lineage between levels.

    Tables of one dependency level do not read each other, so their jobs are
    submitted together from a thread pool and run side by side on the
    cluster instead of leaving it idle behind one small table at a time.
    """
    spark = next(iter(t.values())).sparkSession
    ensure_checkpoint_dir(spark)
    accepted: dict[str, DataFrame] = {}
    summary = []
    for level in load_levels([n for n in SPECS if n in t]):
        done = side_by_side(
            spark, lambda n: _load_table(n, t, accepted, base, as_of, ring, cipher_key_id, token_key_id), level)
        for name, (stored, row) in zip(level, done):
            accepted[name] = stored
            summary.append(row)
    return summary


SUMMARY_SCHEMA = "table_name string, rows_in long, accepted long, rejected long, repeated long"


def load_dataset(t: Tables, out_root: str, as_of: dt.date, ring: DataFrame, cipher_key_id: str,
                 token_key_id: str) -> tuple[DataFrame, str]:
    """Load all tables into a new committed version under `out_root`; return the summary and the version.

    See `load_into`.  The version is committed only after every table is
    written, so readers never see a partial load.
    """
    spark = next(iter(t.values())).sparkSession
    version = snapshots.new_version()
    base = snapshots.version_path(out_root, version)
    summary = load_into(t, base, as_of, ring, cipher_key_id, token_key_id)
    spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1).write.parquet(f"{base}/_summary")
    snapshots.commit(spark, out_root, version, [s[0] for s in summary] + ["quarantine"])
    return spark.read.parquet(f"{base}/_summary"), version


# ---------------------------------------------------------------- deletes, ids, keys

def delete_services(t: Tables, condition: F.Column, out_root: str) -> DataFrame:
    """Delete services matching `condition` unless a bill references them; write the rest as a new version.

    Returns one row per matching service: service_id, bill_count, deleted.
    """
    spark = t["service"].sparkSession
    ensure_checkpoint_dir(spark)
    s = t["service"]
    matching = s.filter(F.coalesce(condition, F.lit(False))).select("service_id").distinct()
    refs = (t["monthly_bill"].select("bill_id", "service_id").distinct()
            .join(matching, "service_id", "left_semi")
            .groupBy("service_id").agg(F.count(F.lit(1)).alias("bill_count")))
    result = (matching.join(refs, "service_id", "left")
              .select("service_id", F.coalesce("bill_count", F.lit(0)).cast("long").alias("bill_count"))
              .withColumn("deleted", F.col("bill_count") == 0)).checkpoint()
    gone = result.filter("deleted").select("service_id")
    version = snapshots.new_version()
    s.join(gone, "service_id", "left_anti").write.parquet(f"{snapshots.version_path(out_root, version)}/service")
    snapshots.commit(spark, out_root, version, ["service"])
    return result


def delete_blockers(t: Tables, condition: F.Column) -> DataFrame:
    """For services matching `condition`: each child table and count of references blocking deletion."""
    matching = t["service"].filter(F.coalesce(condition, F.lit(False))).select("service_id").distinct()
    refs = (t["monthly_bill"].select("bill_id", "service_id").distinct()
            .join(matching, "service_id", "left_semi")
            .groupBy("service_id").agg(F.count(F.lit(1)).alias("ref_count")))
    return refs.select("service_id", F.lit("monthly_bill").alias("child_table"), "ref_count")


def assign_identity(t: Tables, start: int = 0) -> DataFrame:
    """Dense receipt numbers from start + 1 for distinct bills in (submitted_at, bill_id) order."""
    b = t["monthly_bill"].select("submitted_at", "bill_id")
    return assign_sequence(b, ["submitted_at", "bill_id"], "receipt_no", start, distinct=True).select(
        "bill_id", "submitted_at", "receipt_no")


def rotate_ssn_key(stored: DataFrame, ring: DataFrame, old_key_id: str, new_key_id: str) -> DataFrame:
    """Re-encrypt `ssn_cipher` from one key to another; the plaintext exists only inside the expression."""
    plain = protect.decrypt("ssn_cipher", ring, old_key_id)
    return stored.withColumn("ssn_cipher", protect.encrypt(plain, ring, new_key_id))
