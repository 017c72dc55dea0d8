"""Declared rules as data-quality jobs.

Parquet enforces no key, reference or CHECK rule, so each rule is a job that
returns the offending rows.  The same jobs audit stored tables and gate new
batches in `estate.plans.loading`.  All of them are driven by the table specs
in `estate.model`, so they cover every table with one implementation.

Row keys are reported as text: the key column cast to string, or the key
columns joined by '|' for a composite key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions import protect
from estate.functions.rules import contract_running, key_text, phone_ok, time_ok
from estate.model import SPECS
from estate.operators.lookup import missing_values, only_values, small
from estate.plans.common import Tables, bills, people
from estate.session import side_by_side

ROWS_AT_ONCE = 500_000  # rows of a table that are compared in one task


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _flags(df: DataFrame, table: str, flags: list[tuple[F.Column, F.Column]], extra: dict[str, str]) -> DataFrame:
    """One row per (row, raised flag): each flag is (condition, struct of reported fields)."""
    spec = SPECS[table]
    arr = F.filter(F.array(*[F.when(cond, payload) for cond, payload in flags]), lambda x: x.isNotNull())
    out = df.select(key_text(list(spec.key)).alias("row_key"), F.explode(arr).alias("_f"))
    return out.select(F.lit(table).alias("table_name"), "row_key", *[F.col(f"_f.{k}").alias(k) for k in extra])


def not_null_violations(df: DataFrame, table: str) -> DataFrame:
    spec = SPECS[table]
    flags = [(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in spec.required]
    return _flags(df, table, flags, {"column_name": "string"})


def check_not_null(t: Tables) -> DataFrame:
    """Every row leaving a required column NULL: one row per offending row and column."""
    return _union([not_null_violations(t[n], n) for n in SPECS]).distinct()


def type_violations(df: DataFrame, table: str) -> DataFrame:
    spec = SPECS[table]
    flags = [(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule")))
             for c, n in spec.lengths.items()]
    flags += [(F.col(c).isNotNull() & ~time_ok(c), F.struct(F.lit(c).alias("column_name"), F.lit("time").alias("rule")))
              for c in spec.times]
    return _flags(df, table, flags, {"column_name": "string", "rule": "string"})


def check_types(t: Tables) -> DataFrame:
    """Text longer than its declared limit and unreadable times of day, one row per row and column."""
    return _union([type_violations(t[n], n) for n in SPECS if SPECS[n].lengths or SPECS[n].times]).distinct()


def key_conflicts(df: DataFrame, table: str) -> DataFrame:
    """Non-null keys held by two or more rows: row_count and distinct whole rows among them.

    Rows are dealt by key into parts of about `ROWS_AT_ONCE`, so one shuffle
    serves both counts and the memory of a task does not grow with the table.
    """
    spec = SPECS[table]
    key = list(spec.key)
    rows = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    rows = rows.select(*spec.columns).repartition(1 + df.count() // ROWS_AT_ONCE, *key)
    rows = rows.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(*key).agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"), key_text(key).alias("row_key"), "row_count", "distinct_rows")


def check_primary_key(t: Tables) -> DataFrame:
    """Key values held by more than one row, over all tables; their sizes are looked up side by side."""
    spark = next(iter(t.values())).sparkSession
    return _union(side_by_side(spark, lambda n: key_conflicts(t[n], n), SPECS))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null `column` matches no `parent_column` value exactly.

    The distinct referenced values are checked first, and only the orphan
    values are matched back to the child rows (see `estate.operators.lookup`).
    """
    return only_values(child, column, missing_values(child, column, parent, parent_column))


def reference_violations(t: Tables, table: str) -> list[DataFrame]:
    spec = SPECS[table]
    out = []
    for r in spec.references:
        o = orphan_rows(t[table], r.column, t[r.parent], r.parent_column)
        out.append(o.select(F.lit(table).alias("table_name"), key_text(list(spec.key)).alias("row_key"),
                            F.lit(r.column).alias("column_name"), F.col(r.column).cast("string").alias("value")))
    return out


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-null reference matches no parent key exactly, over all declared references.

    Each reference first looks up its orphan values with a small job of its
    own; the tables' lookups are independent, so they run side by side.
    """
    spark = next(iter(t.values())).sparkSession
    parts = side_by_side(spark, lambda n: reference_violations(t, n), [n for n in SPECS if SPECS[n].references])
    return _union([v for vs in parts for v in vs]).distinct()


def check_phone(t: Tables) -> DataFrame:
    """Residents whose phone is NULL or not exactly ddd-ddd-dddd with a first digit 1-9."""
    return people(t, ["phone"]).filter(~phone_ok("phone")).select("person_id", "phone")


def contract_reasons(t: Tables, as_of: dt.date) -> DataFrame:
    """Per known service: NULL when its contract runs past `as_of`, else why not."""
    s = t["service"].select("service_id", "contractor_id")
    c = small(t["contractor"].select("contractor_id", "contract_end", F.lit(True).alias("_known")))
    s = s.join(c, "contractor_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_contractor"))
              .when(F.col("contract_end").isNull(), F.lit("no_end_date"))
              .when(~contract_running("contract_end", as_of), F.lit("expired")))
    return s.select("service_id", reason.alias("reason"))


def check_contract(t: Tables, as_of: dt.date) -> DataFrame:
    """Bills whose service has no running contract as of `as_of`, with the first reason that applies."""
    status = small(contract_reasons(t, as_of).withColumn("_svc", F.lit(True)))
    b = t["monthly_bill"].select("bill_id", "service_id")
    b = b.join(status, "service_id", "left").withColumn(
        "reason", F.when(F.col("_svc").isNull(), F.lit("unknown_service")).otherwise(F.col("reason")))
    found = b.filter(F.col("reason").isNotNull()).select("bill_id", "service_id", "reason")
    # dealt out first, so no task looks for copies among all bills of a large file split
    return found.repartition(1 + t["monthly_bill"].count() // ROWS_AT_ONCE, *found.columns).distinct()


def ssn_tokens(t: Tables, ring: DataFrame, token_key_id: str) -> DataFrame:
    """person_id, ssn_token for each person with an SSN; the plaintext is not carried further."""
    p = people(t, ["ssn"]).filter(F.col("ssn").isNotNull())
    return p.select("person_id", protect.token("ssn", ring, token_key_id).alias("ssn_token"))


def first_holders(tokens: DataFrame, key: str = "ssn_token", member: str = "person_id") -> DataFrame:
    """For each row: the lowest `member` sharing its `key` (a partial aggregate, then a join)."""
    kept = tokens.groupBy(key).agg(F.min(member).alias("kept_" + member))
    return tokens.join(kept, key)


def check_unique_ssn(t: Tables, ring: DataFrame, token_key_id: str) -> DataFrame:
    """Residents whose SSN token already belongs to a resident with a lower id."""
    held = first_holders(ssn_tokens(t, ring, token_key_id))
    return held.filter(F.col("person_id") > F.col("kept_person_id")).select(
        "person_id", "ssn_token", "kept_person_id")


def data_quality_audit(t: Tables, as_of: dt.date, ring: DataFrame, token_key_id: str) -> DataFrame:
    """Violations per table, rule and column over every rule and table."""
    def count(df: DataFrame, rule) -> DataFrame:
        return df.groupBy("table_name", rule.alias("rule"), "column_name").agg(
            F.count(F.lit(1)).alias("violations"))

    nn = count(check_not_null(t), F.lit("not_null"))
    ty = count(check_types(t), F.col("rule"))
    fk = count(check_foreign_keys(t), F.lit("foreign_key"))
    pk = (check_primary_key(t)
          .join(t["monthly_bill"].sparkSession.createDataFrame(
              [(n, "|".join(s.key)) for n, s in SPECS.items()], "table_name string, column_name string"),
              "table_name")
          .groupBy("table_name", F.lit("primary_key").alias("rule"), "column_name")
          .agg(F.sum(F.col("row_count") - 1).alias("violations")))

    def fixed(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            "violations")

    ph = fixed(check_phone(t), "person", "phone", "phone")
    ct = fixed(check_contract(t, as_of), "monthly_bill", "contract", "service_id")
    us = fixed(check_unique_ssn(t, ring, token_key_id), "person", "unique_ssn", "ssn")
    out = _union([nn, ty, fk, pk, ph, ct, us])
    return out.filter(F.col("violations") > 0).select(
        "table_name", "rule", "column_name", F.col("violations").cast("long"))
