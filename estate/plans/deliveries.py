"""Rows that arrive after the first load: later deliveries, new residents and the monthly billing run.

They carry no ids of their own.  Accepted rows are numbered on from the
greatest stored id, and all tables that a job touches change in one commit
together with a record of the job, so repeating a job changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.functions.rules import key_text
from estate.model import MONEY, SPECS
from estate.operators.identity import assign_after
from estate.operators.lookup import small
from estate.plans import loading
from estate.plans.billing import service_contract_status
from estate.plans.common import Tables, services
from estate.session import ensure_checkpoint_dir
from estate.sources import snapshots

# Tables that a delivery may hold, and for those without ids the id column and the order in which it is given.
NUMBERED = {"monthly_bill": ("bill_id", "submitted_at"), "guest": ("guest_id", "visited_at")}
DELIVERED = ["monthly_bill", "community_event", "guest", "event_attendee"]  # parents first


def _stored(spark: SparkSession, store: str, names: list[str]) -> Tables:
    return {n: snapshots.read_output(spark, store, n) for n in names}


def add_delivery(batch: Tables, store: str, delivery: str, as_of: dt.date) -> DataFrame:
    """Add a delivery to the tables that `loading.load_dataset` stored under `store`; one row per distinct delivered row.

    `batch` holds any of monthly_bill, community_event, guest and
    event_attendee.  The id of a bill or visit is only the sender's reference;
    accepted ones get new ids after the greatest stored one, by time and
    reference.  Rows pass the rules of a full load, with stored and newly
    accepted rows as parents.  Rejected ones go to `quarantine` whole, with
    their rule.  The outcome is stored as table `delivery` under the name
    `delivery`; a repeated delivery returns it and adds nothing.

    Columns: table_name, row_key (key or reference), accepted, new_id.
    """
    spark = next(iter(batch.values())).sparkSession
    ensure_checkpoint_dir(spark)
    columns = ["table_name", "row_key", "accepted", "new_id"]
    log = snapshots.read_if_stored(spark, store, "delivery")
    if log is not None and not (before := log.filter(F.col("delivery") == delivery)).isEmpty():
        return before.select(columns)
    parents = _stored(spark, store, ["building", "apartment", "contractor", "service", "person", "community_event"])
    added, outcome, aside = {}, None, None
    for name in [n for n in DELIVERED if n in batch]:
        spec, stored = SPECS[name], snapshots.read_output(spark, store, name)
        checked = loading.check_table(name, batch[name], parents, as_of, parents)
        if name not in NUMBERED:
            taken = stored.select(*spec.key).distinct().withColumn("_taken", F.lit(True))
            checked = checked.join(taken, list(spec.key), "left").withColumn("rule", F.coalesce("rule", F.when(F.col("_taken"), "primary_key")))
        checked = checked.select(*spec.columns, "rule", key_text(list(spec.key)).alias("row_key")).checkpoint()
        good, number = checked.filter("rule is null"), F.lit(None).cast("long")
        if name in NUMBERED:
            column, time = NUMBERED[name]
            numbered = assign_after(good.withColumnRenamed(column, "reference"), stored, column, [time, "reference"]).checkpoint()
            added[name], number = numbered.select(*spec.columns), F.col(column)
            good = numbered
        else:
            added[name] = good.select(*spec.columns)
        if name == "community_event":
            parents[name] = parents[name].select(*spec.columns).unionByName(added[name])
        bad = checked.filter("rule is not null")
        rows = good.select(F.lit(name).alias("table_name"), "row_key", F.lit(True).alias("accepted"), number.alias("new_id")).unionByName(
            bad.select(F.lit(name).alias("table_name"), "row_key", F.lit(False).alias("accepted"), F.lit(None).cast("long").alias("new_id")))
        whole = bad.select("row_key", "rule", F.to_json(F.struct(*spec.columns), {"ignoreNullFields": "false"}).alias("row"), F.lit(name).alias("table_name"))
        outcome = rows if outcome is None else outcome.unionByName(rows)
        aside = whole if aside is None else aside.unionByName(whole)
    version = snapshots.append(spark, store, added | {"delivery": outcome.withColumn("delivery", F.lit(delivery)), "quarantine": aside})
    return snapshots.read_output(spark, store, "delivery", version).select(columns)


def register_residents(arrivals: DataFrame, apartments: DataFrame, ring: DataFrame, cipher_key_id: str, token_key_id: str, store: str) -> DataFrame:
    """Register people without an id after those stored under `store`; one row per arrival.

    `arrivals` has reference, ssn, person_name, phone and apartment_no.  The
    rules are those of `loading.ingest_people`; an SSN is taken if a stored
    person has it, or an arrival with a lower reference that passes the other
    rules.  SSNs are stored as cipher and token under the caller's keys only.

    Columns: reference, person_id (NULL if rejected), ssn_cipher, ssn_token, accepted, rule.
    """
    spark = arrivals.sparkSession
    ensure_checkpoint_dir(spark)
    stored = snapshots.read_if_stored(spark, store, "person")
    # references are no ids, so only the stored tokens can clash
    tokens = None if stored is None else stored.select(F.lit(None).cast("long").alias("person_id"), "ssn_token")
    checked = loading.validate_people(arrivals.withColumnRenamed("reference", "person_id"), apartments, ring, cipher_key_id, token_key_id, tokens)
    checked = checked.withColumnRenamed("person_id", "reference").checkpoint()
    new = assign_after(checked.filter("accepted"), stored, "person_id", ["reference"]).checkpoint()
    rejected = checked.filter("not accepted").withColumn("person_id", F.lit(None).cast("long"))
    cols = loading.stored_columns("person")
    aside = rejected.select(F.lit("person").alias("table_name"), F.col("reference").cast("string").alias("row_key"), "rule", *cols)
    snapshots.append(spark, store, {"person": new.select(*cols), "quarantine": aside})
    return new.unionByName(rejected).select("reference", "person_id", "ssn_cipher", "ssn_token", "accepted", "rule")


def monthly_billing_run(t: Tables, month: dt.date, store: str) -> DataFrame:
    """Bill every apartment again for each service of the month before whose contract still runs at `month`.

    New bills are numbered after the greatest bill_id by apartment_no and
    service_id and added, without an amount, to table `monthly_bill` under
    `store`.  Bills that an earlier run for the month issued are returned as
    they are, so a rerun adds none.
    """
    spark = t["monthly_bill"].sparkSession
    ensure_checkpoint_dir(spark)
    last = (month - dt.timedelta(days=1)).replace(day=1)
    running = small(service_contract_status(t, month).filter("contract_ok = 1").select("service_id").distinct())
    due = (t["monthly_bill"].filter((F.col("bill_date") >= F.lit(last)) & (F.col("bill_date") < F.lit(month)))
           .select("apartment_no", "service_id").distinct()
           .join(running, "service_id", "left_semi").join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi"))
    columns = SPECS["monthly_bill"].columns
    every, stored = t["monthly_bill"].select(columns), snapshots.read_if_stored(spark, store, "monthly_bill")
    issued = every.limit(0)
    if stored is not None:
        every, issued = every.unionByName(stored.select(columns)), stored.filter(F.col("bill_date") == F.lit(month)).select(columns)
        due = due.join(issued, ["apartment_no", "service_id"], "left_anti")
    new = assign_after(due, every, "bill_id", ["apartment_no", "service_id"])
    new = new.withColumns({"bill_date": F.lit(month), "submitted_at": F.lit(month).cast("timestamp_ntz")}).select(columns).checkpoint()
    if not new.isEmpty():
        snapshots.append(spark, store, {"monthly_bill": new})
    return issued.unionByName(new).join(services(t, ["cost"]), "service_id").select(
        "bill_id", "bill_date", "apartment_no", "service_id", F.col("cost").cast(MONEY).alias("total_amount"))
