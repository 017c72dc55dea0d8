"""Payments against bills: balances, what is overdue, who pays late, and the notices that follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.functions.rules import phone_ok
from estate.model import MONEY
from estate.operators.lookup import small
from estate.operators.running import running_sum
from estate.plans.common import Tables, bills, bounded_by, people, services
from estate.session import ensure_checkpoint_dir
from estate.sources import snapshots


def _due(days: int) -> F.Column:
    return F.date_add(F.col("submitted_at").cast("date"), days)


def _amounts(t: Tables) -> DataFrame:
    """Distinct bills with apartment, arrival and current amount (NULL for an unknown service)."""
    b = bills(t, ["apartment_no", "service_id", "submitted_at"])
    return b.join(services(t, ["cost"]), "service_id", "left").select(
        "bill_id", "apartment_no", "submitted_at", F.col("cost").cast(MONEY).alias("total_amount"))


def _payments(t: Tables) -> DataFrame:
    """One row per payment_id: the bank sends some payments twice."""
    return t["payment"].select("payment_id", "bill_id", "paid_at", "amount").distinct()


def _complete(payments: DataFrame) -> DataFrame:
    return payments.filter("bill_id is not null and paid_at is not null and amount is not null")


def _with_paid(b: DataFrame, payments: DataFrame) -> DataFrame:
    """Bills with `paid`, the sum of their complete `payments` (0 without any), and `balance`."""
    sums = _complete(payments).groupBy("bill_id").agg(F.sum("amount").alias("paid"))
    return (b.join(sums, "bill_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0)).cast(MONEY))
            .withColumn("balance", (F.col("total_amount") - F.col("paid")).cast(MONEY)))


def reconcile_payments(t: Tables, out_root: str) -> DataFrame:
    """Each distinct bill with what was paid on it and its open balance (negative when overpaid).

    Payments of no known bill, without a date or without an amount count for
    no bill.  They are written whole, with the first of these reasons, as
    table `quarantine` of a new version under `out_root`.
    """
    spark = t["payment"].sparkSession
    payments, b = _payments(t), _amounts(t)
    known = b.select("bill_id").distinct().withColumn("known", F.lit(True))
    reason = (F.when(F.col("known").isNull(), "unknown_bill").when(F.col("paid_at").isNull(), "no_date")
              .when(F.col("amount").isNull(), "no_amount"))
    aside = payments.join(known, "bill_id", "left").withColumn("reason", reason).filter("reason is not null")
    snapshots.append(spark, out_root, {"quarantine": aside.select("payment_id", "bill_id", "paid_at", "amount", "reason")})
    return _with_paid(b, payments).select("bill_id", "apartment_no", "total_amount", "paid", "balance")


def paid_off_bills(t: Tables) -> DataFrame:
    """Bills with a price that complete payments cover, and since when they have been covered without a break.

    A reversal reopens a bill, so what counts is the last payment that took
    the running sum from below the price up to it.  A bill has few payments,
    and the join has already dealt them by bill, so they are summed where they are.
    """
    due = _complete(_payments(t)).join(_amounts(t).filter("total_amount > 0").drop("submitted_at"), "bill_id")
    earlier = Window.partitionBy("bill_id").orderBy("paid_at", "payment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = due.withColumn("so_far", F.sum("amount").over(earlier))
    closes = (F.col("so_far") >= F.col("total_amount")) & (F.col("so_far") - F.col("amount") < F.col("total_amount"))
    per = so_far.groupBy("bill_id", "apartment_no", "total_amount").agg(
        F.sum("amount").alias("paid"), F.max(F.when(closes, F.col("paid_at"))).alias("paid_off_at"))
    return per.filter("paid >= total_amount").drop("paid")


def apply_account_credits(t: Tables, out_root: str) -> DataFrame:
    """Each open bill of a known apartment and how much of it the apartment's credit on other bills covers, oldest bills first.

    Credit is what was overpaid, or what bills with a negative price give.  What
    is left of it is written for every apartment, 0 without any, as table
    `credit` of a new version under `out_root`.
    """
    spark = t["payment"].sparkSession
    ensure_checkpoint_dir(spark)
    apartments = t["apartment"].select("apartment_no")
    b = _with_paid(_amounts(t), _payments(t)).filter("balance <> 0").join(small(apartments), "apartment_no", "left_semi")
    b = b.select("bill_id", "apartment_no", "submitted_at", "balance").checkpoint()
    sums = b.groupBy("apartment_no").agg(
        F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("credit"), F.sum(F.greatest("balance", F.lit(0))).alias("open"))
    left = F.greatest(F.col("credit") - F.col("open"), F.lit(0))
    rest = apartments.join(sums, "apartment_no", "left").select(
        "apartment_no", F.coalesce(left, F.lit(0)).cast(MONEY).alias("credit_left"))
    version = snapshots.new_version()
    rest.write.parquet(f"{snapshots.version_path(out_root, version)}/credit")
    snapshots.commit(spark, out_root, version, ["credit"])

    due = running_sum(b.filter("balance > 0"), "balance", ["apartment_no"], ["submitted_at", "bill_id"], "so_far")
    due = due.join(bounded_by(sums.select("apartment_no", "credit"), apartments), "apartment_no")
    reached = F.col("credit") - (F.col("so_far") - F.col("balance"))  # the credit that earlier bills leave
    covered = F.greatest(F.least("balance", reached), F.lit(0)).cast(MONEY)
    return due.withColumn("covered", covered).select(
        "bill_id", "apartment_no", "balance", "covered", (F.col("balance") - F.col("covered")).cast(MONEY).alias("remaining"))


def apartment_records(t: Tables) -> DataFrame:
    """One complete record per apartment: building, residents, parking lots, open bills and balance; lists may be empty.

    The balance sums all bills, so overpaid ones reduce it.  SSNs are not read.
    """
    b = bills(t, ["bill_date", "apartment_no", "service_id"]).join(services(t, ["cost"]), "service_id", "left")
    b = _with_paid(b.withColumn("total_amount", F.col("cost").cast(MONEY)), _payments(t))
    entry = F.when(F.col("balance") > 0, F.struct("bill_id", "bill_date", "service_id", "balance"))  # NULLs are not collected
    accounts = b.groupBy("apartment_no").agg(F.array_sort(F.collect_list(entry)).alias("open_bills"), F.sum("balance").alias("balance"))
    residents = people(t, ["person_name", "phone", "apartment_no"]).groupBy("apartment_no").agg(
        F.array_sort(F.collect_list(F.struct("person_id", "person_name", "phone"))).alias("residents"))
    lots = t["parking"].groupBy("apartment_no").agg(F.array_sort(F.collect_list("lot_id")).alias("parking_lots"))
    a = t["apartment"].select("apartment_no", "building_id").join(small(t["building"].select("building_id", "building_name")), "building_id", "left")
    for part in (residents, lots, accounts):
        a = a.join(part, "apartment_no", "left")
    return a.select("apartment_no", "building_name", *[F.coalesce(c, F.array()).alias(c) for c in ("residents", "parking_lots", "open_bills")],
                    F.coalesce("balance", F.lit(0)).cast(MONEY).alias("balance"))


def overdue_payments(t: Tables, as_of: dt.date, days: int) -> DataFrame:
    """Apartments with bills that were due before `as_of` and not fully paid by then: how many, how much, since when."""
    due = _amounts(t).filter(_due(days) < F.lit(as_of))
    midnight = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    late = _with_paid(due, _payments(t).filter(F.col("paid_at") < midnight)).filter("balance > 0")
    per = late.groupBy("apartment_no").agg(F.count("*").alias("overdue_bills"), F.sum("balance").cast(MONEY).alias("overdue_amount"),
                                           F.min(_due(days)).alias("oldest_due"))
    return per.join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi")


def resident_notices(t: Tables, as_of: dt.date, days: int) -> DataFrame:
    """Notices due to residents with a valid phone: events they signed up for in the next `days`, and overdue bills of their apartment."""
    residents = people(t, ["phone", "apartment_no"]).filter(phone_ok("phone"))
    last = as_of + dt.timedelta(days=days)
    soon = t["community_event"].filter(F.col("event_date").between(F.lit(as_of), F.lit(last))).select("event_id", "event_date")
    signed = t["event_attendee"].join(bounded_by(soon, t["community_event"]), "event_id").distinct()
    events = signed.join(residents, "person_id").select(
        "person_id", F.lit("event").alias("kind"), F.col("event_id").alias("subject"), "phone", F.col("event_date").alias("due_date"))
    owing = bounded_by(overdue_payments(t, as_of, days), t["apartment"])
    overdue = residents.join(owing, "apartment_no").select(
        "person_id", F.lit("overdue").alias("kind"), F.col("apartment_no").alias("subject"), "phone", F.col("oldest_due").alias("due_date"))
    return events.unionByName(overdue)


def resident_notifications(t: Tables, as_of: dt.date, days: int, store: str) -> DataFrame:
    """`resident_notices`, added to the stored table `outbox` under `store` unless it holds them already.

    A notice is known by person, kind and subject, so a rerun adds nothing.
    """
    spark = t["person"].sparkSession
    ensure_checkpoint_dir(spark)
    notices = resident_notices(t, as_of, days).checkpoint()
    sent = snapshots.read_if_stored(spark, store, "outbox")
    new = notices if sent is None else notices.join(sent, ["person_id", "kind", "subject"], "left_anti")
    snapshots.append(spark, store, {"outbox": new})
    return notices


def _outcomes(t: Tables, b: DataFrame, days: int) -> DataFrame:
    """Bills `b` with `late`: 1 if payments booked up to the end of the due date did not cover the amount."""
    due = b.select("bill_id", F.date_add(_due(days), 1).cast("timestamp_ntz").alias("until"))
    in_time = _payments(t).join(due, "bill_id").filter(F.col("paid_at") < F.col("until"))
    return _with_paid(b, in_time.drop("until")).withColumn("late", (F.col("balance") > 0).cast("long"))


def late_payment_risk(t: Tables, month: dt.date, days: int) -> DataFrame:
    """The chance that each bill submitted in the month from `month` on is still unpaid when due.

    Only bills already due before `month` teach the model.  An apartment's
    share of late bills is drawn towards the share of all bills, the more the
    fewer bills it had and the less apartments differ (the moment estimate of
    a beta-binomial model); apartments without history get the overall share.
    """
    b = _amounts(t).filter("total_amount > 0")
    history = _outcomes(t, b.filter(_due(days) < F.lit(month)), days)
    ensure_checkpoint_dir(history.sparkSession)
    per = history.groupBy("apartment_no").agg(F.count("*").alias("n"), F.sum("late").alias("late")).checkpoint()
    total = per.agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("late").alias("late"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                    F.sum(F.col("late") * F.col("late") / F.col("n")).alias("spread")).first()
    n = total["n"] or 0
    share = total["late"] / n if n else 0.5
    noise, groups = share * (1 - share), total["groups"] - 1
    # how alike bills of one apartment are, from 0 (apartments do not differ) to 1
    room = noise * (n - total["squares"] / n - groups) if n else 0
    alike = min(max((total["spread"] - n * share * share - groups * noise) / room, 1e-6), 1 - 1e-6) if room > 0 else 1e-6
    weight = 1 / alike - 1
    risk = (F.coalesce("late", F.lit(0)) + weight * share) / (F.coalesce("n", F.lit(0)) + weight)
    following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    arrived = F.col("submitted_at").cast("date")
    new = b.filter((arrived >= F.lit(month)) & (arrived < F.lit(following)))
    return new.join(bounded_by(per, t["apartment"]), "apartment_no", "left").select("bill_id", risk.cast("double").alias("late_risk"))
