"""Billing measures: bill amounts, apartment spend, statements and rankings.

A bill stores no amount; it is worth the current price of its service, so a
price change restates old bills.  Every measure here therefore joins prices
at read time and never stores an amount.

Plans aggregate before they join: bills are first reduced to counts per
(apartment, service) or (service, month), a partial aggregate that collapses
hot apartments and services on the map side, and only those counts meet the
apartment table or the price list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions.rules import alike, contract_running, month_start
from estate.model import MONEY
from estate.operators.lookup import small
from estate.operators.ranking import rank_desc
from estate.operators.running import running_sum
from estate.plans.common import Tables, bills, bounded_by, contractors, services, small_reference


def _money(c) -> F.Column:
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def bill_counts(t: Tables, by: list[str]) -> DataFrame:
    """Distinct bills per `by` columns (`n`); NULL keys form their own groups."""
    return bills(t, by).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def spend_by_apartment(t: Tables, prices: DataFrame | None = None, b: DataFrame | None = None) -> DataFrame:
    """apartment_no, service_total for apartments with bills of known services (at `prices`, default current).

    `b` is an already distinct bill frame with apartment_no and service_id;
    passing the one a report already uses lets Spark reuse its shuffle.
    """
    prices = prices if prices is not None else services(t, ["cost"])
    per = (bill_counts(t, ["apartment_no", "service_id"]) if b is None
           else b.groupBy("apartment_no", "service_id").agg(F.count(F.lit(1)).alias("n")))
    per = per.join(prices, "service_id")
    return per.groupBy("apartment_no").agg(F.sum(F.col("n") * F.col("cost")).alias("service_total"))


def apartment_service_total(t: Tables, b: DataFrame | None = None) -> DataFrame:
    """Every apartment with its lifetime spend: current prices of all its bills, 0 without any."""
    spend = spend_by_apartment(t, b=b)
    a = t["apartment"].select("apartment_no", "building_id", "tenant_count")
    return a.join(spend, "apartment_no", "left").select(
        "apartment_no", "building_id", "tenant_count",
        _money(F.coalesce(F.col("service_total"), F.lit(0))).alias("service_total"))


def bill_amount(t: Tables) -> DataFrame:
    """Every bill with its amount: its service's current cost, NULL for an unknown service."""
    b = bills(t, ["bill_date", "apartment_no", "service_id"])
    return b.join(services(t, ["cost"]), "service_id", "left").select(
        "bill_id", "bill_date", "apartment_no", "service_id", _money("cost").alias("total_amount"))


def service_contract_status(t: Tables, as_of: dt.date) -> DataFrame:
    """Each service with its contractor's contract end and 1 when that contract runs past `as_of`."""
    s = t["service"].select("service_id", "contractor_id")
    return s.join(contractors(t), "contractor_id", "left").select(
        "service_id", "contractor_id", "contract_end",
        contract_running("contract_end", as_of).cast("int").alias("contract_ok"))


def monthly_bill_details(t: Tables) -> DataFrame:
    """Billing details report: each bill of a known apartment, service and contractor, with the apartment's
    lifetime spend (the whole history, equal on all bills of an apartment)."""
    b = bills(t, ["bill_date", "apartment_no", "service_id"])
    s = t["service"].select("service_id", "service_name", "cost", "contractor_id")
    totals = apartment_service_total(t, b).select("apartment_no", F.col("service_total").alias("apartment_total"))
    # one row per apartment row: broadcast when the apartment table is small, so bills are
    # never shuffled by a possibly busy apartment
    totals = bounded_by(totals, t["apartment"])
    # the names and dates of services come last, so no shuffle of the bills carries them
    return (b.join(totals, "apartment_no").join(bounded_by(s.join(contractors(t), "contractor_id"), t["service"]), "service_id")
            .select("bill_id", "bill_date", _money("cost").alias("cost"), "apartment_no", "apartment_total",
                    "service_id", "service_name", "contractor_id", "contract_end"))


def highest_spending(t: Tables) -> DataFrame:
    """Services ranked by total billed amount over bills of known apartments."""
    per = bill_counts(t, ["apartment_no", "service_id"])
    per = per.join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi")
    used = per.groupBy("service_id").agg(F.sum("n").alias("times_used"))
    s = services(t, ["service_name", "contractor_id", "cost"])
    out = used.join(s, "service_id").select(
        "service_id", "service_name", "contractor_id",
        _money(F.col("times_used") * F.col("cost")).alias("total_amount"), "times_used")
    return rank_desc(out, "total_amount", name="spend_rank", bounded=small_reference(t["service"]))


def service_frequency(t: Tables) -> DataFrame:
    """Services ranked by number of bills, apartments unchecked."""
    used = bill_counts(t, ["service_id"]).withColumnRenamed("n", "times_used")
    out = used.join(services(t, ["service_name", "contractor_id"]), "service_id").select(
        "service_id", "service_name", "contractor_id", "times_used")
    return rank_desc(out, "times_used", name="frequency_rank", bounded=small_reference(t["service"]))


def unbilled_services(t: Tables) -> DataFrame:
    """Services that no bill uses, exact match."""
    used = t["monthly_bill"].select("service_id").distinct()
    return t["service"].join(used, "service_id", "left_anti").select(
        "service_id", "service_name", "contractor_id", "cost")


def contractor_spend_ranking(t: Tables) -> DataFrame:
    """Contractors ranked by the total billed for their services."""
    per = bill_counts(t, ["service_id"])
    s = services(t, ["contractor_id", "cost"])
    per = per.join(s, "service_id")
    agg = per.groupBy("contractor_id").agg(
        F.count(F.lit(1)).alias("services_billed"), F.sum("n").alias("bills"),
        _money(F.coalesce(F.sum(F.col("n") * F.col("cost")), F.lit(0))).alias("total_amount"))
    out = agg.join(contractors(t), "contractor_id").select(
        "contractor_id", "contract_end", "services_billed", "bills", "total_amount")
    return rank_desc(out, "total_amount", name="spend_rank", bounded=small_reference(t["contractor"]))


def contract_expiry_exposure(t: Tables, as_of: dt.date, horizon_days: int = 90,
                             lookback_days: int = 365) -> DataFrame:
    """Contractors whose contract ends within `horizon_days` after `as_of`, with last year's billing volume."""
    c = t["contractor"].filter((F.col("contract_end") > F.lit(as_of))
                               & (F.col("contract_end") <= F.date_add(F.lit(as_of), horizon_days)))
    s = t["service"].select("service_id", "contractor_id", "cost").join(c.select("contractor_id"), "contractor_id",
                                                                        "left_semi")
    start = F.date_sub(F.lit(as_of), lookback_days)
    recent = bills(t, ["service_id", "bill_date"]).filter(
        (F.col("bill_date") >= start) & (F.col("bill_date") < F.lit(as_of)))
    per = recent.groupBy("service_id").agg(F.count(F.lit(1)).alias("n"))
    per_c = per.join(s, "service_id").groupBy("contractor_id").agg(
        F.sum("n").alias("recent_bills"), F.sum(F.col("n") * F.col("cost")).alias("recent_amount"))
    n_services = s.groupBy("contractor_id").agg(F.count(F.lit(1)).alias("services"))
    return (c.join(n_services, "contractor_id", "left").join(per_c, "contractor_id", "left")
            .select("contractor_id", "contract_end",
                    F.datediff("contract_end", F.lit(as_of)).alias("days_left"),
                    F.coalesce("services", F.lit(0)).cast("long").alias("services"),
                    F.coalesce("recent_bills", F.lit(0)).cast("long").alias("recent_bills"),
                    _money(F.coalesce("recent_amount", F.lit(0))).alias("recent_amount")))


def monthly_statement(t: Tables) -> DataFrame:
    """Each apartment's bills and amount owed per calendar month, at current prices."""
    b = bills(t, ["bill_date", "apartment_no", "service_id"]).filter(F.col("bill_date").isNotNull())
    per = (b.withColumn("bill_month", month_start("bill_date"))
           .groupBy("apartment_no", "bill_month", "service_id").agg(F.count(F.lit(1)).alias("n")))
    per = per.join(services(t, ["cost"]), "service_id")
    per = per.join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi")
    return per.groupBy("apartment_no", "bill_month").agg(
        F.sum("n").alias("bills"),
        _money(F.coalesce(F.sum(F.col("n") * F.col("cost")), F.lit(0))).alias("amount"))


def building_monthly_billing(t: Tables) -> DataFrame:
    """Each building's billing per calendar month: apartments billed, bills and amount."""
    st = monthly_statement(t)
    a = t["apartment"].select("apartment_no", "building_id")
    return st.join(a, "apartment_no").groupBy("building_id", "bill_month").agg(
        F.count(F.lit(1)).alias("apartments_billed"), F.sum("bills").alias("bills"),
        _money(F.sum("amount")).alias("amount"))


def running_apartment_spend(t: Tables) -> DataFrame:
    """Each counted bill with the apartment's cumulative spend up to it, in (bill_date, bill_id) order.

    The running sum is taken with `running_sum`, which spreads one busy
    apartment over many range partitions instead of sorting it in one task.
    """
    b = bills(t, ["bill_date", "apartment_no", "service_id"]).filter(F.col("bill_date").isNotNull())
    b = b.join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi")
    b = b.join(services(t, ["cost"]), "service_id").select("apartment_no", "bill_id", "bill_date", "cost")
    out = running_sum(b, "cost", ["apartment_no"], ["bill_date", "bill_id"], "_running")
    return out.select("apartment_no", "bill_id", "bill_date", _money("cost").alias("amount"),
                      _money(F.coalesce(F.col("_running"), F.lit(0))).alias("running_total"))


def apartment_spend_rank_in_building(t: Tables) -> DataFrame:
    """Apartments ranked by lifetime spend within their building (ties share a rank)."""
    totals = apartment_service_total(t).select("building_id", "apartment_no", "service_total")
    return rank_desc(totals, "service_total", by=["building_id"], name="building_rank")


def top_services_per_building(t: Tables, k: int = 3) -> DataFrame:
    """Each building's `k` most used services by bill count, ties at the cut kept."""
    per = bill_counts(t, ["apartment_no", "service_id"])
    per = per.join(t["service"].select("service_id"), "service_id", "left_semi")
    per = per.join(t["apartment"].select("apartment_no", "building_id"), "apartment_no")
    used = per.groupBy("building_id", "service_id").agg(F.sum("n").alias("times_used"))
    ranked = rank_desc(used, "times_used", by=["building_id"], name="building_rank")
    return ranked.filter(F.col("building_rank") <= k).select("building_id", "service_id", "times_used",
                                                               "building_rank")


def service_month_over_month(t: Tables) -> DataFrame:
    """Each service's monthly bill count against the previous calendar month."""
    b = bills(t, ["bill_date", "service_id"]).filter(F.col("bill_date").isNotNull())
    b = b.join(t["service"].select("service_id"), "service_id", "left_semi")
    m = b.groupBy("service_id", month_start("bill_date").alias("bill_month")).agg(
        F.count(F.lit(1)).alias("bills"))
    prev = m.select("service_id", F.add_months("bill_month", 1).alias("bill_month"),
                    F.col("bills").alias("prev_bills"))
    out = m.join(prev, ["service_id", "bill_month"], "left")
    return out.select("service_id", "bill_month", "bills",
                      F.coalesce("prev_bills", F.lit(0)).cast("long").alias("prev_bills"),
                      (F.col("bills") - F.coalesce("prev_bills", F.lit(0))).cast("long").alias("change"))


def duplicate_bill_candidates(t: Tables) -> DataFrame:
    """(apartment, service, month) holding two or more distinct bills: possible double billing."""
    b = bills(t, ["bill_date", "apartment_no", "service_id"]).filter(
        F.col("bill_date").isNotNull() & F.col("apartment_no").isNotNull() & F.col("service_id").isNotNull())
    g = b.groupBy("apartment_no", "service_id", month_start("bill_date").alias("bill_month")).agg(
        F.count(F.lit(1)).alias("bills"), F.sort_array(F.collect_list("bill_id")).alias("bill_ids"))
    return g.filter(F.col("bills") >= 2)


def late_bill_arrivals(t: Tables, min_days: int = 30) -> DataFrame:
    """Bills that arrived `min_days` or more after their bill date."""
    b = t["monthly_bill"].select("bill_id", "bill_date", "submitted_at")
    late = b.withColumn("days_late", F.datediff(F.to_date("submitted_at"), "bill_date")).filter(
        F.col("bill_date").isNotNull() & (F.col("days_late") >= min_days))
    return late.distinct().select("bill_id", "bill_date", "submitted_at", F.col("days_late").cast("int"))


def restate_apartment_totals(t: Tables, new_prices: DataFrame) -> DataFrame:
    """Apartment totals under a new price list, for apartments billed for a repriced service.

    `new_prices` has service_id and cost for the repriced services; services
    absent from it keep their price.  Only repriced services with a current
    price count as changed.
    """
    old = services(t, ["cost"])
    new = (t["service"].select("service_id", F.col("cost").alias("_old"))
           .join(new_prices.select("service_id", F.col("cost").alias("_new")), "service_id", "left")
           .select("service_id", F.coalesce("_new", "_old").alias("cost"),
                   (F.col("_new").isNotNull() & F.col("_old").isNotNull()).alias("_changed")))
    per = bill_counts(t, ["apartment_no", "service_id"]).join(
        t["apartment"].select("apartment_no"), "apartment_no", "left_semi")
    changed_apts = per.join(new.filter("_changed").select("service_id"), "service_id", "left_semi").select(
        "apartment_no").distinct()
    per = per.join(changed_apts, "apartment_no", "left_semi")
    o = per.join(old, "service_id").groupBy("apartment_no").agg(F.sum(F.col("n") * F.col("cost")).alias("o"))
    n = per.join(new.select("service_id", "cost"), "service_id").groupBy("apartment_no").agg(
        F.sum(F.col("n") * F.col("cost")).alias("nw"))
    out = changed_apts.join(o, "apartment_no", "left").join(n, "apartment_no", "left")
    old_total = _money(F.coalesce("o", F.lit(0)))
    new_total = _money(F.coalesce("nw", F.lit(0)))
    return out.select("apartment_no", old_total.alias("old_total"), new_total.alias("new_total"),
                      _money(new_total - old_total).alias("delta"))


def bills_after_contract_end(t: Tables) -> DataFrame:
    """Bills dated after the contract end of their service's contractor: billing outside a running contract.

    Contract checks at intake compare the contract with the intake date, so a
    bill dated after the contract ended can still be accepted; this report
    finds them.  Matching is exact; bills without a date, and contractors
    without an end date, are left out.
    """
    ends = (t["service"].select("service_id", "contractor_id")
            .join(t["contractor"].select("contractor_id", "contract_end").filter(F.col("contract_end").isNotNull()),
                  "contractor_id"))
    b = bills(t, ["bill_date", "service_id"]).filter(F.col("bill_date").isNotNull())
    return (b.join(ends, "service_id").filter(F.col("bill_date") > F.col("contract_end"))
            .select("bill_id", "bill_date", "service_id", "contractor_id", "contract_end",
                    F.datediff("bill_date", "contract_end").alias("days_after")))


def billing_gaps(t: Tables, min_months: int = 3) -> DataFrame:
    """Months in which an apartment's regularly billed service has no bill: missed or delayed billing.

    A pair (apartment, service) billed in at least `min_months` distinct
    calendar months is expected to be billed every month from its first to
    its last billed month; each month in between without a bill is reported
    with the number of months the pair was billed.  Only counted bills (dated,
    of an apartment and a service that exist) take part.  The month grid is
    built per pair from its own span, so its size follows the billing history
    and never pairs apartments with one another.
    """
    b = bills(t, ["bill_date", "apartment_no", "service_id"]).filter(F.col("bill_date").isNotNull())
    b = (b.join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi")
         .join(t["service"].select("service_id"), "service_id", "left_semi"))
    months = b.select("apartment_no", "service_id", month_start("bill_date").alias("missing_month")).distinct()
    span = (months.groupBy("apartment_no", "service_id")
            .agg(F.min("missing_month").alias("_first"), F.max("missing_month").alias("_last"),
                 F.count(F.lit(1)).alias("months_billed"))
            .filter(F.col("months_billed") >= min_months))
    grid = span.select("apartment_no", "service_id", "months_billed", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))
    return (grid.join(months, ["apartment_no", "service_id", "missing_month"], "left_anti")
            .select("apartment_no", "service_id", "missing_month", "months_billed"))


def replace_expired_services(t: Tables, as_of: dt.date) -> DataFrame:
    """Each service without a running contract, the cheapest running one of the same name, and the apartments that need it.

    Names are the same up to letter case and trailing spaces.  Services without
    a price, or with a negative one, replace nothing.  The apartments are those
    billed for the service in the calendar month before `as_of`.
    """
    s = t["service"].select("service_id", "service_name", "cost", "contractor_id").join(contractors(t), "contractor_id", "left")
    s = s.select("service_id", "cost", alike("service_name").alias("name"), contract_running("contract_end", as_of).alias("runs"))
    best = s.filter("runs and cost >= 0").groupBy("name").agg(F.min(F.struct("cost", "service_id")).alias("best"))
    expired = s.filter("not runs").select("service_id", "cost", "name")

    end = as_of.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    billed = t["monthly_bill"].filter((F.col("bill_date") >= F.lit(start)) & (F.col("bill_date") < F.lit(end)))
    billed = (billed.select("service_id", "apartment_no").join(small(expired.select("service_id")), "service_id", "left_semi").distinct()
              .join(small(t["apartment"].select("apartment_no")), "apartment_no", "left_semi")
              .groupBy("service_id").agg(F.count("*").alias("apartments")))
    return expired.join(best, "name", "left").join(billed, "service_id", "left").select(
        "service_id", "cost", F.col("best.service_id").alias("replacement_id"), F.col("best.cost").alias("replacement_cost"),
        F.coalesce("apartments", F.lit(0)).alias("apartments"))
