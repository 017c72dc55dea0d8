"""Approximate and sampled answers computed in one pass with mergeable sketches.

* Distinct attendees per month use HyperLogLog++ (`approx_count_distinct`),
  whose per-partition sketches merge in the shuffle, so no attendee list is
  ever gathered in one place.
* Spend percentiles per building use `percentile_approx` (a mergeable
  quantile summary) over the apartment totals.
* Heavy-hitter services are counted exactly: distinct bills per service are
  a partial aggregate keyed on (service, bill), so the only shuffle is keyed
  on the bill id and no hot service lands in one task; the 1% threshold is a
  scalar subquery over the per-service counts.
* The audit sample keeps each bill when a seeded hash of its id falls under
  the fraction, before any shuffle; see `estate.operators.sampling`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions.rules import month_start
from estate.operators import sampling
from estate.plans.billing import apartment_service_total
from estate.plans.common import Tables, attendances, bills
from estate.session import ensure_checkpoint_dir

# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_attendees_monthly(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct attendees per calendar month of events (attendees need not be known people)."""
    ev = t["community_event"].select("event_id", month_start("event_date").alias("event_month"))
    a = t["event_attendee"].select("person_id", "event_id").join(ev, "event_id")
    return a.groupBy("event_month").agg(F.approx_count_distinct("person_id", rsd).alias("approx_attendees"))


def approx_spend_percentiles(t: Tables, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of apartment lifetime spend per building."""
    totals = apartment_service_total(t)
    q = totals.groupBy("building_id").agg(
        F.percentile_approx("service_total", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("building_id", *[F.col("_q")[i].cast("decimal(19,4)").alias(n)
                                     for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_services(t: Tables, share: float = 0.01) -> DataFrame:
    """Services holding at least `share` of all bills of known services, with their bill counts."""
    ensure_checkpoint_dir(t["monthly_bill"].sparkSession)
    b = t["monthly_bill"].select("bill_id", "service_id").join(
        t["service"].select("service_id"), "service_id", "left_semi")
    per = b.groupBy("service_id").agg(F.count_distinct("bill_id").alias("approx_bills")).checkpoint()
    total = per.agg(F.sum("approx_bills")).scalar()
    return per.filter(F.col("approx_bills") >= total * F.lit(share))


def sample_bills_for_audit(t: Tables, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of bills of known services, each bill kept with `fraction`."""
    b = t["monthly_bill"].select("bill_id", "service_id", "bill_date", "apartment_no")
    chosen = b.filter(sampling.keep(["bill_id"], fraction, seed)).join(
        t["service"].select("service_id"), "service_id", "left_semi")
    return chosen.distinct().select("bill_id", "service_id", "bill_date", "apartment_no")
