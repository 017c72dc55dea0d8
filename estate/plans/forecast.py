"""Forecasts, anomaly scores and turnout predictions.

Monthly series are first aggregated from the bills (one row per key and
month), so every later window runs over short per-key series, never over raw
bills.  Months without bills count as 0 from a key's first month on.

Forecasting chooses among simple forecasters by backtest: each candidate
predicts every one of the `backtest` months before the target from the months
before it, and the candidate with the smallest total absolute error across
all keys is used for the target month.  Only data dated before the target
month is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate.functions.rules import month_start, seconds_of_day
from estate.plans.common import Tables, attendances, bills, services

BACKTEST_MONTHS = 6


def complete_months(series: DataFrame, key: str, value: str, until: dt.date) -> DataFrame:
    """Per key, every month from its first month up to `until` (inclusive), missing months as 0."""
    first = series.groupBy(key).agg(F.min("month").alias("_first"))
    grid = first.select(key, F.explode(F.sequence("_first", F.lit(until), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.join(series, [key, "month"], "left").select(
        key, "month", F.coalesce(F.col(value), F.lit(0)).cast("double").alias("y"))


def _candidates(w) -> dict[str, Column]:
    def mean(k: int) -> Column:
        return F.avg("y").over(w.rowsBetween(-k, -1))

    x = F.row_number().over(w).cast("double")
    slope = F.regr_slope("y", "_x").over(w.rowsBetween(-12, -1))
    icpt = F.regr_intercept("y", "_x").over(w.rowsBetween(-12, -1))
    return {
        "last_month": F.lag("y", 1).over(w),
        "mean_3": mean(3),
        "mean_6": mean(6),
        "mean_12": mean(12),
        "same_month_last_year": F.lag("y", 12).over(w),
        "trend_12": icpt + slope * x,
    }


def backtest_forecast(series: DataFrame, key: str, value: str, target: dt.date,
                      backtest: int = BACKTEST_MONTHS) -> tuple[DataFrame, str]:
    """Forecast `value` for month `target` per key; `series` has key, month and value before `target`.

    Returns (key, forecast_month, prediction) for keys with history, and the chosen candidate's name.
    """
    full = complete_months(series.filter(F.col("month") < F.lit(target)), key, value, target)
    full = full.withColumn("y", F.when(F.col("month") < F.lit(target), F.col("y")))
    w = Window.partitionBy(key).orderBy("month")
    full = full.withColumn("_x", F.row_number().over(w).cast("double"))
    cands = _candidates(w)
    preds = full.select(key, "month", "y", *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in cands.items()])
    preds = preds.filter(F.col("month") >= F.add_months(F.lit(target), -backtest)).checkpoint()
    scored = preds.filter(F.col("month") < F.lit(target)).agg(
        *[F.sum(F.abs(F.col(n) - F.col("y"))).alias(n) for n in cands]).first()
    errors = {n: scored[n] if scored[n] is not None else float("inf") for n in cands}
    chosen = min(errors, key=lambda n: (errors[n], n != "last_month"))
    out = preds.filter(F.col("month") == F.lit(target)).select(
        key, F.col("month").alias("forecast_month"), F.col(chosen).alias("prediction"))
    return out, chosen


def building_monthly_amounts(t: Tables, before: dt.date) -> DataFrame:
    b = bills(t, ["bill_date", "apartment_no", "service_id"]).filter(
        F.col("bill_date").isNotNull() & (F.col("bill_date") < F.lit(before)))
    per = (b.groupBy("apartment_no", "service_id", month_start("bill_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("n")).join(services(t, ["cost"]), "service_id"))
    per = per.join(t["apartment"].select("apartment_no", "building_id"), "apartment_no")
    return per.groupBy("building_id", "month").agg(
        F.coalesce(F.sum(F.col("n") * F.col("cost")), F.lit(0)).alias("amount"))


def monthly_spend_forecast(t: Tables, target: dt.date) -> DataFrame:
    """Each building's billed amount forecast for month `target`, from bills dated before it only."""
    series = building_monthly_amounts(t, target)
    out, _ = backtest_forecast(series, "building_id", "amount", target)
    return out.select("building_id", "forecast_month", F.col("prediction").alias("predicted_amount"))


def service_monthly_bills(t: Tables, before: dt.date) -> DataFrame:
    b = bills(t, ["bill_date", "service_id"]).filter(
        F.col("bill_date").isNotNull() & (F.col("bill_date") < F.lit(before)))
    b = b.join(t["service"].select("service_id"), "service_id", "left_semi")
    return b.groupBy("service_id", month_start("bill_date").alias("month")).agg(F.count(F.lit(1)).alias("bills"))


def service_demand_forecast(t: Tables, target: dt.date) -> DataFrame:
    """Each service's bill count forecast for month `target`, from bills dated before it only."""
    out, _ = backtest_forecast(service_monthly_bills(t, target), "service_id", "bills", target)
    return out.select("service_id", "forecast_month", F.col("prediction").alias("predicted_bills"))


# ------------------------------------------------------------ anomalies

def bill_anomaly_scores(t: Tables) -> DataFrame:
    """Score each apartment-month for unusual billing volume or mix of services.

    Features, each against the apartment's own earlier months only:
    * volume_z: (bills - mean of earlier months) / standard deviation of earlier months;
    * repeat_share: share of the month's bills that repeat a service already billed that month;
    * new_service_share: share of the month's distinct services never billed to the apartment before;
    * unknown_share: share of the month's bills naming an unknown service.
    anomaly_score = |volume_z| + 3 * repeat_share + 2 * new_service_share + 5 * unknown_share.
    """
    b = bills(t, ["bill_date", "apartment_no", "service_id"]).filter(
        F.col("bill_date").isNotNull() & F.col("service_id").isNotNull())
    b = b.join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi")
    b = b.withColumn("bill_month", month_start("bill_date"))
    known = t["service"].select("service_id", F.lit(True).alias("_known"))
    per_service = (b.groupBy("apartment_no", "bill_month", "service_id").agg(F.count(F.lit(1)).alias("n"))
                   .join(known, "service_id", "left"))
    first_use = per_service.groupBy("apartment_no", "service_id").agg(F.min("bill_month").alias("_first"))
    per_service = per_service.join(first_use, ["apartment_no", "service_id"])
    month = per_service.groupBy("apartment_no", "bill_month").agg(
        F.sum("n").alias("bills"), F.count(F.lit(1)).alias("services"),
        F.count(F.when(F.col("_first") == F.col("bill_month"), 1)).alias("_new"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("_unknown"))
    w = Window.partitionBy("apartment_no").orderBy("bill_month").rowsBetween(Window.unboundedPreceding, -1)
    month = (month.withColumn("_mean", F.avg("bills").over(w))
             .withColumn("_sd", F.stddev_samp("bills").over(w))
             .withColumn("_hist", F.count(F.lit(1)).over(w)))
    volume_z = F.when(F.col("_hist") >= 3, (F.col("bills") - F.col("_mean")) / F.greatest(F.col("_sd"), F.lit(1.0)))
    out = month.select(
        "apartment_no", "bill_month", "bills", "services",
        F.coalesce(volume_z, F.lit(0.0)).alias("volume_z"),
        ((F.col("bills") - F.col("services")) / F.col("bills")).alias("repeat_share"),
        F.when(F.col("_hist") >= 1, F.col("_new") / F.col("services")).otherwise(F.lit(0.0)).alias("new_service_share"),
        (F.col("_unknown") / F.col("bills")).alias("unknown_share"))
    return out.withColumn("anomaly_score", F.abs("volume_z") + 3 * F.col("repeat_share")
                          + 2 * F.col("new_service_share") + 5 * F.col("unknown_share"))


# ------------------------------------------------------------ turnout

def event_kind(name) -> Column:
    """An event's kind: its name without a trailing year and surrounding spaces, lower case."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s*\b(19|20)[0-9]{2}\s*$", "")))


def event_features(t: Tables) -> DataFrame:
    """Per event: kind, building of the location, weekday, month, start hour and counted attendees."""
    heads = (attendances(t).join(t["person"].select("person_id").distinct(), "person_id", "left_semi")
             .groupBy("event_id").agg(F.count(F.lit(1)).alias("attendees")))
    ev = t["community_event"].select("event_id", "event_name", "location", "event_date", "event_time",
                                     "organizer_id")
    secs = seconds_of_day("event_time")
    return ev.join(heads, "event_id", "left").select(
        "event_id", "event_date", "organizer_id",
        event_kind("event_name").alias("kind"),
        F.trim(F.element_at(F.split("location", ","), -1)).alias("place"),
        F.weekday("event_date").cast("double").alias("weekday"),
        F.month("event_date").cast("double").alias("month"),
        F.coalesce(F.floor(secs / 3600), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce("attendees", F.lit(0)).cast("double").alias("attendees"))


TURNOUT_SHRINKAGE = 20.0
TURNOUT_FACTORS = ("kind", "place", "organizer_id", "hour")
VALIDATION_DAYS = 365


def _median(c: str) -> Column:
    # a mergeable quantile sketch, so a large group is never gathered in one task
    return F.percentile_approx(c, 0.5, 10_000).cast("double")


def _turnout_model(train: DataFrame, rows: DataFrame, factors, shrinkage: float) -> DataFrame:
    """`rows` with `predicted_attendees` from a median-plus-shrunken-deviations model fitted on `train`."""
    center = train.agg(_median("attendees")).scalar()
    pred = center
    for col in factors:
        dev = f"_{col}_dev"
        level = train.groupBy(col).agg((_median("attendees") - center).alias("_d"), F.count(F.lit(1)).alias("_n"))
        level = level.select(col, (F.col("_d") * F.col("_n") / (F.col("_n") + F.lit(shrinkage))).alias(dev))
        rows = rows.join(level, col, "left").withColumn(dev, F.coalesce(F.col(dev), F.lit(0.0)))
        pred = pred + F.col(dev)
    return rows.withColumn("predicted_attendees", F.greatest(pred, F.lit(0.0)))


def event_turnout_prediction(t: Tables, cutoff: dt.date, shrinkage: float = TURNOUT_SHRINKAGE) -> DataFrame:
    """Predicted attendees per event, learned from events dated before `cutoff`.

    An empirical-Bayes additive model: the median attendance of the training
    events plus, for each chosen factor (kind, building, organizer, start
    hour), the level's median deviation from it shrunk by n / (n + `shrinkage`),
    n being the level's number of training events.  Medians keep one
    exceptional event from pulling every prediction of its kind, place or
    organizer; shrinkage keeps rare levels near the overall median.

    The factors are chosen by validation: candidate factor sets (none, each
    single factor, all) are fitted on training events more than a year before
    `cutoff` and scored by absolute error on the last training year; the best
    set is refitted on all training events.  All statistics are grouped
    aggregates.  Events on or after `cutoff` are held out (`holdout` true).
    """
    f = event_features(t).withColumn("holdout", F.col("event_date") >= F.lit(cutoff)).checkpoint()
    train = f.filter(~F.col("holdout"))
    split = cutoff - dt.timedelta(days=VALIDATION_DAYS)
    fit, valid = train.filter(F.col("event_date") < F.lit(split)), train.filter(F.col("event_date") >= F.lit(split))
    candidates = [()] + [(c,) for c in TURNOUT_FACTORS] + [TURNOUT_FACTORS]
    best, best_err = (), None
    if not fit.isEmpty() and not valid.isEmpty():
        for factors in candidates:
            scored = _turnout_model(fit, valid, factors, shrinkage)
            err = scored.agg(F.sum(F.abs(F.col("predicted_attendees") - F.col("attendees")))).first()[0]
            if best_err is None or err < best_err:
                best, best_err = factors, err
    out = _turnout_model(train, f, best, shrinkage)
    return out.select("event_id", "event_date", "kind", "place", "organizer_id", "predicted_attendees",
                      F.col("attendees").cast("long").alias("attendees"), "holdout")
