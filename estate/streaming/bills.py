"""Streaming bill intake, running service counts, running apartment spend and late-bill alerts.

Re-sent bills are copies of an earlier row.  Each query drops them by bill_id,
however late or out of order they arrive, so no bill is ever lost or counted
twice.  That takes one id per bill in the state store; with RocksDB, which
`build_session` sets, this state lies on disk and is checkpointed in changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estate.model import MONEY
from estate.plans.common import Tables
from estate.plans.loading import validate_bills
from estate.sources import snapshots
from estate.streaming.sources import read_batches, run, upsert, write_batch


def distinct_arrivals(bills: DataFrame) -> DataFrame:
    """The bill stream with re-sent copies dropped, also across restarts (state lives in the checkpoint)."""
    return bills.dropDuplicates(["bill_id"])


# ------------------------------------------------------------ intake

def start_bill_intake(bills: DataFrame, t: Tables, as_of: dt.date, store: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Validate each micro-batch as `append_bills` does and store accepted and rejected bills.

    Accepted bills go to `<store>/monthly_bill`, rejected ones with their rule
    to `<store>/quarantine`, each micro-batch in its own batch_id folder.
    """
    cols = ["bill_id", "bill_date", "apartment_no", "service_id", "submitted_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*cols).persist()  # validation reads it several times
        checked = validate_bills(batch, t, as_of).checkpoint()
        write_batch(checked.filter("accepted").select(*cols), f"{store}/monthly_bill", batch_id)
        write_batch(checked.filter(~F.col("accepted")).select(*cols, "rule"), f"{store}/quarantine", batch_id)
        batch.unpersist()

    return run(distinct_arrivals(bills).writeStream.foreachBatch(handle), checkpoint, available_now)


def intake_result(spark: SparkSession, store: str) -> DataFrame:
    """One row per bill taken in so far: accepted bills and quarantined ones with their rule."""
    cols = ["bill_id", "bill_date", "apartment_no", "service_id"]
    frames = []
    ok = read_batches(spark, f"{store}/monthly_bill")
    if ok is not None:
        frames.append(ok.select(*cols, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("rule")))
    bad = read_batches(spark, f"{store}/quarantine")
    if bad is not None:
        frames.append(bad.select(*cols, F.lit(False).alias("accepted"), "rule"))
    if not frames:
        return spark.createDataFrame([], "bill_id long, bill_date date, apartment_no string, service_id string, "
                                         "accepted boolean, rule string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ running totals

def _stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    found = snapshots.read_if_stored(spark, store, name)
    return spark.createDataFrame([], schema) if found is None else found


def start_service_counts(bills: DataFrame, services: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each known service's distinct bill count current in the stored table `service_counts`."""
    known = services.select("service_id").distinct()
    counts = (distinct_arrivals(bills).join(known, "service_id", "left_semi")
              .groupBy("service_id").agg(F.count(F.lit(1)).alias("times_used")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda changed, _: upsert(changed, store, "service_counts", "service_id"))
    return run(writer, checkpoint, available_now)


def service_counts(spark: SparkSession, store: str) -> DataFrame:
    return _stored(spark, store, "service_counts", "service_id string, times_used long")


def start_apartment_spend(bills: DataFrame, apartments: DataFrame, services: DataFrame, store: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each billed apartment's lifetime spend current in the stored table `apartment_spend`.

    Prices come from the static price list, so totals use current prices.
    Bills of unknown services or with no price add nothing.
    """
    known = apartments.select("apartment_no").distinct()
    prices = services.select("service_id", "cost")
    spend = (distinct_arrivals(bills).join(known, "apartment_no", "left_semi")
             .join(prices, "service_id", "left")
             .groupBy("apartment_no").agg(F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("service_total")))
    writer = spend.writeStream.outputMode("update").foreachBatch(
        lambda changed, _: upsert(changed, store, "apartment_spend", "apartment_no"))
    return run(writer, checkpoint, available_now)


def apartment_spend(spark: SparkSession, store: str) -> DataFrame:
    return _stored(spark, store, "apartment_spend", "apartment_no string, service_total decimal(19,4)")


# ------------------------------------------------------------ alerts

def start_late_bill_alerts(bills: DataFrame, store: str, checkpoint: str, min_days: int = 30,
                           available_now: bool = True) -> StreamingQuery:
    """Append one alert per bill arriving `min_days` or more after its bill date to `<store>/late_bill_alerts`.

    Uses the exactly-once file sink, whose commit log keeps a restarted query
    from writing an alert twice.
    """
    late = (distinct_arrivals(bills)
            .withColumn("days_late", F.datediff(F.to_date("submitted_at"), "bill_date").cast("int"))
            .filter(F.col("bill_date").isNotNull() & (F.col("days_late") >= min_days))
            .select("bill_id", "bill_date", "submitted_at", "days_late"))
    writer = late.writeStream.format("parquet").option("path", f"{store}/late_bill_alerts").outputMode("append")
    return run(writer, checkpoint, available_now)


def late_bill_alerts(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/late_bill_alerts")
