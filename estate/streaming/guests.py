"""Hourly guest visits per building from the guest log read as a stream.

The log arrives in logging order and visits are logged at most 60 days late,
so the watermark on the visit time allows 61 days: no visit is ever dropped as
late, while hours older than that are final and their state is released.
Counts are emitted in update mode into an upsert log.  Once an hour can no
longer change it is closed, and added to the table of closed hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estate.functions.timecols import instant_wall_clock, wall_clock_instant
from estate.streaming.sources import latest_per_key, read_batches, run, write_batch

LATENESS = "61 days"
LATENESS_DAYS = 61


def start_hourly_guest_counts(guests: DataFrame, hosts: DataFrame, store: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Count distinct visits per (building, hour); `hosts` maps person_id to building_id (static)."""
    visits = (guests.filter(F.col("visited_at").isNotNull())
              .withColumn("_at", wall_clock_instant("visited_at"))
              .withWatermark("_at", LATENESS)
              .dropDuplicatesWithinWatermark(["guest_id"]))
    counts = (visits.join(hosts, "person_id")
              .groupBy("building_id", F.window("_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("visits"), F.max("_at").alias("_latest")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("building_id", instant_wall_clock(F.col("w.start")).alias("hour_start"), "visits",
                              "_latest")
        write_batch(rows, f"{store}/hourly_visits", batch_id)
        _close(changed.sparkSession, store, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle)
    return run(writer, checkpoint, available_now)


def _close(spark: SparkSession, store: str, batch_id: int) -> None:
    """Write the hours that this micro-batch closed to `<store>/closed_hours`; a repeated batch writes the same ones."""
    log = read_batches(spark, f"{store}/hourly_visits", before=batch_id + 1)
    if log is None:
        return
    final = lambda latest: instant_wall_clock(F.max(latest) - F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")) - F.expr("INTERVAL 1 HOUR")
    upto, since = log.agg(final(F.col("_latest")), final(F.when(F.col("batch_id") < batch_id, F.col("_latest")))).first()
    if upto is None:
        return
    value = lambda at: F.lit(str(at)).cast("timestamp_ntz")  # bounds as values, so the scan skips files without such hours
    now = log.filter(F.col("hour_start") <= value(upto))
    if since is not None:
        now = now.filter(F.col("hour_start") > value(since))
    write_batch(latest_per_key(now, ["building_id", "hour_start"], ["visits"]), f"{store}/closed_hours", batch_id)


def closed_hours(spark: SparkSession, store: str) -> DataFrame | None:
    """Visits per building and hour, each hour added once, when it closed; None before the first one."""
    hours = read_batches(spark, f"{store}/closed_hours")
    return None if hours is None else hours.select("building_id", "hour_start", "visits")


def hourly_guest_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current count per (building, hour), with `closed` once the hour is older than the allowed lateness."""
    log = read_batches(spark, f"{store}/hourly_visits")
    cur = latest_per_key(log, ["building_id", "hour_start"], ["visits"])
    # newest visit seen so far, as a scalar subquery; hours ending before it minus the lateness are final
    newest = log.agg(F.max("_latest").alias("_seen")).select(
        instant_wall_clock(F.col("_seen") - F.expr(f"INTERVAL {LATENESS_DAYS} DAYS"))).scalar()
    return cur.select("building_id", "hour_start", "visits",
                      (F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= newest).alias("closed"))
