"""Buildings, apartments, parking and recreation rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions.rules import seconds_of_day
from estate.model import MONEY
from estate.operators.lookup import small
from estate.plans.billing import apartment_service_total
from estate.plans.common import Tables, people


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def building_overview(t: Tables) -> DataFrame:
    """Per building: apartments, residents, parking lots, rooms and lifetime service spend."""
    apts = apartment_service_total(t).select("apartment_no", "building_id", "service_total")
    per_apt = apts.groupBy("building_id").agg(F.count(F.lit(1)).alias("apartments"),
                                              F.sum("service_total").alias("service_total"))
    apt_b = apts.select("apartment_no", "building_id")
    res = (people(t, ["apartment_no"]).join(apt_b, "apartment_no")
           .groupBy("building_id").agg(F.count(F.lit(1)).alias("residents")))
    lots = (t["parking"].select("lot_id", "apartment_no").join(apt_b, "apartment_no")
            .groupBy("building_id").agg(F.count(F.lit(1)).alias("parking_lots")))
    rooms = t["recreation_room"].groupBy("building_id").agg(F.count(F.lit(1)).alias("rooms"))
    b = t["building"].select("building_id", "building_name")
    out = (b.join(per_apt, "building_id", "left").join(res, "building_id", "left")
           .join(lots, "building_id", "left").join(rooms, "building_id", "left"))
    return out.select("building_id", "building_name", _zero("apartments"), _zero("residents"),
                      _zero("parking_lots"), _zero("rooms"),
                      F.coalesce("service_total", F.lit(0)).cast(MONEY).alias("service_total"))


def vacancy_report(t: Tables) -> DataFrame:
    """Per building: apartments with and without registered residents."""
    occupied = t["person"].select("apartment_no").distinct().withColumn("_occ", F.lit(1))
    a = t["apartment"].select("apartment_no", "building_id").join(occupied, "apartment_no", "left")
    per = a.groupBy("building_id").agg(F.count(F.lit(1)).alias("apartments"),
                                       F.count("_occ").alias("occupied"))
    out = t["building"].select("building_id").join(per, "building_id", "left")
    apts = F.coalesce("apartments", F.lit(0)).cast("long")
    occ = F.coalesce("occupied", F.lit(0)).cast("long")
    return out.select("building_id", apts.alias("apartments"), occ.alias("occupied"),
                      (apts - occ).alias("vacant"),
                      F.when(apts > 0, (apts - occ) / apts).cast("double").alias("vacancy_rate"))


def tenant_count_mismatch(t: Tables) -> DataFrame:
    """Apartments whose declared tenant count is missing or differs from registered residents."""
    res = people(t, ["apartment_no"]).groupBy("apartment_no").agg(F.count(F.lit(1)).alias("residents"))
    a = t["apartment"].select("apartment_no", "tenant_count").join(res, "apartment_no", "left")
    a = a.withColumn("residents", F.coalesce("residents", F.lit(0)).cast("long"))
    return a.filter(F.col("tenant_count").isNull() | (F.col("tenant_count") != F.col("residents"))).select(
        "apartment_no", "tenant_count", "residents")


def parking_by_apartment(t: Tables) -> DataFrame:
    """Each apartment's parking lots by kind, zeros for apartments without lots."""
    lots = t["parking"].select("lot_id", "parking_type", "apartment_no").groupBy("apartment_no").agg(
        F.count(F.when(F.col("parking_type"), 1)).alias("lots_true"),
        F.count(F.when(~F.col("parking_type"), 1)).alias("lots_false"))
    a = t["apartment"].select("apartment_no").join(lots, "apartment_no", "left")
    return a.select("apartment_no", _zero("lots_true"), _zero("lots_false"),
                    (F.coalesce("lots_true", F.lit(0)) + F.coalesce("lots_false", F.lit(0))).cast("long")
                    .alias("lots_total"))


def room_capacity_by_activity(t: Tables) -> DataFrame:
    """Recreation room capacity and scheduled hours per building and activity."""
    r = t["recreation_room"]
    start, end = seconds_of_day("start_time"), seconds_of_day("end_time")
    hours = F.when(start.isNotNull() & end.isNotNull() & (end > start), (end - start) / 3600.0)
    per = r.groupBy("building_id", "activity_id").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.coalesce(F.sum("occupancy"), F.lit(0)).cast("long").alias("total_occupancy"),
        F.coalesce(F.sum(hours), F.lit(0.0)).cast("double").alias("slot_hours"))
    act = small(t["activity"].select("activity_id", "activity_name"))
    return per.join(act, "activity_id", "left").select(
        "building_id", "activity_id", "activity_name", "rooms", "total_occupancy", "slot_hours")


def room_schedule_audit(t: Tables) -> DataFrame:
    """Rooms whose daily slot cannot be scheduled: unreadable times, or an end not after the start."""
    r = t["recreation_room"].select("room_no", "building_id", "start_time", "end_time")
    start, end = seconds_of_day("start_time"), seconds_of_day("end_time")
    issue = (F.when(start.isNull() | end.isNull(), F.lit("bad_time"))
             .when(end < start, F.lit("ends_before_start"))
             .when(end == start, F.lit("zero_length")))
    return r.withColumn("issue", issue).filter(F.col("issue").isNotNull())
