"""Requests for recreation rooms: which ones clash, and which are granted.

A room's requests are never compared pair by pair or gathered in one task:
clashes come from a join over stretches of time, and decisions are taken apart
wherever no open request spans a gap.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.functions.timecols import wall_clock_instant
from estate.operators.intervals import islands, least_everywhere, overlapping, starts_within
from estate.operators.lookup import small
from estate.plans.common import Tables
from estate.session import ensure_checkpoint_dir

ROUNDS = 2  # rounds in which clear winners are taken before the rest is decided stretch by stretch
LONGEST_STRETCH = 10_000  # refused requests that one task moves in order; busier buildings are first relieved room by room


def _micros(c: str) -> F.Column:
    return F.unix_micros(wall_clock_instant(c))


def _requests(t: Tables) -> DataFrame:
    """One row per booking_id with its times in microseconds."""
    b = t["room_booking"].select("booking_id", "room_no", "person_id", "start_at", "end_at", "requested_at").distinct()
    return b.withColumns({"begin": _micros("start_at"), "end": _micros("end_at"), "asked": _micros("requested_at")})


def _of_known_rooms(requests: DataFrame, t: Tables) -> DataFrame:
    return requests.filter(F.col("end") > F.col("begin")).join(small(t["recreation_room"].select("room_no")), "room_no", "left_semi")


def room_booking_conflicts(t: Tables) -> DataFrame:
    """Each pair of bookings that claim the same known room at overlapping times, with the time both want."""
    b = _of_known_rooms(_requests(t), t).select("booking_id", "room_no", "start_at", "end_at", "begin", "end")
    pairs = starts_within(b, b, ["room_no"]).filter(
        "x.begin < y.begin or (x.begin = y.begin and x.booking_id < y.booking_id)")
    return pairs.select(F.least("x.booking_id", "y.booking_id").alias("booking_id_a"), F.greatest("x.booking_id", "y.booking_id").alias("booking_id_b"),
                        "x.room_no", F.col("y.start_at").alias("overlap_start"), F.least("x.end_at", "y.end_at").alias("overlap_end"))


def _fits(begins: list[int], ends: list[int], begin: int, end: int) -> bool:
    """Enter begin and end into a room's sorted times, unless they overlap one of them."""
    place = bisect(begins, begin)
    free = (place == 0 or ends[place - 1] <= begin) and (place == len(begins) or end <= begins[place])
    if free:
        begins.insert(place, begin)
        ends.insert(place, end)
    return free


def _granted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """booking_ids that are granted, from requests sorted by stretch and turn; only the granted ones of one stretch are held."""
    stretch, begins, ends = None, [], []
    for batch in batches:
        granted = []
        for room, island, begin, end, booking in zip(*[batch.column(c).to_pylist() for c in ("room_no", "island", "begin", "end", "booking_id")]):
            if (room, island) != stretch:
                stretch, begins, ends = (room, island), [], []
            if _fits(begins, ends, begin, end):
                granted.append(booking)
        yield pa.record_batch([pa.array(granted, pa.int64())], names=["booking_id"])


def granted(requests: DataFrame) -> DataFrame:
    """Rows of `requests` (booking_id, room_no, begin, end, asked) that overlap no earlier granted one of their room.

    Requests are taken in order of `asked`, ties by booking_id.  First come
    those that no open request before them overlaps, and all that they rule
    out are closed.  What is then still open lies in short stretches between
    granted times, however many requests a room has; each stretch is decided
    in order, in a task that streams over many of them.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    still_open, won = requests, []
    for _ in range(ROUNDS):
        winners = least_everywhere(still_open, ["room_no"], ["asked", "booking_id"]).checkpoint()
        closed = overlapping(winners, still_open, ["room_no"]).select("y.booking_id").distinct()
        still_open = still_open.join(closed, "booking_id", "left_anti").select(*requests.columns).checkpoint()
        won.append(winners)
    stretches = islands(still_open, ["room_no"], "island").repartition("room_no", "island")
    ordered = stretches.sortWithinPartitions("room_no", "island", "asked", "booking_id")
    rest = ordered.select("room_no", "island", "begin", "end", "booking_id").mapInArrow(_granted, "booking_id long")
    out = still_open.join(rest, "booking_id", "left_semi")
    for winners in won:
        out = out.unionByName(winners)
    return out


def _decided(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All requests and, of the valid ones, those confirmed and those refused."""
    ensure_checkpoint_dir(t["room_booking"].sparkSession)
    every = _requests(t).checkpoint()
    known = _of_known_rooms(every, t).join(t["person"].select("person_id").distinct(), "person_id", "left_semi")
    valid = known.select("booking_id", "room_no", "begin", "end", "asked").checkpoint()
    confirmed = granted(valid).checkpoint()
    return every, confirmed, valid.join(confirmed, "booking_id", "left_anti").select(*valid.columns).checkpoint()


def confirm_room_bookings(t: Tables) -> DataFrame:
    """Every request as confirmed, refused or invalid, first come first served, with the confirmed booking that refused it."""
    every, confirmed, refused = _decided(t)
    blocked = overlapping(refused, confirmed, ["room_no"]).groupBy("x.booking_id").agg(
        F.min(F.struct("y.asked", "y.booking_id"))["booking_id"].alias("blocked_by"))
    decided = confirmed.select("booking_id", F.lit("confirmed").alias("status"), F.lit(None).cast("long").alias("blocked_by")).unionByName(
        blocked.select("booking_id", F.lit("refused").alias("status"), "blocked_by"))
    return every.select("booking_id", "room_no").join(decided, "booking_id", "left").select(
        "booking_id", "room_no", F.coalesce("status", F.lit("invalid")).alias("status"), "blocked_by")


def _first_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """booking_id and new room of each request that finds one; per stretch come its rooms, then times taken, then requests by turn."""
    stretch, rooms = None, {}
    for batch in batches:
        moved = []
        for building, island, room, begin, end, booking in zip(
                *[batch.column(c).to_pylist() for c in ("building_id", "island", "room_no", "begin", "end", "booking_id")]):
            if (building, island) != stretch:
                stretch, rooms = (building, island), {}
            if begin is None:
                rooms[room] = ([], [])
            elif booking is None:
                _fits(*rooms[room], begin, end)
            else:
                found = next((r for r, times in rooms.items() if _fits(*times, begin, end)), None)
                if found is not None:
                    moved.append((booking, found))
        ids, found = zip(*moved) if moved else ((), ())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.string())], names=["booking_id", "new_room_no"])


def _moved_in_order(stretches: DataFrame, taken: DataFrame, rooms: DataFrame) -> DataFrame:
    """booking_id and new_room_no of the requests in `stretches` that find a free room, each stretch decided on its own."""
    spans = stretches.groupBy("building_id", "island").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).checkpoint()
    free = spans.select("building_id", "island").join(small(rooms), "building_id").withColumn("step", F.lit(0))
    busy = overlapping(spans, taken, ["building_id"]).select("x.building_id", "x.island", "y.room_no", "y.begin", "y.end", F.lit(1).alias("step"))
    rows = (stretches.withColumn("step", F.lit(2)).unionByName(busy, allowMissingColumns=True).unionByName(free, allowMissingColumns=True)
            .repartition("building_id", "island").sortWithinPartitions("building_id", "island", "step", "asked", "booking_id", "room_no"))
    return rows.select("building_id", "island", "room_no", "begin", "end", "booking_id").mapInArrow(
        _first_free, "booking_id long, new_room_no string")


def rebook_refused_requests(t: Tables, longest: int = LONGEST_STRETCH) -> DataFrame:
    """Each refused request with the first room of the same building that is free at its time, or NULL; first come, first served.

    Every request tries the rooms of its building in the same order, so what
    a room takes in depends only on the rooms before it.  While more than
    `longest` requests of a building hang together in time, rooms are
    therefore filled one after the other, each by a distributed decision.
    What then is open falls into stretches that do not touch, each decided in order.
    """
    _, confirmed, refused = _decided(t)
    rooms = t["recreation_room"].filter("building_id is not null").select("building_id", "room_no")
    order = Window.partitionBy("building_id").orderBy("room_no")
    ranked = rooms.withColumn("turn", F.row_number().over(order)).checkpoint()
    taken = confirmed.join(small(rooms), "room_no").select("building_id", "room_no", "begin", "end").checkpoint()
    waiting = refused.join(small(rooms), "room_no").select("building_id", "booking_id", "begin", "end", "asked").checkpoint()
    moved, turn = [], 0
    while True:
        stretches = islands(waiting, ["building_id"], "island").checkpoint()
        if (stretches.groupBy("building_id", "island").count().agg(F.max("count")).first()[0] or 0) <= longest:
            break
        turn += 1
        # requests whose building has no further room drop out here and stay refused
        tried = waiting.join(small(ranked.filter(F.col("turn") == turn).drop("turn")), "building_id").checkpoint()
        blocked = overlapping(tried, taken, ["room_no"]).select("x.booking_id").distinct()
        here = granted(tried.join(blocked, "booking_id", "left_anti").select(*tried.columns).checkpoint()).checkpoint()
        taken = taken.unionByName(here.select(*taken.columns)).checkpoint()
        waiting = tried.join(here, "booking_id", "left_anti").select(*waiting.columns).checkpoint()
        moved.append(here.select("booking_id", F.col("room_no").alias("new_room_no")))
    found = _moved_in_order(stretches, taken, rooms)
    for part in moved:
        found = found.unionByName(part)
    return refused.select("booking_id", "room_no").join(found, "booking_id", "left")
