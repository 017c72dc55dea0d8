"""Room requests against a plain first-come-first-served version, with one very busy room."""

import datetime as dt
import random

import pytest

from estate import jobs
from estate.model import LOG_SPECS
from estate.plans import rooms
from tests.conftest import data_dir

DAY = dt.datetime(2025, 3, 1)


def plain_decisions(requests, known_rooms, people):
    out, granted = {}, []
    for booking, room, person, start, end, asked in sorted(set(requests), key=lambda r: (r[5], r[0])):
        if room not in known_rooms or person not in people or end is None or end <= start:
            out[booking] = (room, "invalid", None)
            continue
        blocking = next((g[0] for g in granted if g[1] == room and g[2] < end and start < g[3]), None)
        if blocking is None:
            granted.append((booking, room, start, end))
        out[booking] = (room, "refused" if blocking else "confirmed", blocking)
    return out


def plain_moves(requests, buildings, people):
    """Each refused request with its new room, tried one by one."""
    rows, out = {r[0]: r for r in requests}, {}
    decided = plain_decisions(requests, set(buildings), people)
    held = [(room, *rows[b][3:5]) for b, (room, status, _) in decided.items() if status == "confirmed"]
    for b in sorted((b for b, d in decided.items() if d[1] == "refused"), key=lambda b: (rows[b][5], b)):
        _, room, _, start, end, _ = rows[b]
        free = (r for r in sorted(buildings) if buildings[r] == buildings[room]
                and not any(h[0] == r and h[1] < end and start < h[2] for h in held))
        new = next(free, None)
        held.append((new, start, end))
        out[b] = (room, new)
    return out


def moves(df):
    return {r["booking_id"]: (r["room_no"], r["new_room_no"]) for r in df.collect()}


def decisions(df):
    return {r["booking_id"]: (r["room_no"], r["status"], r["blocked_by"]) for r in df.collect()}


def built(spark, requests):
    return {
        "room_booking": spark.createDataFrame(requests, LOG_SPECS["room_booking"].schema),
        "recreation_room": spark.createDataFrame([("R1", 1), ("R2", 1), ("R10", 1), ("S1", 2)], "room_no string, building_id long"),
        "person": spark.createDataFrame([(1,), (1,), (2,)], "person_id long"),
    }


def test_decisions_of_a_busy_room_with_short_long_and_chained_requests(spark):
    pick, requests = random.Random(8), []
    for i in range(1, 900):
        start = DAY + dt.timedelta(minutes=pick.randint(0, 20_000))
        length = dt.timedelta(minutes=pick.choice([1, 30, 60, 90, 3_000]), microseconds=pick.choice([0, 1]))
        requests.append((i, pick.choice(["R1"] * 8 + ["R2", "r1", "R1 "]), pick.choice([1, 1, 2, 9]), start,
                         pick.choice([start + length] * 9 + [None, start]), DAY - dt.timedelta(minutes=pick.randint(0, 300))))
    # each of these overlaps the next and was asked for before it
    requests += [(1000 + i, "R2", 1, DAY + dt.timedelta(hours=2 * i), DAY + dt.timedelta(hours=2 * i + 3), DAY - dt.timedelta(hours=50 - i))
                 for i in range(40)]
    requests += requests[:50]
    got = decisions(rooms.confirm_room_bookings(built(spark, requests)))
    assert got == plain_decisions(requests, {"R1", "R2"}, {1, 2})
    assert {s for _, s, _ in got.values()} == {"confirmed", "refused", "invalid"}


@pytest.mark.parametrize("longest", [10_000, 20])
def test_refused_requests_take_the_first_free_room(spark, longest):
    pick, requests = random.Random(3), []
    for i in range(1, 400):
        start = DAY + dt.timedelta(minutes=pick.randint(0, 12_000))
        requests.append((i, pick.choice(["R1"] * 5 + ["R2", "S1", "T"]), 1, start, start + dt.timedelta(minutes=pick.choice([30, 90, 2_000])),
                         DAY - dt.timedelta(minutes=pick.randint(0, 100))))
    got = moves(rooms.rebook_refused_requests(built(spark, requests + requests[:9]), longest))
    assert got == plain_moves(requests, {"R1": 1, "R2": 1, "R10": 1, "S1": 2}, {1, 2})
    assert {new for _, new in got.values()} >= {"R10", "R2", None}


def test_no_requests(spark):
    t = built(spark, [])
    assert rooms.rebook_refused_requests(t).count() == 0
    assert rooms.confirm_room_bookings(t).count() == 0
    assert rooms.room_booking_conflicts(t).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_decisions_on_stored_requests(spark, sample):
    root = f"{data_dir()}/{sample}"
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    people = {r[0] for r in read("person")}
    assert decisions(jobs.confirm_room_bookings(spark, root)) == plain_decisions(read("room_booking"), {r[0] for r in read("recreation_room")}, people)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_moves_of_stored_requests(spark, sample):
    root = f"{data_dir()}/{sample}"
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    buildings = {r["room_no"]: r["building_id"] for r in spark.read.parquet(f"{root}/recreation_room.parquet").collect()}
    assert moves(jobs.rebook_refused_requests(spark, root)) == plain_moves(read("room_booking"), buildings, {r[0] for r in read("person")})
