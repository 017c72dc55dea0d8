"""Reported moves of stored residents: the same homes in whatever order and however often the reports arrive."""

import datetime as dt
import random
import tempfile

from estate.plans import residents
from estate.sources import snapshots

REPORT = "person_id long, apartment_no string, moved_on date, report_id string"


def test_late_and_repeated_reports(spark):
    pick, day = random.Random(5), dt.date(2025, 1, 1)
    # made up for the test: persons 7 to 9 and apartment Z do not exist
    reports = [(pick.randint(1, 9), pick.choice(["A", "B", "C", "Z", None]), pick.choice([None] + [day + dt.timedelta(days=i) for i in range(5)]), f"r{i}")
               for i in range(60)] + [(None, "A", day, "r60")]
    apartments = spark.createDataFrame([("A",), ("B",), ("C",)], "apartment_no string")
    valid = [r for r in reports if r[0] in range(1, 7) and r[1] in ("A", "B", "C") and r[2]]
    latest = {r[0]: (r[1], r[2]) for r in sorted(valid, key=lambda r: (r[2], r[3]))}
    for seed in (1, 2):
        store = tempfile.mkdtemp(prefix="estate-moves-")
        snapshots.append(spark, store, {"person": spark.createDataFrame(
            [(i, "old", "x") for i in [*range(1, 7), 20]], "person_id long, apartment_no string, ssn_cipher string")})
        random.Random(seed).shuffle(reports)
        for part in (reports[:25], reports[20:], reports[:5]):
            got = residents.move_residents(spark.createDataFrame(part, REPORT), apartments, store)
        assert {r[0]: (r[1], r[2]) for r in got.collect()} == latest
        people = {r["person_id"]: r["apartment_no"] for r in snapshots.read_output(spark, store, "person").collect()}
        assert people == {i: latest.get(i, ("old",))[0] for i in [*range(1, 7), 20]}
        refused = snapshots.read_output(spark, store, "refused_moves").collect()
        assert sorted(r["report_id"] for r in refused) == sorted(r[3] for r in reports if r not in valid)
