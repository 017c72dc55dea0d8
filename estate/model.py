"""Declared model of the twelve operational tables.

Each table has a `TableSpec`: its Spark schema, which columns are required,
its primary key, text length limits, time-of-day columns and foreign keys.
The rule jobs in `estate.plans.checks` and the loader in `estate.plans.loading`
are driven entirely by these specs, so a rule is written once and applies to
every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


@dataclass(frozen=True)
class Reference:
    """A foreign key: `column` of the child must equal `parent_column` of `parent`."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    times: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    @property
    def parents(self) -> set[str]:
        return {r.parent for r in self.references}


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()

# Declared text limits, in characters.
NAME_LIMITS = {
    "building_name": 255,
    "apartment_no": 12,
    "lot_id": 12,
    "contractor_id": 60,
    "service_id": 20,
    "service_name": 40,
    "ssn": 11,
    "person_name": 255,
    "phone": 12,
    "event_id": 12,
    "event_name": 40,
    "location": 60,
    "activity_id": 20,
    "activity_name": 60,
    "room_no": 12,
}


def _limits(schema: T.StructType) -> dict[str, int]:
    return {f.name: NAME_LIMITS[f.name] for f in schema.fields if f.name in NAME_LIMITS}


def _spec(name, schema, key, optional=(), times=(), references=()) -> TableSpec:
    return TableSpec(name, schema, tuple(key), tuple(optional), _limits(schema), tuple(times),
                     tuple(Reference(*r) for r in references))


SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _spec("building", _schema(("building_id", L), ("building_name", S)), ["building_id"]),
        _spec("apartment", _schema(("apartment_no", S), ("building_id", L), ("tenant_count", I)),
              ["apartment_no"], optional=["tenant_count"],
              references=[("building_id", "building", "building_id")]),
        _spec("parking", _schema(("lot_id", S), ("parking_type", B), ("apartment_no", S)), ["lot_id"],
              references=[("apartment_no", "apartment", "apartment_no")]),
        _spec("contractor", _schema(("contractor_id", S), ("contract_end", D)), ["contractor_id"],
              optional=["contract_end"]),
        _spec("service", _schema(("service_id", S), ("service_name", S), ("cost", MONEY), ("contractor_id", S)),
              ["service_id"], references=[("contractor_id", "contractor", "contractor_id")]),
        _spec("monthly_bill",
              _schema(("bill_id", L), ("bill_date", D), ("apartment_no", S), ("service_id", S), ("submitted_at", TS)),
              ["bill_id"],
              references=[("apartment_no", "apartment", "apartment_no"), ("service_id", "service", "service_id")]),
        _spec("person",
              _schema(("person_id", L), ("ssn", S), ("person_name", S), ("phone", S), ("apartment_no", S)),
              ["person_id"], optional=["phone"],
              references=[("apartment_no", "apartment", "apartment_no")]),
        _spec("community_event",
              _schema(("event_id", S), ("event_name", S), ("location", S), ("event_date", D), ("event_time", S),
                      ("organizer_id", L)),
              ["event_id"], times=["event_time"], references=[("organizer_id", "person", "person_id")]),
        _spec("event_attendee", _schema(("person_id", L), ("event_id", S)), ["person_id", "event_id"],
              references=[("person_id", "person", "person_id"), ("event_id", "community_event", "event_id")]),
        _spec("guest", _schema(("guest_id", L), ("person_id", L), ("visited_at", TS)), ["guest_id"],
              optional=["visited_at"], references=[("person_id", "person", "person_id")]),
        _spec("activity", _schema(("activity_id", S), ("activity_name", S)), ["activity_id"]),
        _spec("recreation_room",
              _schema(("room_no", S), ("start_time", S), ("end_time", S), ("occupancy", I), ("activity_id", S),
                      ("building_id", L)),
              ["room_no"], times=["start_time", "end_time"],
              references=[("activity_id", "activity", "activity_id"), ("building_id", "building", "building_id")]),
    ]
}

# Logs of other systems, read beside the loaded tables: bank payments and requests for recreation rooms.
LOG_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _spec("payment", _schema(("payment_id", L), ("bill_id", L), ("paid_at", TS), ("amount", MONEY)), ["payment_id"],
              references=[("bill_id", "monthly_bill", "bill_id")]),
        _spec("room_booking",
              _schema(("booking_id", L), ("room_no", S), ("person_id", L), ("start_at", TS), ("end_at", TS), ("requested_at", TS)),
              ["booking_id"], references=[("room_no", "recreation_room", "room_no"), ("person_id", "person", "person_id")]),
    ]
}

TABLES: tuple[str, ...] = tuple(SPECS)


def load_levels(names=TABLES) -> list[list[str]]:
    """Tables in dependency levels: every parent sits in an earlier level, so one level's tables are independent."""
    levels: list[list[str]] = []
    done: set[str] = set()
    pending = list(names)
    while pending:
        ready = [n for n in pending if SPECS[n].parents <= done | (SPECS[n].parents - set(names))]
        if not ready:
            raise ValueError(f"cyclic references among {pending}")
        levels.append(ready)
        done.update(ready)
        pending = [n for n in pending if n not in ready]
    return levels


def load_order(names=TABLES) -> list[str]:
    """Tables ordered so that every parent comes before its children."""
    return [n for level in load_levels(names) for n in level]
