"""Helpers shared by the plans: one row per key, exact-match lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.operators.lookup import DEFAULT_MAX_ROWS, is_small, small

Tables = dict[str, DataFrame]


class KeyedTables(Tables):
    """Tables in which every row has a key of its own, so reports need not shuffle them to find repeated rows."""


def _distinct(t: Tables, rows: DataFrame) -> DataFrame:
    return rows if isinstance(t, KeyedTables) else rows.distinct()


def bills(t: Tables, cols: Sequence[str] = ()) -> DataFrame:
    """One row per bill_id with the given columns.

    Rows sharing a bill_id are exact re-sent copies, so a distinct over a
    projection that includes bill_id keeps one row per bill.  The shuffle is
    keyed on bill_id, which no hot apartment or service can skew.
    """
    return _distinct(t, t["monthly_bill"].select("bill_id", *[c for c in cols if c != "bill_id"]))


def people(t: Tables, cols: Sequence[str] = ()) -> DataFrame:
    """One row per person_id (rows sharing a person_id are exact copies)."""
    return _distinct(t, t["person"].select("person_id", *[c for c in cols if c != "person_id"]))


def visits(t: Tables, cols: Sequence[str] = ()) -> DataFrame:
    """One row per guest_id (rows sharing a guest_id are exact copies)."""
    return _distinct(t, t["guest"].select("guest_id", *[c for c in cols if c != "guest_id"]))


def attendances(t: Tables) -> DataFrame:
    """Distinct (person_id, event_id) attendance pairs."""
    return _distinct(t, t["event_attendee"].select("person_id", "event_id"))


def services(t: Tables, cols: Sequence[str] = ("cost",)) -> DataFrame:
    """The service table (unique service_id) as a size-checked broadcast lookup."""
    return small(t["service"].select("service_id", *[c for c in cols if c != "service_id"]))


def contractors(t: Tables) -> DataFrame:
    return small(t["contractor"].select("contractor_id", "contract_end"))


def small_reference(df: DataFrame) -> bool:
    """True when a reference table is small enough that one row per entry may be sorted in one task."""
    return is_small(df, DEFAULT_MAX_ROWS)


def bounded_by(df: DataFrame, table: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when `table`, which bounds its row count, holds at most `max_rows` rows."""
    return F.broadcast(df) if is_small(table, max_rows) else df
