"""Named jobs: each takes a SparkSession and the folder holding the raw tables.

These are the entry points a scheduler calls.  Each reads only the tables it
needs (as `<root>/<table>.parquet`, under the declared schemas), runs one plan
from `estate.plans` or `estate.streaming`, and returns the result DataFrame.
Jobs that write outputs put them in a fresh folder under the session's shared
checkpoint folder unless given `out`.

Fixed parameters of the standard jobs are module constants: the valuation
date `AS_OF` and the demonstration keyring `DEMO_KEYS` (published test keys;
production callers pass their own keyring to the plan functions).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.functions import protect
from estate.model import SPECS
from estate.plans import billing, checks, community, deliveries, facilities, loading, payments, repairs, residents, rooms
from estate.session import work_dir
from estate.sources import read_tables

AS_OF = dt.date(2025, 1, 1)
CIPHER_KEY_ID = "ssn-cipher-1"
NEXT_CIPHER_KEY_ID = "ssn-cipher-2"
TOKEN_KEY_ID = "ssn-token-1"
# Demonstration keys (16-byte AES keys and the HMAC token key); never use them for real data.
DEMO_KEYS = {
    CIPHER_KEY_ID: b"demo-cipher-key1",
    NEXT_CIPHER_KEY_ID: b"demo-cipher-key2",
    TOKEN_KEY_ID: b"demo-token-key-1",
}
DELETE_MIN_COST = Decimal("300")


def demo_keyring(spark: SparkSession) -> DataFrame:
    return protect.keyring(spark, DEMO_KEYS)


def _t(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, names)


# ------------------------------------------------------------ billing

def apartment_service_total(spark, root):
    return billing.apartment_service_total(_t(spark, root, "apartment", "monthly_bill", "service"))


def bill_amount(spark, root):
    return billing.bill_amount(_t(spark, root, "monthly_bill", "service"))


def service_contract_status(spark, root):
    return billing.service_contract_status(_t(spark, root, "service", "contractor"), AS_OF)


def replace_expired_services(spark, root, as_of=AS_OF):
    return billing.replace_expired_services(_t(spark, root, "service", "contractor", "monthly_bill", "apartment"), as_of)


def monthly_bill_details(spark, root):
    return billing.monthly_bill_details(_t(spark, root, "monthly_bill", "apartment", "service", "contractor"))


def highest_spending(spark, root):
    return billing.highest_spending(_t(spark, root, "monthly_bill", "apartment", "service"))


def service_frequency(spark, root):
    return billing.service_frequency(_t(spark, root, "monthly_bill", "service"))


def unbilled_services(spark, root):
    return billing.unbilled_services(_t(spark, root, "service", "monthly_bill"))


def contractor_spend_ranking(spark, root):
    return billing.contractor_spend_ranking(_t(spark, root, "contractor", "service", "monthly_bill"))


def contract_expiry_exposure(spark, root):
    return billing.contract_expiry_exposure(_t(spark, root, "contractor", "service", "monthly_bill"), AS_OF)


def monthly_statement(spark, root):
    return billing.monthly_statement(_t(spark, root, "monthly_bill", "apartment", "service"))


def building_monthly_billing(spark, root):
    return billing.building_monthly_billing(_t(spark, root, "monthly_bill", "apartment", "service"))


def running_apartment_spend(spark, root):
    return billing.running_apartment_spend(_t(spark, root, "monthly_bill", "apartment", "service"))


def apartment_spend_rank_in_building(spark, root):
    return billing.apartment_spend_rank_in_building(_t(spark, root, "apartment", "monthly_bill", "service"))


def top_services_per_building(spark, root):
    return billing.top_services_per_building(_t(spark, root, "monthly_bill", "apartment", "service"))


def service_month_over_month(spark, root):
    return billing.service_month_over_month(_t(spark, root, "monthly_bill", "service"))


def duplicate_bill_candidates(spark, root):
    return billing.duplicate_bill_candidates(_t(spark, root, "monthly_bill"))


def late_bill_arrivals(spark, root):
    return billing.late_bill_arrivals(_t(spark, root, "monthly_bill"))


def bills_after_contract_end(spark, root):
    return billing.bills_after_contract_end(_t(spark, root, "monthly_bill", "service", "contractor"))


def billing_gaps(spark, root):
    return billing.billing_gaps(_t(spark, root, "monthly_bill", "apartment", "service"))


def scan_apartments(spark, root):
    from estate.sources import read_table
    return read_table(spark, root, "apartment")


# ------------------------------------------------------------ payments

DUE_DAYS = 30
NOTICE_DATE = dt.date(2025, 10, 1)


def reconcile_payments(spark, root, out=None):
    return payments.reconcile_payments(_t(spark, root, "monthly_bill", "service", "payment"), out or work_dir(spark, "reconcile_payments"))


def apply_account_credits(spark, root, out=None):
    t = _t(spark, root, "apartment", "monthly_bill", "service", "payment")
    return payments.apply_account_credits(t, out or work_dir(spark, "apply_account_credits"))


def apartment_records(spark, root):
    return payments.apartment_records(_t(spark, root, "apartment", "building", "person", "parking", "monthly_bill", "service", "payment"))


def overdue_payments(spark, root, as_of=AS_OF, days=DUE_DAYS):
    return payments.overdue_payments(_t(spark, root, "apartment", "monthly_bill", "service", "payment"), as_of, days)


def resident_notifications(spark, root, out=None, as_of=NOTICE_DATE, days=DUE_DAYS):
    t = _t(spark, root, "person", "event_attendee", "community_event", "apartment", "monthly_bill", "service", "payment")
    return payments.resident_notifications(t, as_of, days, out or work_dir(spark, "resident_notifications"))


def late_payment_risk(spark, root, month=AS_OF, days=DUE_DAYS):
    return payments.late_payment_risk(_t(spark, root, "monthly_bill", "service", "payment", "apartment"), month, days)


# ------------------------------------------------------------ community

def event_attendance(spark, root):
    return community.event_attendance(_t(spark, root, "event_attendee", "person", "community_event", "apartment"))


def event_headcount(spark, root):
    return community.event_headcount(_t(spark, root, "community_event", "event_attendee", "person"))


def organizer_activity(spark, root):
    return community.organizer_activity(_t(spark, root, "community_event", "event_attendee", "person"))


def event_calendar(spark, root):
    return community.event_calendar(_t(spark, root, "community_event", "event_attendee", "person"))


def event_apartment_reach(spark, root):
    return community.event_apartment_reach(
        _t(spark, root, "event_attendee", "person", "apartment", "community_event"))


def event_location_conflicts(spark, root):
    return community.event_location_conflicts(_t(spark, root, "community_event"))


def resident_engagement(spark, root):
    return community.resident_engagement(_t(spark, root, "person", "event_attendee", "community_event", "guest"))


def guest_visits_per_resident(spark, root):
    return community.guest_visits_per_resident(_t(spark, root, "person", "guest"))


def guest_visits_by_building_day(spark, root):
    return community.guest_visits_by_building_day(_t(spark, root, "guest", "person", "apartment"))


def guest_peak_hours(spark, root):
    return community.guest_peak_hours(_t(spark, root, "guest"))


def top_hosts(spark, root):
    return community.top_hosts(_t(spark, root, "person", "guest"))


def resident_identity_clusters(spark, root):
    return community.resident_identity_clusters(_t(spark, root, "person"))


def attendance_communities(spark, root):
    return community.attendance_communities(_t(spark, root, "event_attendee", "person", "community_event"))


def merge_duplicate_residents(spark, root, out=None, ring=None, cipher_key_id=CIPHER_KEY_ID, token_key_id=TOKEN_KEY_ID):
    t = _t(spark, root, "person", "community_event", "event_attendee", "guest", "room_booking")
    return residents.merge_duplicate_residents(t, ring or demo_keyring(spark), cipher_key_id, token_key_id,
                                               out or work_dir(spark, "merge_duplicate_residents"))


def repair_references(spark, root, out=None, ring=None, cipher_key_id=CIPHER_KEY_ID, token_key_id=TOKEN_KEY_ID):
    t = _t(spark, root, "parking", "person", "monthly_bill", "service", "event_attendee", "recreation_room", "room_booking",
           "apartment", "contractor", "community_event", "activity")
    return repairs.repair_references(t, ring or demo_keyring(spark), cipher_key_id, token_key_id, out or work_dir(spark, "repair_references"))


# ------------------------------------------------------------ facilities

def building_overview(spark, root):
    return facilities.building_overview(_t(spark, root, "building", "apartment", "person", "parking",
                                           "recreation_room", "monthly_bill", "service"))


def vacancy_report(spark, root):
    return facilities.vacancy_report(_t(spark, root, "building", "apartment", "person"))


def tenant_count_mismatch(spark, root):
    return facilities.tenant_count_mismatch(_t(spark, root, "apartment", "person"))


def parking_by_apartment(spark, root):
    return facilities.parking_by_apartment(_t(spark, root, "apartment", "parking"))


def room_capacity_by_activity(spark, root):
    return facilities.room_capacity_by_activity(_t(spark, root, "recreation_room", "activity"))


def room_schedule_audit(spark, root):
    return facilities.room_schedule_audit(_t(spark, root, "recreation_room"))


def room_booking_conflicts(spark, root):
    return rooms.room_booking_conflicts(_t(spark, root, "room_booking", "recreation_room"))


def confirm_room_bookings(spark, root):
    return rooms.confirm_room_bookings(_t(spark, root, "room_booking", "recreation_room", "person"))


def rebook_refused_requests(spark, root):
    return rooms.rebook_refused_requests(_t(spark, root, "room_booking", "recreation_room", "person"))


# ------------------------------------------------------------ rules

def check_not_null(spark, root):
    return checks.check_not_null(_t(spark, root, *SPECS))


def check_types(spark, root):
    return checks.check_types(_t(spark, root, *SPECS))


def check_primary_key(spark, root):
    return checks.check_primary_key(_t(spark, root, *SPECS))


def check_foreign_keys(spark, root):
    return checks.check_foreign_keys(_t(spark, root, *SPECS))


def check_phone(spark, root):
    return checks.check_phone(_t(spark, root, "person"))


def phone_validity(spark, root):
    from estate.functions.rules import phone_ok
    p = _t(spark, root, "person")["person"].select("person_id", "phone").distinct()
    return p.select("person_id", "phone", phone_ok("phone").cast("int").alias("phone_ok"))


def check_contract(spark, root):
    return checks.check_contract(_t(spark, root, "monthly_bill", "service", "contractor"), AS_OF)


def check_unique_ssn(spark, root):
    return checks.check_unique_ssn(_t(spark, root, "person"), demo_keyring(spark), TOKEN_KEY_ID)


def data_quality_audit(spark, root):
    return checks.data_quality_audit(_t(spark, root, *SPECS), AS_OF, demo_keyring(spark), TOKEN_KEY_ID)


# ------------------------------------------------------------ loading

def encrypt_ssn(spark, root):
    p = _t(spark, root, "person")["person"].select("person_id", "ssn").distinct().filter(F.col("ssn").isNotNull())
    return p.select("person_id", protect.encrypt("ssn", demo_keyring(spark), CIPHER_KEY_ID).alias("ssn_cipher"))


def append_bills(spark, root, out=None):
    t = _t(spark, root, "monthly_bill", "apartment", "service", "contractor")
    return loading.append_bills(t["monthly_bill"], t, AS_OF, out or work_dir(spark, "append_bills"),
                                mode="quarantine")


def ingest_people(spark, root, out=None):
    t = _t(spark, root, "person", "apartment")
    return loading.ingest_people(t["person"], t["apartment"], demo_keyring(spark), CIPHER_KEY_ID, TOKEN_KEY_ID,
                                 out or work_dir(spark, "ingest_people"))


def load_dataset(spark, root, out=None, as_of=AS_OF, ring=None, cipher_key_id=CIPHER_KEY_ID, token_key_id=TOKEN_KEY_ID):
    summary, _ = loading.load_dataset(_t(spark, root, *SPECS), out or work_dir(spark, "load_dataset"), as_of,
                                      ring or demo_keyring(spark), cipher_key_id, token_key_id)
    return summary


BILLING_MONTH = dt.date(2026, 1, 1)


def monthly_billing_run(spark, root, out=None, month=BILLING_MONTH):
    return deliveries.monthly_billing_run(_t(spark, root, "monthly_bill", "apartment", "service", "contractor"), month,
                                          out or work_dir(spark, "monthly_billing_run"))


def delete_services(spark, root, out=None):
    return loading.delete_services(_t(spark, root, "service", "monthly_bill"), F.col("cost") >= DELETE_MIN_COST,
                                   out or work_dir(spark, "delete_services"))


def delete_blockers(spark, root):
    return loading.delete_blockers(_t(spark, root, "service", "monthly_bill"), F.col("cost") >= DELETE_MIN_COST)


def assign_identity(spark, root):
    return loading.assign_identity(_t(spark, root, "monthly_bill"), start=0)


# ------------------------------------------------------------ streaming

def _stream_source(spark, root, name):
    from estate.streaming.sources import stream_table
    from estate.sources.tables import table_path
    # a pattern that only the table's own name matches: streams take a single file as well as a folder that way
    return stream_table(spark, f"{table_path(root, name)[:-1]}[t]", name)


def stream_bill_intake(spark, root, out=None):
    from estate.streaming import bills
    store = out or work_dir(spark, "stream_bill_intake")
    t = _t(spark, root, "apartment", "service", "contractor")
    q = bills.start_bill_intake(_stream_source(spark, root, "monthly_bill"), t, AS_OF, store, f"{store}/_checkpoint")
    q.awaitTermination()
    return bills.intake_result(spark, store)


def stream_service_frequency(spark, root, out=None):
    from estate.streaming import bills
    store = out or work_dir(spark, "stream_service_frequency")
    t = _t(spark, root, "service")
    q = bills.start_service_counts(_stream_source(spark, root, "monthly_bill"), t["service"], store,
                                   f"{store}/_checkpoint")
    q.awaitTermination()
    return bills.service_counts(spark, store)


def stream_apartment_spend(spark, root, out=None):
    from estate.streaming import bills
    store = out or work_dir(spark, "stream_apartment_spend")
    t = _t(spark, root, "apartment", "service")
    q = bills.start_apartment_spend(_stream_source(spark, root, "monthly_bill"), t["apartment"], t["service"], store,
                                    f"{store}/_checkpoint")
    q.awaitTermination()
    return bills.apartment_spend(spark, store)


def stream_paid_bills(spark, root, out=None):
    from estate.streaming import payments as stream
    store = out or work_dir(spark, "stream_paid_bills")
    q = stream.start_paid_bills(_stream_source(spark, root, "monthly_bill"), _stream_source(spark, root, "payment"),
                                _t(spark, root, "service")["service"], store, f"{store}/_checkpoint")
    q.awaitTermination()
    return stream.paid_bills(spark, store)


def stream_late_bill_alerts(spark, root, out=None):
    from estate.streaming import bills
    store = out or work_dir(spark, "stream_late_bill_alerts")
    q = bills.start_late_bill_alerts(_stream_source(spark, root, "monthly_bill"), store, f"{store}/_checkpoint")
    q.awaitTermination()
    return bills.late_bill_alerts(spark, store)


def stream_guest_counts_hourly(spark, root, out=None):
    from estate.streaming import guests
    store = out or work_dir(spark, "stream_guest_counts_hourly")
    hosts = community.host_buildings(_t(spark, root, "person", "apartment"))
    q = guests.start_hourly_guest_counts(_stream_source(spark, root, "guest"), hosts, store, f"{store}/_checkpoint")
    q.awaitTermination()
    return guests.hourly_guest_counts(spark, store).select("building_id", "hour_start", "visits")


def stream_people_intake(spark, root, out=None):
    from estate.streaming import people
    store = out or work_dir(spark, "stream_people_intake")
    t = _t(spark, root, "apartment")
    q = people.start_people_intake(_stream_source(spark, root, "person"), t["apartment"], demo_keyring(spark),
                                   CIPHER_KEY_ID, TOKEN_KEY_ID, store, f"{store}/_checkpoint")
    q.awaitTermination()
    return people.intake_result(spark, store)


# ------------------------------------------------------------ SQL

def _paths(root, names):
    from estate.sources.tables import table_path
    return {n: table_path(root, n) for n in names}


def publish_report_views(spark, root):
    from estate.plans import sqlapi
    return sqlapi.publish_report_views(spark, _paths(root, sqlapi.VIEW_BASES))


def register_sql_functions(spark, root):
    from estate.plans import sqlapi
    return sqlapi.bills_through_sql_functions(
        spark, _paths(root, ["monthly_bill", "apartment", "service", "contractor"]), AS_OF)


# ------------------------------------------------------------ refresh and export

def nightly_refresh(spark, root, out=None, as_of=AS_OF, ring=None, cipher_key_id=CIPHER_KEY_ID,
                    token_key_id=TOKEN_KEY_ID):
    from estate.plans import refresh
    result, _ = refresh.nightly_refresh(_t(spark, root, *SPECS), out or work_dir(spark, "nightly_refresh"), as_of,
                                        ring or demo_keyring(spark), cipher_key_id, token_key_id)
    return result


def export_monthly_statements(spark, root, out=None):
    from estate.plans import refresh
    return refresh.export_monthly_statements(_t(spark, root, "monthly_bill", "apartment", "service"),
                                             out or work_dir(spark, "export_monthly_statements"))


# ------------------------------------------------------------ approximate and sampled

def approx_distinct_attendees_monthly(spark, root):
    from estate.plans import approx
    return approx.approx_distinct_attendees_monthly(_t(spark, root, "event_attendee", "community_event"))


def approx_spend_percentiles(spark, root):
    from estate.plans import approx
    return approx.approx_spend_percentiles(_t(spark, root, "apartment", "monthly_bill", "service"))


def approx_heavy_hitter_services(spark, root):
    from estate.plans import approx
    return approx.heavy_hitter_services(_t(spark, root, "monthly_bill", "service"))


def sample_bills_for_audit(spark, root):
    from estate.plans import approx
    return approx.sample_bills_for_audit(_t(spark, root, "monthly_bill", "service"))


def rotate_ssn_key(spark, stored_root, out=None):
    """Re-encrypt the person table stored under `stored_root` from the current to the next demo key."""
    from estate.plans import loading
    from estate.sources import snapshots
    stored = spark.read.parquet(f"{stored_root}/person")
    out = out or work_dir(spark, "rotate_ssn_key")
    version = snapshots.new_version()
    rotated = loading.rotate_ssn_key(stored, demo_keyring(spark), CIPHER_KEY_ID, NEXT_CIPHER_KEY_ID)
    rotated.write.parquet(f"{snapshots.version_path(out, version)}/person")
    snapshots.commit(spark, out, version, ["person"])
    return snapshots.read_output(spark, out, "person", version)


# ------------------------------------------------------------ forecasts and scores

FORECAST_MONTH = dt.date(2025, 12, 1)


def monthly_spend_forecast(spark, root):
    from estate.plans import forecast
    return forecast.monthly_spend_forecast(_t(spark, root, "monthly_bill", "apartment", "service"), FORECAST_MONTH)


def service_demand_forecast(spark, root):
    from estate.plans import forecast
    return forecast.service_demand_forecast(_t(spark, root, "monthly_bill", "service"), FORECAST_MONTH)


def bill_anomaly_scores(spark, root):
    from estate.plans import forecast
    return forecast.bill_anomaly_scores(_t(spark, root, "monthly_bill", "apartment", "service"))


def event_turnout_prediction(spark, root):
    from estate.plans import forecast
    return forecast.event_turnout_prediction(_t(spark, root, "community_event", "event_attendee", "person"), AS_OF)
