"""The reports and functions published to Spark SQL.

`publish_report_views` registers the base tables as views over their storage
paths and the reports as views over those.  The views are defined by SQL text,
which Spark analyses again on every query, so each query lists the files anew
and sees the current data.  (A view made from a DataFrame would keep the file
listing it was created with.)

`register_sql_functions` makes the per-row functions callable by name.  Their
bodies are scalar subqueries, which Spark plans as joins and aggregates over
the whole table rather than one lookup per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estate.model import SPECS
from estate.functions.rules import PHONE_PATTERN

BASE_PREFIX = "base_"

REPORT_VIEWS = {
    "apartment": """
        WITH b AS (SELECT DISTINCT bill_id, apartment_no, service_id FROM base_monthly_bill),
        spend AS (SELECT b.apartment_no, sum(s.cost) AS total
                  FROM b JOIN base_service s ON s.service_id = b.service_id GROUP BY b.apartment_no)
        SELECT a.apartment_no, a.building_id, a.tenant_count,
               CAST(coalesce(spend.total, 0) AS DECIMAL(19,4)) AS service_total
        FROM base_apartment a LEFT JOIN spend ON spend.apartment_no = a.apartment_no""",
    "monthly_bill_details": """
        SELECT b.bill_id, b.bill_date, s.cost, b.apartment_no, a.service_total AS apartment_total,
               s.service_id, s.service_name, s.contractor_id, c.contract_end
        FROM (SELECT DISTINCT bill_id, bill_date, apartment_no, service_id FROM base_monthly_bill) b
        JOIN base_service s ON s.service_id = b.service_id
        JOIN base_contractor c ON c.contractor_id = s.contractor_id
        JOIN apartment a ON a.apartment_no = b.apartment_no""",
    "highest_spending": """
        WITH u AS (
          SELECT b.service_id, count(*) AS times_used
          FROM (SELECT DISTINCT bill_id, apartment_no, service_id FROM base_monthly_bill) b
          LEFT SEMI JOIN base_apartment a ON a.apartment_no = b.apartment_no
          GROUP BY b.service_id)
        SELECT s.service_id, s.service_name, s.contractor_id,
               CAST(u.times_used * s.cost AS DECIMAL(19,4)) AS total_amount, u.times_used,
               rank() OVER (ORDER BY u.times_used * s.cost DESC NULLS LAST) AS spend_rank
        FROM u JOIN base_service s ON s.service_id = u.service_id""",
    "service_frequency": """
        WITH u AS (SELECT service_id, count(DISTINCT bill_id) AS times_used FROM base_monthly_bill GROUP BY service_id)
        SELECT s.service_id, s.service_name, s.contractor_id, u.times_used,
               rank() OVER (ORDER BY u.times_used DESC) AS frequency_rank
        FROM u JOIN base_service s ON s.service_id = u.service_id""",
    "event_attendance": """
        WITH p AS (SELECT DISTINCT person_id, person_name, apartment_no FROM base_person)
        SELECT a.person_id, p.person_name AS attendee_name, p.apartment_no, e.event_name, e.event_date,
               e.location, o.person_name AS organizer_name
        FROM (SELECT DISTINCT person_id, event_id FROM base_event_attendee) a
        JOIN p ON p.person_id = a.person_id
        LEFT SEMI JOIN base_apartment ap ON ap.apartment_no = p.apartment_no
        JOIN base_community_event e ON e.event_id = a.event_id
        JOIN p o ON o.person_id = e.organizer_id""",
}

VIEW_BASES = ["monthly_bill", "apartment", "service", "contractor", "person", "community_event", "event_attendee"]


def register_base_views(spark: SparkSession, paths: dict[str, str]) -> None:
    """Register `base_<table>` views that read `paths[table]` under the declared schema on every query."""
    for name, path in paths.items():
        cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in SPECS[name].schema.fields)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {BASE_PREFIX}{name} AS SELECT {cols} FROM parquet.`{path}`")


def publish_report_views(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Register the four reports and `apartment` (with service_total) as SQL views; return their row counts."""
    register_base_views(spark, {n: paths[n] for n in VIEW_BASES})
    for name, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    counts = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in REPORT_VIEWS)
    return spark.sql(counts)


def register_sql_functions(spark: SparkSession, paths: dict[str, str], as_of: dt.date) -> None:
    """Register contract_ok, is_valid_phone, apartment_total and bill_amount as SQL functions."""
    register_base_views(spark, {n: paths[n] for n in ["monthly_bill", "apartment", "service", "contractor"]})
    phone = PHONE_PATTERN.replace("\\", "\\\\")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION contract_ok(sid STRING) RETURNS INT RETURN
        coalesce((SELECT max(CASE WHEN c.contract_end > DATE'{as_of.isoformat()}' THEN 1 ELSE 0 END)
                  FROM base_service s JOIN base_contractor c ON c.contractor_id = s.contractor_id
                  WHERE s.service_id = sid), 0)""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION is_valid_phone(phone STRING) RETURNS INT RETURN
        CASE WHEN coalesce(phone RLIKE '{phone}', false) THEN 1 ELSE 0 END""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION apartment_total(apt STRING) RETURNS DECIMAL(19,4) RETURN
        CAST(coalesce((SELECT sum(s.cost)
                       FROM (SELECT DISTINCT bill_id, apartment_no, service_id FROM base_monthly_bill) b
                       JOIN base_service s ON s.service_id = b.service_id
                       JOIN base_apartment a ON a.apartment_no = b.apartment_no
                       WHERE b.apartment_no = apt), 0) AS DECIMAL(19,4))""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION bill_amount(sid STRING) RETURNS DECIMAL(19,4) RETURN
        (SELECT s.cost FROM base_service s WHERE s.service_id = sid)""")


BILL_FUNCTIONS_QUERY = """
    SELECT bill_id, contract_ok(service_id) AS contract_ok, bill_amount(service_id) AS total_amount,
           apartment_total(apartment_no) AS apartment_total
    FROM (SELECT DISTINCT bill_id, apartment_no, service_id FROM base_monthly_bill)"""


def bills_through_sql_functions(spark: SparkSession, paths: dict[str, str], as_of: dt.date) -> DataFrame:
    """One row per bill with contract_ok, bill_amount and apartment_total, called by name from SQL."""
    register_sql_functions(spark, paths, as_of)
    return spark.sql(BILL_FUNCTIONS_QUERY)
