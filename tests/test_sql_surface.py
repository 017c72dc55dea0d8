"""Published views equal the report jobs and follow table changes; SQL functions equal the column jobs."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from estate import jobs
from estate.plans import billing, community, sqlapi
from estate.sources import read_tables
from tests.conftest import data_dir, spark_rows

SAMPLE = "sf0.001"


def _folder_copy(names):
    """Each table copied into its own folder, so a test can add files to it."""
    root = tempfile.mkdtemp(prefix="estate-views-")
    paths = {}
    for n in names:
        os.makedirs(f"{root}/{n}")
        shutil.copy(f"{data_dir()}/{SAMPLE}/{n}.parquet", f"{root}/{n}/part-0.parquet")
        paths[n] = f"{root}/{n}"
    return paths


def test_views_equal_report_jobs(spark):
    root = f"{data_dir()}/{SAMPLE}"
    counts = {r.view_name: r.row_count for r in jobs.publish_report_views(spark, root).collect()}
    t = read_tables(spark, root)
    expected = {
        "monthly_bill_details": billing.monthly_bill_details(t),
        "highest_spending": billing.highest_spending(t),
        "service_frequency": billing.service_frequency(t),
        "event_attendance": community.event_attendance(t),
        "apartment": billing.apartment_service_total(t),
    }
    for name, df in expected.items():
        view = spark.table(name)
        assert spark_rows(view.select(*df.columns)) == spark_rows(df), name
        assert counts[name] == df.count()


def test_views_read_current_data(spark):
    paths = _folder_copy(sqlapi.VIEW_BASES)
    sqlapi.publish_report_views(spark, paths)
    before = spark.sql("SELECT sum(times_used) FROM service_frequency").first()[0]
    # one extra bill for a known service arrives after the views were published
    known = pq.read_table(f"{paths['service']}/part-0.parquet").column("service_id")[0].as_py()
    bill = pq.read_table(f"{paths['monthly_bill']}/part-0.parquet").slice(0, 1).to_pydict()
    bill["bill_id"] = [10 ** 15]
    bill["service_id"] = [known]
    pq.write_table(pa.table(bill, schema=pq.read_schema(f"{paths['monthly_bill']}/part-0.parquet")),
                   f"{paths['monthly_bill']}/part-1.parquet")
    after = spark.sql("SELECT sum(times_used) FROM service_frequency").first()[0]
    assert after == before + 1


def test_sql_functions_equal_column_jobs(spark):
    root = f"{data_dir()}/{SAMPLE}"
    got = jobs.register_sql_functions(spark, root)
    t = read_tables(spark, root)
    status = billing.service_contract_status(t, jobs.AS_OF)
    amounts = billing.bill_amount(t)
    totals = billing.apartment_service_total(t)
    want = (amounts.join(status.select("service_id", "contract_ok"), "service_id", "left")
            .join(totals.select("apartment_no", "service_total"), "apartment_no", "left")
            .selectExpr("bill_id", "coalesce(contract_ok, 0) AS contract_ok", "total_amount",
                        "CAST(coalesce(service_total, 0) AS DECIMAL(19,4)) AS apartment_total"))
    assert spark_rows(got) == spark_rows(want)
    phones = spark.sql("SELECT is_valid_phone('212-555-0100'), is_valid_phone('012-555-0100'), "
                       "is_valid_phone('212-555-0100\\n'), is_valid_phone(NULL)").first()
    assert tuple(phones) == (1, 0, 0, 0)


def test_statement_includes_expand_and_retarget_tables_only():
    from estate.plans import reference_sql
    text = reference_sql.statement("nightly_refresh")
    assert "{{" not in text
    assert "FROM a_monthly_bill" in text and "JOIN a_service s ON s.service_id" in text
    assert "a_apartment_no" not in text and "a_a_" not in text
    assert "{{" not in reference_sql.statement("data_quality_audit")
