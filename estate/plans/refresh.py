"""Nightly refresh and statement export.

`nightly_refresh` loads the raw tables, rebuilds the derived columns and the
four reports from the accepted rows only, writes everything into one new
version folder, commits that version and publishes the reports as SQL views.
A failed or repeated run never touches the committed version: it writes a new
one, so outputs are replaced atomically and nothing is appended twice.

`export_monthly_statements` writes monthly statements partitioned by month
with dynamic partition overwrite, so recomputing a month replaces exactly that
month's folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.model import SPECS
from estate.plans import billing, community, loading
from estate.plans.common import KeyedTables, Tables
from estate.sources import snapshots
from estate.sources.tables import read_if_written
from estate.session import ensure_checkpoint_dir, side_by_side

REPORTS = {
    "monthly_bill_details": billing.monthly_bill_details,
    "highest_spending": billing.highest_spending,
    "service_frequency": billing.service_frequency,
    "event_attendance": community.event_attendance,
    "apartment_service_total": billing.apartment_service_total,
}


def nightly_refresh(t: Tables, out_root: str, as_of: dt.date, ring: DataFrame, cipher_key_id: str,
                    token_key_id: str) -> tuple[DataFrame, str]:
    """Load, rebuild reports from accepted rows, write, commit and publish; return row counts per output."""
    spark = next(iter(t.values())).sparkSession
    ensure_checkpoint_dir(spark)
    version = snapshots.new_version()
    base = snapshots.version_path(out_root, version)
    summary = loading.load_into(t, base, as_of, ring, cipher_key_id, token_key_id)
    # no two accepted rows share a key
    accepted = KeyedTables({n: spark.read.parquet(f"{base}/{n}") for n in SPECS})
    counts = [(name, acc) for name, _, acc, _, _ in summary]
    counts.append(("quarantine", sum(rej for _, _, _, rej, _ in summary)))

    def write_report(name: str) -> tuple[str, int]:
        REPORTS[name](accepted).write.parquet(f"{base}/{name}")
        return name, spark.read.parquet(f"{base}/{name}").count()

    # the reports only read the accepted tables, so their jobs run side by side
    counts.extend(side_by_side(spark, write_report, REPORTS))
    result = spark.createDataFrame(counts, "output_name string, row_count long")
    result.coalesce(1).write.parquet(f"{base}/_outputs")
    snapshots.commit(spark, out_root, version, [c[0] for c in counts])
    publish_committed(spark, out_root, version)
    return spark.read.parquet(f"{base}/_outputs"), version


def publish_committed(spark, out_root: str, version: str | None = None) -> None:
    """Register each report of the committed version (default: newest) as a SQL view of the same name."""
    version = version or snapshots.latest_version(spark, out_root)
    base = snapshots.version_path(out_root, version)
    for name in REPORTS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{base}/{name}`")


def _empty_months(spark, before: DataFrame, st: DataFrame, months: DataFrame | None, out_dir: str) -> None:
    """Replace the stored months that were recomputed and have no statement any more by months without rows."""
    kind = dict(st.dtypes)["bill_month"]
    stored = before.select(F.col("bill_month").cast(kind).alias("bill_month"))
    if months is not None:
        stored = stored.join(months.select("bill_month").distinct(), "bill_month", "left_semi")
    gone = stored.join(st.select("bill_month").distinct(), "bill_month", "left_anti")
    none = st.drop("bill_month").limit(0)
    for row in gone.select(F.col("bill_month").cast("string").alias("month")).collect():  # a row per calendar month
        none.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/bill_month={row['month']}")


def export_monthly_statements(t: Tables, out_dir: str, months: DataFrame | None = None) -> DataFrame:
    """Write monthly statements to `out_dir` partitioned by bill_month, replacing only the months written.

    `months` (one column bill_month) limits the export to those months; by
    default every month is written.  Returns one row per month written:
    bill_month, apartments, amount.
    """
    spark = next(iter(t.values())).sparkSession
    ensure_checkpoint_dir(spark)
    st = billing.monthly_statement(t)
    if months is not None:
        st = st.join(months.select("bill_month").distinct(), "bill_month", "left_semi")
    st = st.checkpoint()
    before = read_if_written(spark, out_dir)
    if before is not None:  # taken down before its files are replaced
        before = before.select("bill_month").distinct().checkpoint()
    # rebalancing keeps a month's rows together but splits a month too large for one task
    (st.hint("rebalance", F.col("bill_month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bill_month").parquet(out_dir))
    if before is not None:
        _empty_months(spark, before, st, months, out_dir)
    return st.groupBy("bill_month").agg(F.count(F.lit(1)).alias("apartments"),
                                        F.sum("amount").cast("decimal(19,4)").alias("amount"))
