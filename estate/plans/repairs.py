"""References that miss their parent only by letter case or trailing spaces, repaired."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions import protect
from estate.functions.rules import alike
from estate.operators.lookup import small
from estate.plans.common import Tables
from estate.session import ensure_checkpoint_dir, side_by_side
from estate.sources import snapshots

# column, the table whose key it is, the tables that refer to it
REFERENCES = [
    ("apartment_no", "apartment", ["parking", "person", "monthly_bill"]),
    ("service_id", "service", ["monthly_bill"]),
    ("contractor_id", "contractor", ["service"]),
    ("event_id", "community_event", ["event_attendee"]),
    ("activity_id", "activity", ["recreation_room"]),
    ("room_no", "recreation_room", ["room_booking"]),
]


def repair_references(t: Tables, ring: DataFrame, cipher_key_id: str, token_key_id: str, out_root: str) -> DataFrame:
    """Each distinct reference without a parent, the key it is repaired to (NULL if it stays) and the rows that hold it.

    A reference is repaired if exactly one parent key equals it up to letter
    case and trailing spaces.  The referring tables are written with all their
    rows as one version under `out_root`, residents with encrypted SSNs.
    """
    spark = t["person"].sparkSession
    ensure_checkpoint_dir(spark)
    used, keys = [], []
    for column, parent, children in REFERENCES:
        keys.append(t[parent].select(F.lit(column).alias("column_name"), F.col(column).alias("value")))
        used += [t[child].groupBy(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"))
                 .agg(F.count("*").alias("row_count")) for child in children]
    # only distinct values are compared, so a value that many rows hold costs nothing extra
    used, keys = reduce(DataFrame.union, used).filter("value is not null"), reduce(DataFrame.union, keys).filter("value is not null")
    parents = keys.groupBy("column_name", alike("value").alias("plain")).agg(
        F.when(F.count_distinct("value") == 1, F.min("value")).alias("repaired_value"))
    broken = (used.join(keys, ["column_name", "value"], "left_anti").withColumn("plain", alike("value"))
              .join(parents, ["column_name", "plain"], "left")
              .select("table_name", "column_name", "value", "repaired_value", "row_count").checkpoint())

    tables = dict(t)
    tables["person"] = t["person"].withColumns({
        "ssn_cipher": protect.encrypt("ssn", ring, cipher_key_id), "ssn_token": protect.token("ssn", ring, token_key_id)}).drop("ssn")
    children = sorted({child for *_, names in REFERENCES for child in names})
    version = snapshots.new_version()

    def write(child: str) -> None:
        rows = tables[child]
        for column in [c for c, _, names in REFERENCES if child in names]:
            repairs = broken.filter((F.col("table_name") == child) & (F.col("column_name") == column) & F.col("repaired_value").isNotNull())
            repairs = repairs.select(F.col("value").alias(column), "repaired_value")
            rows = (rows.join(small(repairs), column, "left").withColumn(column, F.coalesce("repaired_value", column))
                    .select(tables[child].columns))
        rows.write.parquet(f"{snapshots.version_path(out_root, version)}/{child}")

    side_by_side(spark, write, children)
    snapshots.commit(spark, out_root, version, children)
    return broken
