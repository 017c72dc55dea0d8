"""Changes to stored residents: records merged into one with everything that pointed to the others, and moves to other apartments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions import protect
from estate.operators.lookup import small
from estate.plans.common import Tables, people
from estate.session import ensure_checkpoint_dir
from estate.sources import snapshots

# table, column that points to a person, key of a row, name of the count
REFERENCES = [
    ("community_event", "organizer_id", "event_id", "events"),
    ("event_attendee", "person_id", "event_id", "attendances"),
    ("guest", "person_id", "guest_id", "visits"),
    ("room_booking", "person_id", "booking_id", "bookings"),
]


def merge_duplicate_residents(t: Tables, ring: DataFrame, cipher_key_id: str, token_key_id: str, out_root: str) -> DataFrame:
    """Merge persons with the same SSN into the one with the lowest person_id; one row per merged person with what pointed to it.

    SSNs are compared through their keyed tokens and stored encrypted, never
    in the clear; persons without one stay as they are.  The person table
    without the merged ones and the four tables that point to it are written
    as one version under `out_root`, so readers see all five switch together.
    An attendance that several merged records had is kept once; all other rows
    only change the person that they name.
    """
    spark = t["person"].sparkSession
    ensure_checkpoint_dir(spark)
    p = people(t, ["ssn", "person_name", "phone", "apartment_no"])
    p = p.withColumns({"ssn_cipher": protect.encrypt("ssn", ring, cipher_key_id), "ssn_token": protect.token("ssn", ring, token_key_id)})
    p = p.select("person_id", "ssn_cipher", "ssn_token", "person_name", "phone", "apartment_no").checkpoint()
    kept = p.filter("ssn_token is not null").groupBy("ssn_token").agg(F.min("person_id").alias("kept_person_id"), F.count("*").alias("records"))
    moved = (p.join(small(kept.filter("records > 1").checkpoint()), "ssn_token").select("person_id", "kept_person_id")
             .checkpoint())  # the persons kept are in it as well, pointing to themselves
    merged = moved.filter("person_id > kept_person_id")
    lookup = small(moved)

    outputs = {"person": p.join(small(merged), "person_id", "left_anti").select(p.columns)}
    result = merged
    for table, column, key, name in REFERENCES:
        rows = t[table].join(lookup.withColumnRenamed("person_id", column), column, "left")
        counts = (rows.filter(F.col(column) > F.col("kept_person_id")).groupBy(F.col(column).alias("person_id"))
                  .agg(F.count_distinct(key).alias(name)))
        result = result.join(counts, "person_id", "left")
        renamed = rows.withColumn(column, F.coalesce("kept_person_id", column))
        if table == "event_attendee":
            touched = F.col("kept_person_id").isNotNull()
            renamed = renamed.filter(~touched).unionByName(renamed.filter(touched).distinct())
        outputs[table] = renamed.select(t[table].columns)
    version = snapshots.new_version()
    for table, rows in outputs.items():
        rows.write.parquet(f"{snapshots.version_path(out_root, version)}/{table}")
    snapshots.commit(spark, out_root, version, list(outputs))
    return result.select("person_id", "kept_person_id", *[F.coalesce(n, F.lit(0)).alias(n) for *_, n in REFERENCES])


def move_residents(reports: DataFrame, apartments: DataFrame, store: str) -> DataFrame:
    """Apply reported moves to the table `person` under `store`; each person with a valid report and the latest one.

    `reports` holds person_id, apartment_no, moved_on and report_id.  A report
    is valid if it has a date and names a stored person and an apartment.  The
    latest by date, ties by report_id, decides where a person lives.  It is
    kept in the table `residence`, so reports may come late, twice or in any
    order, and an older one never undoes a newer one.  Both tables switch
    together.  Other reports are added once, with a reason, to `refused_moves`.
    """
    spark = reports.sparkSession
    ensure_checkpoint_dir(spark)
    people = snapshots.read_output(spark, store, "person")
    registered = people.select("person_id", F.lit(True).alias("registered"))
    exists = small(apartments.select("apartment_no", F.lit(True).alias("exists")))
    reason = (F.when(F.col("registered").isNull(), "unknown_person").when(F.col("exists").isNull(), "unknown_apartment")
              .when(F.col("moved_on").isNull(), "no_date"))
    columns = ["person_id", "apartment_no", "moved_on", "report_id"]
    checked = (reports.select(columns).distinct().join(registered, "person_id", "left").join(exists, "apartment_no", "left")
               .select(*columns, reason.alias("reason")).checkpoint())
    refused, before = checked.filter("reason is not null"), snapshots.read_if_stored(spark, store, "refused_moves")
    snapshots.append(spark, store, {"refused_moves": refused if before is None else refused.subtract(before)})

    valid, known = checked.filter("reason is null").drop("reason"), snapshots.read_if_stored(spark, store, "residence")
    latest = F.max(F.struct("moved_on", "report_id", "apartment_no")).alias("latest")
    residence = ((valid if known is None else valid.unionByName(known)).groupBy("person_id").agg(latest)
                 .select("person_id", "latest.apartment_no", "latest.moved_on", "latest.report_id").checkpoint())
    home = residence.select("person_id", F.col("apartment_no").alias("home"))
    moved = people.join(home, "person_id", "left").withColumn("apartment_no", F.coalesce("home", "apartment_no")).select(people.columns)
    version = snapshots.new_version()
    for name, rows in {"person": moved, "residence": residence}.items():
        rows.write.parquet(f"{snapshots.version_path(store, version)}/{name}")
    snapshots.commit(spark, store, version, ["person", "residence"])
    return residence.select("person_id", "apartment_no", "moved_on")
