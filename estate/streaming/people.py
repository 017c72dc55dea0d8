"""Streaming resident registration with SSN uniqueness across micro-batches and restarts.

Submissions arrive in person_id order.  Each micro-batch is validated exactly
as `ingest_people` validates a batch, with the people accepted in earlier
micro-batches as the stored table: a token they hold rejects a later person
as unique_ssn, and a person_id already seen in an earlier micro-batch is
dropped as re-sent.  Outputs of a micro-batch overwrite its own batch_id
folder and "earlier" means a lower batch_id, so a replayed batch sees exactly
what it saw the first time.  Plaintext SSNs are dropped before anything is
checkpointed or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estate.plans.loading import validate_people
from estate.streaming.sources import read_batches, run, write_batch

STORED = ["person_id", "ssn_cipher", "ssn_token", "person_name", "phone", "apartment_no"]


def start_people_intake(people: DataFrame, apartments: DataFrame, ring: DataFrame, cipher_key_id: str,
                        token_key_id: str, store: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    spark = people.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = read_batches(spark, f"{store}/person", before=batch_id)
        rejected = read_batches(spark, f"{store}/quarantine", before=batch_id)
        fresh = batch
        for seen in (accepted, rejected):
            if seen is not None:
                fresh = fresh.join(seen.select("person_id").distinct(), "person_id", "left_anti")
        checked = validate_people(fresh, apartments, ring, cipher_key_id, token_key_id, accepted).checkpoint()
        write_batch(checked.filter("accepted").select(*STORED), f"{store}/person", batch_id)
        write_batch(checked.filter(~F.col("accepted")).select(*STORED, "rule"), f"{store}/quarantine", batch_id)

    return run(people.writeStream.foreachBatch(handle), checkpoint, available_now)


def intake_result(spark: SparkSession, store: str) -> DataFrame:
    cols = ["person_id", "person_name", "phone", "apartment_no", "ssn_cipher", "ssn_token"]
    frames = []
    ok = read_batches(spark, f"{store}/person")
    if ok is not None:
        frames.append(ok.select(*cols, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("rule")))
    bad = read_batches(spark, f"{store}/quarantine")
    if bad is not None:
        frames.append(bad.select(*cols, F.lit(False).alias("accepted"), "rule"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
