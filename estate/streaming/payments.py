"""Bills that are paid off, kept current while bills and payments stream in side by side.

Both streams are stored as they arrive.  A micro-batch then judges again the
bills that it names, with all that is stored about them, so neither order nor
repetition matters: a payment may come long before its bill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estate.operators.lookup import small
from estate.plans.payments import paid_off_bills
from estate.session import ensure_checkpoint_dir
from estate.sources import snapshots
from estate.streaming.sources import read_batches, run, upsert, write_batch


def start_paid_bills(bills: DataFrame, payments: DataFrame, services: DataFrame, store: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the stored table `paid_bills` under `store` equal to `paid_off_bills` of all that has arrived; `services` is static."""
    spark = bills.sparkSession
    ensure_checkpoint_dir(spark)
    arrivals = bills.select(F.lit("bill").alias("kind"), "bill_id", "apartment_no", "service_id", "submitted_at").unionByName(
        payments.select(F.lit("payment").alias("kind"), "payment_id", "bill_id", "paid_at", "amount"), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{store}/arrived", batch_id)
        arrived = read_batches(spark, f"{store}/arrived", before=batch_id + 1)
        rows, earlier = arrived.filter(F.col("batch_id") == batch_id), arrived.filter(F.col("batch_id") < batch_id)
        named = rows.select("bill_id").distinct()
        if not earlier.isEmpty():  # only earlier arrivals have to be looked up
            named = named.checkpoint()
            rows = rows.unionByName(earlier.join(small(named), "bill_id", "left_semi"))
        t = {"monthly_bill": rows.filter("kind = 'bill'"), "payment": rows.filter("kind = 'payment'"), "service": services}
        upsert(paid_off_bills(t), store, "paid_bills", "bill_id", judged=named)

    return run(arrivals.writeStream.foreachBatch(handle), checkpoint, available_now)


def paid_bills(spark: SparkSession, store: str) -> DataFrame:
    found = snapshots.read_if_stored(spark, store, "paid_bills")
    return found if found is not None else spark.createDataFrame(
        [], "bill_id long, apartment_no string, total_amount decimal(19,4), paid_off_at timestamp_ntz")
