"""Streaming reads of the operational tables and batch-keyed outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from estate.model import LOG_SPECS, SPECS
from estate.operators.lookup import small
from estate.session import ensure_checkpoint_dir
from estate.sources import snapshots
from estate.sources.tables import read_if_written


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table `name` arriving in `folder`, read as a stream under the declared schema.

    `glob` selects the files of this table when the folder holds other files.
    """
    reader = spark.readStream.schema((SPECS | LOG_SPECS)[name].schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; `available_now` processes what has arrived and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to `<root>/batch_id=<id>`, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """All committed batch outputs under `root` (with their batch_id), optionally only those before a batch."""
    df = read_if_written(spark, root)
    if df is None:
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < F.lit(before))
    return df


def upsert(changed: DataFrame, store: str, name: str, key: str, judged: DataFrame | None = None) -> None:
    """Replace the rows of table `name` under `store` that share a `key` with `changed`, and add the others, in one commit.

    With `judged`, rows with one of its keys that are not in `changed` are removed as well.
    Readers see the table before or after a micro-batch, never in between, and
    repeating a batch changes nothing.
    """
    spark = changed.sparkSession
    ensure_checkpoint_dir(spark)
    changed = changed.checkpoint()  # so the stream's state is updated once
    stored = snapshots.read_if_stored(spark, store, name)
    rows = changed if stored is None else stored.join(small((changed if judged is None else judged).select(key)), key, "left_anti").unionByName(changed)
    version = snapshots.new_version()
    rows.write.parquet(f"{snapshots.version_path(store, version)}/{name}")
    snapshots.commit(spark, store, version, [name])


def latest_per_key(changes: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """Current rows of an upsert log: for every key, the values written by the highest batch_id."""
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
