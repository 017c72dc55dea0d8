"""Typed scans of the operational tables.

Every table is read under its declared schema, never inferred, so a file with
an unexpected type fails loudly instead of silently changing results.  Scans
are lazy: Catalyst prunes columns and pushes filters into the Parquet reader,
so a report that reads two columns of `person` never touches the SSN column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from estate.model import LOG_SPECS, SPECS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table `name` under folder `root` with its declared schema."""
    return spark.read.schema((SPECS | LOG_SPECS)[name].schema).parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows below `path`, or None if nothing has been written there.

    Any other failure to read, such as a storage outage, is raised: taking it
    for an empty table would let repeated rows in.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or SPECS)}
