"""Versioned outputs that replace a previous result atomically.

A job writes a complete new version of its outputs into a fresh folder
`<root>/v=<version>` and only then appends one row to the commit log
`<root>/_commits`.  Readers take the newest committed version, so a reader
never sees a half-written result and a rerun never appends twice: it simply
commits a newer version.  A version may also add rows to tables instead of
replacing them; `append` does so for several tables at once.  Both the data and the commit row are written by
Spark's own file commit protocol, so this works on any shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v={version}"


LOG = "version string, committed_at timestamp_ntz, outputs array<string>, adds boolean"


def commit(spark: SparkSession, root: str, version: str, outputs: list[str], adds: bool = False) -> None:
    """Make a version visible: it replaces the earlier rows of its `outputs` or, if it `adds`, comes on top of them."""
    row = [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), outputs, adds)]
    spark.createDataFrame(row, LOG).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_commits")


def _log(spark: SparkSession, root: str, output: str | None) -> DataFrame | None:
    """The commits under `root`, or those that hold `output`; None if nothing was ever committed."""
    try:
        log = spark.read.schema(LOG).json(f"{root.rstrip('/')}/_commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log if output is None else log.filter(F.array_contains("outputs", output))


def latest_version(spark: SparkSession, root: str, output: str | None = None) -> str | None:
    """The newest committed version, or the newest that holds `output`; None if there is none."""
    log = _log(spark, root, output)
    return None if log is None else log.agg(F.max("version")).first()[0]


def read_if_stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All current rows of `name`: its newest full version and what later commits added; None before the first commit."""
    log = _log(spark, root, name)
    commits = [] if log is None else sorted(tuple(r) for r in log.select("version", F.coalesce("adds", F.lit(False))).collect())
    if not commits:
        return None
    full = max([i for i, (_, adds) in enumerate(commits) if not adds], default=0)
    first, *added = [f"{version_path(root, v)}/{name}" for v, _ in commits[full:]]
    rows = spark.read.parquet(first)  # on its own, since a full version may be split into partition folders
    return rows.unionByName(spark.read.parquet(*added)) if added else rows


def read_output(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """`name` as the given version wrote it, by default all its current rows: a version may replace only some outputs."""
    if version is not None:
        return spark.read.parquet(f"{version_path(root, version)}/{name}")
    found = read_if_stored(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return found


def append(spark: SparkSession, root: str, rows: dict[str, DataFrame]) -> str:
    """Add rows to several stored tables in one commit and return its version.

    Readers see either all of the new rows or none, and what a stopped run
    leaves behind is never read.
    """
    version = new_version()
    for name, df in rows.items():
        df.write.parquet(f"{version_path(root, version)}/{name}")
    commit(spark, root, version, list(rows), adds=True)
    return version
