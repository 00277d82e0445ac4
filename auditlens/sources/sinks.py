"""Sinks: header CSV exports and run-scoped, append-only history tables.

Run tables are folders of Parquet partitioned by ``run_id`` and attempt. A
run writes every table into a fresh attempt folder, then adds a marker under
``_committed`` that names the attempt for each table; readers only see committed
attempts, so a stopped run is invisible and a re-run replaces only its own
run, all at once.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Export with a header row; an empty field reads back as null."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def _committed_path(root: str) -> str:
    return os.path.join(root, "_committed")


def new_attempt() -> str:
    """A fresh attempt id; every write of a run goes to its own attempt folder."""
    return uuid.uuid4().hex[:16]


def write_part(df: DataFrame, root: str, table: str, run_id: str, attempt: str) -> None:
    """Write one table of a run attempt; invisible until the attempt is committed."""
    df.write.mode("errorifexists").parquet(
        os.path.join(root, table, f"run_id={run_id}", f"attempt={attempt}"))


def commit(spark: SparkSession, root: str, tables: list[str], run_id: str, attempt: str) -> None:
    """Publish the attempt as the run's content of these tables; written after every table.

    Each commit adds one marker file and removes none. So readers switch from
    the old attempt to the new one for all tables at once, and a stop before
    the file is complete leaves the earlier attempt in place.
    """
    marker = spark.createDataFrame([(t, run_id, attempt) for t in tables], "table_name string, run_id string, attempt string")
    marker.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_committed_path(root))


def committed_runs(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The newest committed attempt of every run of a table; empty before the first commit."""
    try:
        markers = spark.read.parquet(_committed_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = markers.where(F.col("table_name") == table).groupBy("run_id").agg(
        F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    return {r["run_id"]: r["attempt"] for r in newest.collect()}


def read_committed(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame | None:
    """Rows of the committed attempt of every run (or one run) of a table, or None when there is none."""
    runs = committed_runs(spark, root, table)
    parts = [spark.read.parquet(os.path.join(root, table, f"run_id={run}", f"attempt={attempt}")).withColumn("run_id", F.lit(run))
             for run, attempt in sorted(runs.items()) if run_id in (None, run)]
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_run(spark: SparkSession, root: str, run_id: str) -> dict[str, DataFrame]:
    """All tables of one run as of a single look at the markers, so that no commit falls between two of them."""
    markers = spark.read.parquet(_committed_path(root)).where(F.col("run_id") == run_id)
    newest = markers.groupBy("table_name").agg(F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt")).collect()
    return {r["table_name"]: spark.read.parquet(os.path.join(root, r["table_name"], f"run_id={run_id}", f"attempt={r['attempt']}")) for r in newest}
