"""Merge late complaints and regraded score sheets into a loaded star schema.

Only rows that arrivals can touch are built anew: the late complaints, their
dates, and the sittings of candidates with a new sheet. They are compared with
the stored rows of the same key. Tables in which something changed are written as
a new attempt and committed together, so readers see the star before or after the
merge, and a merge that stops half-way can be run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import calendar_columns
from ..session import scratch_path
from ..sources.sinks import commit, new_attempt, read_run, write_part
from .catalog import STAR_TABLES
from .etl import STAR
from .warehouse import Warehouse, build_event_facts, build_fact_performance

REPORT = "table_name string, rows_before long, rows_inserted long, rows_updated long, rows_after long"


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written and read back; Spark then knows its size and need not shuffle the large tables to join it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def changed_rows(stored: DataFrame, arrived: DataFrame, key: str) -> DataFrame:
    """Rows of ``arrived`` that ``stored`` lacks or holds with another value, null being equal to null; ``known`` tells them apart.

    ``arrived`` has the columns of ``stored`` and no key twice.
    """
    values = [c for c in stored.columns if c != key]
    arrived = _stored(arrived.select(stored.columns), "arrived")
    old = stored.join(arrived.select(key), key, "left_semi").select(key, F.struct(*values).alias("old"), F.lit(True).alias("known"))
    new = arrived.select(key, F.struct(*values).alias("new")).join(old, key, "left")
    return (new.where(F.col("known").isNull() | ~F.col("new").eqNullSafe(F.col("old")))
            .select(key, "new.*", F.coalesce("known", F.lit(False)).alias("known")))


def merged(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    replaced = changes.where("known").select(key)
    return stored.join(replaced, key, "left_anti").select(stored.columns).union(changes.select(stored.columns))


def arrived_rows(wh: Warehouse, complaints: DataFrame, score_sheets: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """Key and fresh rows of every star table that the arrivals may change."""
    raw = wh.raw
    candidates = _stored(score_sheets.select("candidate_id").distinct(), "regraded")
    theirs = {t: getattr(raw, t).join(candidates, "candidate_id", "left_semi") for t in ("allocation", "candidate", "biometric_log", "exam_score")}
    events = build_event_facts(complaints, *(getattr(raw, t).where("false") for t in ("incident_log", "audit", "audit_finding")))
    dates = complaints.select("complaint_date").where("complaint_date is not null").distinct()
    return {
        "dim_date": ("date_key", dates.select(*calendar_columns("complaint_date"))),
        "fact_complaint": ("event_id", events.drop("fact_table")),
        "fact_exam_performance": ("allocation_id", build_fact_performance(
            theirs["allocation"], theirs["candidate"], raw.exam_session, theirs["biometric_log"], theirs["exam_score"])),
    }


def refresh_star_schema(wh: Warehouse, warehouse_dir: str, complaints: DataFrame, score_sheets: DataFrame, run_id: str = "load") -> DataFrame:
    """Merge late rows of the raw tables complaint and exam_score into the star of a load.

    ``wh`` reads the raw tables as they are now, arrivals included. Returns one row per
    table of the star: rows before, inserted, updated and after. Nothing is deleted, and
    merging the same arrivals again changes nothing.
    """
    spark, root = wh.spark, os.path.join(warehouse_dir, STAR)
    star, attempt = read_run(spark, root, run_id), new_attempt()
    counts = {}
    for table, (key, rows) in arrived_rows(wh, complaints, score_sheets).items():
        changes = _stored(changed_rows(star[table], rows, key), "changes")
        updated, total = changes.agg(F.count_if("known"), F.count("*")).first()
        if total:
            write_part(merged(star[table], changes, key), root, table, run_id, attempt)
            counts[table] = (total - updated, updated)
    if counts:
        commit(spark, root, list(counts), run_id, attempt)
    report = []
    for table in STAR_TABLES:
        before, (inserted, updated) = star[table].count(), counts.get(table, (0, 0))
        report.append((table, before, inserted, updated, before + inserted))
    return spark.createDataFrame(report, REPORT)
