"""The loaded star schema by name: catalog tables over the stored files, and dashboard views on them.

The names belong to the application's catalog, so every SQL session finds them.
The views are SQL on the tables. They never see raw rows, and change only when a
load is published again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import committed_runs
from .etl import STAR
from .views import HIGH_RISK_VIEW, PERFORMANCE_VIEW

STAR_TABLES = ("dim_date", "dim_center", "dim_session", "dim_candidate", "fact_exam_performance", "fact_complaint", "fact_incident",
               "fact_audit", "fact_audit_finding")

PERFORMANCE_SQL = """
WITH sittings AS (
  SELECT center_id, count(*) AS allocated, count_if(attendance_status = 'present') AS present,
         avg(total_score) AS mean_score, stddev_samp(total_score) AS deviation
  FROM {db}.fact_exam_performance WHERE center_id IS NOT NULL GROUP BY center_id
),
complaints AS (SELECT center_id, count(*) AS n FROM {db}.fact_complaint WHERE center_id IS NOT NULL GROUP BY center_id),
incidents AS (SELECT center_id, count(*) AS n FROM {db}.fact_incident WHERE center_id IS NOT NULL GROUP BY center_id)
SELECT d.center_id, d.center_name, d.state_name, d.district_name,
       coalesce(s.allocated, 0L) AS candidates_allocated, coalesce(s.present, 0L) AS candidates_present,
       round(try_divide(100D * s.present, s.allocated), 1) AS attendance_rate_pct,
       round(s.mean_score, 1) AS avg_total_score, round(s.deviation, 1) AS score_stddev,
       coalesce(c.n, 0L) AS complaint_count, coalesce(i.n, 0L) AS incident_count, d.is_synthetic_anomalous_center
FROM {db}.dim_center d LEFT JOIN sittings s ON s.center_id = d.center_id
LEFT JOIN complaints c ON c.center_id = d.center_id LEFT JOIN incidents i ON i.center_id = d.center_id
"""

# Percent ranks come from the centers counted per number of complaints, so that no window holds all centers.
HIGH_RISK_SQL = """
WITH behaviour AS (
  SELECT center_id, avg(response_time_variance) AS variance, avg(changed_answer_correct_rate) AS correct_rate
  FROM {db}.fact_exam_performance WHERE attendance_status = 'present' AND center_id IS NOT NULL GROUP BY center_id
),
ranged AS (
  SELECT *, (SELECT named_struct('v0', min(variance), 'v1', max(variance), 'c0', min(correct_rate), 'c1', max(correct_rate)) FROM behaviour) AS r
  FROM behaviour
),
anomaly AS (
  SELECT center_id, 50D * (1D - try_divide(variance - r.v0, r.v1 - r.v0)) + 50D * try_divide(correct_rate - r.c0, r.c1 - r.c0) AS score
  FROM ranged
),
complaints AS (SELECT center_id, count(*) AS n FROM {db}.fact_complaint WHERE center_id IS NOT NULL GROUP BY center_id),
counts AS (SELECT d.center_id, coalesce(c.n, 0L) AS n FROM {db}.dim_center d LEFT JOIN complaints c ON c.center_id = d.center_id),
numbers AS (SELECT n, count(*) AS centers FROM counts GROUP BY n),
ranks AS (SELECT n, sum(centers) OVER (ORDER BY n) - centers AS below, sum(centers) OVER () AS total FROM numbers),
scored AS (
  SELECT d.center_id, d.center_name, d.state_name, d.is_synthetic_anomalous_center, coalesce(a.score, 0D) AS anomaly,
         coalesce(100D * (CAST(k.below AS DOUBLE) / nullif(k.total - 1, 0)), 0D) AS complaint
  FROM {db}.dim_center d JOIN counts c ON c.center_id = d.center_id JOIN ranks k ON k.n = c.n LEFT JOIN anomaly a ON a.center_id = d.center_id
)
SELECT center_id, center_name, state_name, is_synthetic_anomalous_center, round(anomaly, 1) AS score_anomaly_index,
       round(complaint, 1) AS complaint_index, round(0.55D * anomaly + 0.45D * complaint, 1) AS quick_risk_score
FROM scored WHERE anomaly > 60 OR complaint > 80
ORDER BY 0.55D * anomaly + 0.45D * complaint DESC, center_id
"""
VIEWS = {PERFORMANCE_VIEW: PERFORMANCE_SQL, HIGH_RISK_VIEW: HIGH_RISK_SQL}


def publish_sql_catalog(spark: SparkSession, warehouse_dir: str, run_id: str = "load", database: str = "default") -> DataFrame:
    """Name the nine tables and two views of a load in ``database``; one row per name with the rows that SQL finds.

    Publishing again moves the names to the newest load. A table whose columns are
    the same is moved in place, so that no reader misses it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in STAR_TABLES:
        attempt = committed_runs(spark, os.path.join(warehouse_dir, STAR), table)[run_id]
        path = os.path.join(warehouse_dir, STAR, table, f"run_id={run_id}", f"attempt={attempt}")
        name, schema = f"{database}.{table}", spark.read.parquet(path).schema
        if spark.catalog.tableExists(name) and spark.table(name).schema != schema:
            spark.sql(f"DROP TABLE {name}")
        if spark.catalog.tableExists(name):
            location = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    for view, sql in VIEWS.items():
        spark.catalog.dropTempView(view)  # it would hide the published one in this session
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {sql.format(db=database)}")
    counts = [spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("relation_name"), F.lit(kind).alias("relation_type"), "row_count")
              for kind, names in (("table", STAR_TABLES), ("view", VIEWS)) for name in names]
    out = counts[0]
    for count in counts[1:]:
        out = out.union(count)
    return out
