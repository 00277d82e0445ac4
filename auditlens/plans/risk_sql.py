"""Reference SQL (DuckDB dialect) for the rule-based risk queries."""

from .warehouse_sql import with_ctes

_INDEX_CTES = """
beh AS (
  SELECT center_id, avg(response_time_variance) AS avg_rt_variance,
         avg(changed_answer_correct_rate) AS avg_changed_correct_rate
  FROM present WHERE center_id IS NOT NULL GROUP BY center_id
),
anomaly AS (
  SELECT center_id, avg_rt_variance, avg_changed_correct_rate,
         50 * (1 - (avg_rt_variance - (SELECT min(avg_rt_variance) FROM beh))
                   / nullif((SELECT max(avg_rt_variance) FROM beh) - (SELECT min(avg_rt_variance) FROM beh), 0))
       + 50 * (avg_changed_correct_rate - (SELECT min(avg_changed_correct_rate) FROM beh))
                   / nullif((SELECT max(avg_changed_correct_rate) FROM beh)
                            - (SELECT min(avg_changed_correct_rate) FROM beh), 0) AS score_anomaly_index
  FROM beh
),
ccount AS (
  SELECT e.exam_center_id AS center_id, count(DISTINCT c.complaint_id) AS complaint_count
  FROM exam_center e LEFT JOIN complaints c ON c.center_id = e.exam_center_id
  GROUP BY e.exam_center_id
),
cidx AS (
  SELECT center_id, complaint_count,
         100 * percent_rank() OVER (ORDER BY complaint_count) AS complaint_index
  FROM ccount
),
att AS (
  SELECT center_id, count(*) AS allocated,
         count(*) FILTER (WHERE attendance_status = 'present') AS present
  FROM fact WHERE center_id IS NOT NULL GROUP BY center_id
),
attidx AS (
  SELECT center_id, allocated, present, present / allocated AS attendance_rate,
         100 * (1 - abs(present / allocated - 0.955) / 0.955) AS attendance_index
  FROM att
),
capidx AS (
  SELECT exam_center_id AS center_id, CAST(100 - internet_reliability_score AS DOUBLE) AS capacity_index
  FROM exam_center
),
infra AS (
  SELECT exam_center_id AS center_id,
         cctv_camera_count + biometric_device_count + perimeter_security_rating AS infra_total
  FROM exam_center
),
infraidx AS (
  SELECT center_id, infra_total,
         100 * (1 - infra_total / nullif((SELECT max(infra_total) FROM infra), 0)) AS infra_risk_index
  FROM infra
),
fcount AS (
  SELECT a.exam_center_id AS center_id, count(DISTINCT f.audit_finding_id) AS finding_count
  FROM audit_finding f JOIN (SELECT DISTINCT audit_id, exam_center_id FROM audit) a ON a.audit_id = f.audit_id
  GROUP BY a.exam_center_id
),
histidx AS (
  SELECT center_id, finding_count,
         100 * percent_rank() OVER (ORDER BY finding_count DESC) AS historical_risk_index
  FROM fcount
),
scored AS (
  SELECT d.center_id, d.center_name, d.state_name, d.is_synthetic_anomalous_center,
         coalesce(a.score_anomaly_index, 0) AS score_anomaly_index,
         coalesce(c.complaint_index, 0) AS complaint_index,
         coalesce(t.attendance_index, 0) AS attendance_index,
         coalesce(p.capacity_index, 0) AS capacity_index,
         coalesce(i.infra_risk_index, 0) AS infra_risk_index,
         coalesce(h.historical_risk_index, 0) AS historical_risk_index
  FROM dim_center d
  LEFT JOIN anomaly a USING (center_id) LEFT JOIN cidx c USING (center_id)
  LEFT JOIN attidx t USING (center_id) LEFT JOIN capidx p USING (center_id)
  LEFT JOIN infraidx i USING (center_id) LEFT JOIN histidx h USING (center_id)
),
composite AS (
  SELECT *, 0.30 * score_anomaly_index + 0.25 * complaint_index + 0.15 * attendance_index
          + 0.10 * capacity_index + 0.10 * infra_risk_index + 0.10 * historical_risk_index
          AS composite_integrity_risk_score
  FROM scored
)
"""


def _indices(body: str) -> str:
    return with_ctes(_INDEX_CTES.strip() + "\n" + body)


SCORE_ANOMALY_INDEX_SQL = _indices("SELECT * FROM anomaly")
COMPLAINT_INDEX_SQL = _indices("SELECT * FROM cidx")
ATTENDANCE_INDEX_SQL = _indices("SELECT * FROM attidx")
CAPACITY_INDEX_SQL = _indices("SELECT * FROM capidx")
INFRA_RISK_INDEX_SQL = _indices("SELECT * FROM infraidx")
HISTORICAL_RISK_INDEX_SQL = _indices("SELECT * FROM histidx")

COMPOSITE_RISK_SCORE_SQL = _indices("""
SELECT center_id, center_name, state_name, is_synthetic_anomalous_center,
       round(score_anomaly_index, 1) AS score_anomaly_index, round(complaint_index, 1) AS complaint_index,
       round(attendance_index, 1) AS attendance_index, round(capacity_index, 1) AS capacity_index,
       round(infra_risk_index, 1) AS infra_risk_index, round(historical_risk_index, 1) AS historical_risk_index,
       round(composite_integrity_risk_score, 1) AS composite_integrity_risk_score
FROM (SELECT *, composite_integrity_risk_score AS unrounded FROM composite)
ORDER BY unrounded DESC, center_id LIMIT 20
""")

ALL_CENTER_SCORES_SQL = _indices("SELECT * FROM composite")

HIGH_RISK_CENTERS_SQL = _indices("""
SELECT center_id, center_name, state_name, is_synthetic_anomalous_center,
       round(score_anomaly_index, 1) AS score_anomaly_index, round(complaint_index, 1) AS complaint_index,
       round(quick, 1) AS quick_risk_score
FROM (SELECT *, 0.55 * score_anomaly_index + 0.45 * complaint_index AS quick FROM scored)
WHERE score_anomaly_index > 60 OR complaint_index > 80
ORDER BY quick DESC, center_id
""")

COMPLAINT_PERCENTILE_SQL = _indices("""
SELECT c.center_id, e.center_name, c.complaint_count,
       percent_rank() OVER (ORDER BY c.complaint_count) AS complaint_percentile
FROM ccount c JOIN exam_center e ON e.exam_center_id = c.center_id
ORDER BY complaint_percentile DESC, center_id LIMIT 20
""")

CENTER_RANKING_SQL = with_ctes("""
m AS (
  SELECT center_id, avg(total_score) AS mean_score FROM present
  WHERE total_score IS NOT NULL AND center_id IS NOT NULL GROUP BY center_id
),
r AS (
  SELECT m.center_id, d.center_name, d.state_name, round(m.mean_score, 1) AS avg_score,
         CAST(rank() OVER (ORDER BY m.mean_score DESC) AS INTEGER) AS national_rank,
         CAST(rank() OVER (PARTITION BY d.state_name ORDER BY m.mean_score DESC) AS INTEGER) AS state_rank,
         percent_rank() OVER (ORDER BY m.mean_score DESC) AS national_percentile
  FROM m LEFT JOIN dim_center d USING (center_id)
)
SELECT * FROM r ORDER BY national_rank, center_id LIMIT 20
""")

CENTER_PERFORMANCE_SUMMARY_SQL = with_ctes("""
f AS (
  SELECT center_id, count(*) AS allocated, count(*) FILTER (WHERE attendance_status = 'present') AS present,
         avg(total_score) AS mean_score, stddev_samp(total_score) AS sd
  FROM fact WHERE center_id IS NOT NULL GROUP BY center_id
),
cc AS (SELECT center_id, count(DISTINCT complaint_id) AS n FROM complaints GROUP BY center_id),
ic AS (SELECT center_id, count(DISTINCT incident_id) AS n FROM incidents GROUP BY center_id)
SELECT d.center_id, d.center_name, d.state_name, d.district_name,
       coalesce(f.allocated, 0) AS candidates_allocated, coalesce(f.present, 0) AS candidates_present,
       round(100.0 * f.present / nullif(f.allocated, 0), 1) AS attendance_rate_pct,
       round(f.mean_score, 1) AS avg_total_score, round(f.sd, 1) AS score_stddev,
       coalesce(cc.n, 0) AS complaint_count, coalesce(ic.n, 0) AS incident_count,
       d.is_synthetic_anomalous_center
FROM dim_center d LEFT JOIN f USING (center_id) LEFT JOIN cc USING (center_id) LEFT JOIN ic USING (center_id)
""")
