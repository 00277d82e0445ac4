"""Reference SQL (DuckDB dialect) for the dashboards."""

from .risk_sql import _indices
from .warehouse_sql import with_ctes

EXECUTIVE_DASHBOARD_SQL = _indices(""",
levels AS (
  SELECT 'nation' AS level, CAST(NULL AS VARCHAR) AS state_name, CAST(NULL AS VARCHAR) AS district_name, center_id FROM dim_center
  UNION ALL SELECT 'state', state_name, NULL, center_id FROM dim_center
  UNION ALL SELECT 'district', state_name, district_name, center_id FROM dim_center
),
sittings AS (
  SELECT center_id, candidate_id, attendance_status = 'present' AS came, CASE WHEN attendance_status = 'present' THEN total_score END AS total,
         (SELECT median(total_score) FROM present WHERE total_score IS NOT NULL) AS middle
  FROM fact
),
a AS (
  SELECT level, state_name, district_name, count(DISTINCT candidate_id) AS candidates, count(allocated) AS n, count(*) FILTER (WHERE came) AS present,
         avg(total) AS avg_score, count(*) FILTER (WHERE total >= middle) AS passed
  FROM levels LEFT JOIN (SELECT *, 1 AS allocated FROM sittings) USING (center_id) GROUP BY ALL
),
b AS (
  SELECT level, state_name, district_name, count(DISTINCT complaint_id) AS complaints FROM levels LEFT JOIN complaints USING (center_id) GROUP BY ALL
),
c AS (
  SELECT level, l.state_name, district_name, avg(composite_integrity_risk_score) AS integrity_index,
         count(*) FILTER (WHERE score_anomaly_index > 60 OR complaint_index > 80) AS high_risk
  FROM levels l JOIN composite s USING (center_id) GROUP BY ALL
)
SELECT a.level, a.state_name, a.district_name, candidates AS total_candidates, 100.0 * present / nullif(n, 0) AS attendance_rate_pct, avg_score,
       100.0 * passed / nullif(present, 0) AS pass_pct, complaints AS complaint_count, complaints / nullif(candidates, 0) AS complaint_rate,
       high_risk AS high_risk_count, integrity_index
FROM a JOIN b ON a.level = b.level AND a.state_name IS NOT DISTINCT FROM b.state_name AND a.district_name IS NOT DISTINCT FROM b.district_name
JOIN c ON a.level = c.level AND a.state_name IS NOT DISTINCT FROM c.state_name AND a.district_name IS NOT DISTINCT FROM c.district_name
""")

EXAM_DAY_OPERATIONS_SQL = with_ctes("""
seats AS (SELECT exam_center_id AS center_id, sum(capacity) AS seats FROM room WHERE capacity > 0 GROUP BY ALL),
held AS (
  SELECT center_id, session_id, count(*) AS allocated, count(*) FILTER (WHERE attendance_status = 'present') AS present,
         count(*) FILTER (WHERE attendance_status = 'present' AND lower(trim(biometric_match_status)) IS DISTINCT FROM 'match') AS unverified,
         avg(total_score) FILTER (WHERE attendance_status = 'present') AS avg_score
  FROM fact WHERE center_id IS NOT NULL GROUP BY ALL
)
SELECT h.center_id, h.session_id, CAST(coalesce(s.seats, 0) AS BIGINT) AS seats, allocated AS candidates_allocated, present AS candidates_present,
       100.0 * allocated / s.seats AS seat_use_pct, 100.0 * present / allocated AS attendance_rate_pct,
       avg(100.0 * present / allocated) OVER w AS moving_attendance_pct, unverified, avg_score, avg(avg_score) OVER w AS moving_avg_score
FROM held h JOIN exam_session e ON e.exam_session_id = h.session_id LEFT JOIN seats s USING (center_id)
WINDOW w AS (PARTITION BY h.center_id ORDER BY session_date, start_time, h.session_id ROWS 2 PRECEDING)
""")

CANDIDATE_DASHBOARD_SQL = with_ctes("""
r AS (
  SELECT f.candidate_id, attendance_status = 'present' AS came, CASE WHEN attendance_status = 'present' THEN total_score END AS total,
         lower(trim(gender)) AS gender, CAST(category_id AS VARCHAR) AS category, CAST(CAST(pwbd_status_id AS BIGINT) AS VARCHAR) AS disability,
         CAST(date_sub('year', date_of_birth, session_date) AS VARCHAR) AS age
  FROM fact f LEFT JOIN candidate c USING (candidate_id) LEFT JOIN exam_session e ON e.exam_session_id = f.session_id
),
g AS (
  SELECT 'gender' AS grouping, gender AS group_value, * FROM r UNION ALL SELECT 'category', category, * FROM r
  UNION ALL SELECT 'disability', disability, * FROM r UNION ALL SELECT 'age', age, * FROM r
)
SELECT grouping, group_value, count(DISTINCT candidate_id) AS total_candidates, 100.0 * count(*) FILTER (WHERE came) / count(*) AS attendance_rate_pct,
       avg(total) AS avg_score, median(total) AS median_score, stddev_samp(total) AS stddev_score,
       100.0 * count(*) FILTER (WHERE total >= (SELECT median(total_score) FROM present)) / nullif(count(*) FILTER (WHERE came), 0) AS pass_pct
FROM g GROUP BY ALL
""")
