"""Reference SQL (DuckDB dialect) for the star-schema builds.

Each constant states, over the raw tables registered as views under their
own names, what the matching Spark job returns. Tests run both and compare.
The common table expressions are shared by the other reference queries.
"""

# Common table expressions: dim_center, fact (the performance fact), present,
# complaints (distinct, normalised) and incidents (distinct).
WAREHOUSE_CTES = """
dim_center AS (
  SELECT e.exam_center_id AS center_id, e.center_name, e.center_code, e.address, e.building_type,
         g.city_name, g.district_name, g.state_name, e.total_room_count, e.power_backup_available,
         e.internet_reliability_score, e.cctv_camera_count, e.biometric_device_count,
         e.metal_detector_count, e.perimeter_security_rating, e.last_audit_date,
         e.is_synthetic_anomalous_center
  FROM exam_center e LEFT JOIN geo_city g ON g.city_id = e.city_id
),
alloc AS (SELECT DISTINCT * FROM allocation),
bio AS (
  SELECT candidate_id, match_status AS biometric_match_status, match_score AS biometric_match_score
  FROM (SELECT *, row_number() OVER (PARTITION BY candidate_id
                                     ORDER BY capture_timestamp DESC, biometric_log_id DESC) AS rn
        FROM biometric_log) WHERE rn = 1
),
sheet AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY score_id DESC) AS rn
                 FROM exam_score) WHERE rn = 1
),
fact AS (
  SELECT a.allocation_id, a.candidate_id, c.assigned_center_id AS center_id,
         a.exam_session_id AS session_id,
         CAST(strftime(s.session_date, '%Y%m%d') AS INTEGER) AS session_date_key,
         sh.question_paper_set_id, lower(trim(a.attendance_status)) AS attendance_status,
         a.entry_timestamp, a.exit_timestamp, b.biometric_match_status, b.biometric_match_score,
         sh.physics_score, sh.chemistry_score, sh.biology_score,
         sh.physics_score + sh.chemistry_score + sh.biology_score AS total_score,
         sh.response_time_variance, sh.changed_answer_correct_rate
  FROM alloc a
  LEFT JOIN candidate c ON c.candidate_id = a.candidate_id
  LEFT JOIN bio b ON b.candidate_id = a.candidate_id
  LEFT JOIN sheet sh ON sh.candidate_id = a.candidate_id
  LEFT JOIN exam_session s ON s.exam_session_id = a.exam_session_id
),
present AS (SELECT * FROM fact WHERE attendance_status = 'present'),
complaints AS (
  SELECT DISTINCT complaint_id, exam_center_id AS center_id, complaint_date,
         lower(trim(complaint_category)) AS category
  FROM complaint
),
incidents AS (SELECT DISTINCT incident_id, exam_center_id AS center_id FROM incident_log)
"""


def with_ctes(body: str) -> str:
    """Prefix a query body with the shared warehouse expressions."""
    return "WITH " + WAREHOUSE_CTES.strip() + ",\n" + body.strip().removeprefix("WITH").strip()


BUILD_DIM_CENTER_SQL = with_ctes("SELECT * FROM dim_center")

BUILD_FACT_PERFORMANCE_SQL = with_ctes("SELECT * FROM fact")

BUILD_DIM_SESSION_SQL = """
SELECT exam_session_id AS session_id, exam_cycle_id, cycle_year, examination_name, session_date,
       shift_code, start_time, end_time
FROM exam_session
"""

BUILD_DIM_DATE_SQL = """
WITH d AS (
  SELECT session_date AS d FROM exam_session UNION SELECT complaint_date FROM complaint
  UNION SELECT incident_date FROM incident_log UNION SELECT audit_date FROM audit
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       isodow(d) >= 6 AS is_weekend
FROM d WHERE d IS NOT NULL
"""

BUILD_EVENT_FACTS_SQL = """
SELECT DISTINCT 'fact_complaint' AS fact_table, complaint_id AS event_id, exam_center_id AS center_id,
       CAST(NULL AS BIGINT) AS parent_id, CAST(strftime(complaint_date, '%Y%m%d') AS INTEGER) AS date_key,
       lower(trim(complaint_category)) AS category, severity
FROM complaint
UNION ALL
SELECT 'fact_incident', incident_id, exam_center_id, NULL,
       CAST(strftime(incident_date, '%Y%m%d') AS INTEGER), incident_type, severity
FROM incident_log
UNION ALL
SELECT 'fact_audit', audit_id, exam_center_id, NULL,
       CAST(strftime(audit_date, '%Y%m%d') AS INTEGER), audit_trigger, NULL
FROM audit
UNION ALL
SELECT 'fact_audit_finding', audit_finding_id, NULL, audit_id, NULL, finding_type, severity
FROM audit_finding
"""
