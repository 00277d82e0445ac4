"""Reference SQL for the invigilator jobs."""

BUILD_FACT_INVIGILATOR_SQL = """
SELECT DISTINCT d.invigilator_assignment_id, d.invigilator_id, r.exam_center_id AS center_id,
       d.exam_session_id AS session_id, lower(trim(d.attendance_status)) AS attendance_status
FROM invigilator_duty d LEFT JOIN (SELECT DISTINCT room_id, exam_center_id FROM room) r USING (room_id)
"""

INVIGILATOR_COVERAGE_SQL = """
WITH seated AS (
  SELECT c.assigned_center_id AS center_id, a.exam_session_id AS session_id, count(*) AS n,
         count(*) FILTER (lower(trim(a.attendance_status)) = 'present') AS came
  FROM (SELECT DISTINCT allocation_id, candidate_id, exam_session_id, attendance_status FROM allocation) a
  JOIN candidate c USING (candidate_id) WHERE c.assigned_center_id IS NOT NULL GROUP BY ALL),
served AS (
  SELECT r.exam_center_id AS center_id, d.exam_session_id AS session_id, count(DISTINCT d.invigilator_id) AS n,
         count(DISTINCT d.invigilator_id) FILTER (lower(trim(d.attendance_status)) = 'present') AS came
  FROM invigilator_duty d JOIN room r USING (room_id) GROUP BY ALL)
SELECT center_id, session_id, coalesce(s.n, 0) AS candidates_allocated, coalesce(s.came, 0) AS candidates_present,
       coalesce(i.n, 0) AS invigilators_assigned, coalesce(i.came, 0) AS invigilators_present,
       CASE WHEN i.n > 0 THEN coalesce(s.n, 0) / i.n END AS candidates_per_invigilator,
       CASE WHEN i.n > 0 THEN coalesce(s.n, 0) / i.n > 30 ELSE coalesce(s.n, 0) > 0 END AS over_limit
FROM seated s FULL JOIN served i USING (center_id, session_id)
"""

BUILD_SMALL_DIMENSIONS_SQL = """
SELECT 'dim_invigilator' AS dimension, invigilator_id AS member_id, CAST(NULL AS BIGINT) AS session_id, full_name AS label, experience_years FROM invigilator
UNION ALL
SELECT DISTINCT 'dim_question_paper_set', question_paper_set_id, question_paper_set_id // 10,
       CASE question_paper_set_id % 10 WHEN 1 THEN 'SET-A' WHEN 2 THEN 'SET-B' WHEN 3 THEN 'SET-C' WHEN 4 THEN 'SET-D' END, NULL
FROM exam_score WHERE question_paper_set_id IS NOT NULL
"""
