"""Reference SQL for the exam's rules."""

EXAM_RULE_VIOLATIONS_SQL = """
WITH sitting AS (
  SELECT a.*, c.assigned_center_id AS center_id
  FROM (SELECT DISTINCT allocation_id, candidate_id, seat_id, exam_session_id AS session_id, lower(trim(attendance_status)) AS status
        FROM allocation) a LEFT JOIN candidate c USING (candidate_id)),
seats AS (
  SELECT exam_center_id AS center_id, sum(capacity) AS seats
  FROM (SELECT DISTINCT room_id, exam_center_id, capacity FROM room) WHERE capacity > 0 GROUP BY ALL)
SELECT 'shared_seat' AS rule, seat_id AS entity_id, session_id, count(DISTINCT candidate_id) AS n
FROM sitting GROUP BY ALL HAVING count(DISTINCT candidate_id) > 1
UNION ALL
SELECT 'double_seat', candidate_id, session_id, count(*) FROM sitting WHERE candidate_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'over_capacity', center_id, session_id, count(*) FROM sitting LEFT JOIN seats USING (center_id)
WHERE center_id IS NOT NULL GROUP BY center_id, session_id, seats HAVING count(*) > coalesce(seats, 0)
UNION ALL
SELECT 'sheet_without_attendance', candidate_id, NULL, count(DISTINCT score_id) FROM exam_score
WHERE candidate_id IS NOT NULL AND candidate_id NOT IN (SELECT candidate_id FROM sitting WHERE status = 'present' AND candidate_id IS NOT NULL)
GROUP BY ALL
"""
