"""Reference SQL (DuckDB dialect) for the exam operations and data-quality checks."""

from ..sources.schemas import FOREIGN_KEYS
from .warehouse_sql import with_ctes

_SCORES = "s AS (SELECT allocation_id, candidate_id, total_score FROM present WHERE total_score IS NOT NULL)"

CANDIDATE_SCORE_PERCENTILE_SQL = with_ctes(_SCORES + """
SELECT allocation_id, candidate_id, total_score,
       100.0 * ((SELECT count(*) FROM s b WHERE b.total_score < s.total_score)
                + ((SELECT count(*) FROM s b WHERE b.total_score = s.total_score) + 1) / 2.0)
             / (SELECT count(*) FROM s) AS percentile
FROM s
""")

CANDIDATE_RANK_SQL = with_ctes(_SCORES + """
SELECT allocation_id, candidate_id, total_score, rank() OVER (ORDER BY total_score DESC) AS rank FROM s
""")

PSEUDONYMIZE_CANDIDATES_SQL = """
SELECT candidate_id, sha256(lower(trim(email))) AS email_hash, sha256(phone_number) AS phone_hash,
       national_id_number_hash
FROM candidate
"""

EXPAND_SEATS_SQL = """
SELECT room_id, exam_center_id, CAST(s AS INTEGER) AS seat_no, CAST((s - 1) // 6 + 1 AS INTEGER) AS seat_row,
       CAST((s - 1) % 6 + 1 AS INTEGER) AS seat_column, printf('S%03d', s) AS seat_label
FROM (SELECT room_id, exam_center_id, unnest(range(1, capacity + 1)) AS s FROM room WHERE capacity >= 1)
"""

INJECT_ANOMALIES_SQL = with_ctes("""
x AS (SELECT 1)
SELECT allocation_id, center_id, coalesce(center_id % 20 = 7, false) AS planted,
       coalesce(center_id % 20 = 7 AND candidate_id % 10 < 7, false) AS hit,
       CASE WHEN center_id % 20 = 7 AND candidate_id % 10 < 7 THEN 0.5 + (candidate_id % 21) / 10.0
            ELSE response_time_variance END AS response_time_variance,
       CASE WHEN center_id % 20 = 7 AND candidate_id % 10 < 7 THEN 0.70 + (candidate_id % 26) / 100.0
            ELSE changed_answer_correct_rate END AS changed_answer_correct_rate
FROM present
""")

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT allocation_id, row_number() OVER (ORDER BY allocation_id) AS performance_id
FROM (SELECT DISTINCT allocation_id FROM allocation)
"""

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{ct}' AS child_table, '{cc}' AS child_column, {cc} AS value FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pk} FROM {pt} WHERE {pk} IS NOT NULL)"
    for ct, cc, pt, pk in FOREIGN_KEYS)

_DUP_KEYS = (
    ("exam_center", "exam_center_id"), ("room", "room_id"), ("candidate", "candidate_id"),
    ("allocation", "allocation_id"), ("biometric_log", "biometric_log_id"), ("exam_score", "score_id"),
    ("complaint", "complaint_id"), ("incident_log", "incident_id"), ("audit", "audit_id"),
    ("audit_finding", "audit_finding_id"), ("exam_score", "candidate_id"), ("biometric_log", "candidate_id"),
)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, {k} AS key_value, count(*) AS n_rows, "
    f"count(DISTINCT t) AS n_distinct FROM {t} t WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2"
    for t, k in _DUP_KEYS)
