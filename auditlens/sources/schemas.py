"""Declared schemas of the raw exam tables.

Ids are ``bigint``; timestamps carry no zone. Readers cast to these types so
that every job sees the same types whatever the file format inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_B, _DT, _TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "geo_city": _schema(
        ("city_id", _L), ("city_name", _S), ("district_id", _L), ("district_name", _S),
        ("state_id", _L), ("state_name", _S), ("state_code", _S)),
    "exam_session": _schema(
        ("exam_session_id", _L), ("exam_cycle_id", _L), ("cycle_year", _I),
        ("examination_name", _S), ("session_date", _DT), ("shift_code", _S),
        ("start_time", _S), ("end_time", _S)),
    "exam_center": _schema(
        ("exam_center_id", _L), ("city_id", _L), ("center_name", _S), ("center_code", _S),
        ("address", _S), ("building_type", _S), ("total_room_count", _I),
        ("power_backup_available", _B), ("internet_reliability_score", _I),
        ("cctv_camera_count", _I), ("biometric_device_count", _I),
        ("metal_detector_count", _I), ("perimeter_security_rating", _I),
        ("last_audit_date", _DT), ("is_synthetic_anomalous_center", _B)),
    "invigilator": _schema(
        ("invigilator_id", _L), ("exam_center_id", _L), ("full_name", _S), ("experience_years", _I),
        ("available_dates", T.ArrayType(_DT))),
    "invigilator_duty": _schema(
        ("invigilator_assignment_id", _L), ("invigilator_id", _L), ("room_id", _L), ("exam_session_id", _L),
        ("attendance_status", _S)),
    "room": _schema(
        ("room_id", _L), ("exam_center_id", _L), ("room_number", _S), ("capacity", _I),
        ("cctv_covered", _B)),
    "candidate": _schema(
        ("candidate_id", _L), ("full_name", _S), ("date_of_birth", _DT), ("gender", _S),
        ("category_id", _L), ("pwbd_status_id", _D), ("email", _S), ("phone_number", _S),
        ("photograph_path", _S), ("signature_path", _S), ("national_id_type", _S),
        ("national_id_number_hash", _S), ("registered_at", _TS), ("assigned_center_id", _L)),
    "allocation": _schema(
        ("allocation_id", _L), ("candidate_id", _L), ("seat_id", _L), ("exam_session_id", _L),
        ("distance_from_preference_km", _D), ("attendance_status", _S),
        ("entry_timestamp", _TS), ("exit_timestamp", _TS), ("absence_reason", _S)),
    "biometric_log": _schema(
        ("biometric_log_id", _L), ("candidate_id", _L), ("capture_timestamp", _TS),
        ("device_id", _S), ("match_score", _I), ("match_status", _S), ("retry_count", _I)),
    "exam_score": _schema(
        ("score_id", _L), ("candidate_id", _L), ("physics_score", _D), ("chemistry_score", _D),
        ("biology_score", _D), ("response_time_variance", _D),
        ("changed_answer_correct_rate", _D), ("question_paper_set_id", _L)),
    "complaint": _schema(
        ("complaint_id", _L), ("exam_center_id", _L), ("complaint_category", _S),
        ("severity", _S), ("complaint_date", _DT), ("investigation_status", _S),
        ("logged_at", _TS)),
    "incident_log": _schema(
        ("incident_id", _L), ("exam_center_id", _L), ("incident_type", _S), ("severity", _S),
        ("incident_date", _DT), ("description", _S)),
    "audit": _schema(
        ("audit_id", _L), ("exam_center_id", _L), ("audit_date", _DT), ("audit_trigger", _S)),
    "audit_finding": _schema(
        ("audit_finding_id", _L), ("audit_id", _L), ("finding_type", _S), ("severity", _S)),
}

# Tables that the star schema is loaded from and that are validated before it; the staff tables are read on their own.
RAW_TABLES = tuple(t for t in RAW_SCHEMAS if t not in ("invigilator", "invigilator_duty"))

# Parent-child references between raw tables: (child table, child column,
# parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("allocation", "candidate_id", "candidate", "candidate_id"),
    ("exam_score", "candidate_id", "candidate", "candidate_id"),
    ("biometric_log", "candidate_id", "candidate", "candidate_id"),
    ("candidate", "assigned_center_id", "exam_center", "exam_center_id"),
    ("room", "exam_center_id", "exam_center", "exam_center_id"),
    ("complaint", "exam_center_id", "exam_center", "exam_center_id"),
    ("incident_log", "exam_center_id", "exam_center", "exam_center_id"),
    ("audit", "exam_center_id", "exam_center", "exam_center_id"),
    ("audit_finding", "audit_id", "audit", "audit_id"),
    ("exam_center", "city_id", "geo_city", "city_id"),
    ("allocation", "exam_session_id", "exam_session", "exam_session_id"),
)

# The ten model features of a center, in the order models and reports use.
FEATURES: tuple[str, ...] = (
    "avg_score", "score_std", "avg_response_time_variance", "avg_changed_answer_rate",
    "complaint_count", "incident_count", "cctv_camera_count", "biometric_device_count",
    "perimeter_security_rating", "internet_reliability_score",
)
