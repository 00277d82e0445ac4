"""Star schema built from the raw exam tables.

Dimensions are small per center or session; the one large fact is the exam
performance fact, one row per allocated sitting. All of its inputs are keyed
by ``candidate_id``, so the fact is built with one shuffle of each input on
that key and sort-merge joins that share the partitioning. Candidate ids are
never hot, so the joins are skew-free even though one center may hold a large
share of all candidates.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import calendar_columns, date_key, normalise_label
from ..operators.relational import latest_per_key, union_distinct
from ..sources.raw import RawTables

DIM_CENTER_COLUMNS = (
    "center_id", "center_name", "center_code", "address", "building_type", "city_name",
    "district_name", "state_name", "total_room_count", "power_backup_available",
    "internet_reliability_score", "cctv_camera_count", "biometric_device_count",
    "metal_detector_count", "perimeter_security_rating", "last_audit_date",
    "is_synthetic_anomalous_center",
)

FACT_PERFORMANCE_COLUMNS = (
    "allocation_id", "candidate_id", "center_id", "session_id", "session_date_key",
    "question_paper_set_id", "attendance_status", "entry_timestamp", "exit_timestamp",
    "biometric_match_status", "biometric_match_score", "physics_score", "chemistry_score",
    "biology_score", "total_score", "response_time_variance", "changed_answer_correct_rate",
)


def build_dim_center(exam_center: DataFrame, geo_city: DataFrame) -> DataFrame:
    """One row per center with city, district and state names; infra copied."""
    geo = F.broadcast(geo_city.select("city_id", "city_name", "district_name", "state_name"))
    return (exam_center.join(geo, "city_id", "left")
            .withColumnRenamed("exam_center_id", "center_id")
            .select(*DIM_CENTER_COLUMNS))


def build_dim_session(exam_session: DataFrame) -> DataFrame:
    return exam_session.select(
        F.col("exam_session_id").alias("session_id"), "exam_cycle_id", "cycle_year",
        "examination_name", "session_date", "shift_code", "start_time", "end_time")


def build_dim_date(exam_session: DataFrame, complaint: DataFrame, incident_log: DataFrame,
                   audit: DataFrame) -> DataFrame:
    """Calendar rows for the dates seen in any event; not a dense calendar."""
    dates = union_distinct([
        exam_session.select(F.col("session_date").alias("d")),
        complaint.select(F.col("complaint_date").alias("d")),
        incident_log.select(F.col("incident_date").alias("d")),
        audit.select(F.col("audit_date").alias("d")),
    ], "d")
    return dates.select(*calendar_columns("d"))


def build_dim_candidate(candidate: DataFrame) -> DataFrame:
    """Candidates without contact details (email, phone, photo, signature)."""
    return candidate.drop("email", "phone_number", "photograph_path", "signature_path")


def build_fact_performance(allocation: DataFrame, candidate: DataFrame, exam_session: DataFrame,
                           biometric_log: DataFrame, exam_score: DataFrame) -> DataFrame:
    """One row per distinct allocation with attendance, center, capture and sheet.

    Repeated captures and regraded sheets are reduced to the latest per
    candidate before the join, so the join never fans out.
    """
    # Copies of an allocation are identical rows, so (candidate, allocation)
    # is as unique as the allocation id, and hash partitioning on the
    # candidate serves both the de-duplication and the joins below.
    alloc = (allocation.repartition("candidate_id")
             .dropDuplicates(["candidate_id", "allocation_id"]))
    center = candidate.select("candidate_id", F.col("assigned_center_id").alias("center_id"))
    bio = latest_per_key(
        biometric_log.select("candidate_id", "capture_timestamp", "biometric_log_id",
                             F.col("match_status").alias("biometric_match_status"),
                             F.col("match_score").alias("biometric_match_score")),
        ["candidate_id"], ["capture_timestamp", "biometric_log_id"],
    ).drop("capture_timestamp", "biometric_log_id")
    sheet = latest_per_key(
        exam_score.select("candidate_id", "score_id", "physics_score", "chemistry_score",
                          "biology_score", "response_time_variance",
                          "changed_answer_correct_rate", "question_paper_set_id"),
        ["candidate_id"], ["score_id"],
    ).drop("score_id")
    sessions = F.broadcast(exam_session.select(
        F.col("exam_session_id"), date_key("session_date").alias("session_date_key")))
    fact = (alloc.join(center, "candidate_id", "left")
            .join(bio, "candidate_id", "left")
            .join(sheet, "candidate_id", "left")
            .join(sessions, "exam_session_id", "left"))
    total = F.col("physics_score") + F.col("chemistry_score") + F.col("biology_score")
    return fact.select(
        "allocation_id", "candidate_id", "center_id",
        F.col("exam_session_id").alias("session_id"), "session_date_key",
        "question_paper_set_id", normalise_label("attendance_status").alias("attendance_status"),
        "entry_timestamp", "exit_timestamp", "biometric_match_status",
        "biometric_match_score", "physics_score", "chemistry_score", "biology_score",
        total.alias("total_score"), "response_time_variance", "changed_answer_correct_rate")


def build_event_facts(complaint: DataFrame, incident_log: DataFrame, audit: DataFrame,
                      audit_finding: DataFrame) -> DataFrame:
    """The four event facts in one long table, one row per distinct event id."""
    null_long, null_int, null_str = (F.lit(None).cast(t) for t in ("bigint", "int", "string"))
    parts = [
        complaint.dropDuplicates(["complaint_id"]).select(
            F.lit("fact_complaint").alias("fact_table"), F.col("complaint_id").alias("event_id"),
            F.col("exam_center_id").alias("center_id"), null_long.alias("parent_id"),
            date_key("complaint_date").alias("date_key"),
            normalise_label("complaint_category").alias("category"), F.col("severity")),
        incident_log.dropDuplicates(["incident_id"]).select(
            F.lit("fact_incident").alias("fact_table"), F.col("incident_id").alias("event_id"),
            F.col("exam_center_id").alias("center_id"), null_long.alias("parent_id"),
            date_key("incident_date").alias("date_key"),
            F.col("incident_type").alias("category"), F.col("severity")),
        audit.dropDuplicates(["audit_id"]).select(
            F.lit("fact_audit").alias("fact_table"), F.col("audit_id").alias("event_id"),
            F.col("exam_center_id").alias("center_id"), null_long.alias("parent_id"),
            date_key("audit_date").alias("date_key"),
            F.col("audit_trigger").alias("category"), null_str.alias("severity")),
        audit_finding.dropDuplicates(["audit_finding_id"]).select(
            F.lit("fact_audit_finding").alias("fact_table"),
            F.col("audit_finding_id").alias("event_id"), null_long.alias("center_id"),
            F.col("audit_id").alias("parent_id"), null_int.alias("date_key"),
            F.col("finding_type").alias("category"), F.col("severity")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Warehouse:
    """The star schema of one cycle, built lazily from raw tables.

    Each table is a DataFrame built on first use; ``materialize`` pins the
    large fact so several jobs in one run scan it once.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> "Warehouse":
        return cls(RawTables(spark, raw_dir, fmt))

    @cached_property
    def dim_center(self) -> DataFrame:
        return build_dim_center(self.raw.exam_center, self.raw.geo_city)

    @cached_property
    def dim_session(self) -> DataFrame:
        return build_dim_session(self.raw.exam_session)

    @cached_property
    def dim_date(self) -> DataFrame:
        r = self.raw
        return build_dim_date(r.exam_session, r.complaint, r.incident_log, r.audit)

    @cached_property
    def dim_candidate(self) -> DataFrame:
        return build_dim_candidate(self.raw.candidate)

    @cached_property
    def fact_performance(self) -> DataFrame:
        r = self.raw
        return build_fact_performance(r.allocation, r.candidate, r.exam_session,
                                      r.biometric_log, r.exam_score)

    @cached_property
    def event_facts(self) -> DataFrame:
        r = self.raw
        return build_event_facts(r.complaint, r.incident_log, r.audit, r.audit_finding)

    def fact(self, name: str) -> DataFrame:
        return self.event_facts.where(F.col("fact_table") == name).drop("fact_table")

    @cached_property
    def complaints(self) -> DataFrame:
        """Distinct complaints with normalised category: complaint_id, center_id, date, category."""
        return (self.raw.complaint.dropDuplicates(["complaint_id"])
                .select("complaint_id", F.col("exam_center_id").alias("center_id"),
                        "complaint_date", normalise_label("complaint_category").alias("category")))

    @cached_property
    def incidents(self) -> DataFrame:
        return (self.raw.incident_log.dropDuplicates(["incident_id"])
                .select("incident_id", F.col("exam_center_id").alias("center_id")))

    @cached_property
    def present(self) -> DataFrame:
        """Present rows of the performance fact."""
        return self.fact_performance.where(F.col("attendance_status") == "present")

    def materialize(self) -> "Warehouse":
        """Persist the performance fact for reuse within one run."""
        self.__dict__["fact_performance"] = self.fact_performance.persist()
        self.__dict__.pop("present", None)
        return self
