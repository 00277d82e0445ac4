"""Dashboards: headline figures for leadership, the running of each exam day, and how groups of candidates fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normalise_label, safe_ratio
from ..operators.aggregates import exact_quantiles
from . import eda, risk
from .warehouse import Warehouse

SUMS = ("candidates", "sittings", "present", "scored", "score_sum", "passed", "complaints", "high_risk")


def center_figures(wh: Warehouse) -> DataFrame:
    """Per center all that the headline figures add up. A candidate sits at one center, so distinct candidates add up too."""
    median = exact_quantiles(eda.present_scores(wh), "total_score", [0.5]).select("quantile").scalar()
    total = F.when(F.col("attendance_status") == "present", F.col("total_score"))
    sittings = wh.fact_performance.where("center_id is not null").groupBy("center_id").agg(
        F.count_distinct("candidate_id").alias("candidates"), F.count("*").alias("sittings"),
        F.count_if(F.col("attendance_status") == "present").alias("present"), F.count(total).alias("scored"), F.sum(total).alias("score_sum"),
        F.count_if(total >= median).alias("passed"))
    complaints = wh.complaints.where("center_id is not null").groupBy("center_id").agg(F.count_distinct("complaint_id").alias("complaints"))
    high = risk.high_risk_centers(wh).select("center_id", F.lit(1).alias("high_risk"))
    scores = risk.composite_scores(wh).select("center_id", "composite_integrity_risk_score")
    out = wh.dim_center.select("center_id", "state_name", "district_name")
    for part in (sittings, complaints, high, scores):
        out = out.join(part, "center_id", "left")
    return out


def executive_dashboard(wh: Warehouse) -> DataFrame:
    """One row for the nation, for every state and every district; centers without a state form one of their own."""
    def level(name: str, state: str | None, district: str | None) -> F.Column:
        return F.struct(F.lit(name).alias("level"), (F.col(state) if state else F.lit(None).cast("string")).alias("state_name"),
                        (F.col(district) if district else F.lit(None).cast("string")).alias("district_name"))

    levels = F.array(level("nation", None, None), level("state", "state_name", None), level("district", "state_name", "district_name"))
    sums = (center_figures(wh).select(F.explode(levels).alias("at"), *SUMS, "composite_integrity_risk_score")
            .groupBy("at.level", "at.state_name", "at.district_name")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS], F.avg("composite_integrity_risk_score").alias("integrity_index")))
    percent = lambda part, whole: 100.0 * safe_ratio(part, whole)
    return sums.select("level", "state_name", "district_name", F.col("candidates").alias("total_candidates"),
                       percent("present", "sittings").alias("attendance_rate_pct"), safe_ratio("score_sum", "scored").alias("avg_score"),
                       percent("passed", "present").alias("pass_pct"), F.col("complaints").alias("complaint_count"),
                       safe_ratio("complaints", "candidates").alias("complaint_rate"), F.col("high_risk").cast("long").alias("high_risk_count"), "integrity_index")


def exam_day_operations(wh: Warehouse) -> DataFrame:
    """Seat use, attendance, identity checks and scores of every center and session, with means over its last three sessions."""
    present = F.col("attendance_status") == "present"
    verified = F.coalesce(normalise_label("biometric_match_status") == "match", F.lit(False))
    held = wh.fact_performance.where("center_id is not null").groupBy("center_id", "session_id").agg(
        F.count("*").alias("candidates_allocated"), F.count_if(present).alias("candidates_present"), F.count_if(present & ~verified).alias("unverified"),
        F.avg(F.when(present, F.col("total_score"))).alias("avg_score"))
    seats = wh.raw.room.where("capacity > 0").dropDuplicates(["room_id"]).groupBy(F.col("exam_center_id").alias("center_id")).agg(F.sum("capacity").alias("seats"))
    sessions = F.broadcast(wh.dim_session.select("session_id", "session_date", "start_time"))
    rows = (held.join(sessions, "session_id").join(seats, "center_id", "left").withColumn("seats", F.coalesce("seats", F.lit(0)).cast("long"))
            .withColumn("seat_use_pct", 100.0 * safe_ratio("candidates_allocated", "seats"))
            .withColumn("attendance_rate_pct", 100.0 * safe_ratio("candidates_present", "candidates_allocated")))
    last_three = Window.partitionBy("center_id").orderBy("session_date", "start_time", "session_id").rowsBetween(-2, 0)
    return rows.select("center_id", "session_id", "seats", "candidates_allocated", "candidates_present", "seat_use_pct", "attendance_rate_pct",
                       F.avg("attendance_rate_pct").over(last_three).alias("moving_attendance_pct"), "unverified", "avg_score",
                       F.avg("avg_score").over(last_three).alias("moving_avg_score"))


def candidate_dashboard(wh: Warehouse) -> DataFrame:
    """Attendance, scores and pass rates by gender, category, disability and age; rows without a value form a group of their own."""
    median = exact_quantiles(eda.present_scores(wh), "total_score", [0.5]).select("quantile").scalar()
    sessions = F.broadcast(wh.dim_session.select("session_id", "session_date"))
    people = wh.dim_candidate.select("candidate_id", "gender", "category_id", "pwbd_status_id", "date_of_birth")
    rows = (wh.fact_performance.select("candidate_id", "session_id", "attendance_status", "total_score")
            .join(people, "candidate_id", "left").join(sessions, "session_id", "left"))
    before_birthday = F.date_format("session_date", "MMdd") < F.date_format("date_of_birth", "MMdd")
    values = {"gender": normalise_label("gender"), "category": F.col("category_id").cast("string"),
              "disability": F.col("pwbd_status_id").cast("long").cast("string"),
              "age": (F.year("session_date") - F.year("date_of_birth") - before_birthday.cast("int")).cast("string")}
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("group_value")) for name, value in values.items()]))
    present = F.col("attendance_status") == "present"
    total = F.when(present, F.col("total_score"))
    return (rows.select(groups.alias("g"), "candidate_id", "attendance_status", "total_score").groupBy("g.grouping", "g.group_value")
            .agg(F.count_distinct("candidate_id").alias("total_candidates"), (100.0 * safe_ratio(F.count_if(present), F.count("*"))).alias("attendance_rate_pct"),
                 F.avg(total).alias("avg_score"), F.median(total).alias("median_score"), F.stddev_samp(total).alias("stddev_score"),
                 (100.0 * safe_ratio(F.count_if(total >= median), F.count_if(present))).alias("pass_pct")))
