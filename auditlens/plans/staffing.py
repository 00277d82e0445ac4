"""Invigilators: who served where, who should serve where, and where too few did."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalise_label, seeded_uniform_key
from ..operators.ranking import attach_ranks
from ..sources.sinks import commit, new_attempt, read_run, write_part
from .etl import STAR
from .warehouse import Warehouse

CANDIDATES_PER_INVIGILATOR = 30


def build_fact_invigilator(invigilator_duty: DataFrame, room: DataFrame) -> DataFrame:
    """One row per distinct duty; the center is that of the room, null for an unknown room."""
    centers = room.select("room_id", F.col("exam_center_id").alias("center_id")).dropDuplicates(["room_id"])
    return invigilator_duty.dropDuplicates(["invigilator_assignment_id"]).join(centers, "room_id", "left").select(
        "invigilator_assignment_id", "invigilator_id", "center_id", F.col("exam_session_id").alias("session_id"),
        normalise_label("attendance_status").alias("attendance_status"))


def assign_invigilators(room: DataFrame, invigilator: DataFrame, exam_session: DataFrame, seed: int = 42) -> DataFrame:
    """Deal the invigilators of each center who are available on a session's day to the center's rooms.

    Staff are put in a seeded random order and rooms take them in turn, starting
    over after the last, so that rooms are shared evenly. A room without any
    available staff keeps a null invigilator.
    """
    sessions = exam_session.select("exam_session_id", "session_date").dropDuplicates(["exam_session_id"])
    staff = (invigilator.where(F.col("exam_center_id").isNotNull())
             .select("invigilator_id", F.col("exam_center_id").alias("center_id"), F.explode("available_dates").alias("session_date"))
             .join(F.broadcast(sessions), "session_date").select("invigilator_id", "center_id", "exam_session_id").distinct())
    staff = attach_ranks(staff.withColumn("_draw", seeded_uniform_key(seed, "invigilator_id", "exam_session_id")),
                         ["_draw", "invigilator_id"], ["center_id", "exam_session_id"]).select(
        "invigilator_id", "center_id", "exam_session_id", F.col("n_before").alias("turn"))
    size = staff.groupBy("center_id", "exam_session_id").agg(F.count(F.lit(1)).alias("available_staff"))

    rooms = attach_ranks(room.dropDuplicates(["room_id"]).select("room_id", F.col("exam_center_id").alias("center_id")),
                         ["room_id"], ["center_id"])
    every_session = sessions.agg(F.collect_set("exam_session_id")).scalar()
    turns = (rooms.select("room_id", "center_id", "n_before", F.explode(every_session).alias("exam_session_id"))
             .join(size, ["center_id", "exam_session_id"], "left")
             .withColumn("turn", F.col("n_before") % F.col("available_staff")))
    return turns.join(staff, ["center_id", "exam_session_id", "turn"], "left").select(
        "room_id", "exam_session_id", "center_id", F.coalesce("available_staff", F.lit(0)).cast("bigint").alias("available_staff"),
        "invigilator_id")


def invigilator_coverage(wh: Warehouse, limit: int = CANDIDATES_PER_INVIGILATOR) -> DataFrame:
    """Candidates per invigilator of every center and session, and whether that is over ``limit``.

    A person with several rooms counts once. Candidates without any assigned
    invigilator are over the limit, though they have no ratio.
    """
    place = ["center_id", "session_id"]
    present = F.col("attendance_status") == "present"
    seated = wh.fact_performance.dropna(subset=place).groupBy(*place).agg(
        F.count(F.lit(1)).alias("candidates_allocated"), F.count_if(present).alias("candidates_present"))
    people = (build_fact_invigilator(wh.raw.invigilator_duty, wh.raw.room).dropna(subset=place)
              .groupBy(*place, "invigilator_id").agg(F.coalesce(F.bool_or(present), F.lit(False)).alias("came")))
    served = people.groupBy(*place).agg(
        F.count("invigilator_id").alias("invigilators_assigned"),
        F.count_if(F.col("came") & F.col("invigilator_id").isNotNull()).alias("invigilators_present"))
    counts = ["candidates_allocated", "candidates_present", "invigilators_assigned", "invigilators_present"]
    both = seated.join(served, place, "full").fillna(0, counts)
    ratio = F.try_divide(F.col("candidates_allocated").cast("double"), F.col("invigilators_assigned").cast("double"))
    return both.select(*place, *counts, ratio.alias("candidates_per_invigilator"),
                       F.coalesce(ratio > limit, F.col("candidates_allocated") > 0).alias("over_limit"))


SET_CODES = ("SET-A", "SET-B", "SET-C", "SET-D")


def small_dimensions(invigilator: DataFrame, exam_score: DataFrame) -> dict[str, DataFrame]:
    """The dimensions of invigilators and of question paper sets; a set's id is its session's with the digit of the set behind it."""
    paper = F.col("question_paper_set_id")
    code = F.get(F.array(*map(F.lit, SET_CODES)), (F.pmod(paper, F.lit(10)) - 1).cast("int"))
    return {
        "dim_invigilator": invigilator.select("invigilator_id", "full_name", "experience_years"),
        "dim_question_paper_set": exam_score.where(paper.isNotNull()).select(paper).distinct().select(
            paper, ((paper - F.pmod(paper, F.lit(10))) / 10).cast("long").alias("session_id"), code.alias("set_code")),
    }


def build_small_dimensions(wh: Warehouse, warehouse_dir: str, run_id: str = "load") -> DataFrame:
    """Write both small dimensions beside the star schema, and return their members in one table."""
    spark, root, attempt = wh.spark, os.path.join(warehouse_dir, STAR), new_attempt()
    tables = small_dimensions(wh.raw.invigilator, wh.raw.exam_score)
    for name, df in tables.items():
        write_part(df, root, name, run_id, attempt)
    commit(spark, root, list(tables), run_id, attempt)
    stored = read_run(spark, root, run_id)
    none = F.lit(None)
    people = stored["dim_invigilator"].select(F.lit("dim_invigilator").alias("dimension"), F.col("invigilator_id").alias("member_id"),
                                              none.cast("long").alias("session_id"), F.col("full_name").alias("label"), "experience_years")
    return people.union(stored["dim_question_paper_set"].select(F.lit("dim_question_paper_set"), "question_paper_set_id", "session_id", "set_code", none.cast("int")))
