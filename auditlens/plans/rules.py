"""Where the records break the exam's own rules, and who registered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalise_label
from ..operators.neighbours import checkpointed, min_label_components
from ..sources.raw import RawTables

WHITE_SPACE = " \t\n\r\f\v"


def sittings(allocation: DataFrame, candidate: DataFrame) -> DataFrame:
    """One row per distinct allocation with its seat, the candidate's center, and whether they came."""
    centers = candidate.select("candidate_id", F.col("assigned_center_id").alias("center_id"))
    return (allocation.select("allocation_id", "candidate_id", "seat_id", F.col("exam_session_id").alias("session_id"),
                              F.coalesce(normalise_label("attendance_status") == "present", F.lit(False)).alias("came"))
            .repartition("candidate_id").dropDuplicates(["candidate_id", "allocation_id"]).join(centers, "candidate_id", "left"))


def exam_rule_violations(raw: RawTables) -> DataFrame:
    """One row per broken rule and case: rule, entity_id, session_id and the number n that breaks it.

    shared_seat: candidates on one seat in one session. double_seat: sittings of one
    candidate in one session. over_capacity: sittings at a center in one session, above
    its seats. sheet_without_attendance: answer sheets of a candidate who never came;
    these have no session.
    """
    # All rules read the sittings, so they are stored once, dealt by candidate.
    seated = checkpointed(sittings(raw.allocation, raw.candidate))
    every = F.count(F.lit(1)).alias("n")

    def cases(rule: str, found: DataFrame, entity: str, session: Column | str = "session_id") -> DataFrame:
        return found.select(F.lit(rule).alias("rule"), F.col(entity).alias("entity_id"), session, "n")

    seats = (raw.room.where("capacity > 0").dropDuplicates(["room_id"])
             .groupBy(F.col("exam_center_id").alias("center_id")).agg(F.sum("capacity").alias("seats")))
    at_center = seated.where("center_id is not null").groupBy("center_id", "session_id").agg(every)
    sheets = raw.exam_score.where("candidate_id is not null").groupBy("candidate_id").agg(F.count_distinct("score_id").alias("n"))
    return reduce(DataFrame.union, [
        cases("shared_seat", seated.where("seat_id is not null").groupBy("seat_id", "session_id")
              .agg(F.count_distinct("candidate_id").alias("n")).where("n > 1"), "seat_id"),
        cases("double_seat", seated.where("candidate_id is not null").groupBy("candidate_id", "session_id").agg(every).where("n > 1"), "candidate_id"),
        cases("over_capacity", at_center.join(seats, "center_id", "left").where("n > coalesce(seats, 0)"), "center_id"),
        cases("sheet_without_attendance", sheets.join(seated.where("came").select("candidate_id"), "candidate_id", "left_anti"),
              "candidate_id", F.lit(None).cast("long").alias("session_id")),
    ])


def repeat_registrations(candidate: DataFrame) -> DataFrame:
    """The person behind every candidate_id: person_id, their lowest candidate_id, and how many registrations they have.

    Registrations are one person if they share a national id or an email address,
    directly or through others. Outer white space and case don't matter, and an empty
    value links nobody.
    """
    ids = candidate.select("candidate_id").distinct()
    marks = [F.struct(F.lit(kind).alias("kind"), F.lower(F.btrim(kind, F.lit(WHITE_SPACE))).alias("value"))
             for kind in ("national_id_number_hash", "email")]
    # Nearly all values differ, so all are shuffled: as 128 bits, which tell them apart as well as the texts do.
    mark = F.unhex(F.left(F.sha2(F.concat("kind", F.lit(":"), "value"), 256), F.lit(32)))
    held = checkpointed(candidate.select("candidate_id", F.inline(F.array(*marks))).where("value <> ''").select("candidate_id", mark.alias("mark")))
    # All holders of a value are linked to the lowest of them, never to each other.
    lowest = held.groupBy("mark").agg(F.min("candidate_id").alias("first"), F.max("candidate_id").alias("last")).where("first < last")
    links = checkpointed(held.join(lowest, "mark").where("candidate_id <> first")
                         .select(F.col("candidate_id").alias("src"), F.col("first").alias("dst")).distinct())
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    people = min_label_components(linked, links).select(F.col("id").alias("candidate_id"), F.col("label").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("registrations"))
    return (ids.join(people.join(sizes, "person_id"), "candidate_id", "left")
            .select("candidate_id", F.coalesce("person_id", "candidate_id").alias("person_id"),
                    F.coalesce("registrations", F.lit(1)).cast("long").alias("registrations")))
