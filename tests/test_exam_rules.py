import datetime as dt

import numpy as np
import pytest

from auditlens import jobs
from auditlens.operators.neighbours import dbscan
from auditlens.plans import audit_model, rules, rules_sql
from auditlens.plans.center_history import as_known_on, merge_delivery
from auditlens.plans.warehouse import Warehouse

from reference_rows import assert_same_rows


def test_rule_violations_match_reference_sql(spark, sf001):
    assert_same_rows(jobs.exam_rule_violations(spark, sf001), sf001, rules_sql.EXAM_RULE_VIOLATIONS_SQL, key=["rule", "entity_id", "session_id"])


class Records:
    """Small tables in which every rule is broken once."""

    def __init__(self, spark):
        self.candidate = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, None), (5, 8)], "candidate_id long, assigned_center_id long")
        self.allocation = spark.createDataFrame(
            [(1, 1, 10, 1, " Present"), (1, 1, 10, 1, " Present"), (2, 2, 10, 1, "absent"), (3, 3, 11, 1, None), (4, 3, 12, 1, "present"),
             (5, 4, 13, 1, "absent"), (6, 5, 14, 2, "present"), (7, 1, 10, 2, "present")],
            "allocation_id long, candidate_id long, seat_id long, exam_session_id long, attendance_status string")
        self.room = spark.createDataFrame([(1, 7, 2), (1, 7, 2), (2, 7, -5), (3, 7, None)], "room_id long, exam_center_id long, capacity int")
        self.exam_score = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (3, 2), (4, 4), (5, 99), (6, None)], "score_id long, candidate_id long")


def test_each_rule_counts_its_cases_once(spark):
    found = {tuple(r) for r in rules.exam_rule_violations(Records(spark)).collect()}
    assert found == {
        ("shared_seat", 10, 1, 2), ("double_seat", 3, 1, 2), ("over_capacity", 7, 1, 4), ("over_capacity", 8, 2, 1),
        ("sheet_without_attendance", 2, None, 2), ("sheet_without_attendance", 4, None, 1), ("sheet_without_attendance", 99, None, 1)}


def test_registrations_linked_through_others_are_one_person(spark):
    # Made-up ids and addresses.
    rows = [(9, "A1", "x@example.com"), (4, " a1\t", "y@example.com"), (7, "b2", "Y@Example.com "), (8, "", None), (6, " ", ""), (5, None, "z@example.com"),
            (5, None, "z@example.com")] + [(100 + i, f"c{i // 2}", f"m{(i + 1) // 2}@example.com") for i in range(60)]
    found = {r["candidate_id"]: (r["person_id"], r["registrations"])
             for r in rules.repeat_registrations(spark.createDataFrame(rows, "candidate_id long, national_id_number_hash string, email string")).collect()}
    assert [found[i] for i in (4, 7, 9)] == [(4, 3)] * 3
    assert [found[i] for i in (5, 6, 8)] == [(5, 1), (6, 1), (8, 1)]
    assert {found[100 + i] for i in range(60)} == {(100, 60)}
    assert rules.repeat_registrations(spark.createDataFrame([], "candidate_id long, national_id_number_hash string, email string")).count() == 0


def test_center_history_keeps_every_state(spark, scratch):
    def merge(year, *rows):
        return merge_delivery(spark, scratch, spark.createDataFrame(rows, "center_id long, name string, cameras int"), dt.date(year, 4, 1))

    def versions(history):
        return sorted((r["center_id"], r["version"], r["valid_from"].year, r["valid_to"] and r["valid_to"].year, r["cameras"]) for r in history.collect())

    merge(2023, (1, "a", 5), (2, None, None), (3, "c", 1))
    merge(2024, (1, "a", 6), (2, None, None))
    history = merge(2025, (1, "a", 6), (3, "c", 1), (3, "c", 1))
    want = [(1, 1, 2023, 2024, 5), (1, 2, 2024, None, 6), (2, 1, 2023, 2025, None), (3, 1, 2023, 2024, 1), (3, 2, 2025, None, 1)]
    assert versions(history) == want
    assert versions(merge(2025, (1, "a", 6), (3, "c", 1))) == want  # the same delivery again
    assert versions(merge(2025, (1, "a", 6), (2, None, None), (3, "c", 2))) == [  # its correction
        (1, 1, 2023, 2024, 5), (1, 2, 2024, None, 6), (2, 1, 2023, None, None), (3, 1, 2023, 2024, 1), (3, 2, 2025, None, 2)]
    with pytest.raises(ValueError):
        merge(2024, (1, "a", 6))
    known = as_known_on(history, dt.date(2023, 12, 31)).collect()
    assert sorted((r["center_id"], r["cameras"]) for r in known) == [(1, 5), (2, None), (3, 1)]


def test_audits_give_labels_and_one_outcome_teaches_nothing(spark, scratch):
    audit = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 12), (5, None)], "audit_id long, exam_center_id long")
    finding = spark.createDataFrame([(1, "low"), (2, " High"), (3, None), (5, "critical"), (77, "critical")], "audit_id long, severity string")
    outcomes = audit_model.audit_outcomes(audit, finding)
    assert {tuple(r) for r in outcomes.collect()} == {(10, True), (11, False), (12, False)}
    features = spark.createDataFrame([(i, *[float(i)] * len(audit_model.FEATURES)) for i in (10, 11, 12, 13)],
                                     "center_id long, " + ", ".join(f"{f} double" for f in audit_model.FEATURES))
    rows = audit_model.retrain_from_audits(features, outcomes.where("not audit_outcome"), scratch).collect()
    assert {(r["center_id"], r["audit_outcome"], r["risk_probability"]) for r in rows} == {
        (10, None, None), (11, False, None), (12, False, None), (13, None, None)}


def test_model_of_audits_finds_the_bad_centers(spark, sf001, scratch):
    scored = jobs.retrain_from_audits(spark, sf001, scratch).toPandas().merge(
        Warehouse.from_raw(spark, sf001).dim_center.select("center_id", "is_synthetic_anomalous_center").toPandas(), on="center_id")
    bad = scored["is_synthetic_anomalous_center"].astype(bool)
    assert scored["risk_probability"].between(0, 1).all()
    assert scored["risk_probability"][bad].mean() > scored["risk_probability"][~bad].mean()
    assert spark.read.parquet(f"{scratch}/held-out-report").count() > 0


def test_a_national_id_that_reads_like_an_email_address_links_nobody(spark):
    # Made-up registrations.
    rows = [(1, "x@y.org", "a@y.org"), (2, "n2", "x@y.org"), (3, "n3", " A@y.org "), (4, " N2", "")]
    found = rules.repeat_registrations(spark.createDataFrame(rows, "candidate_id long, national_id_number_hash string, email string"))
    assert {(r.candidate_id, r.person_id, r.registrations) for r in found.collect()} == {(1, 1, 2), (3, 1, 2), (2, 2, 2), (4, 2, 2)}
