import datetime as dt
from collections import Counter

import pytest

from auditlens import jobs
from auditlens.plans import dashboard_sql, staffing, staffing_sql
from auditlens.plans.runs import forecast_accuracy

from reference_rows import assert_same_rows

CASES = [
    (jobs.build_fact_invigilator, staffing_sql.BUILD_FACT_INVIGILATOR_SQL, ["invigilator_assignment_id"]),
    (jobs.build_small_dimensions, staffing_sql.BUILD_SMALL_DIMENSIONS_SQL, ["dimension", "member_id"]),
    (jobs.exam_day_operations, dashboard_sql.EXAM_DAY_OPERATIONS_SQL, ["center_id", "session_id"]),
    (jobs.candidate_dashboard, dashboard_sql.CANDIDATE_DASHBOARD_SQL, ["grouping", "group_value"]),
    (jobs.invigilator_coverage, staffing_sql.INVIGILATOR_COVERAGE_SQL, ["center_id", "session_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), sf001, sql, key=key, tol=1e-9)


def test_rooms_are_shared_evenly_among_available_staff(spark):
    day, other = dt.date(2026, 5, 3), dt.date(2026, 5, 4)
    rooms = spark.createDataFrame([(i, 1) for i in range(7)] + [(10, 2), (11, 3), (12, None)], "room_id long, exam_center_id long")
    staff = spark.createDataFrame(
        [(1, 1, [day, day]), (2, 1, [day, other]), (3, 1, [day]), (4, 2, None), (5, 3, [day]), (6, 3, [day]), (7, None, [day])],
        "invigilator_id long, exam_center_id long, available_dates array<date>")
    sessions = spark.createDataFrame([(1, day), (2, other)], "exam_session_id long, session_date date")
    rows = staffing.assign_invigilators(rooms, staff, sessions).collect()
    assert len(rows) == 20 and len({(r["room_id"], r["exam_session_id"]) for r in rows}) == 20
    shares = Counter(r["invigilator_id"] for r in rows if r["center_id"] == 1 and r["exam_session_id"] == 1)
    assert sorted(shares) == [1, 2, 3] and sorted(shares.values()) == [2, 2, 3]
    assert {r["invigilator_id"] for r in rows if r["center_id"] == 1 and r["exam_session_id"] == 2} == {2}
    assert all((r["invigilator_id"] is None) == (r["available_staff"] == 0) for r in rows)
    assert {r["available_staff"] for r in rows if r["center_id"] in (2, None)} == {0}


def test_forecast_is_accurate_on_a_regular_series_and_skips_a_short_one(spark):
    start = dt.date(2026, 1, 5)
    series = [(start + dt.timedelta(i), 100 + i + 10 * (i % 7)) for i in range(70)]
    rows = forecast_accuracy(spark.createDataFrame(series, "ds date, y long")).collect()
    assert sorted(r["ds"] for r in rows) == [d for d, _ in series[-14:]]
    assert rows[0]["mean_abs_error"] < 0.05 * 170
    assert forecast_accuracy(spark.createDataFrame(series[:23], "ds date, y long")).count() == 0
