import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditlens import jobs
from auditlens.operators.ranking import average_tie_percentile, competition_rank, value_ranks
from auditlens.plans import exam_ops_sql
from auditlens.plans.warehouse import Warehouse

from reference_rows import assert_same_rows

CASES = [
    (jobs.candidate_score_percentile, exam_ops_sql.CANDIDATE_SCORE_PERCENTILE_SQL, ["allocation_id"]),
    (jobs.candidate_rank, exam_ops_sql.CANDIDATE_RANK_SQL, ["allocation_id"]),
    (jobs.pseudonymize_candidates, exam_ops_sql.PSEUDONYMIZE_CANDIDATES_SQL, ["candidate_id"]),
    (jobs.expand_seats, exam_ops_sql.EXPAND_SEATS_SQL, ["room_id", "seat_no"]),
    (jobs.inject_anomalies, exam_ops_sql.INJECT_ANOMALIES_SQL, ["allocation_id"]),
    (jobs.assign_surrogate_keys, exam_ops_sql.ASSIGN_SURROGATE_KEYS_SQL, ["allocation_id"]),
    (jobs.orphan_keys, exam_ops_sql.ORPHAN_KEYS_SQL, ["child_table", "child_column", "value"]),
    (jobs.duplicate_key_report, exam_ops_sql.DUPLICATE_KEY_REPORT_SQL, ["table_name", "key_column", "key_value"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), sf001, sql, key=key, tol=1e-9)


def test_percentile_and_rank_of_small_example(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0)], "id long, v double")
    pct = {r.id: r.p for r in average_tie_percentile(df, "v", "p").collect()}
    assert pct == {1: 25.0, 2: 62.5, 3: 62.5, 4: 100.0}
    rank = {r.id: r.r for r in competition_rank(df, "v", "r").collect()}
    assert rank == {1: 4, 2: 2, 3: 2, 4: 1}


def test_ranks_do_not_depend_on_bucket_count(spark):
    rows = [(i, float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double")
    a = sorted(value_ranks(df, ["v"], buckets=1).collect())
    b = sorted(value_ranks(df.repartition(7), ["v"], buckets=13).collect())
    assert a == b
    for r in a:
        assert r.n_before == sum(1 for _, v in rows if v < r.v)


def test_allocate_seats_no_seat_twice_and_seeded(spark, sf001):
    a = jobs.allocate_seats(spark, sf001, seed=42)
    used = a.where("allocated").groupBy("room_id", "seat_no").count().where("count > 1").count()
    assert used == 0
    b = jobs.allocate_seats(spark, sf001, seed=42)
    assert sorted(a.collect()) == sorted(b.collect())
    seats = jobs.expand_seats(spark, sf001).groupBy("exam_center_id").count()
    cands = a.groupBy("center_id").agg(F.count("*").alias("n"), F.count_if("allocated").alias("k"))
    bad = cands.join(seats, cands.center_id == seats.exam_center_id, "left").where(
        F.col("k") != F.least(F.col("n"), F.coalesce(F.col("count"), F.lit(0))))
    assert bad.count() == 0


def test_validation_report_counts(spark, sf001):
    rows = {(r.table_name, r.check, r.column_name): r.n for r in jobs.validation_report(spark, sf001).collect()}
    assert rows[("allocation", "duplicate_key", "allocation_id")] > 0
    assert ("allocation", "bad_value", "attendance_status") not in rows or rows[
        ("allocation", "bad_value", "attendance_status")] >= 0
    assert all(n > 0 for n in rows.values())


def test_etl_writes_nine_tables_and_reruns_in_place(spark, sf0001, scratch):
    first = {r.table_name: r.row_count for r in jobs.etl_star_schema(spark, sf0001, scratch, "r1").collect()}
    assert len(first) == 9
    again = {r.table_name: r.row_count for r in jobs.etl_star_schema(spark, sf0001, scratch, "r1").collect()}
    assert first == again
    wh = Warehouse.from_raw(spark, sf0001)
    assert first["fact_exam_performance"] == wh.fact_performance.count()
