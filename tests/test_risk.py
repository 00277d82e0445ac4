import pytest

from auditlens import jobs
from auditlens.plans import risk_sql, warehouse_sql

from reference_rows import assert_same_rows

CASES = [
    (jobs.build_dim_center, warehouse_sql.BUILD_DIM_CENTER_SQL, ["center_id"], False),
    (jobs.build_fact_performance, warehouse_sql.BUILD_FACT_PERFORMANCE_SQL, ["allocation_id"], False),
    (jobs.build_dim_session, warehouse_sql.BUILD_DIM_SESSION_SQL, ["session_id"], False),
    (jobs.build_dim_date, warehouse_sql.BUILD_DIM_DATE_SQL, ["date_key"], False),
    (jobs.build_event_facts, warehouse_sql.BUILD_EVENT_FACTS_SQL, ["fact_table", "event_id"], False),
    (jobs.score_anomaly_index, risk_sql.SCORE_ANOMALY_INDEX_SQL, ["center_id"], False),
    (jobs.complaint_index, risk_sql.COMPLAINT_INDEX_SQL, ["center_id"], False),
    (jobs.attendance_index, risk_sql.ATTENDANCE_INDEX_SQL, ["center_id"], False),
    (jobs.capacity_index, risk_sql.CAPACITY_INDEX_SQL, ["center_id"], False),
    (jobs.infra_risk_index, risk_sql.INFRA_RISK_INDEX_SQL, ["center_id"], False),
    (jobs.historical_risk_index, risk_sql.HISTORICAL_RISK_INDEX_SQL, ["center_id"], False),
    (jobs.composite_risk_score, risk_sql.COMPOSITE_RISK_SCORE_SQL, None, True),
    (jobs.high_risk_centers, risk_sql.HIGH_RISK_CENTERS_SQL, None, True),
    (jobs.center_ranking, risk_sql.CENTER_RANKING_SQL, None, True),
    (jobs.complaint_percentile, risk_sql.COMPLAINT_PERCENTILE_SQL, None, True),
    (jobs.center_performance_summary, risk_sql.CENTER_PERFORMANCE_SUMMARY_SQL, ["center_id"], False),
]


@pytest.mark.parametrize("job,sql,key,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, key=key, ordered=ordered)


def test_planted_centers_rank_first(spark, sf001):
    rows = jobs.composite_risk_score(spark, sf001).collect()
    flags = [r.is_synthetic_anomalous_center for r in rows]
    n_planted = sum(flags)
    assert n_planted > 0
    assert all(flags[:n_planted])
