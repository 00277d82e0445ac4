import os

import pytest

from auditlens import jobs
from auditlens.plans import eda_sql

from reference_rows import assert_same_rows

CASES = [
    (jobs.score_summary, eda_sql.SCORE_SUMMARY_SQL, None, None),
    (jobs.score_quantiles, eda_sql.SCORE_QUANTILES_SQL, ["p"], None),
    (jobs.score_histogram, eda_sql.SCORE_HISTOGRAM_SQL, ["bin"], None),
    (jobs.state_performance, eda_sql.STATE_PERFORMANCE_SQL, None, None),
    (jobs.daily_complaint_counts, eda_sql.DAILY_COMPLAINT_COUNTS_SQL, ["ds"], None),
    (jobs.complaint_crosstab, eda_sql.COMPLAINT_CROSSTAB_SQL, ["state_name", "complaint_category"], None),
    (jobs.chi_square_category_state, eda_sql.CHI_SQUARE_CATEGORY_STATE_SQL, None, ["chi2", "dof"]),
    (jobs.chi_square_planted_state, eda_sql.CHI_SQUARE_PLANTED_STATE_SQL, None, ["chi2", "dof"]),
    (jobs.anova_cctv_tiers, eda_sql.ANOVA_CCTV_TIERS_SQL, None, ["f_stat", "df1", "df2"]),
    (jobs.zscore_outliers, eda_sql.ZSCORE_OUTLIERS_SQL, ["center_id"], None),
    (jobs.iqr_outliers, eda_sql.IQR_OUTLIERS_SQL, ["center_id"], None),
    (jobs.qualify_results, eda_sql.QUALIFY_RESULTS_SQL, ["allocation_id"], None),
    (jobs.pass_rate_ci, eda_sql.PASS_RATE_CI_SQL, ["center_id"], None),
    (jobs.infrastructure_correlation, eda_sql.INFRASTRUCTURE_CORRELATION_SQL, ["a", "b"], None),
]


@pytest.mark.parametrize("job,sql,key,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key, cols):
    df = job(spark, sf001)
    if cols:
        df = df.select(*cols)
    ordered = key is None and job is jobs.state_performance
    assert_same_rows(df, sf001, sql, key=key, ordered=ordered, tol=1e-7)


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = {r.p: r.quantile for r in jobs.approx_score_quantiles(spark, sf001).collect()}
    vals = sorted(r.total_score for r in jobs.candidate_values(spark, sf001).collect()) \
        if hasattr(jobs, "candidate_values") else None
    if vals is None:
        from auditlens.plans.eda import present_scores
        from auditlens.plans.warehouse import Warehouse
        vals = sorted(r.total_score for r in present_scores(Warehouse.from_raw(spark, sf001)).collect())
    n = len(vals)
    prev = None
    for p, q in sorted(approx.items()):
        below = sum(v < q for v in vals)
        at_most = sum(v <= q for v in vals)
        assert below <= (p + 0.001) * n and at_most >= (p - 0.001) * n
        assert q in vals
        assert prev is None or q >= prev
        prev = q


def test_classification_report_and_auc(spark, sf001):
    rep = {r.row_label: r for r in jobs.classification_report(spark, sf001).collect()}
    assert set(rep) == {"false", "true", "accuracy", "macro avg", "weighted avg"}
    assert rep["accuracy"].precision is None
    auc = jobs.roc_auc(spark, sf001).first()
    assert auc.auc > 0.95 and auc.n_pos > 0


def test_density_integrates_to_one(spark, sf001):
    rows = jobs.score_density_by_flag(spark, sf001).collect()
    for flag in {r.is_synthetic_anomalous_center for r in rows}:
        total = sum(r.density * (r.hi - r.lo) for r in rows if r.is_synthetic_anomalous_center == flag)
        assert abs(total - 1) < 1e-9


def test_outlier_export_writes_every_partition_itself(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "_wh", lambda *_: None)
    monkeypatch.setattr(jobs.eda, "zscore_outliers", lambda _: spark.range(9).repartition(3))
    jobs.zscore_outliers(spark, "", f"{scratch}/out")
    assert len([name for name in os.listdir(f"{scratch}/out") if name.endswith(".csv")]) == 3
