"""The end-to-end run on small tables, and the laws that its stored results obey."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from auditlens import jobs
from auditlens.session import scratch_path


@pytest.fixture(scope="module")
def run(spark, sf0001):
    warehouse, out = scratch_path(spark, "warehouse"), scratch_path(spark, "run")
    return warehouse, out, jobs.integrity_run_end_to_end(spark, sf0001, warehouse, out).collect()


def test_scores_of_the_learning_run(spark, run):
    _, out, _ = run
    scores = spark.read.parquet(os.path.join(out, "ml", "center_scores")).collect()
    flags = ("isolation_forest_anomaly", "lof_anomaly", "dbscan_anomaly")
    assert scores
    for r in scores:
        assert r["ensemble_anomaly_votes"] == sum(r[f] for f in flags) and r["ensemble_flag"] == (r["ensemble_anomaly_votes"] >= 2)
        assert r["risk_probability"] is None or 0 <= r["risk_probability"] <= 1


def test_fairness_checks_are_stored(spark, run):
    _, out, _ = run
    states = spark.read.parquet(os.path.join(out, "fairness", "state_correlation"))
    assert states.where("is_largest").count() <= 1 and states.where(F.abs("r") > 1 + 1e-9).count() == 0
    assert spark.read.parquet(os.path.join(out, "fairness", "flag_independence")).count() == 1
    assert spark.read.parquet(os.path.join(out, "fairness", "infrastructure_proxy")).count() == 1


def test_small_samples_and_attendance(spark, sf0001):
    rates = jobs.pass_rate_ci(spark, sf0001).where("n_candidates < 50").collect()
    summary = jobs.small_sample_summary(spark, sf0001).first()
    assert summary["n_centers"] == len(rates)
    assert not rates or abs(summary["mean_ci_width"] - sum(r["ci_width"] for r in rates) / len(rates)) < 1e-9
    attended = jobs.center_performance_summary(spark, sf0001).where("attendance_rate_pct is not null").count()
    bins = jobs.attendance_rate_histogram(spark, sf0001).collect()
    assert len(bins) == 25 and sum(r["n"] for r in bins) == attended
