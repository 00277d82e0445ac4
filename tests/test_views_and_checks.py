"""Typed-load rejections, SQL views and the screening job's findings table."""
from pyspark.sql import types as T

from auditlens import jobs
from auditlens.operators.relational import one_hot
from auditlens.plans import eda, views
from auditlens.plans.warehouse import Warehouse


def test_indicators_of_unknown_and_null_values_are_zero(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "kind string")
    assert [tuple(r)[1:] for r in one_hot(rows, "kind", ["a", "c"], "is").collect()] == [(1, 0), (0, 0), (0, 0)]


def test_views_answer_sql(spark, sf001):
    wh = Warehouse.from_raw(spark, sf001)
    names = {r.view_name for r in views.register_views(wh).collect()}
    assert {"fact_exam_performance", views.HIGH_RISK_VIEW, views.PERFORMANCE_VIEW} <= names
    n = spark.sql(f"SELECT count(*) AS n FROM {views.PERFORMANCE_VIEW}").first().n
    assert n == jobs.center_performance_summary(spark, sf001).count()
    top = spark.sql(f"SELECT center_id FROM {views.HIGH_RISK_VIEW} ORDER BY quick_risk_score DESC LIMIT 1").first()
    assert top is not None


def test_screening_findings(spark, sf001, scratch):
    wh = Warehouse.from_raw(spark, sf001)
    got = {r.finding: r.value for r in eda.eda_statistics_run(wh, scratch).collect()}
    assert list(got) == list(eda.FINDINGS)
    summary = eda.score_summary(wh).first()
    assert abs(got["score_mean"] - summary.mean_score) < 1e-9
    p = eda.chi_square_category_state(wh).first().p_value
    assert abs(got["category_state_p"] - p) < 1e-12
    assert spark.read.option("header", True).csv(f"{scratch}/pass_rate_ci").count() == \
        eda.pass_rate_ci(wh).count()
