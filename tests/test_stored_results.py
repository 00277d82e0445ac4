"""Results that jobs also leave behind: exports, the stored validation report and the named view."""

import pytest

from auditlens import jobs
from auditlens.plans import views


@pytest.mark.parametrize("job", [jobs.zscore_outliers, jobs.infrastructure_correlation])
def test_exports_have_a_header_and_all_rows(spark, sf001, tmp_path, job):
    rows = job(spark, sf001, str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert back.columns == rows.columns and back.count() == rows.count() > 0


def test_performance_summary_is_a_named_view(spark, sf001):
    summary = jobs.center_performance_summary(spark, sf001)
    assert spark.table(views.PERFORMANCE_VIEW).columns == summary.columns
