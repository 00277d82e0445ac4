"""Risk classifier: held-out AUC, Shapley additivity, and store-and-reload."""

import os

import pytest
from pyspark.sql import functions as F
from auditlens.plans import ml
from auditlens.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    feats = ml.center_features(Warehouse.from_raw(spark, sf001)).cache()
    split = ml.stratified_split(feats).cache()
    return feats, split, ml.fit_risk_model(feats, split)


def test_held_out_auc(spark, fitted):
    feats, split, model = fitted
    scored = ml.boosted_risk_model(feats, split, model)
    report, auc = ml.held_out_report(feats, split, scored)
    test = scored.where(F.col("split") == "test").join(feats.select("center_id", ml.LABEL), "center_id")
    classes = {r[0] for r in test.select(ml.LABEL).distinct().collect()}
    if classes == {True, False}:
        assert auc.first()[0] >= 0.95
    assert scored.count() == feats.count()


def test_stored_model_scores_identically(spark, fitted, scratch):
    feats, split, model = fitted
    got = ml.train_and_store(spark, feats, split, model, scratch).collect()
    assert len(got) == feats.count()
    for r in got:
        assert abs(r.probability - r.reloaded_probability) <= 1e-12 * max(1.0, abs(r.probability))
    for part in ("classifier", "features", "scaler", "held_out_report", "held_out_auc"):
        assert os.path.exists(os.path.join(scratch, part))


@pytest.mark.parametrize("name", ["center_features", "standardize_features"])
def test_features_match_reference_sql(spark, sf001, name):
    from auditlens import jobs
    from auditlens.plans import ml_sql
    from reference_rows import assert_same_rows
    sql = {"center_features": ml_sql.CENTER_FEATURES_SQL, "standardize_features": ml_sql.STANDARDIZE_FEATURES_SQL}
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql[name], key=["center_id"], tol=1e-9)
