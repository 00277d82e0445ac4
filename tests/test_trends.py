"""Risk over time, forecasts of many series, and correlation beyond given features."""

import datetime as dt

import numpy as np
from auditlens.operators.partial import controlled_correlation


def test_controlled_correlation_equals_least_squares(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 4))
    x[:, 3] = 2 * x[:, 0] - x[:, 1]  # depends on others
    group = np.where(x[:, 0] + rng.normal(size=200) > 0, "a", np.where(rng.random(200) > 0.5, "b", "c"))
    score = 100 + 5 * x[:, 0] + 3 * (group == "b") + rng.normal(size=200)
    rows = [(*map(float, v), str(g) if g != "c" else None, "same", float(s)) for v, g, s in zip(x, group, score)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, f3 double, region string, kind string, score double")
    found = {r["group_value"]: r for r in controlled_correlation(df, "score", ["f0", "f1", "f2", "f3"], ["region", "kind"]).collect()}
    assert set(found) == {"a", "b", "same"} and found["same"]["r"] is None and found["same"]["partial_r"] is None
    terms = np.column_stack([np.ones(200), x])

    def remainder(v):
        return v - terms @ np.linalg.lstsq(terms, v, rcond=None)[0]

    for value in "ab":
        member = (group == value).astype(float)
        assert abs(found[value]["r"] - np.corrcoef(score, member)[0, 1]) < 1e-9
        assert abs(found[value]["partial_r"] - np.corrcoef(remainder(score), remainder(member))[0, 1]) < 1e-9
    few = controlled_correlation(df.limit(6), "score", ["f0", "f1", "f2", "f3"], ["region"]).collect()
    assert all(r["partial_r"] is None for r in few)
