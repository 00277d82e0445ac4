"""Detectors, clustering, forecast, blending and fairness on small built inputs.

Each operator is checked against a brute-force computation or against the
laws its result must obey. Inputs are built here and include duplicate
points, distance ties and far outliers.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlens.operators import  neighbours
from auditlens.plans import ml

COLS = ["a", "b", "c", "d"]


def _points(spark, n=240, seed=3):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, (n // 2, 4)), rng.normal(4, 0.5, (n // 2, 4))])
    x = np.round(x, 1)  # coarse values make equal distances common
    x[5] = x[6]  # an exact duplicate point
    x[7] = [15.0, -12.0, 9.0, 20.0]  # a far outlier
    rows = [(int(i) * 3 + 1, *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "pid bigint, a double, b double, c double, d double"), rows


def _brute_neighbours(rows, k):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1:] for r in rows])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    nbrs = [sorted((j for j in range(len(ids)) if j != i), key=lambda j: (d[i, j], ids[j]))[:k]
            for i in range(len(ids))]
    return ids, d, nbrs


def test_k_nearest_matches_brute_force_across_many_cells(spark):
    df, rows = _points(spark)
    k = 7
    got = neighbours.k_nearest(df, "pid", COLS, k, block_points=16).collect()
    ids, d, nbrs = _brute_neighbours(rows, k)
    want = {(int(ids[i]), r + 1): int(ids[j]) for i in range(len(ids)) for r, j in enumerate(nbrs[i])}
    assert {(r.id, r.rank): r.nbr_id for r in got} == want


def test_local_outlier_factor_matches_brute_force(spark):
    df, rows = _points(spark)
    k = 15
    got = {r.pid: r for r in neighbours.local_outlier_factor(df, "pid", COLS, k).collect()}
    ids, d, nbrs = _brute_neighbours(rows, k)
    kd = np.array([d[i, nbrs[i][-1]] for i in range(len(ids))])
    lrd = np.array([1 / (np.mean([max(kd[o], d[i, o]) for o in nbrs[i]]) + 1e-10) for i in range(len(ids))])
    lof = np.array([np.mean(lrd[nbrs[i]]) / lrd[i] for i in range(len(ids))])
    cut = np.quantile(lof, 0.95)
    for i, pid in enumerate(ids):
        assert abs(got[int(pid)].lof_score - lof[i]) <= 1e-9 * max(1.0, lof[i])
        assert got[int(pid)].lof_anomaly == bool(lof[i] > cut)
    assert got[rows[7][0]].lof_anomaly


def test_dbscan_matches_brute_force(spark):
    df, rows = _points(spark)
    eps, min_samples = 0.9, 4
    got = {r.pid: r for r in neighbours.dbscan(df, "pid", COLS, eps, min_samples, block_points=16).collect()}
    ids, d, _ = _brute_neighbours(rows, 1)
    near = d <= eps
    core = near.sum(1) >= min_samples
    comp = -np.ones(len(ids), int)
    for i in range(len(ids)):
        if core[i] and comp[i] < 0:
            comp[i] = i
            stack = [i]
            while stack:
                a = stack.pop()
                for b in np.where(near[a] & core)[0]:
                    if comp[b] < 0:
                        comp[b] = i
                        stack.append(b)
    lowest = {}
    for i in np.where(core)[0]:
        lowest[comp[i]] = min(lowest.get(comp[i], ids[i]), ids[i])
    number = {m: n for n, m in enumerate(sorted(lowest.values()))}
    for i, pid in enumerate(ids):
        if core[i]:
            want = number[lowest[comp[i]]]
        else:
            cores = [j for j in np.where(near[i] & core)[0]]
            want = number[lowest[comp[min(cores, key=lambda j: ids[j])]]] if cores else -1
        r = got[int(pid)]
        assert r.is_core == bool(core[i]) and r.dbscan_cluster == want and r.dbscan_anomaly == (want == -1)


def test_components_of_a_long_chain(spark):
    n = 40
    vertices = spark.createDataFrame([(i,) for i in range(n, 0, -1)], "id bigint")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)], "src bigint, dst bigint")
    extra = spark.createDataFrame([(100,), (101,)], "id bigint")
    labels = neighbours.min_label_components(vertices.unionByName(extra), edges).collect()
    assert {r.id: r.label for r in labels} == {**{i: 1 for i in range(1, n + 1)}, 100: 100, 101: 101}


def test_top_factors_format_and_order(spark):
    rows = [(1, f, v) for f, v in zip(ml.FEATURES, [0.0, -0.0004, 2.5, -2.5, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0])]
    contrib = spark.createDataFrame(rows, "center_id bigint, feature string, shap_value double")
    got = ml.top_factors(contrib).first()
    # equal absolute values: the feature later in the order comes first
    assert got.top_factor_1 == "avg_changed_answer_rate (-2.500)"
    assert got.top_factor_2 == "avg_response_time_variance (+2.500)"
    assert got.top_factor_3 == "complaint_count (+0.100)"
    imp = {r.feature: r.importance_rank for r in ml.shap_importance(contrib).collect()}
    assert imp["avg_response_time_variance"] == imp["avg_changed_answer_rate"] == 1
    assert imp["complaint_count"] == 3


def test_segment_names_follow_profile_rule(spark):
    rows = []
    for cid in range(1, 41):
        seg = cid % 4
        feats = {f: 1.0 for f in ml.FEATURES}
        feats["cctv_camera_count"] = [2.0, 6.0, 4.0, 9.0][seg]
        rows.append((cid, *[feats[f] for f in ml.FEATURES], seg == 0 and cid != 4))
    schema = "center_id bigint, " + ", ".join(f"{f} double" for f in ml.FEATURES) + \
        ", is_synthetic_anomalous_center boolean"
    feats = spark.createDataFrame(rows, schema)
    segs = feats.select("center_id", (F.col("center_id") % 4).cast("int").alias("kmeans_segment"))
    names = {r.center_id: r.segment_label for r in ml.segment_labels(feats, segs).collect()}
    assert names[8] == ml.HIGH_RISK_SEGMENT
    assert names[2] == ml.CONSTRAINED_SEGMENT  # mean 4 < median of (2, 6, 4, 9) = 5
    assert names[1] == ml.WELL_RESOURCED_SEGMENT and names[3] == ml.WELL_RESOURCED_SEGMENT
    prof = {r.segment: r for r in ml.segment_profiles(feats, segs).collect()}
    assert prof[0].n_centers == 10 and prof[0].pct_anomalous == 90.0


@pytest.mark.parametrize("seed", [1, 2])
def test_stratified_split_counts(spark, seed):
    rows = [(i, i % 9 == 0) for i in range(1, 101)]
    feats = spark.createDataFrame(rows, "center_id bigint, is_synthetic_anomalous_center boolean")
    got = ml.stratified_split(feats, seed=seed).collect()
    pos = [r for r in got if r.label]
    neg = [r for r in got if not r.label]
    assert sum(r.split == "test" for r in pos) == math.floor(0.3 * len(pos) + 0.5)
    assert sum(r.split == "test" for r in neg) == math.floor(0.3 * len(neg) + 0.5)
    shuffled = ml.stratified_split(feats.repartition(7), seed=seed).collect()
    assert sorted(got) == sorted(shuffled)


def _with_repeats(spark):
    df, rows = _points(spark, n=120, seed=5)
    # a heavily repeated point: forty centers with one identical feature vector
    rows = rows + [(10_000 + i, 0.5, 0.5, 0.5, 0.5) for i in range(40)]
    return spark.createDataFrame(rows, "pid bigint, a double, b double, c double, d double"), rows


def test_lof_with_a_heavily_repeated_point_matches_brute_force(spark):
    df, rows = _with_repeats(spark)
    k = 15
    got = {r.pid: r.lof_score for r in neighbours.local_outlier_factor(df, "pid", COLS, k).collect()}
    ids, d, nbrs = _brute_neighbours(rows, k)
    kd = np.array([d[i, nbrs[i][-1]] for i in range(len(ids))])
    lrd = np.array([1 / (np.mean([max(kd[o], d[i, o]) for o in nbrs[i]]) + 1e-10) for i in range(len(ids))])
    lof = np.array([np.mean(lrd[nbrs[i]]) / lrd[i] for i in range(len(ids))])
    for i, pid in enumerate(ids):
        assert abs(got[int(pid)] - lof[i]) <= 1e-9 * max(1.0, lof[i])


def test_dbscan_with_a_heavily_repeated_point(spark):
    df, rows = _with_repeats(spark)
    eps, min_samples = 0.9, 4
    got = {r.pid: r for r in neighbours.dbscan(df, "pid", COLS, eps, min_samples, block_points=16).collect()}
    ids, d, _ = _brute_neighbours(rows, 1)
    near = d <= eps
    core = near.sum(1) >= min_samples
    for i, pid in enumerate(ids):
        assert got[int(pid)].is_core == bool(core[i])
    repeated = {got[10_000 + i].dbscan_cluster for i in range(40)}
    assert len(repeated) == 1 and repeated != {-1}


def test_clusters_that_meet_only_between_distant_blocks_are_linked(spark):
    # Two long strands and a bridge at one end, with a border point and a far one.
    strands = [(i, 0.5 * i, y) for y, start in ((0.0, 0), (5.0, 200)) for i in range(start, start + 200)]
    strands = [(i, 0.5 * (i % 200), y) for i, _, y in strands]
    bridge = [(400 + i, 99.5, 0.5 * (i + 1)) for i in range(9)]
    df = spark.createDataFrame(strands + bridge + [(500, -0.9, 0.0), (501, 50.0, 50.0)], "pid long, a double, b double")
    got = {r.pid: r for r in neighbours.dbscan(df, "pid", ["a", "b"], 1.0, 4, block_points=16).collect()}
    assert {r.dbscan_cluster for p, r in got.items() if p < 501} == {0}
    assert not got[500].is_core and got[501].dbscan_anomaly
