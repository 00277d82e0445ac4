"""Exact nearest neighbours, local outlier factor and density clustering.

Points lie in balanced blocks with bounding boxes (see ``blocks``), and only
blocks within reach of each other are compared.

The k nearest neighbours take two passes. Among the points of some blocks around it,
every point has a k-th distance that bounds the true one from above. The second pass
compares each point with the blocks that lie within its bound.

Density clustering counts neighbours per point, joins core points of one block by
its own distances, and then needs one link for two such groups of different
blocks, however many of their points are close. Blocks on two sides of one cut are
linked first. After that, only points outside the largest cluster look for links.
No table of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, scratch_path
from .aggregates import exact_quantiles
from .blocks import BLOCK_POINTS, Between, Block, compare, near_blocks, with_blocks
from .ranking import value_ranks


AROUND = 16  # blocks of one branch of the tree, whose points bound a k-th distance


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder and read back, so that Spark knows its true size.

    A checkpoint keeps the estimate, which every join multiplies, so a loop would end in numbers too long to handle.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def k_nearest(df: DataFrame, id_col: str, cols: Sequence[str], k: int, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Exactly k other points per point, nearest first, equal distances by lower id.

    Columns: id, nbr_id, d, rank (1..k). ``k`` must be below the number of
    points; every point then has k neighbours.
    """
    points = df.select(F.col(id_col).cast("long").alias("id"), *[F.col(c).cast("double").alias(c) for c in cols])
    points = checkpointed(with_blocks(points, cols, max(block_points, 2 * (k + 1))))

    def bound(one: Block, _: Block, between: Between) -> Block:
        # The own point is at distance 0 and comes first, so the k-th other one is at place k.
        found = np.full(len(one["id"]), np.inf)
        if len(found) > k:
            for start in range(0, len(found), BLOCK_POINTS):
                part = between.only(np.arange(start, min(start + BLOCK_POINTS, len(found))))
                kth = np.partition(part.squares, k, axis=1)[:, k]
                found[start:start + BLOCK_POINTS] = np.sqrt(np.maximum(kth, 0) + part.doubt)
        return {"id": one["id"], "bound": found}

    around = points.withColumn("block", F.expr(f"block div {AROUND}"))
    own = around.select("block").distinct().withColumn("other", F.col("block"))
    points = checkpointed(points.join(compare(around, own, cols, bound, "id long, bound double"), "id"))

    def nearest(one: Block, two: Block, between: Between) -> Block:
        able = between.reaching(one["bound"])
        if not len(able):
            return {"id": able, "nbr_id": able, "d": np.zeros(0)}
        between = between.only(able)
        ids, others, squares = one["id"][able], two["id"], between.squares
        near = squares <= (one["bound"][able] ** 2 + 2 * between.doubt)[:, None]
        if one["id"][0] == others[0]:  # a block and itself
            near &= ids[:, None] != others
        many = np.flatnonzero(np.count_nonzero(near, axis=1) > k)
        if len(many):
            own = np.where(near[many], squares[many], np.inf)
            near[many] = own <= np.partition(own, k - 1, axis=1)[:, [k - 1]] + 2 * between.doubt
            near[many] &= np.isfinite(own)
        i, j = np.nonzero(near)
        return {"id": ids[i], "nbr_id": others[j], "d": between.exact(i, j)}

    def k_best(found: pd.DataFrame) -> pd.DataFrame:
        found = found.iloc[np.lexsort([found[c] for c in ("nbr_id", "d", "id")])]
        _, first, n = np.unique(found["id"], return_index=True, return_counts=True)
        return found[np.arange(len(found)) - np.repeat(first, n) < k]

    pairs = checkpointed(near_blocks(points, cols, points.groupBy("block").agg(F.max("bound").alias("reach"))))
    found = compare(points, pairs, cols, nearest, "id long, nbr_id long, d double", k_best)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("d", "nbr_id")))
    return ranked.where(F.col("rank") <= k)


def _vector_key(cols: Sequence[str]) -> Column:
    """A hash of the feature vector; equal vectors always share it."""
    return F.xxhash64(*[F.col(c) for c in cols])


def lowest_ids_per_vector(df: DataFrame, id_col: str, cols: Sequence[str], m: int,
                          salts: int | None = None) -> DataFrame:
    """The m lowest ids of every distinct feature vector: (id_col, cols...).

    Two steps so a vector shared by a large share of all rows never sorts in
    one task: the m lowest per (vector, salt) first, then the m lowest of
    those few survivors per vector.
    """
    salts = salts or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    keyed = df.select(id_col, *cols, _vector_key(cols).alias("_vk"),
                      F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).alias("_salt"))
    first = Window.partitionBy("_vk", *cols, "_salt").orderBy(id_col)
    part = keyed.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= m).drop("_rn", "_salt")
    second = Window.partitionBy("_vk", *cols).orderBy(id_col)
    return part.withColumn("_rn", F.row_number().over(second)).where(F.col("_rn") <= m).select(id_col, *cols)


def local_outlier_factor(df: DataFrame, id_col: str, cols: Sequence[str], k: int = 15,
                         top_share: float = 0.05) -> DataFrame:
    """LOF with k = min(k, N - 1) neighbours; flag above the (1 - top_share) quantile.

    lrd(p) = 1 / (mean reach-distance to its neighbours + 1e-10), with
    reach(p, o) = max(kdist(o), d(p, o)); lof(p) = mean lrd of its
    neighbours / lrd(p). Columns: id_col, lof_score, lof_anomaly.
    """
    n = df.count()
    k = min(k, n - 1)
    if k < 1:
        return df.select(F.col(id_col), F.lit(None).cast("double").alias("lof_score"),
                         F.lit(False).alias("lof_anomaly"))
    df = checkpointed(df.select(id_col, *cols))
    # A point repeated more than k times has k-distance 0 and LOF exactly 1,
    # and only the k + 1 lowest ids of a repeated point can be anyone's
    # neighbours, so the search runs on those and the rest score 1 directly.
    kept = checkpointed(lowest_ids_per_vector(df, id_col, cols, k + 1))
    repeats = df.join(kept.select(id_col), id_col, "left_anti").select(id_col, F.lit(1.0).alias("lof_score"))
    nb = k_nearest(kept, id_col, cols, k).checkpoint()
    kdist = nb.where(F.col("rank") == k).select(F.col("id").alias("nbr_id"), F.col("d").alias("_kd"))
    reach = nb.join(kdist, "nbr_id").select("id", F.greatest("_kd", "d").alias("_reach"))
    lrd = reach.groupBy("id").agg((F.lit(1.0) / (F.avg("_reach") + F.lit(1e-10))).alias("_lrd"))
    nbr_lrd = lrd.select(F.col("id").alias("nbr_id"), F.col("_lrd").alias("_nlrd"))
    lof = (nb.join(nbr_lrd, "nbr_id").groupBy("id").agg(F.avg("_nlrd").alias("_mean_nlrd"))
           .join(lrd, "id").select(F.col("id").alias(id_col), (F.col("_mean_nlrd") / F.col("_lrd")).alias("lof_score")))
    lof = lof.unionByName(repeats).checkpoint()
    cut = exact_quantiles(lof, "lof_score", [1.0 - top_share]).select("quantile").first()[0]
    return lof.select(id_col, "lof_score", (F.col("lof_score") > F.lit(cut)).alias("lof_anomaly"))


def min_label_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components: (id, label), label = the smallest id in the component.

    Label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of that
    label. Labels only fall and stay inside the component, so the fixed
    point is the component minimum. Each round is stored in the shared
    checkpoint folder to cut lineage.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    labels = stored(vertices.select("id", F.col("id").alias("label")))
    while True:
        nbr = (both.join(labels.withColumnRenamed("id", "dst"), "dst")
               .groupBy("src").agg(F.min("label").alias("_nbr")))
        step = (labels.join(nbr.withColumnRenamed("src", "id"), "id", "left")
                .select("id", F.least("label", F.coalesce("_nbr", "label")).alias("label")))
        jump = step.select(F.col("id").alias("_lid"), F.col("label").alias("_ll"))
        new = stored(step.join(jump, step["label"] == jump["_lid"], "left")
                     .select("id", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels


def _components(near: np.ndarray) -> np.ndarray:
    """For each point of a matrix of direct links, the first point that it is linked to, directly or through others."""
    label = np.full(len(near), -1)
    for i in range(len(near)):
        if label[i] >= 0:
            continue
        reached = added = np.arange(len(near)) == i
        while added.any():
            added = near[added].any(0) & ~reached
            reached = reached | added
        label[reached] = i
    return label


def dbscan(df: DataFrame, id_col: str, cols: Sequence[str], eps: float = 1.8, min_samples: int = 4,
           block_points: int = BLOCK_POINTS) -> DataFrame:
    """Density clusters; columns id_col, is_core, dbscan_cluster, dbscan_anomaly.

    Core: at least ``min_samples`` points within eps, itself included. Core
    points within eps are connected; a border point joins the cluster of its
    lowest-id core neighbour; the rest are noise (-1). Clusters are numbered
    from 0 in ascending order of their lowest core id.
    """
    df = checkpointed(df.select(id_col, *cols).withColumn("_vk", _vector_key(cols)))
    # Identical points share neighbourhood, core status and cluster, so the
    # search runs once per distinct vector, weighted by its multiplicity and
    # named by its lowest id (which is what the lowest-id rules look at).
    vectors = checkpointed(df.groupBy("_vk", *cols).agg(
        F.min(id_col).alias("vid"), F.count(F.lit(1)).alias("_w")))
    points = vectors.select(F.col("vid").cast("long").alias("id"), *[F.col(c).cast("double").alias(c) for c in cols], F.col("_w").alias("weight"))
    points = checkpointed(with_blocks(points, cols, block_points))
    pairs = checkpointed(near_blocks(points, cols, eps))

    own = points.select("block").distinct().withColumn("other", F.col("block"))

    def count(one: Block, two: Block, between: Between) -> Block:
        """Neighbours in the other block, for the points that may still turn out not to be core."""
        still = np.flatnonzero(one["n"] < min_samples)
        still = still[between.only(still).reaching(eps)]
        n = between.only(still).within(eps) @ two["weight"].astype(float) if len(still) else np.zeros(0)
        return {"id": one["id"][still], "n": n.astype(np.int64)}

    def summed(found: pd.DataFrame) -> pd.DataFrame:
        return found.groupby("id", as_index=False)["n"].sum()

    # Most core points have enough neighbours in their own block. Only the others look further.
    points = points.withColumn("n", F.lit(0).cast("long"))
    points = checkpointed(points.drop("n").join(compare(points, own, cols, count, "id long, n long", summed), "id"))
    further = pairs.where("block <> other").join(points.where(F.col("n") < min_samples).select("block").distinct(), "block")
    more = compare(points, checkpointed(further), cols, count, "id long, n long", summed).groupBy("id").agg(F.sum("n").alias("more"))
    points = (points.join(more, "id", "left").withColumn("core", F.col("n") + F.coalesce("more", F.lit(0)) >= min_samples).drop("n", "more"))

    def group(one: Block, _: Block, between: Between) -> Block:
        core = np.flatnonzero(one["core"])
        core = core[np.argsort(one["id"][core])]
        ids = one["id"][core]
        return {"id": ids, "own_group": ids[_components(between.within(eps)[np.ix_(core, core)])] if len(ids) else ids}

    points = checkpointed(points)
    groups = compare(points, own, cols, group, "id long, own_group long")
    points = checkpointed(points.join(groups, "id", "left").withColumn("own_group", F.coalesce("own_group", F.lit(-1))))

    def by_group(core: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Core points in order of their group, the groups, and where each begins."""
        rows = np.flatnonzero(core)
        rows = rows[np.argsort(group[rows])]
        return rows, *np.unique(group[rows], return_index=True)

    def link(one: Block, two: Block, between: Between) -> Block:
        """For the points that ask: linked groups of core points, and each border point's lowest core neighbour."""
        asking = np.flatnonzero(one["asks"])
        asking = asking[between.only(asking).reaching(eps)]
        if not len(asking) or not two["core"].any():
            return {"border": np.zeros(0, bool), "id": np.zeros(0, np.int64), "via": np.zeros(0, np.int64)}
        near = between.only(asking).within(eps) & two["core"]
        core, ids = one["core"][asking], one["id"][asking]
        (rows, groups, first), (columns, others, other_first) = by_group(core, one["own_group"][asking]), by_group(two["core"], two["own_group"])
        i = j = np.zeros(0, np.int64)
        if len(rows):
            linked = np.logical_or.reduceat(np.logical_or.reduceat(near[rows], first, 0)[:, columns], other_first, 1)
            i, j = np.nonzero(linked & (groups[:, None] != others))
        border = np.flatnonzero(~core & near.any(1))
        lowest = np.where(near[border], two["id"], np.iinfo(np.int64).max).min(1) if len(border) else border
        return {"border": np.repeat([False, True], [len(i), len(border)]), "id": np.concatenate([groups[i], ids[border]]),
                "via": np.concatenate([others[j], lowest])}

    def merged_links(found: pd.DataFrame) -> pd.DataFrame:
        lowest = found[found["border"]].groupby(["border", "id"], as_index=False)["via"].min()
        return pd.concat([found[~found["border"]].drop_duplicates(), lowest])

    def linked(points: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """What ``link`` finds, and the lowest group that each group is linked to, directly or through others."""
        links = checkpointed(compare(points, pairs, cols, link, "border boolean, id long, via long", merged_links))
        return links, min_label_components(points.where("core").select(F.col("own_group").alias("id")).distinct(),
                                           links.where("not border").select(F.col("id").alias("src"), F.col("via").alias("dst")))

    # Blocks on two sides of one cut link most core points. A missing link has an end outside the largest cluster.
    _, merged = linked(points.withColumn("asks", F.col("core")), pairs.where("bit_count(block ^ other) = 1"))
    points = stored(points.join(merged.withColumnRenamed("id", "own_group"), "own_group", "left")
                    .withColumn("own_group", F.coalesce("label", "own_group")).drop("label"))
    largest = points.where("core").groupBy("own_group").count().orderBy(F.desc("count"), "own_group").first()
    points = points.withColumn("asks", ~F.col("core") | (F.col("own_group") != F.lit(largest["own_group"] if largest else -1)))
    links, merged = linked(points, checkpointed(pairs.join(points.where("asks").select("block").distinct(), "block")))
    core = points.where("core").select("id", "own_group")
    labels = checkpointed(core.join(merged.withColumnRenamed("id", "own_group"), "own_group").select("id", "label"))
    border = (links.where("border").groupBy("id").agg(F.min("via").alias("_via"))
              .join(labels.select(F.col("id").alias("_via"), "label"), "_via").select("id", "label"))
    assigned = labels.unionByName(border)
    numbers = value_ranks(labels.select("label").distinct(), ["label"], buckets=None)
    numbered = assigned.join(numbers.select("label", F.col("n_before").cast("int").alias("_cluster")), "label")
    per_vector = (vectors.select("_vk", *cols, F.col("vid").alias("id"))
                  .join(core.select("id", F.lit(True).alias("_core")), "id", "left")
                  .join(numbered.select("id", "_cluster"), "id", "left")
                  .drop("id"))
    on = [df["_vk"] == per_vector["_vk"]] + [df[c].eqNullSafe(per_vector[c]) for c in cols]
    out = df.join(per_vector, on, "left")
    return out.select(df[id_col], F.col("_core").isNotNull().alias("is_core"),
                      F.coalesce("_cluster", F.lit(-1)).cast("int").alias("dbscan_cluster"),
                      F.col("_cluster").isNull().alias("dbscan_anomaly"))
