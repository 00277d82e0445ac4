"""Correlation of a score with groups once other features are accounted for.

Score and group membership are each regressed on the features; what the features
don't explain is correlated. All of it follows from sums of products: one pass adds
up the products of features and score, another the features and score of each
group. Only the products of features reach the driver, whose pseudo-inverse copes
with features that depend on each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRELATIONS = "grouping string, group_value string, n_centers long, r double, partial_r double"
LEAST_DEVIATION = 1e-6


def controlled_correlation(df: DataFrame, score: str, features: Sequence[str], groupings: Sequence[str],
                           least_deviation: float = LEAST_DEVIATION) -> DataFrame:
    """For every non-null value of each grouping: r of score and membership, and partial_r beyond ``features``.

    ``df`` has no nulls in score and features. r is null where the score or the membership is
    constant; partial_r where rows are too few for the fit or a remainder is constant.
    """
    columns = [*features, score]
    moments = df.agg(F.count("*").alias("n"), *[f(c).alias(f"{k}{i}") for i, c in enumerate(columns) for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    n = moments["n"]
    deviation = [moments[f"s{i}"] or 0.0 for i in range(len(columns))]
    scaled = df.select(*groupings, *[((F.col(c) - moments[f"m{i}"]) / deviation[i] if deviation[i] > 0 else F.lit(0.0)).alias(f"z{i}")
                                     for i, c in enumerate(columns)])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = scaled.agg(*[F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"p{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"p{i}_{j}"] or 0.0
    inverse = np.linalg.pinv(products[:-1, :-1], rcond=1e-10, hermitian=True)
    with_score, of_score = products[:-1, -1], products[-1, -1]
    rest_of_score = of_score - with_score @ inverse @ with_score

    def correlated(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            size = rows["n_centers"].to_numpy(float)
            sums = rows[[f"z{i}" for i in range(len(columns))]].to_numpy(float)
            own = size - size ** 2 / n
            explained = sums[:, :-1] @ inverse
            rest = own - (explained * sums[:, :-1]).sum(1)
            shared = sums[:, -1] - explained @ with_score
            with np.errstate(divide="ignore", invalid="ignore"):
                r = np.where((own > 0) & (of_score > 0), sums[:, -1] / np.sqrt(own * of_score), np.nan)
                partial = shared / np.sqrt(rest * rest_of_score)
            varies = np.sqrt(np.maximum(rest_of_score, 0) / n) * deviation[-1] >= least_deviation
            partial[~(varies & (np.sqrt(np.maximum(rest, 0) / n) >= least_deviation)) | (n < len(features) + 3)] = np.nan
            yield rows[["grouping", "group_value", "n_centers"]].assign(r=r, partial_r=partial)

    member = F.explode(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value")) for g in groupings]))
    groups = (scaled.select(member.alias("g"), *[f"z{i}" for i in range(len(columns))]).where("g.group_value is not null")
              .groupBy("g.grouping", "g.group_value").agg(F.count("*").alias("n_centers"), *[F.sum(f"z{i}").alias(f"z{i}") for i in range(len(columns))]))
    out = groups.mapInPandas(correlated, CORRELATIONS)
    return out.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("r", "partial_r")})
