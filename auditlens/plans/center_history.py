"""Every past state of the exam centers, kept as registry deliveries change them.

A delivery lists all centers as of its date. Merging it closes the versions that it
changes or no longer holds and opens new ones. The history is written as a new
attempt and then committed, so readers see it before or after a merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import commit, new_attempt, read_committed, write_part

TABLE, RUN = "center_history", "registry"
PERIOD = ("version", "valid_from", "valid_to")


def read_center_history(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """All versions with all columns of a center, or None before the first delivery; ``is_current`` marks those in force."""
    stored = read_committed(spark, store_dir, TABLE, RUN)
    return None if stored is None else stored.drop("run_id").withColumn("is_current", F.col("valid_to").isNull())


def as_known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The centers in force on a day, so that an old score can be joined to the infrastructure it was based on."""
    return history.where((F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") > F.lit(day), F.lit(True)))


def with_delivery(history: DataFrame, centers: DataFrame, delivered: dt.date) -> DataFrame:
    """``history`` (center columns, version, valid_from, valid_to) after a delivery of all ``centers``.

    What an earlier delivery of the same day did is undone first. So a repeated delivery
    changes nothing and a corrected one replaces it.
    """
    values = [c for c in centers.columns if c != "center_id"]
    day = F.lit(delivered)
    before = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    state = before.groupBy("center_id").agg(
        F.max("version").alias("last"), F.first(F.when(F.col("valid_to").isNull(), F.struct(*values)), ignorenulls=True).alias("old"))
    moved = (state.join(centers.distinct().select("center_id", F.struct(*values).alias("new")), "center_id", "full")
             .where(~F.col("old").eqNullSafe(F.col("new"))))
    ended = moved.where("old is not null").select("center_id", F.lit(True).alias("ended"))
    closed = (before.join(ended, "center_id", "left")
              .withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("ended"), day).otherwise(F.col("valid_to"))))
    opened = moved.where("new is not null").select(
        "center_id", "new.*", (F.coalesce("last", F.lit(0)) + 1).alias("version"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return closed.select("center_id", *values, *PERIOD).union(opened)


def merge_delivery(spark: SparkSession, store_dir: str, centers: DataFrame, delivered: dt.date) -> DataFrame:
    """Merge a delivery into the stored history and return the new history. Deliveries must come in order of their dates."""
    history = read_center_history(spark, store_dir)
    if history is None:
        history = centers.where("false").selectExpr("*", "0 as version", "cast(null as date) as valid_from", "cast(null as date) as valid_to")
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and delivered < latest:
        raise ValueError(f"the history already holds a delivery of {latest}, later than {delivered}")
    attempt = new_attempt()
    write_part(with_delivery(history, centers, delivered), store_dir, TABLE, RUN, attempt)
    commit(spark, store_dir, [TABLE], RUN, attempt)
    return read_center_history(spark, store_dir)
