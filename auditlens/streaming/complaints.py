"""Continuous complaint intake and daily counts with Structured Streaming.

Complaints arrive as Parquet files in a landing folder. Each micro-batch
(``foreachBatch``) turns the new rows into complaint-fact rows, drops
repeats inside the batch, and drops complaint ids already stored by
earlier batches: the stored fact itself is the de-duplication state, so no
streaming state grows with the number of complaints. The batch's new rows
and its per-date count deltas are written to partitions named by the batch
id with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it. The stream's offsets live in its checkpoint
folder, so a restarted stream resumes after the last committed batch.

Late complaints need no watermark: a complaint logged weeks after its date
adds one to that date's delta in whatever batch it arrives.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import date_from_key, date_key, normalise_label
from ..sources.schemas import RAW_SCHEMAS

FACT_COLUMNS = ("complaint_id", "center_id", "date_key", "category", "severity", "investigation_status", "logged_at")


def complaint_fact_rows(complaints: DataFrame) -> DataFrame:
    """Raw complaint rows as complaint-fact rows (category trimmed and lower-cased)."""
    return complaints.select(
        F.col("complaint_id").cast("bigint").alias("complaint_id"),
        F.col("exam_center_id").cast("bigint").alias("center_id"),
        date_key("complaint_date").alias("date_key"),
        normalise_label("complaint_category").alias("category"),
        F.col("severity"), F.col("investigation_status"),
        F.col("logged_at").cast("timestamp_ntz").alias("logged_at"))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class ComplaintIntake:
    """The ``foreachBatch`` sink: fact rows and daily-count deltas per batch."""

    def __init__(self, fact_dir: str, counts_dir: str):
        self.fact_dir = fact_dir
        self.counts_dir = counts_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = complaint_fact_rows(batch).dropDuplicates(["complaint_id"])
        stored = _stored(spark, self.fact_dir)
        if stored is not None:
            earlier = stored.where(F.col("batch_id") < F.lit(batch_id)).select("complaint_id")
            rows = rows.join(earlier, "complaint_id", "left_anti")
        rows = rows.select(*FACT_COLUMNS).cache()
        rows.write.mode("overwrite").parquet(os.path.join(self.fact_dir, f"batch_id={batch_id}"))
        deltas = (rows.where(F.col("date_key").isNotNull()).groupBy("date_key")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("n")))
        deltas.write.mode("overwrite").parquet(os.path.join(self.counts_dir, f"batch_id={batch_id}"))
        rows.unpersist()


def start_complaint_intake(spark: SparkSession, landing_dir: str, fact_dir: str, counts_dir: str,
                           checkpoint_dir: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Start the intake stream over ``landing_dir``.

    ``available_now`` processes what has landed and stops (a scheduled
    catch-up run); otherwise the stream keeps polling. Files are taken in
    arrival order, ``files_per_batch`` at a time, which bounds each batch.
    """
    schema = RAW_SCHEMAS["complaint"]
    source = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    writer = (source.writeStream.foreachBatch(ComplaintIntake(fact_dir, counts_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_complaint_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The complaint fact written so far, one row per complaint id."""
    stored = _stored(spark, fact_dir)
    if stored is None:
        return spark.createDataFrame([], "complaint_id bigint, center_id bigint, date_key int, category string, "
                                         "severity string, investigation_status string, logged_at timestamp_ntz")
    return stored.select(*FACT_COLUMNS)


def read_daily_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current distinct complaints per complaint date: the sum of the batch deltas."""
    stored = _stored(spark, counts_dir)
    if stored is None:
        return spark.createDataFrame([], "ds date, y bigint")
    return (stored.groupBy("date_key").agg(F.sum("n").cast("bigint").alias("y"))
            .select(date_from_key("date_key").alias("ds"), "y"))
