"""Complaint intake stream: repeats across batches, late rows, replay and restart."""

import datetime as dt
import os

from auditlens.sources.schemas import RAW_SCHEMAS
from auditlens.streaming import complaints


def _rows():
    day = dt.date(2026, 5, 1)
    base = dt.datetime(2026, 5, 1, 9, 0, 0)
    rows = []
    for i in range(1, 13):
        rows.append((i, 10 + i % 3, " Staff_Misconduct " if i % 2 else "identity_mismatch", "high",
                     day + dt.timedelta(days=i % 4), "open", base + dt.timedelta(hours=i)))
    # a complaint logged 40 days after its date
    rows.append((50, 11, "noise", "low", day, "open", base + dt.timedelta(days=40)))
    return rows


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["complaint"]).coalesce(1).write.parquet(os.path.join(landing, name))


def test_intake_dedupes_across_batches_and_restarts(spark, scratch):
    rows = _rows()
    landing = os.path.join(scratch, "landing")
    fact, counts, ckpt = (os.path.join(scratch, n) for n in ("fact", "counts", "ckpt"))
    _land(spark, landing, "a", rows[:6] + rows[:2])  # exact repeats inside one batch
    complaints.start_complaint_intake(spark, landing, fact, counts, ckpt).awaitTermination()
    _land(spark, landing, "b", rows[4:])  # repeats of earlier batches, and the late row
    _land(spark, landing, "c", rows[:3])
    complaints.start_complaint_intake(spark, landing, fact, counts, ckpt).awaitTermination()

    got = complaints.read_complaint_fact(spark, fact).collect()
    assert sorted(r.complaint_id for r in got) == sorted(r[0] for r in rows)
    cats = {r.complaint_id: r.category for r in got}
    assert cats[1] == "staff_misconduct" and cats[2] == "identity_mismatch"
    want = {}
    for r in rows:
        want[r[4]] = want.get(r[4], 0) + 1
    assert {r.ds: r.y for r in complaints.read_daily_counts(spark, counts).collect()} == want


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    rows = _rows()
    sink = complaints.ComplaintIntake(os.path.join(scratch, "fact"), os.path.join(scratch, "counts"))
    first = spark.createDataFrame(rows[:5], RAW_SCHEMAS["complaint"])
    second = spark.createDataFrame(rows[3:], RAW_SCHEMAS["complaint"])
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # the same batch again, as after a failure before its commit
    got = complaints.read_complaint_fact(spark, sink.fact_dir).collect()
    assert sorted(r.complaint_id for r in got) == sorted(r[0] for r in rows)
    total = sum(r.y for r in complaints.read_daily_counts(spark, sink.counts_dir).collect())
    assert total == len(rows)
