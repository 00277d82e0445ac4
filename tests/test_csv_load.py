"""Typed loads of CSV exports: what fits is unchanged, what doesn't is kept aside."""

import datetime as dt
import json
import os

from auditlens.sources import csv_load


def test_rows_that_do_not_fit_are_set_aside(spark, scratch):
    # Made-up exports with odd fields.
    files = {
        "complaint": 'complaint_id,exam_center_id,complaint_category,severity,complaint_date,investigation_status,logged_at\n'
                     '1,7," Noise, ""loud""\nand long ",high,2026-05-01,NA,2026-05-01 10:00:00.123456\n'
                     '2,,é,"",2026-02-30,,\n'
                     '3,x,a,b,never,,2026-05-01 10:00:00\n'
                     '4,1,short\n',
        "exam_score": 'score_id,candidate_id,physics_score,chemistry_score,biology_score,response_time_variance,changed_answer_correct_rate,question_paper_set_id\n'
                      '1,2,n/a,1,2,3,4,5\n2,2,1.5,,,1e-3,0,11\n',
        "room": "room_id,exam_center_id,room_number,capacity,cctv_covered\n1,1,A1,30,True\n2,1,A2,,\n3,1,A3,3.5,yes\n",
    }
    os.makedirs(f"{scratch}/in")
    for table, text in files.items():
        with open(f"{scratch}/in/{table}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    report = csv_load.load_csv_exports(spark, f"{scratch}/in", f"{scratch}/out", list(files))
    assert {tuple(r) for r in report.collect()} == {("complaint", 4, 1, 3, 0), ("exam_score", 2, 1, 1, 2), ("room", 3, 2, 1, 2)}

    loaded = spark.read.parquet(f"{scratch}/out/complaint.parquet").collect()
    assert [tuple(r) for r in loaded] == [
        (1, 7, ' Noise, "loud"\nand long ', "high", dt.date(2026, 5, 1), "NA", dt.datetime(2026, 5, 1, 10, 0, 0, 123456))]
    rejected = spark.read.parquet(f"{scratch}/out/{csv_load.REJECTED}").collect()
    assert {(r["table_name"], r["column_name"], r["text"].strip()) for r in rejected} == {
        ("complaint", "complaint_date", "2026-02-30"), ("complaint", "exam_center_id", "x"), ("complaint", "complaint_date", "never"),
        ("complaint", None, "4,1,short"), ("exam_score", "physics_score", "n/a"), ("room", "capacity", "3.5"), ("room", "cctv_covered", "yes")}
    assert json.loads(next(r["fields"] for r in rejected if r["text"] == "2026-02-30")) == {"complaint_id": "2", "complaint_category": "é", "complaint_date": "2026-02-30"}
    assert csv_load.rejections_by_column(spark, f"{scratch}/out").where("column_name = 'complaint_date'").first()["n"] == 2
