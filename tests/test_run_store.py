import os
from auditlens.sources import sinks


def test_tables_of_one_run_do_not_hide_each_other(spark, scratch):
    root = os.path.join(scratch, "history")
    # The second id reads as a number; it must still be found.
    for table, attempt in (("rules", sinks.new_attempt()), ("final", "12345678e0123456")):
        sinks.write_part(spark.range(3), root, table, "0042", attempt)
        sinks.commit(spark, root, [table], "0042", attempt)
    assert sinks.read_committed(spark, root, "rules").count() == 3
    assert {r["run_id"] for r in sinks.read_committed(spark, root, "final", "0042").collect()} == {"0042"}


def test_newest_commit_replaces_a_run_and_a_stop_does_not(spark, scratch):
    root = os.path.join(scratch, "history")
    assert sinks.read_committed(spark, root, "rules") is None
    for rows, committed in ((3, True), (5, True), (7, False)):
        attempt = sinks.new_attempt()
        sinks.write_part(spark.range(rows), root, "rules", "r1", attempt)
        if committed:
            sinks.commit(spark, root, ["rules"], "r1", attempt)
    assert sinks.read_committed(spark, root, "rules").count() == 5
