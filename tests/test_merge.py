"""Current-version merges: late rows, repeated batches and batch boundaries."""

import datetime as dt
import os

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from sylva.operators.merge import compact_log, merge_latest, read_current

SCHEMA = StructType([StructField("review_id", StringType()), StructField("votes", StringType()), StructField("exported_at", TimestampType())])


def _ts(day):
    return dt.datetime(2015, 10, day)


def test_late_rows_never_win_and_reruns_change_nothing(spark, scratch):
    table = scratch + "/current"
    first = spark.createDataFrame([("r1", "1", _ts(2)), ("r2", "5", _ts(3))], SCHEMA)
    late = spark.createDataFrame([("r1", "0", _ts(1)), ("r3", "7", _ts(4)), ("r2", "9", _ts(5))], SCHEMA)
    merge_latest(table, first)
    merge_latest(table, late)
    merge_latest(table, late)
    got = sorted(tuple(r) for r in read_current(spark, table, SCHEMA).select("review_id", "votes").collect())
    assert got == [("r1", "1"), ("r2", "9"), ("r3", "7")]


def test_result_ignores_batch_boundaries(spark, scratch):
    rows = [(f"r{i % 7}", str(i), _ts(1 + (i * 5) % 20)) for i in range(40)]
    one = scratch + "/one"
    merge_latest(one, spark.createDataFrame(rows, SCHEMA))
    many = scratch + "/many"
    for k in range(0, 40, 9):
        merge_latest(many, spark.createDataFrame(rows[k:k + 9], SCHEMA))
    a = sorted(tuple(r) for r in read_current(spark, one, SCHEMA).collect())
    b = sorted(tuple(r) for r in read_current(spark, many, SCHEMA).collect())
    assert a == b and len(a) == 7


def test_empty_and_cut_off_batches(spark, scratch):
    table = scratch + "/log"
    os.makedirs(f"{table}/merge_batch=b-first/_temporary/0")  # what a killed write leaves
    empty = spark.createDataFrame([], SCHEMA)
    merge_latest(table, empty, "empty")
    assert read_current(spark, table, SCHEMA).count() == 0
    merge_latest(table, spark.createDataFrame([("r1", "1", _ts(2))], SCHEMA), "first")
    merge_latest(table, empty, "later")
    assert [r["votes"] for r in read_current(spark, table, SCHEMA).collect()] == ["1"]


def test_new_batches_leave_files_alone_and_compaction_keeps_the_result(spark, scratch):
    table = scratch + "/log"
    merge_latest(table, spark.createDataFrame([("r1", "1", _ts(2)), ("r2", "2", _ts(2))], SCHEMA), "one")
    before = {f: os.stat(f"{table}/merge_batch=b-one/{f}").st_mtime_ns for f in os.listdir(f"{table}/merge_batch=b-one")}
    merge_latest(table, spark.createDataFrame([("r1", "5", _ts(3))], SCHEMA), "two")
    assert before == {f: os.stat(f"{table}/merge_batch=b-one/{f}").st_mtime_ns for f in os.listdir(f"{table}/merge_batch=b-one")}
    compact_log(spark, table, SCHEMA, scratch + "/new")
    for log in (table, scratch + "/new"):
        assert sorted(r["votes"] for r in read_current(spark, log, SCHEMA).collect()) == ["2", "5"]
