"""Streams resume from their checkpoints without losing or repeating rows."""

import datetime as dt
from collections import Counter

from sylva.sources.tables import LINE_SCHEMA, REVIEW_SCHEMA
from sylva.streaming import reviews as S


def _review(i, votes, total, day, body="a b c d e f"):
    # A made-up landed review row; only the modelling fields matter here.
    return ("US", "1", f"R{i}", "B0X", "1", "t", "Toys", "5", votes, total, "N", "Y", "h", body, "2015-01-01", "f.tsv", dt.datetime(2015, 10, day))


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_class_counts_survive_restart(spark, scratch):
    land, ckpt, out = scratch + "/land", scratch + "/ckpt", scratch + "/out"
    _land(spark, land, "b1", [_review(1, "3", "4", 1), _review(2, "0", "4", 1)])
    S.stream_class_counts(spark, land + "/*", ckpt, out)
    _land(spark, land, "b2", [_review(3, "4", "4", 2), _review(3, "4", "4", 2)])
    result = {r["target"]: (r["n_rows"], r["n_total"]) for r in S.stream_class_counts(spark, land + "/*", ckpt, out).collect()}
    assert result == {True: (3, 4), False: (1, 4)}


def test_late_rows_leave_published_days_alone(spark, scratch):
    land, ckpt, out = scratch + "/land", scratch + "/ckpt", scratch + "/out"

    def counts():
        found = S.stream_daily_class_counts(spark, land + "/*", ckpt, out).collect()
        return {(r["export_day"].day, r["target"]): (r["n_rows"], r["n_late"]) for r in found}

    _land(spark, land, "b1", [_review(1, "3", "4", 1), _review(2, "0", "4", 1), _review(3, "4", "4", 5), _review(3, "4", "4", 5)])
    first = {(1, True): (1, 0), (1, False): (1, 0), (5, True): (2, 0)}
    assert counts() == first
    _land(spark, land, "b2", [_review(4, "4", "4", 18), _review(5, "4", "4", 1)])  # closes day 1 after this batch
    assert counts() == first | {(1, True): (2, 0), (18, True): (1, 0)}
    _land(spark, land, "b3", [_review(6, "4", "4", 1), _review(7, "4", "4", 5), _review(8, "0", "4", 4)])
    last = first | {(1, True): (2, 1), (18, True): (1, 0), (5, True): (3, 0), (4, False): (1, 0)}
    assert counts() == last
    assert counts() == last  # nothing new arrived


def test_daily_counts_lose_no_row(spark, sf001):
    from sylva.jobs import reviews as R
    from sylva.jobs.streams import stream_daily_class_counts

    got = {(r["export_day"], r["target"]): r["n_rows"] + r["n_late"] for r in stream_daily_class_counts(spark, sf001).collect()}
    rows = R.featurize_reviews(spark, sf001).select("exported_at", "target").collect()
    assert got == Counter((r["exported_at"].astimezone(dt.timezone.utc).date(), r["target"]) for r in rows)


def test_ingest_keeps_latest_version(spark, scratch):
    land, ckpt, out = scratch + "/land", scratch + "/ckpt", scratch + "/out"
    _land(spark, land, "b1", [_review(1, "1", "1", 5), _review(2, "0", "0", 1)])
    S.stream_ingest_reviews(spark, land + "/*", ckpt, out)
    # A late, older export of R1 and a newer export of R2 arrive after a restart.
    _land(spark, land, "b2", [_review(1, "0", "9", 2), _review(2, "8", "8", 3)])
    got = {r["review_id"]: r["target"] for r in S.stream_ingest_reviews(spark, land + "/*", ckpt, out).collect()}
    assert got == {"R1": True, "R2": True}


def test_encoded_lines_written_once(spark, scratch):
    land, ckpt, out = scratch + "/land", scratch + "/ckpt", scratch + "/out"
    full = "\t".join(["US", "1", "R1", "B", "1", "t", "c", "4", "9", "9", "Y", "N", "h", "body text", "d"])
    lines = spark.createDataFrame([("f1", 1, "marketplace\tx"), ("f1", 2, full)], LINE_SCHEMA)
    lines.coalesce(1).write.parquet(land + "/a")
    S.stream_encode_review_lines(spark, land + "/*", ckpt, out)
    spark.createDataFrame([("f2", 1, full)], LINE_SCHEMA).coalesce(1).write.parquet(land + "/b")
    S.stream_encode_review_lines(spark, land + "/*", ckpt, out)
    got = sorted((r["file_name"], r["line_no"], r["star_rating"], r["helpful_votes"], r["vine"], r["review_body"]) for r in spark.read.parquet(out).collect())
    assert got == [("f1", 2, 4, "Yes", "Yes", "Medium"), ("f2", 1, 4, "Yes", "Yes", "Medium")]


def test_stream_gain_equals_batch_gain(spark, sf001, scratch):
    from sylva.jobs import reviews as R
    from sylva.sources.tables import table_path

    src = S.as_stream_path(table_path(sf001, "product_reviews"))
    streamed = {r["attribute"]: r["gain"] for r in S.stream_information_gain(spark, src, scratch + "/c", scratch + "/o").collect()}
    batch = {r["attribute"]: r["gain"] for r in R.information_gain(spark, sf001).collect()}
    assert streamed.keys() == batch.keys()
    assert all(abs(streamed[k] - batch[k]) < 1e-12 for k in batch)
