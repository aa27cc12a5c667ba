"""Quarantine and command line on rows made up for the tests."""

from sylva import cli
from sylva.jobs.landing import ingest_reviews
from sylva.sources.tables import REVIEW_FILE_COLUMNS, REVIEW_SCHEMA


def record(**fields):
    return "\t".join(fields.get(c, "") for c in REVIEW_FILE_COLUMNS)


def test_quarantine_names_the_failing_fields(spark, scratch):
    counts = [("5", "1", "2"), ("5\n", "1", "2"), ("", "x", None), (None, "-1", "99999999999999999999")]
    rows = [{"review_id": str(i), "star_rating": s, "helpful_votes": h, "total_votes": t} for i, (s, h, t) in enumerate(counts)]
    found = ingest_reviews(spark, spark.createDataFrame(rows, REVIEW_SCHEMA), scratch)
    failed = {r["review_id"]: r["failed_fields"] for r in found.quarantined.collect()}
    assert failed == {"1": ["star_rating"], "2": ["star_rating", "helpful_votes"], "3": ["total_votes"]}
    assert [r["review_id"] for r in found.kept.collect()] == ["0"]
    assert tuple(spark.read.parquet(f"{scratch}/report").first()) == (found.n_kept, found.n_quarantined) == (1, 3)


def test_command_line_trains_from_landing_files(spark, sf001, scratch):
    header = "\t".join(REVIEW_FILE_COLUMNS)
    lines = [header, "", " \t\r", header]
    lines += [record(review_id=f"r{i}", helpful_votes=str(i % 7), total_votes="6", vine="Y", review_body="a\rb") for i in range(200)]
    spark.createDataFrame([(line,) for line in lines], "value string").write.option("lineSep", "\n").text(f"{scratch}/files")
    cli.main(["train-review-tree", "--input", sf001, "--landing", f"{scratch}/files", "--output", f"{scratch}/tree"])
    root = spark.read.parquet(f"{scratch}/tree/nodes").where("path = ''").first()
    assert 150 < root["n_rows"] < 200 and root["split_attribute"] == "helpful_votes"
