"""Round trips through TSV and text landing files, with odd rows made up for the test."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.operators import lines as L
from sylva.sources.tsv import read_tsv, same_rows, write_tsv
from sylva.sources.text import read_numbered_lines

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "title", "body"]])

# Made-up review-like text with the characters that break naive readers.
ODD_ROWS = [
    ("1", ' "unbalanced quote', "two  spaces and trailing  "),
    ("2", None, "<br />café \U0001F600 日本"),
    ("3", "", "'single' and \"double\""),
    ("4", "  lead", None),
    ("5", "a\rb", "ends with\r"),
]


def test_tsv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)
    write_tsv(df, scratch + "/tsv")
    back = read_tsv(spark, scratch + "/tsv", SCHEMA)
    expected = df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])
    assert sorted(back.collect()) == sorted(expected.collect())
    assert same_rows(back, expected)


def test_numbered_lines_keep_blank_and_cr(spark, scratch):
    import os

    os.makedirs(scratch + "/txt", exist_ok=True)
    # Made-up landing file: header, blank line, a line ending in a carriage return.
    with open(scratch + "/txt/a.tsv", "w", newline="") as f:
        f.write("marketplace\tx\n\nUS\t1\r\nUS\t2\n")
    with open(scratch + "/txt/b.tsv", "w", newline="") as f:
        f.write("only\n")
    lines = read_numbered_lines(spark, scratch + "/txt")
    got = sorted((r["file_path"].rsplit("/", 1)[1], r["line_no"], r["value"]) for r in lines.collect())
    assert got == [("a.tsv", 1, "marketplace\tx"), ("a.tsv", 2, ""), ("a.tsv", 3, "US\t1\r"), ("a.tsv", 4, "US\t2"), ("b.tsv", 1, "only")]


def test_line_parsing_and_report(spark):
    full = "\t".join(str(i) for i in range(15))
    rows = [("f", 1, "marketplace\tcustomer_id"), ("f", 2, ""), ("f", 3, "a\tb"), ("f", 4, full + "\textra"), ("f", 5, full + "\r"), ("f", 6, " marketplace")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    kept = [r["line_no"] for r in L.filter_header_lines(df).collect()]
    assert kept == [2, 3, 4, 5, 6]
    parsed = {r["line_no"]: r for r in L.parse_review_lines(df).collect()}
    assert parsed[2]["star_rating"] is None and parsed[4]["star_rating"] == "7" and parsed[5]["review_body"] == "13"
    report = L.malformed_line_report(df).first()
    assert (report["n_lines"], report["n_header"], report["n_blank"], report["n_short"], report["n_long"], report["n_crlf"]) == (6, 1, 1, 2, 1, 1)
