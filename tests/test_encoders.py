"""Edge cases of every column encoder, on small rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from sylva.functions import encoders as E


def words(n):
    return " ".join(["w"] * n)


def chars(n):
    return "x" * n


CASES = [
    (lambda: E.label_helpful_ratio("a", "b"), ["3", "4"], True),
    (lambda: E.label_helpful_ratio("a", "b"), ["74", "100"], False),
    (lambda: E.label_helpful_ratio("a", "b"), ["0", "0"], False),
    (lambda: E.label_helpful_ratio("a", "b"), ["3", "0"], False),
    (lambda: E.label_helpful_ratio("a", "b"), [None, "4"], False),
    (lambda: E.label_helpful_ratio("a", "b"), ["3", "n/a"], False),
    (lambda: E.label_helpful_ratio("a", "b"), ["1,230", "2000"], False),
    (lambda: E.label_helpful_ratio("a", "b"), ["5", "4"], True),
    (lambda: E.label_helpful_ratio("a", "b"), [" 3 ", "4.0"], True),
    (lambda: E.clean_star_rating("a"), ["5"], 5),
    (lambda: E.clean_star_rating("a"), ["4.5"], 4),
    (lambda: E.clean_star_rating("a"), ["7"], 7),
    (lambda: E.clean_star_rating("a"), ["-1"], 0),
    (lambda: E.clean_star_rating("a"), ["n/a"], 0),
    (lambda: E.clean_star_rating("a"), [None], 0),
    (lambda: E.clean_star_rating("a"), [" 5"], 0),
    (lambda: E.clean_star_rating("a"), [""], 0),
    (lambda: E.clean_star_rating("a"), ["99999999999"], 0),
    (lambda: E.flag_helpful_votes("a"), ["2"], False),
    (lambda: E.flag_helpful_votes("a"), ["2.5"], False),
    (lambda: E.flag_helpful_votes("a"), ["3"], True),
    (lambda: E.flag_helpful_votes("a"), ["3.0"], True),
    (lambda: E.flag_helpful_votes("a"), [None], False),
    (lambda: E.flag_helpful_votes("a"), ["n/a"], False),
    (lambda: E.flag_yes("a"), ["Y"], True),
    (lambda: E.flag_yes("a"), ["y"], False),
    (lambda: E.flag_yes("a"), [" Y"], False),
    (lambda: E.flag_yes("a"), [None], False),
    (lambda: E.bucket_word_count("a"), [words(4)], "Short"),
    (lambda: E.bucket_word_count("a"), [words(5)], "Medium"),
    (lambda: E.bucket_word_count("a"), [words(99)], "Medium"),
    (lambda: E.bucket_word_count("a"), [words(100)], "Long"),
    (lambda: E.bucket_word_count("a"), ["a b c d "], "Medium"),
    (lambda: E.bucket_word_count("a"), ["a  b c"], "Short"),
    (lambda: E.bucket_word_count("a"), ["a\tb\tc\td\te\tf"], "Short"),
    (lambda: E.bucket_word_count("a"), [""], "Short"),
    (lambda: E.bucket_word_count("a"), [None], "Short"),
    (lambda: E.encode_rating("a"), ["3"], 3),
    (lambda: E.encode_rating("a"), ["-1"], -1),
    (lambda: E.encode_rating("a"), ["4.5"], None),
    (lambda: E.encode_rating("a"), [""], None),
    (lambda: E.encode_rating("a"), [" 5"], None),
    (lambda: E.encode_rating("a"), [None], None),
    (lambda: E.encode_helpful("a"), ["4"], "No"),
    (lambda: E.encode_helpful("a"), ["5"], "Yes"),
    (lambda: E.encode_helpful("a"), ["n/a"], None),
    (lambda: E.encode_helpful("a"), ["3.0"], None),
    (lambda: E.encode_yes_no("a"), ["Y"], "Yes"),
    (lambda: E.encode_yes_no("a"), ["N"], "No"),
    (lambda: E.encode_yes_no("a"), [None], "No"),
    (lambda: E.bucket_char_length("a"), [chars(3)], "Short"),
    (lambda: E.bucket_char_length("a"), [chars(4)], "Medium"),
    (lambda: E.bucket_char_length("a"), [chars(100)], "Medium"),
    (lambda: E.bucket_char_length("a"), [chars(101)], "Long"),
    (lambda: E.bucket_char_length("a"), ["\U0001F600\U0001F600\U0001F600"], "Short"),
    (lambda: E.bucket_char_length("a"), [None], "Short"),
]


def test_encoder_cases(spark):
    rows = [(i, *(args + [None] * (2 - len(args)))) for i, (_, args, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    got = {}
    for i, (make, _, _) in enumerate(CASES):
        got[i] = df.where(F.col("i") == i).select(make().alias("out")).first()["out"]
    bad = [(i, CASES[i][1], CASES[i][2], got[i]) for i in range(len(CASES)) if got[i] != CASES[i][2]]
    assert not bad, bad


@pytest.mark.parametrize("body,expected", [(None, None), ("", 1), ("a b c d ", 5), ("a  b", 3)])
def test_word_count(spark, body, expected):
    df = spark.createDataFrame([(body,)], "a string")
    assert df.select(E.word_count("a")).first()[0] == expected


def test_line_breaks_and_special_floats_are_junk(spark):
    values = ["5\n", "5\r", "NaN", "Infinity", "3d", "5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(E.clean_star_rating("v"), E.encode_rating("v"), E.flag_helpful_votes("v"), E.label_helpful_ratio("v", F.lit("4"))).collect()
    assert [tuple(r) for r in got[2:5]] == [(0, None, False, False)] * 3
    # Only the ratio ignores white space around a number.
    assert [tuple(r) for r in got[:2]] == [(0, None, False, True)] * 2
    assert tuple(got[5]) == (5, 5, True, True)
