"""Quartiles of weighted lengths equal those of the rows they stand for."""

import random

from sylva.operators.quality import exact_quartiles, weighted_quartiles


def test_equal_to_expanded_rows(spark):
    rng = random.Random(9)
    for size in (1, 3, 40):
        rows = [(rng.randint(1, 30), rng.randint(1, 9)) for _ in range(size)]
        weighted = weighted_quartiles(spark.createDataFrame(rows, "w int, n_rows long"))
        expanded = exact_quartiles(spark.createDataFrame([(w,) for w, n in rows for _ in range(n)], "w int"))
        assert weighted.schema == expanded.schema or weighted.dtypes == expanded.dtypes
        assert weighted.first() == expanded.first()
    huge = spark.createDataFrame([(5, 10**12), (7, 10**12 + 1)], "w int, n_rows long")
    assert tuple(weighted_quartiles(huge).first())[1:] == (5, 7, 7)
