"""What counts as absent in a shared folder, and what is an error."""

import pytest

from sylva.sources.storage import committed, exists


def test_absent_and_unreachable_folders(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/done")
    assert exists(spark, scratch) and committed(spark, f"{scratch}/done/")
    assert not exists(spark, f"{scratch}/nothing") and not committed(spark, scratch)
    with pytest.raises(Exception, match="nosuchstore"):
        exists(spark, "nosuchstore://bucket/folder")
