import pytest
from pyspark.sql import functions as F

from forumlex.llm.sampling import sample_bottom_k


@pytest.mark.parametrize("rows", [0, 5, 50_000])
def test_bottom_k_sample_matches_full_sort(spark, rows):
    df, sort_key = spark.range(rows), F.xxhash64("id")
    assert sample_bottom_k(df, sort_key, 20).collect() == df.orderBy(sort_key).take(20)
