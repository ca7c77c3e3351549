"""Tests that the Bloom filter has no false negatives and respects its size limit."""

import pytest

from tests.llm.support import uses_python_udf
from tractlens.llm.bloom import bloom_prefilter


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr(
        "id", "struct(string(id % 7) AS file, id AS row) AS key"
    )


def passing(df, keys_df, **options) -> set[int]:
    return {row.id for row in bloom_prefilter(df, keys_df, "key", **options).collect()}


def test_false_positive_rate_is_low_at_six_keys_per_word(rows):
    expected_ids = set(range(0, 20_000, 10))
    matched_ids = passing(
        rows, rows.filter("id % 10 = 0"), words=len(expected_ids) // 6
    )
    assert expected_ids <= matched_ids
    assert len(matched_ids - expected_ids) < 0.03 * 20_000


def test_saturated_filter_matches_all_rows_and_empty_filter_matches_none(rows):
    assert len(passing(rows, rows.filter("id % 10 = 0"), words=1)) == 20_000
    assert passing(rows, rows.filter("false")) == set()


def test_preserves_partitioning_and_avoids_python_udfs(rows):
    input_df = rows.selectExpr("*", "spark_partition_id() AS before")
    filtered_df = bloom_prefilter(input_df, rows, "key")
    assert not uses_python_udf(filtered_df)
    assert filtered_df.filter("before = spark_partition_id()").count() == 20_000
