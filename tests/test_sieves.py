"""Bloom filter tests: false positives are allowed, but false negatives are not."""

import pytest
from pyspark.sql.functions import col, when

from crewledger.functions import sieves


@pytest.mark.parametrize("word_bits, most_passed", [(20, 1_050), (2, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most_passed
):
    monkeypatch.setattr(sieves, "WORD_BITS", word_bits)
    keys_df = spark.range(0, 10_000, 10).select(col("id").cast("int"))

    candidate_ids = [
        row.id
        for row in sieves.apply_bloom_filter(spark.range(10_000), keys_df).collect()
    ]

    assert {*range(0, 10_000, 10)} <= {*candidate_ids}
    assert len({*candidate_ids}) == len(candidate_ids) <= most_passed


def test_bloom_filter_split_is_disjoint_and_complete(spark):
    df = spark.range(100).withColumn("job", when(col("id") > 9, col("id") % 50))
    splits = sieves.split_by_bloom_filter(
        df, spark.range(3), spark.range(20, 21).toDF("job"), df.limit(0)
    )

    matched_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )

    assert sorted(matched_ids) == [0, 1, 2, 20, 70]
    assert sorted(matched_ids + unmatched_ids) == [*range(100)]
