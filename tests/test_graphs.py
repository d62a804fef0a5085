import random

from pyspark.sql.functions import least, lit

from crewledger.functions.graphs import connected_components
from crewledger.functions.salting import (
    NUM_SALTS,
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
)


def test_connected_components_labels_long_chain_and_large_star_by_min_id(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *map(sorted, zip(chain, chain[1:])),
        *((leaf, 5000) for leaf in range(1000, 3000)),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges * 2, "low long, high long")
    )

    expected = [(-100, node) for node in range(-99, 100)]
    expected += [(1000, node) for node in [*range(1001, 3000), 5000]]
    assert sorted(components_df.collect()) == expected


def test_salt_mask_replicates_aggregate_only_for_observed_salts(spark):
    key = least("id", lit(10))
    salted_df = spark.range(3000).select(
        key.alias("key"), compute_salt("id").alias("salt")
    )

    masks_df = salted_df.groupBy("key").agg(aggregate_salt_mask("salt").alias("salts"))

    pairs = masks_df.select("key", explode_salt_mask("salts")).collect()
    assert (
        sorted(pairs) == sorted(set(salted_df.collect()))
        and len(pairs) == 10 + NUM_SALTS
    )
