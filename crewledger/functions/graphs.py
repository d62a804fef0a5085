"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from crewledger.functions.salting import (
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
)
from crewledger.sources.versions import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(low, high)``, with ``low < high``, to one star graph per component.

    Returns one row per vertex, excluding each component's minimum: ``high`` is the vertex id and
    ``low`` is the minimum id in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each iteration reconnects
    edges to the minimum neighbour. The iteration count grows with the logarithm of the component
    size rather than its diameter, and joins are salted to handle skew from high-degree vertices.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    while True:
        edges = edges.select("low", "high").distinct().checkpoint()

        # In a star graph, every vertex with a lower neighbour has degree 1.
        unconverged = (
            edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
            .groupBy("id")
            .agg(F.max("is_high").alias("is_high"), count("*").alias("links"))
            .filter((col("is_high") == 1) & (col("links") > 1))
        )
        if unconverged.isEmpty():
            return edges

        edges = edges.withColumn("salt", compute_salt("high"))
        endpoints = edges.select(col("high").alias("id"), "low").unionByName(
            edges.select(col("low").alias("id"), "salt"), allowMissingColumns=True
        )
        min_neighbours = (
            endpoints.groupBy("id")
            .agg(
                F.min("low").alias("lowest"), aggregate_salt_mask("salt").alias("salts")
            )
            .filter(col("lowest").isNotNull())
            .select(
                col("id").alias("low"),
                "lowest",
                explode_salt_mask("salts").alias("salt"),
            )
        )
        large_stars = (
            edges.join(min_neighbours, ["low", "salt"], "left")
            .select(coalesce("lowest", "low").alias("low"), "high")
            .withColumn("salt", compute_salt("low"))
        )

        min_neighbours = (
            large_stars.groupBy("high")
            .agg(
                F.min("low").alias("lowest"), aggregate_salt_mask("salt").alias("salts")
            )
            .select("high", "lowest", explode_salt_mask("salts").alias("salt"))
        )
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = large_stars.join(min_neighbours, ["high", "salt"]).select(
            col("lowest").alias("low"), new_high.alias("high")
        )
