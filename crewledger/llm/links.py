"""Build duplicate clusters from similar pairs without materialising the pairs.

A group of n near duplicates has O(n^2) links. Each task therefore keeps only a link count per row
and a spanning forest, and Spark merges these partial results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from crewledger.functions.graphs import connected_components
from crewledger.functions.salting import explode_salt_mask

LINK_STATS_SCHEMA = "id long, n_links long, root long"


class LinkAggregator:
    """Tracks link counts and union-find roots for a task's rows (columns ``id`` and ``copies``)."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.n_links = np.zeros(len(rows), np.int64)
        self.root = np.arange(len(rows))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link each pair of row indices ``(left[i], right[i])``. No pair may be added twice."""
        np.add.at(self.n_links, left, self.copies[right])
        np.add.at(self.n_links, right, self.copies[left])
        while (unmerged := self.root[left] != self.root[right]).any():
            left = self.root[left[unmerged]]
            right = self.root[right[unmerged]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def table(self) -> pa.Table:
        """Return a ``LINK_STATS_SCHEMA`` table of the rows that have at least one link."""
        link_stats = pa.table(
            {"id": self.ids, "n_links": self.n_links, "root": self.ids[self.root]}
        )
        return link_stats.filter(self.n_links > 0)


def assign_duplicate_clusters(
    rows: DataFrame, canonical: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Return each row's link count and ``lowest``, the minimum id in its connected component.

    ``rows`` has an ``id``, a ``salt`` and a ``content`` key, which is shared by exact duplicates
    and null for rows excluded from matching. ``canonical`` has one row per content key, with its
    minimum ``id``, its number of ``copies`` and their ``salts``. ``link_stats`` holds the per-task
    link counts and roots of the canonical rows.
    """
    link_stats = link_stats.checkpoint()
    components = connected_components(
        link_stats.filter(col("id") != col("root")).select(
            least("id", "root").alias("low"), greatest("id", "root").alias("high")
        )
    )
    link_counts = link_stats.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    clusters = (
        canonical.join(link_counts, "id", "left")
        .join(components, col("id") == col("high"), "left")
        .select(
            "content",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("low", "id").alias("lowest"),
            explode_salt_mask("salts").alias("salt"),
        )
    )
    clustered_rows = rows.join(clusters, ["content", "salt"]).select(
        "id", "n_links", "lowest"
    )
    null_key_rows = rows.filter(col("content").isNull()).select(
        "id", lit(0).alias("n_links"), col("id").alias("lowest")
    )
    return clustered_rows.unionByName(null_key_rows)
