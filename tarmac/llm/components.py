"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("least"))
    smallest = smallest.select("src", F.least("src", "least").alias("least"))
    moved = links.join(smallest, "src")
    if larger_only:
        return moved.where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    own = smallest.select("src", F.col("least").alias("dst"))
    return moved.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    Alternating star contraction: nodes hand their larger, then their smaller
    neighbours to the smallest one they know, until every component is a star. Each
    round is a few joins and its links go to the shared folder; the driver sees only
    two sums a round.
    """
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src <> dst")
    links = stored(links.distinct(), "links")
    before = None
    while True:
        check = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if check == before or not check[0]:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(
                links.select("dst", "dst").distinct()
            )
        before = check
        both = links.union(links.select("dst", "src"))
        links = _to_smallest(both, larger_only=True).where("src <> dst").distinct()
        links = stored(_to_smallest(links, larger_only=False).where("src <> dst").distinct(), "links")
