"""Connected components of link tables too large for one machine.

Alternating star steps: every node is linked to the smallest node of its
neighbourhood, first among its larger and then among its smaller neighbours.
Long chains halve with every round, so the number of rounds grows with the
logarithm of a component's size, and a node with many links never needs them
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component).

    ``links`` holds pairs (a, b) in any order; repeated pairs and links of a
    node to itself do no harm.  Nodes without a link to another have no row.
    """
    stars = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours take the smallest neighbour.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # The node and its smaller neighbours take the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a != b")
        stars = saved(small.distinct(), "links")
