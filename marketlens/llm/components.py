"""Connected components of a link table, by alternating star steps.

Every step replaces links by links to smaller neighbours until each component
is a star around its smallest node. Hot nodes cost no single task: minimums
are combined before the shuffle, and the joins are ones that adaptive
execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def _relink(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise
    only the smaller neighbours count, and they move with the node itself.
    """
    if both_ways:
        around = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        around = links
    lowest = around.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = around.join(lowest, "node")
    if both_ways:
        centre = F.least("node", "lowest")
        moved = joined.where("other > node").select(F.col("other").alias("node"), centre.alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("lowest").alias("other")).unionByName(
            lowest.select("node", F.col("lowest").alias("other"))
        )
    return moved.where("node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of a table of links (node, other).

    Returns (node, root): every node that has a link to another node, with the
    smallest node it can reach. Nulls, self links and repeated links add nothing.
    """
    current = stored(
        links.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        seen = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        current = stored(_relink(_relink(current, True), False), "links")
    roots = current.select("node", F.col("other").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
