"""Connected components of a link table, found by Spark joins.

Each round first links all larger neighbours of a node to its smallest neighbour, then all
smaller ones. After a few rounds every component is a star around its smallest node. Each
round is written to the checkpoint folder, which keeps lineage short; with both sides of
the first join written, Spark can also split the many links of one node between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.text import saved


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: node, root.

    ``links`` has two columns of comparable node ids; direction, repeats and links of a node
    to itself don't matter. A root isn't listed itself. An empty table gives an empty table.
    """
    a, b = links.columns
    stars = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
    )
    seen = None
    while True:
        state = stars.agg(
            F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
        ).first()
        if state == seen or state[0] == 0:
            return stars.select("node", F.col("low").alias("root"))
        seen = state

        both_ways = F.array(
            F.struct(F.col("node").alias("u"), F.col("low").alias("v")),
            F.struct(F.col("low").alias("u"), F.col("node").alias("v")),
        )
        around = stars.select(F.inline(both_ways))
        smallest = saved(
            around.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low"))
        )
        hooked = around.where("v > u").join(smallest, "u").select(F.col("v").alias("node"), "low").distinct()
        lowest = hooked.groupBy("node").agg(F.min("low").alias("root"))
        stars = saved(
            hooked.join(lowest, "node")
            .select(F.explode(F.array("node", "low")).alias("node"), F.col("root").alias("low"))
            .where("node > low")
            .distinct()
        )
