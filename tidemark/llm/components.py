"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``; a component is named by its smallest id.

    Every node repeatedly takes the smallest name among its neighbours and then
    the name of the node it is named after, which halves long chains.  Each
    round is written to the shared checkpoint folder.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    names = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "components")
    while True:
        near = both.join(names.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("nearest"))
        lower = names.join(near, "id").select("id", "component", F.least("component", "nearest").alias("lower"))
        after = names.select(F.col("id").alias("lower"), F.col("component").alias("lowest"))
        step = saved(lower.join(after, "lower").select("id", F.col("lowest").alias("component"), (F.col("lowest") != F.col("component")).alias("moved")), "components")
        names = step.drop("moved")
        if step.where("moved").isEmpty():
            return names
