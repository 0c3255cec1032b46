"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in `links`, whose columns are a and b.

    Each round renames nodes to their smallest neighbour and keeps the links between
    different names, so a star takes one round and a chain about half its length less
    each time.  Only links within the graph's own size are ever made.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    found = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("name"))
        names = names.select("node", F.least("node", "name").alias("name")).checkpoint()
        if found is None:
            found = names.withColumnRenamed("name", "component")
        else:
            later = names.withColumnRenamed("node", "component")
            found = found.join(later, "component", "left").select("node", F.coalesce("name", "component").alias("component"))
        links = (
            links.join(names.select(F.col("node").alias("a"), F.col("name").alias("x")), "a")
            .join(names.select(F.col("node").alias("b"), F.col("name").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
