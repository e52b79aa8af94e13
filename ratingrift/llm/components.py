"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The least node (component) of each node's component, for links with the columns a and b.

    Large-star and small-star steps alternate until the links are stars around each least node. A step hangs
    a node's neighbours on the least of them, so nothing grows: there are never more links than at the start.
    Minima are found by a partial aggregate and joined back, so a node with very many links is never
    gathered in one place. Each round is written to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                 .select("x.*").where("a <> b").distinct().checkpoint())
        same = small.count() == links.count() and small.join(links, ["a", "b"], "left_anti").isEmpty()
        links = small
        if same:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
