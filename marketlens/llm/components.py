"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_rdd_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of every linked node's component: node, root.

    `links` has integer columns a and b. Each round links a node's larger neighbours, then its
    smaller ones, to the least node around it; a long chain shrinks to a star in few rounds.
    Every round is checkpointed, so lost executors cost one round at most.
    """
    ensure_rdd_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = links.distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        links = _to_least(both, F.col("a") > F.col("node"))
        links = _to_least(links, F.lit(True)).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _to_least(links: DataFrame, larger) -> DataFrame:
    """Links every neighbour b of a (where `larger` holds), and a itself, to the least of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("least"))
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("a"))
    joined = ends.join(least, "node").where(larger).select("a", F.col("least").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return joined.union(own).where("a != b")


def _state(links: DataFrame) -> tuple:
    """What stays the same once no link changes."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
