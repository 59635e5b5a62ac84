"""Connected components of a graph given as a table of links, whatever its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diffract.sources.sinks import fresh_folder, write_and_read


def _stars(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node, then the smaller ones, to its smallest neighbour.

    Both steps keep the components and shorten every path; each is one
    minimum per node and one join, so a node with very many links is no
    more than a skewed join key.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return small.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node it can reach.

    Links may repeat, run either way or join a node with itself (such a node
    alone gets no row).  Each round is written to the shared workspace, which
    ends the lineage, and only its row count and checksum reach the driver.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, seen, step = write_and_read(links, f"{folder}/0"), None, 0
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    while (now := tuple(links.select(state).first()[0])) != seen:
        seen, step = now, step + 1
        links = write_and_read(_stars(links), f"{folder}/{step}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
