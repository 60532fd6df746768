"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a long, b long) to its component's smallest node.

    Returns node, root. Alternates two steps that hang the neighbours of each
    node on the smallest one around it, which keeps the number of links and
    turns every component into a star in a few rounds (logarithmic in its
    size). Only a count and a checksum of the links reach the Spark driver.
    """
    stars = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "links")
    mark = _fingerprint(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outer = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = outer.filter("a <> b").distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        inner = stars.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
        stars = written(inner.filter("a <> b").distinct(), "links")
        before, mark = mark, _fingerprint(stars)
        if before == mark:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free checksums of the links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())
