"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from contrail.llm.frames import stored


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _lowest(links: DataFrame) -> DataFrame:
    """`links` with `low`, the smaller of `a` and all that it is linked with."""
    lows = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lows, "a")


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: (id, component_id), the smallest id that links reach.

    `links` has two id columns, `a` and `b`, in any order. Each round hangs the larger
    neighbours of every node, then the smaller ones, on its smallest neighbour, until each
    component is a star; that takes about log n rounds. Every round is written to the
    shared folder. Minima are taken before the shuffle, so a node with very many links
    costs one row for each task, and its join splits as a skewed one.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before, mark = None, _mark(stars)
    while mark != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _lowest(larger)
        smaller = near.select("a", F.col("low").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = stored(smaller.where("a <> b").distinct(), "components")
        before, mark = mark, _mark(stars)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
