"""Distributed union-find: the smallest member of each group of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every item that is linked to another one.

    ``links`` has two columns of one type; each row says that its two items belong
    together. ``component`` is the smallest item that can be reached.

    The links are rewritten until every item points at its component's smallest
    member: each item hands its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows. Distances shrink exponentially and the number of
    links does not grow. All steps are partial aggregates and joins, so an item
    with very many links is neither collected nor paired with itself. Every round
    is checkpointed, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("near"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.least("a", "near").alias("b")).distinct())
        larger = cut_lineage(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("near"))
        smaller = (larger.join(least, "a").where("b <> near")
                   .select(F.col("b").alias("a"), F.col("near").alias("b")))
        edges = cut_lineage(smaller.union(least).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
