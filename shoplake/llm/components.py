"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    `links` has a > b. Large-star looks at all neighbours and moves the larger
    ones; small-star looks at the smaller ones and moves these and the node.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = links.join(least, "a")
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.withColumnRenamed("least", "b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns id, component (the smallest id it is connected with) for every linked id but the smallest ones.

    `links` has two id columns, whatever their names; the order within a link,
    repeated links and links of an id with itself do not matter, and links with
    a null end are ignored. Without links the result is empty. Each round is
    written to the checkpoint folder, so a lost executor costs one round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    links, before = cut_lineage(links.distinct(), "links"), None
    while True:
        told = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if told == before or not told[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links, before = cut_lineage(_to_smallest(_to_smallest(links, True), False), "links"), told
