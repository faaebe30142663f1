"""Catalogue rows: completeness, the best row per product, and row neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.schemas import ITEM_ATTRS

# Load-order positions per scan block when finding each row's next row.
ROWS_PER_BLOCK = 1 << 20


def completeness_score(df: DataFrame, cols: list[str] = ITEM_ATTRS, name: str = "score") -> DataFrame:
    """Add the number of non-NULL attributes (the empty string counts)."""
    score = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return df.withColumn(name, score.cast("int"))


def best_item_per_product(df: DataFrame, key: str = "product_id", cols: list[str] = ITEM_ATTRS,
                          order_by: str = "load_seq") -> DataFrame:
    """One whole row per non-NULL key: highest score, earliest `order_by` on ties.

    An arg-min over (-score, order, row) in a hash aggregate: each task keeps one
    candidate per product before the shuffle, so a product with very many rows
    costs no more shuffle than one with a single row. Values are never mixed
    between rows. Output: key, attributes, order_by.
    """
    scored = completeness_score(df.where(F.col(key).isNotNull()), cols, "_score")
    best = scored.groupBy(key).agg(
        F.min(F.struct((-F.col("_score")).alias("s"), F.col(order_by).alias("o"),
                       *[F.col(c).alias(c) for c in cols])).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in cols], F.col("_best.o").alias(order_by))


def next_in_order(df: DataFrame, key: str = "product_id", order: str = "load_seq",
                  name: str = "next_load_seq", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add the smallest `order` value above this row's among rows of the same key.

    NULL keys form one group. Rows are windowed per key and block of positions;
    a block's last row looks ahead through one carried row holding the first
    position of the key's next non-empty block (found on per-block summaries).
    """
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(rows_per_block)))
    firsts = rows.groupBy(key, "_blk").agg(F.min(order).alias("_first"))
    kw = Window.partitionBy(key).orderBy("_blk")
    carried = (
        firsts.withColumn("_prevblk", F.lag("_blk").over(kw))
        .where(F.col("_prevblk").isNotNull())
        .select(key, F.col("_prevblk").alias("_blk"), F.col("_first").alias(order), F.lit(True).alias("_ghost"))
    )
    both = rows.withColumn("_ghost", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    w = Window.partitionBy(key, "_blk").orderBy(F.col(order), F.col("_ghost"))
    return (
        both.withColumn(name, F.lead(order).over(w))
        .where(~F.col("_ghost"))
        .select(*df.columns, name)
    )
