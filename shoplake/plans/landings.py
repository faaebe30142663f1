"""What landed files did to the warehouse: restated sales, catalogue versions, and the files behind each row.

Every job judges all landing batches in one pass over their records; none
replays the batches one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.names import in_month_union
from shoplake.operators import dedup, items
from shoplake.plans import loading
from shoplake.plans.batches import accepted_items
from shoplake.schemas import EVENT_COLUMNS, ITEM_ATTRS, ITEM_COLUMNS, MONEY_TYPE
from shoplake.sources import tables


def batch_of(path: Column) -> Column:
    """The landing batch of a file: the folder below events/ or items/."""
    return F.split_part(path, F.lit("/"), F.lit(2))


def restated_sales(events: DataFrame) -> DataFrame:
    """Months whose purchases or revenue a batch changes, with the figures before and after it.

    `events` holds the event rows of all batches, each with its `batch`.
    """
    bought = dedup.changes_by_merge(events.where("event_type = 'purchase'"), "batch")
    month = F.trunc("event_time", "month").alias("month")
    steps = bought.groupBy("batch", month).agg(F.sum("events").alias("more"), F.sum("amount").alias("gain")).where("more <> 0 OR gain <> 0")
    # One row per month and batch is left.
    so_far = Window.partitionBy("month").orderBy("batch")
    after = steps.select("*", F.sum("more").over(so_far).alias("purchases"), F.sum("gain").over(so_far).alias("revenue"))
    money = lambda value, name: value.cast(MONEY_TYPE).alias(name)
    return after.select(
        "batch", "month", (F.col("purchases") - F.col("more")).alias("purchases_before"), money(F.col("revenue") - F.col("gain"), "revenue_before"),
        "purchases", money(F.col("revenue"), "revenue"))


def revenue_changes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """How each landing batch changed monthly sales figures that were reported before it."""
    records = loading.accepted_records(loading.stage_event_records(tables.batch_lines(spark, folder)))
    return restated_sales(records.where(in_month_union(F.col("table_name"))).select(*EVENT_COLUMNS, batch_of(F.col("path")).alias("batch")))


def catalogue_versions(records: DataFrame) -> DataFrame:
    """Versions of each product's attributes: product_id, valid_from, valid_to (NULL for the last one), attributes.

    `records` holds item records with `path`, `line_no` and `batch`. After each
    batch a product's best record so far counts. Each batch is first reduced to
    its own best record of a product, so at most one row per product and batch
    is compared along time.
    """
    scored = items.completeness_score(records.where("product_id IS NOT NULL"))
    rank = F.struct((-F.col("score")).alias("missing"), "path", "line_no", F.struct(*ITEM_ATTRS).alias("told"))
    by_batch = scored.groupBy("product_id", "batch").agg(F.min(rank).alias("best"))
    along = Window.partitionBy("product_id").orderBy("batch")
    current = by_batch.select("product_id", "batch", F.min("best").over(along)["told"].alias("told"))
    starts = current.withColumn("before", F.lag("told").over(along)).where(~F.col("told").eqNullSafe(F.col("before")))
    return starts.select("product_id", F.col("batch").alias("valid_from"), F.lead("batch").over(along).alias("valid_to"), "told.*")


def catalogue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which attributes each product had from which landing batch to which."""
    found, _, _ = accepted_items(tables.batch_lines(spark, folder))
    return catalogue_versions(found.withColumn("batch", batch_of(F.col("path"))))


def trace_records(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each event record: whether its table enters `customers`, the time of the row that stands for it, and the item record behind that row."""
    best = items.best_item_per_product(catalogue.select(*ITEM_COLUMNS, F.struct("path", "line_no").alias("load_seq")))
    source = best.select("product_id", F.col("load_seq.path").alias("item_path"), F.col("load_seq.line_no").alias("item_line_no"))
    enters = in_month_union(F.col("table_name"))
    inside = dedup.with_kept_time(events.where(enters).select("path", "line_no", *EVENT_COLUMNS)).join(source, "product_id", "left")
    outside = events.where(~enters).select("path", "line_no", F.lit(False).alias("in_customers"))
    traced = inside.select("path", "line_no", F.lit(True).alias("in_customers"), "kept_time", "item_path", "item_line_no")
    return traced.unionByName(outside, allowMissingColumns=True)


def trace_customers_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed event record with the `customers` row that stands for it and the item record that enriched that row."""
    lines = tables.batch_lines(spark, folder)
    found, _, _ = accepted_items(lines)
    return trace_records(loading.accepted_records(loading.stage_event_records(lines)), found)
