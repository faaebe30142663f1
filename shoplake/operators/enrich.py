"""Attach catalogue attributes to events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.uuid import packed_text, unpacked_text
from shoplake.operators.items import best_item_per_product
from shoplake.schemas import EVENT_COLUMNS, ITEM_ATTRS
from shoplake.session import cut_lineage

# A product is frequent when it has at least one in so many events. So there are at most
# as many frequent products; their items are sent whole to every task, about 100 bytes each.
FREQUENT_ONE_IN = 1_000_000


def enrich_events(events: DataFrame, items: DataFrame, on: str = "product_id",
                  attrs: list[str] = ITEM_ATTRS) -> DataFrame:
    """Left join of one-row-per-product items onto events; unmatched keys get NULLs.

    The join strategy is left to adaptive execution: it broadcasts the items at
    run time when their measured size is under the broadcast threshold and falls
    back to a sort-merge join, splitting skewed product partitions, beyond it.
    Existing attribute columns on `events` are replaced. Session ids, the widest
    column of events, are joined in their short form.
    """
    base = events.drop(*[c for c in attrs if c in events.columns])
    texts = [name for name, kind in base.dtypes if name == "user_session" and kind == "string" and name != on]
    base = base.withColumns({name: packed_text(F.col(name)) for name in texts})
    right = items.select(F.col(on).alias("_item_key"), *attrs)
    joined = base.join(right, base[on] == right["_item_key"], "left")
    return joined.select(*(unpacked_text(F.col(c)).alias(c) if c in texts else c for c in base.columns), *attrs)


def fuse_customers(events: DataFrame, catalog: DataFrame, order_by: str = "load_seq") -> DataFrame:
    """Kept events with category and brand of their product's best catalogue row."""
    best = best_item_per_product(catalog, order_by=order_by)
    return enrich_events(events.select(*EVENT_COLUMNS), best).select(*EVENT_COLUMNS, *ITEM_ATTRS)


def frequent_products(events: DataFrame, on: str = "product_id", one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """The products with at least one in `one_in` of the events that have a product."""
    known = events.where(F.col(on).isNotNull())
    counts = cut_lineage(known.groupBy(on).agg(F.count(F.lit(1)).alias("events")), "product-counts")
    total = counts.agg(F.sum("events")).first()[0] or 0
    return counts.where(F.col("events") * F.lit(one_in) >= F.lit(total)).select(on)


def split_by_frequency(events: DataFrame, frequent: DataFrame, on: str = "product_id") -> tuple[DataFrame, DataFrame]:
    """The events of `frequent` products, and all others with those without a product."""
    return tuple(events.join(F.broadcast(frequent), on, how).select(*events.columns) for how in ("left_semi", "left_anti"))


def enrich_frequent(events: DataFrame, items: DataFrame, frequent: DataFrame, on: str = "product_id",
                    attrs: list[str] = ITEM_ATTRS) -> DataFrame:
    """As `enrich_events`, for events of `frequent` products only: their items are sent to the events, which stay where they are."""
    sent = frequent.join(items.select(on, *attrs), on, "left")
    return events.join(F.broadcast(sent), on).select(*events.columns, *attrs)
