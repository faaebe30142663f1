"""The warehouse build over the month tables and the item catalogue.

Month tables are the groups of `shop_events` rows sharing `source_table`; the
catalogue is `catalog_rows`. Each job reads the tables from a folder, and jobs
that change tables write them into a fresh warehouse under the session's shared
checkpoint folder and return the table as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.names import in_month_union
from shoplake.functions.uuid import packed_text, unpacked_text
from shoplake.operators import dedup, enrich, items, rows
from shoplake.schemas import CATALOG_ROW, EVENT, EVENT_COLUMNS, EVENT_KEY, FUSED, FUSED_COLUMNS, ITEM_ATTRS
from shoplake.session import cut_lineage
from shoplake.sources import tables
from shoplake.sources.warehouse import Warehouse

PAGE_SIZE = 100_000
# Pages joined in one job: at most so many are joined again after a stop.
PAGES_AT_ONCE = 100
# Catalogue items that are sent whole to every task, at most: about 100 bytes each.
BROADCAST_ITEMS = 1_000_000


# ---------------------------------------------------------------- inputs

def month_rows(shop_events: DataFrame, with_table: bool = False) -> DataFrame:
    """Rows of the month tables that enter the customers union, sessions canonical."""
    cols = (["source_table"] if with_table else []) + EVENT_COLUMNS
    picked = shop_events.where(in_month_union(F.col("source_table"))).select(*cols)
    return dedup.canonical_sessions(picked)


def kept_events_of(shop_events: DataFrame) -> DataFrame:
    """Kept events of the customers union; tied rows keep the lowest price."""
    return dedup.kept_events(month_rows(shop_events))


def kept_events(spark: SparkSession, folder: str) -> DataFrame:
    return kept_events_of(tables.shop_events(spark, folder))


def fused_events(spark: SparkSession, folder: str) -> DataFrame:
    """Kept events enriched from each product's best catalogue row."""
    return fused_kept(month_rows(tables.shop_events(spark, folder)), tables.catalog_rows(spark, folder))


def fused_kept(rows_: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept events of the given rows, enriched; session ids stay in their short form through both shuffles.

    Only events of seldom seen products take the second shuffle, to their items.
    """
    short = rows_.select(*EVENT_COLUMNS).withColumn("user_session", packed_text(F.col("user_session")))
    frequent, best = enrich.frequent_products(rows_), items.best_item_per_product(catalog)
    often, seldom = enrich.split_by_frequency(short, frequent)
    fused = enrich.enrich_events(dedup.kept_events(seldom), best).union(
        enrich.enrich_frequent(dedup.kept_events(often), best, frequent))
    return fused.withColumn("user_session", unpacked_text(F.col("user_session")))


def fused_by_time(rows_: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Kept events of the given rows, enriched where there is a catalogue, and spread over tasks by time.

    The shuffle that finds repeats also spreads the result. Attributes depend on
    the product alone, which is part of the key, so events of seldom seen products
    are shuffled to their items before; the others get theirs afterwards, in place.
    """
    short = rows_.select(*EVENT_COLUMNS).withColumn("user_session", packed_text(F.col("user_session")))
    kept = lambda e: dedup.remove_repeat_events(e, ties=["price"], by_time=True)
    if catalog is None:
        found = kept(short)
    else:
        frequent, best = enrich.frequent_products(rows_), items.best_item_per_product(catalog)
        often, seldom = enrich.split_by_frequency(short, frequent)
        found = kept(enrich.enrich_events(seldom, best)).union(enrich.enrich_frequent(kept(often), best, frequent))
    return found.withColumn("user_session", unpacked_text(F.col("user_session")))


# ---------------------------------------------------------------- union and repeats

def build_customers_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append every month table matching data_202?_??? into `customers` (created if absent)."""
    wh = Warehouse.for_run(spark, "build_customers_table")
    wh.create("customers", EVENT)
    wh.append("customers", month_rows(tables.shop_events(spark, folder)))
    return wh.read("customers")


def remove_repeat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Replace `customers` with its rows minus backend repeats."""
    wh = Warehouse.for_run(spark, "remove_repeat_events")
    wh.append("customers", month_rows(tables.shop_events(spark, folder)), EVENT)
    wh.replace("customers", dedup.kept_events(wh.read("customers")))
    return wh.read("customers")


def flag_repeat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every customers event with `is_repeat`; nothing is deleted."""
    return dedup.flag_repeat_events(month_rows(tables.shop_events(spark, folder)), ties=["price"])


def removed_repeat_events(spark: SparkSession, folder: str) -> DataFrame:
    """The rows repeat removal deletes, with the month table each came from."""
    flagged = dedup.flag_repeat_events(
        month_rows(tables.shop_events(spark, folder), with_table=True), ties=["price", "source_table"])
    return flagged.where("is_repeat").select("source_table", *EVENT_COLUMNS)


def previous_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each customers event with the time of the preceding event of its key."""
    return dedup.previous_event_time(month_rows(tables.shop_events(spark, folder)), ties=["price"])


def repeat_burst_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each kept event swallowed: burst size histogram."""
    return dedup.repeat_burst_sizes(month_rows(tables.shop_events(spark, folder)), ties=["price"])


def repeat_share_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats each month table holds on its own (the rule run per table)."""
    ev = dedup.canonical_sessions(tables.shop_events(spark, folder).select("source_table", *EVENT_COLUMNS))
    flagged = dedup.flag_repeat_events(ev, keys=["source_table"] + EVENT_KEY, ties=["price"])
    return (
        flagged.groupBy(F.col("source_table").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_repeat").cast("long")).alias("repeats"))
        .withColumn("kept", F.col("rows") - F.col("repeats"))
    )


def cross_table_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that only the union's repeat removal catches: kept when their month table
    is deduplicated alone, removed once the tables are unioned, because the event
    they repeat sits in another month table (late rows and resends).

    A repeat within its own table is also a repeat in the union (its nearest
    predecessor can only come closer), so the result is the bag difference of
    the union's repeats and the per-table repeats.
    """
    rows_ = month_rows(tables.shop_events(spark, folder), with_table=True)
    ties = ["price", "source_table"]
    cols = ["source_table", *EVENT_COLUMNS]
    in_union = dedup.flag_repeat_events(rows_, ties=ties).where("is_repeat").select(*cols)
    alone = dedup.flag_repeat_events(rows_, keys=["source_table"] + EVENT_KEY, ties=ties)
    return in_union.exceptAll(alone.where("is_repeat").select(*cols))


def late_repeat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events that the merge of a later month table turned into repeats and removed."""
    found = dedup.late_repeats(month_rows(tables.shop_events(spark, folder), with_table=True), "source_table")
    return found.select("removed_by", *EVENT_COLUMNS)


# ---------------------------------------------------------------- catalogue

def completeness_score(spark: SparkSession, folder: str) -> DataFrame:
    """Number of present attributes of every catalogue row."""
    cat = tables.catalog_rows(spark, folder)
    return items.completeness_score(cat).select("load_seq", "product_id", "score")


def best_item_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The most complete catalogue row per product, earliest loaded on ties."""
    return items.best_item_per_product(tables.catalog_rows(spark, folder))


def number_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows numbered 1..N in load order."""
    cat = tables.catalog_rows(spark, folder)
    return rows.number_by_position(cat, "load_seq").select("load_seq", "row_id")


def _numbered_catalog(spark: SparkSession, folder: str) -> DataFrame:
    cat = tables.catalog_rows(spark, folder)
    return rows.number_by_position(cat, "load_seq").select(
        "row_id", "load_seq", "product_id", "category_id", "category_code", "brand")


def catalog_id_slice(spark: SparkSession, folder: str, start: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """Catalogue rows whose row id lies in [start, start + size)."""
    return rows.slice_by_id_range(_numbered_catalog(spark, folder), start, size)


def max_catalog_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """The highest catalogue row id (the row count), NULL when empty."""
    n = F.count(F.lit(1))
    return tables.catalog_rows(spark, folder).agg(F.when(n > 0, n).alias("max_id"))


def delete_catalog_rows_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue without rows that repeat an earlier loaded one; the deleted ids get a table of their own."""
    wh = Warehouse.for_run(spark, "delete_catalog_rows_by_id")
    cat = tables.catalog_rows(spark, folder)
    cols = ["product_id", *ITEM_ATTRS]
    first = cat.groupBy(*cols).agg(F.min("load_seq").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select(*[F.col(c).alias(f"_{c}") for c in cols], "first")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols]
    wh.write_new("deleted_catalog_ids", cat.join(first, same).where("load_seq > first").select("load_seq"))
    return rows.delete_rows_by_id(cat, wh.read("deleted_catalog_ids"), "load_seq")


def keep_catalog_rows_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The best catalogue row of every product that was bought, written to an items table of its own."""
    wh = Warehouse.for_run(spark, "keep_catalog_rows_by_id")
    cat = tables.catalog_rows(spark, folder)
    bought = kept_events(spark, folder).where((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
    ids = items.best_item_per_product(cat).join(bought.select("product_id"), "product_id", "left_semi").select("load_seq")
    wh.write_new("items", rows.keep_rows_by_id(cat, ids, "load_seq"))
    return wh.read("items")


def next_catalog_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue row with the next loaded row of the same product."""
    cat = tables.catalog_rows(spark, folder).select("load_seq", "product_id")
    return items.next_in_order(cat)


def best_row_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: products keeping it in their best row against products having it anywhere."""
    cat = tables.catalog_rows(spark, folder).where(F.col("product_id").isNotNull())
    any_row = cat.groupBy("product_id").agg(*[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in ITEM_ATTRS])
    best = items.best_item_per_product(cat).select(
        "product_id", *[F.col(c).isNotNull().cast("int").alias(f"b_{c}") for c in ITEM_ATTRS])
    both = any_row.join(best, "product_id")
    agg = both.agg(F.count(F.lit(1)).alias("products"),
                   *[F.sum(c).alias(f"any_{c}") for c in ITEM_ATTRS],
                   *[F.sum(f"b_{c}").alias(f"best_{c}") for c in ITEM_ATTRS])
    stack = ", ".join(f"'{c}', best_{c}, any_{c}" for c in ITEM_ATTRS)
    return agg.selectExpr(f"stack({len(ITEM_ATTRS)}, {stack}) as (attribute, in_best, in_any)", "products").select(
        "attribute", F.col("products").cast("long"), F.coalesce(F.col("in_best"), F.lit(0)).cast("long").alias("in_best"),
        F.coalesce(F.col("in_any"), F.lit(0)).cast("long").alias("in_any"))


# ---------------------------------------------------------------- enrichment

def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw event row, repeats kept, with its product's best attributes."""
    ev = tables.shop_events(spark, folder)
    best = items.best_item_per_product(tables.catalog_rows(spark, folder))
    return enrich.enrich_events(ev.select("source_table", *EVENT_COLUMNS), best)


def fuse_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Replace `customers` (kept events) with its rows enriched from the best catalogue rows."""
    wh = Warehouse.for_run(spark, "fuse_customers")
    wh.append("customers", kept_events(spark, folder), EVENT)
    wh.write_new("items", tables.catalog_rows(spark, folder))
    wh.replace("customers", enrich.fuse_customers(wh.read("customers"), wh.read("items")))
    return wh.read("customers")


def append_events_to_fused_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the union's rows to an enriched customers table by position (attributes NULL)."""
    wh = Warehouse.for_run(spark, "append_events_to_fused_table")
    wh.append("customers", fused_events(spark, folder), FUSED)
    wh.append("customers", month_rows(tables.shop_events(spark, folder)))
    return wh.read("customers")


def swap_customers_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace customers with a result derived from itself, through a staging table."""
    wh = Warehouse.for_run(spark, "swap_customers_table")
    wh.append("customers", month_rows(tables.shop_events(spark, folder)), EVENT)
    wh.replace("customers", fused_kept(wh.read("customers"), tables.catalog_rows(spark, folder)))
    return wh.read("customers")


def paged_fuse(wh: Warehouse, events: DataFrame, best_items: DataFrame, page_size: int = PAGE_SIZE,
               max_pages: int | None = None) -> DataFrame:
    """Enrich `events` page by page over row ids, resuming after the last finished page.

    Events are numbered once in the order of their products and stored so. Pages
    next to each other thus need only the items of a narrow range of products.
    `PAGES_AT_ONCE` pages are joined in one job and then committed one after
    another. A page is a folder of the table that appears only when complete, so
    it is also the record that the page is finished, and a stop at any point
    neither loses nor doubles rows. `max_pages` stops after that many pages in
    this call; a later call with the same page size resumes.
    """
    if not wh.exists("events_numbered"):
        # The columns after the product spread one with very many events over several tasks.
        in_order = events.repartitionByRange("product_id", "event_time", "user_id").sortWithinPartitions("product_id")
        wh.write_new("events_numbered", in_order.withColumn("position", F.monotonically_increasing_id()))
    stored = wh.read("events_numbered")
    runs = rows.position_runs(stored, "position")
    n_pages = -(-sum(size for _, size in runs) // page_size)
    open_pages = [p for p in range(n_pages) if not wh.exists(f"customers/page={p}")][:max_pages]
    if open_pages:
        by_product = cut_lineage(best_items.repartitionByRange("product_id").sortWithinPartitions("product_id"), "items-by-product")
    for at in range(0, len(open_pages), PAGES_AT_ONCE):
        pages = open_pages[at:at + PAGES_AT_ONCE]
        numbered = rows.rows_by_position(stored, "position", runs, pages[0] * page_size + 1, (pages[-1] + 1) * page_size, "event_row_id")
        batch = numbered.withColumn("page", F.floor((F.col("event_row_id") - 1) / F.lit(page_size))).where(F.col("page").isin(pages))
        first, last = batch.agg(F.min("product_id"), F.max("product_id")).first()
        needed = by_product.where(F.col("product_id").between(first, last))
        if needed.count() <= BROADCAST_ITEMS:
            needed = F.broadcast(needed)
        enriched = enrich.enrich_events(batch.select(*EVENT_COLUMNS, "page"), needed)
        wh.write_parts("customers", enriched.select(*FUSED_COLUMNS, "page"), "page", pages)
    wh.create("customers", FUSED)
    return wh.read("customers").select(*FUSED_COLUMNS)


def paged_fuse_customers(spark: SparkSession, folder: str, page_size: int = PAGE_SIZE, root: str | None = None,
                         max_pages: int | None = None) -> DataFrame:
    """Enrich the kept events in pages of row ids, recording finished pages.

    Pass the `root` of an earlier run to resume after its last finished page.
    """
    wh = Warehouse.for_run(spark, "paged_fuse_customers", root)
    best = items.best_item_per_product(tables.catalog_rows(spark, folder))
    return paged_fuse(wh, kept_events(spark, folder), best, page_size, max_pages)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def on_days(days: list) -> Column:
    """Whether the column `day` is one of the given days; None stands for rows without a time."""
    dated = [d for d in days if d is not None]
    found = F.col("day").isin(*dated) if dated else F.lit(False)
    return found | F.col("day").isNull() if None in days else found


def stored_customers(wh: Warehouse, columns: T.StructType = FUSED) -> DataFrame:
    """The table `customers` and its `day`, also when all its rows have been taken away."""
    schema = T.StructType([*columns.fields, T.StructField("day", T.DateType())])
    return wh.spark.read.schema(schema).parquet(wh.path("customers"))


def merge_new_rows(wh: Warehouse, label: str, new_rows: DataFrame, catalog: DataFrame | None = None) -> list:
    """Store new event rows and bring the kept (optionally enriched) table `customers` up to date.

    Returns the days of `customers` that were rewritten.
    """
    return refresh_kept(wh, new_rows, store_raw_rows(wh, label, new_rows), catalog)


def store_raw_rows(wh: Warehouse, label: str, new_rows: DataFrame) -> DataFrame:
    """Store new event rows per UTC event day and `label`; returns all raw rows stored so far.

    Storing the same label again overwrites rather than duplicates.
    """
    (new_rows.select(*EVENT_COLUMNS).withColumn("day", F.to_date("event_time")).withColumn("part", F.lit(str(label)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "part").parquet(wh.path("customers_raw")))
    return wh.read("customers_raw")


def days_to_rebuild(changed: DataFrame) -> list:
    """The UTC days whose kept rows may change with the given rows: at most one entry a calendar day, plus None."""
    tol = F.expr(f"INTERVAL {dedup.TOLERANCE_US} MICROSECONDS")
    t = F.col("event_time")
    days = F.array_distinct(F.array(F.to_date(t), F.to_date(t + tol)))
    return [r.d for r in changed.select(F.explode_outer(days).alias("d")).distinct().collect()]


def rows_near(raw: DataFrame, days: list) -> DataFrame:
    """Rows of the given days and of the last moments before each, which decide what is a repeat just after midnight."""
    dated, t = {d for d in days if d is not None}, F.col("event_time")
    context = sorted(dated | {d - dt.timedelta(days=1) for d in dated})
    # The plain bounds reach the Parquet scan also where `day` is computed.
    in_time = t.isNull() | ((t >= F.lit(context[0])) & (t < F.lit(context[-1] + dt.timedelta(days=1)))) if context else t.isNull()
    soon = F.to_date(t + F.expr(f"INTERVAL {dedup.TOLERANCE_US} MICROSECONDS"))
    decides = t.isNull() | F.to_date(t).isin(*dated) | soon.isin(*dated) if dated else t.isNull()
    return raw.where(in_time & on_days([*context, *([None] if None in days else [])]) & decides)


def enrich_again(wh: Warehouse, products: DataFrame, catalog: DataFrame) -> None:
    """Enrich the stored `customers` anew on the days that have events of the given products."""
    stored = stored_customers(wh)
    days = [r.day for r in stored.join(products, "product_id", "left_semi").select("day").distinct().collect()]
    if not days:
        return
    enriched = enrich.fuse_customers(stored.where(on_days(days)), catalog)
    wh.replace_partitions("customers", enriched.withColumn("day", F.to_date("event_time")), "day", days)


def refresh_kept(wh: Warehouse, changed: DataFrame, raw: DataFrame, catalog: DataFrame | None = None) -> list:
    """Bring `customers` up to date after rows were added to or removed from `raw`, rewriting only what can change.

    `changed` holds the added and removed rows, `raw` all rows as they now stand,
    with their UTC event `day`. A row's repeat flag depends only on the row just
    before it in its key, so a change can only touch its own flag and those of
    its key's rows at most the tolerance after it. The kept table is partitioned
    by day: only the days of the changed rows (and the next day when one lies
    within the tolerance of midnight) are computed anew from their raw rows, and
    swapped in partition by partition. Rows without a time live in their own
    partition and are always kept. Returns the rewritten days.
    """
    days = days_to_rebuild(changed)
    if not days:
        return days
    # Shuffled by time, each task writes one or two day folders of the kept table
    # (read again by every later merge), while a large day still spreads over many tasks.
    rebuilt = fused_by_time(rows_near(raw, days), catalog)
    wh.replace_partitions("customers", rebuilt.withColumn("day", F.to_date("event_time")).where(on_days(days)), "day", days)
    return days


def merge_month(wh: Warehouse, month: str, new_rows: DataFrame, catalog: DataFrame) -> None:
    """Merge one month table into the enriched customers table and record it as done."""
    merge_new_rows(wh, month, new_rows, catalog)
    wh.append("merge_progress", wh.spark.createDataFrame([(month,)], "month string"))


def incremental_month_merge(spark: SparkSession, folder: str, root: str | None = None,
                            max_months: int | None = None) -> DataFrame:
    """Build the enriched customers table one month table at a time, in name order.

    Pass the `root` of an earlier run to resume after its last committed month;
    `max_months` stops after that many months in this call.
    """
    wh = Warehouse.for_run(spark, "incremental_month_merge", root)
    ev = tables.shop_events(spark, folder)
    catalog = tables.catalog_rows(spark, folder)
    months = [r[0] for r in ev.where(in_month_union(F.col("source_table")))
              .select("source_table").distinct().orderBy("source_table").collect()]
    done = set()
    if wh.exists("merge_progress"):
        done = {r[0] for r in wh.read("merge_progress").collect()}
    merged = 0
    for month in months:
        if month in done:
            continue
        if max_months is not None and merged >= max_months:
            break
        merged += 1
        rows_of_month = dedup.canonical_sessions(ev.where(F.col("source_table") == month).select(*EVENT_COLUMNS))
        merge_month(wh, month, rows_of_month, catalog)
    if not wh.exists("customers"):
        return wh.spark.createDataFrame([], FUSED)
    return wh.read("customers").select(*FUSED_COLUMNS)


def fuse_frames(shop_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept events of given month-table rows, enriched from given catalogue rows."""
    return enrich.fuse_customers(kept_events_of(shop_events), catalog)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs return, over the raw tables registered
# as views under their names. Times are compared as instants; tied rows at one
# key and instant keep the lowest price, NULL last.

_UUID_RE = r"(\{[0-9a-fA-F]{8}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{12}\}|[0-9a-fA-F]{8}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{12})"
SESSION_CANONICAL_SQL = (
    "CASE WHEN regexp_full_match(user_session, '" + _UUID_RE + "') THEN "
    "substr(lower(regexp_replace(user_session, '[{}-]', '', 'g')), 1, 8) || '-' || "
    "substr(lower(regexp_replace(user_session, '[{}-]', '', 'g')), 9, 4) || '-' || "
    "substr(lower(regexp_replace(user_session, '[{}-]', '', 'g')), 13, 4) || '-' || "
    "substr(lower(regexp_replace(user_session, '[{}-]', '', 'g')), 17, 4) || '-' || "
    "substr(lower(regexp_replace(user_session, '[{}-]', '', 'g')), 21, 12) ELSE user_session END"
)

# CTEs: union_rows (the customers union), flagged (with is_repeat), kept (E),
# best (best catalogue row per product) and fused (F).
KEPT_AND_FUSED_CTES_SQL = f"""
WITH union_rows AS (
  SELECT source_table, event_time, event_type, product_id, price, user_id, {SESSION_CANONICAL_SQL} AS user_session
  FROM shop_events WHERE regexp_full_match(source_table, '(?s)data_202._...')
), ordered AS (
  SELECT *, lag(event_time) OVER (
    PARTITION BY user_id, user_session, event_type, product_id
    ORDER BY event_time NULLS LAST, price NULLS LAST, source_table) AS prev_time
  FROM union_rows
), flagged AS (
  SELECT *, coalesce(event_time IS NOT NULL AND event_time <= prev_time + INTERVAL 1 SECOND, false) AS is_repeat
  FROM ordered
), kept AS (
  SELECT event_time, event_type, product_id, price, user_id, user_session FROM flagged WHERE NOT is_repeat
), best AS (
  SELECT product_id, category_id, category_code, brand, load_seq FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY (category_id IS NOT NULL)::INT + (category_code IS NOT NULL)::INT + (brand IS NOT NULL)::INT DESC,
               load_seq) AS rn
    FROM catalog_rows WHERE product_id IS NOT NULL) WHERE rn = 1
), fused AS (
  SELECT k.*, b.category_id, b.category_code, b.brand FROM kept k LEFT JOIN best b ON k.product_id = b.product_id
)
"""

BUILD_CUSTOMERS_TABLE_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT event_time, event_type, product_id, price, user_id, user_session FROM union_rows"""

REMOVE_REPEAT_EVENTS_SQL = KEPT_AND_FUSED_CTES_SQL + "SELECT * FROM kept"

FLAG_REPEAT_EVENTS_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT event_time, event_type, product_id, price, user_id, user_session, is_repeat FROM flagged"""

REMOVED_REPEAT_EVENTS_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT source_table, event_time, event_type, product_id, price, user_id, user_session FROM flagged WHERE is_repeat"""

FUSE_CUSTOMERS_SQL = KEPT_AND_FUSED_CTES_SQL + "SELECT * FROM fused"

COMPLETENESS_SCORE_SQL = """
SELECT load_seq, product_id,
  ((category_id IS NOT NULL)::INT + (category_code IS NOT NULL)::INT + (brand IS NOT NULL)::INT)::INT AS score
FROM catalog_rows"""

BEST_ITEM_PER_PRODUCT_SQL = KEPT_AND_FUSED_CTES_SQL + "SELECT * FROM best"

DELETE_CATALOG_ROWS_BY_ID_SQL = """
SELECT load_seq, product_id, category_id, category_code, brand FROM catalog_rows
QUALIFY row_number() OVER (PARTITION BY product_id, category_id, category_code, brand ORDER BY load_seq) = 1"""

KEEP_CATALOG_ROWS_BY_ID_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT load_seq, product_id, category_id, category_code, brand FROM catalog_rows
WHERE load_seq IN (SELECT load_seq FROM best JOIN kept USING (product_id) WHERE event_type = 'purchase')"""

ENRICH_EVENTS_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT e.source_table, e.event_time, e.event_type, e.product_id, e.price, e.user_id, e.user_session,
       b.category_id, b.category_code, b.brand
FROM shop_events e LEFT JOIN best b ON e.product_id = b.product_id"""

APPEND_EVENTS_TO_FUSED_TABLE_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT * FROM fused
UNION ALL
SELECT event_time, event_type, product_id, price, user_id, user_session,
       NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR FROM union_rows"""

NUMBER_CATALOG_ROWS_SQL = "SELECT load_seq, row_number() OVER (ORDER BY load_seq)::BIGINT AS row_id FROM catalog_rows"

CATALOG_ID_SLICE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY load_seq)::BIGINT AS row_id, load_seq, product_id, category_id, category_code, brand
  FROM catalog_rows) WHERE row_id >= 1 AND row_id < 100001"""

MAX_CATALOG_ROW_ID_SQL = "SELECT (CASE WHEN count(*) = 0 THEN NULL ELSE count(*) END)::BIGINT AS max_id FROM catalog_rows"

NEXT_CATALOG_ROW_SQL = """
SELECT load_seq, product_id,
  lead(load_seq) OVER (PARTITION BY product_id ORDER BY load_seq) AS next_load_seq
FROM catalog_rows"""

PREVIOUS_EVENT_TIME_SQL = KEPT_AND_FUSED_CTES_SQL + """
SELECT event_time, event_type, product_id, price, user_id, user_session, CASE WHEN event_time IS NULL
  THEN max(event_time) OVER (PARTITION BY user_id, user_session, event_type, product_id) ELSE prev_time END AS prev_time
FROM ordered"""

REPEAT_SHARE_BY_TABLE_SQL = f"""
WITH t AS (
  SELECT source_table, event_time, lag(event_time) OVER (
    PARTITION BY source_table, user_id, {SESSION_CANONICAL_SQL}, event_type, product_id
    ORDER BY event_time NULLS LAST, price NULLS LAST) AS prev_time
  FROM shop_events
)
SELECT source_table AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE event_time IS NOT NULL AND event_time <= prev_time + INTERVAL 1 SECOND) AS repeats,
  count(*) FILTER (WHERE NOT coalesce(event_time IS NOT NULL AND event_time <= prev_time + INTERVAL 1 SECOND, false))
    AS kept
FROM t GROUP BY source_table"""

BEST_ROW_COVERAGE_SQL = KEPT_AND_FUSED_CTES_SQL + """
, anyr AS (
  SELECT product_id, max((category_id IS NOT NULL)::INT) AS a1, max((category_code IS NOT NULL)::INT) AS a2,
         max((brand IS NOT NULL)::INT) AS a3
  FROM catalog_rows WHERE product_id IS NOT NULL GROUP BY product_id
), j AS (
  SELECT a.*, (b.category_id IS NOT NULL)::INT AS b1, (b.category_code IS NOT NULL)::INT AS b2,
         (b.brand IS NOT NULL)::INT AS b3
  FROM anyr a JOIN best b USING (product_id)
)
SELECT 'category_id' AS attribute, count(*)::BIGINT AS products, sum(b1)::BIGINT AS in_best, sum(a1)::BIGINT AS in_any FROM j
UNION ALL SELECT 'category_code', count(*), sum(b2), sum(a2) FROM j
UNION ALL SELECT 'brand', count(*), sum(b3), sum(a3) FROM j"""

REPEAT_BURST_SIZES_SQL = KEPT_AND_FUSED_CTES_SQL + """
, numbered AS (
  SELECT *, sum(CASE WHEN is_repeat THEN 0 ELSE 1 END) OVER (
    PARTITION BY user_id, user_session, event_type, product_id
    ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM flagged WHERE event_time IS NOT NULL
), sizes AS (
  SELECT count(*)::BIGINT AS burst_rows FROM numbered
  GROUP BY user_id, user_session, event_type, product_id, burst
  UNION ALL SELECT 1::BIGINT FROM flagged WHERE event_time IS NULL
)
SELECT burst_rows, count(*)::BIGINT AS bursts FROM sizes GROUP BY burst_rows"""

CROSS_TABLE_REPEATS_SQL = f"""
WITH u AS (
  SELECT source_table, event_time, event_type, product_id, price, user_id, {SESSION_CANONICAL_SQL} AS user_session
  FROM shop_events WHERE regexp_full_match(source_table, '(?s)data_202._...')
), f AS (
  SELECT *,
    lag(event_time) OVER (PARTITION BY user_id, user_session, event_type, product_id
                          ORDER BY event_time NULLS LAST, price NULLS LAST, source_table) AS prev_union,
    lag(event_time) OVER (PARTITION BY source_table, user_id, user_session, event_type, product_id
                          ORDER BY event_time NULLS LAST, price NULLS LAST) AS prev_alone
  FROM u
), c AS (
  SELECT source_table, event_time, event_type, product_id, price, user_id, user_session,
    count(*) FILTER (WHERE event_time <= prev_union + INTERVAL 1 SECOND) AS union_repeats,
    count(*) FILTER (WHERE event_time <= prev_alone + INTERVAL 1 SECOND) AS alone_repeats
  FROM f GROUP BY ALL
)
SELECT source_table, event_time, event_type, product_id, price, user_id, user_session
FROM c, range(union_repeats - alone_repeats)"""

LATE_REPEAT_AUDIT_SQL = KEPT_AND_FUSED_CTES_SQL + """
, instants AS (
  SELECT user_id, user_session, event_type, product_id, event_time, min(source_table) AS first_table FROM union_rows
  WHERE event_time IS NOT NULL GROUP BY ALL
), caused AS (
  SELECT *, min(first_table) OVER (
    PARTITION BY user_id, user_session, event_type, product_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 1 SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS removed_by
  FROM instants
)
SELECT removed_by, event_time, event_type, product_id,
  (SELECT min(price) FROM union_rows u WHERE u.source_table = c.first_table AND u.event_time = c.event_time
     AND u.user_id IS NOT DISTINCT FROM c.user_id AND u.user_session IS NOT DISTINCT FROM c.user_session
     AND u.event_type IS NOT DISTINCT FROM c.event_type AND u.product_id IS NOT DISTINCT FROM c.product_id) AS price,
  user_id, user_session
FROM caused c WHERE removed_by > first_table"""
