"""Landing batches: files arrive in batches, and each brings the warehouse up to date."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.names import in_month_union
from shoplake.operators import dedup, enrich, items
from shoplake.plans import build, loading
from shoplake.schemas import EVENT_COLUMNS, EVENT_KEY, FUSED, FUSED_COLUMNS, ITEM, ITEM_ATTRS, ITEM_COLUMNS
from shoplake.session import cut_lineage
from shoplake.sources import landed, tables
from shoplake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Items in load order: by path, then line.
BEST_ITEM = T.StructType([*ITEM.fields, T.StructField("load_seq", T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]))])


def accepted_items(lines: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Records of the item files without a bad one, and the paths of accepted and of rejected files."""
    records = loading.item_records(lines)
    judged = landed.item_files(lines).join(records.groupBy("path").agg(F.count("reason").alias("bad")), "path", "left")
    verdicts = judged.orderBy("path").collect()  # one row per file
    rejected = [r.path for r in verdicts if r.bad]
    bad = records.where(F.col("reason").isNotNull()).select("path").distinct()
    return records.join(bad, "path", "left_anti").select("path", "line_no", *ITEM_COLUMNS), [r.path for r in verdicts if not r.bad], rejected


def products_that_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose attributes differ between two tables of best items; a missing product counts as one without attributes."""
    told = lambda frame, side: frame.select("product_id", F.struct(*ITEM_ATTRS).alias(side))
    nothing = F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in ITEM.fields[1:]))
    both = told(before, "before").join(told(after, "after"), "product_id", "full")
    return both.where(~F.coalesce("before", nothing).eqNullSafe(F.coalesce("after", nothing))).select("product_id")


def events_removed_by(new: DataFrame, stored: DataFrame, days: list) -> DataFrame:
    """Kept events among the rows `stored` that are repeats once the rows `new` have entered."""
    touched = new.select(*EVENT_KEY).distinct()
    old = build.null_safe_join(build.rows_near(stored, days).select(*EVENT_COLUMNS), touched, EVENT_KEY, "left_semi")
    return dedup.late_repeats(old.withColumn("entry", F.lit(0)).unionByName(new.select(*EVENT_COLUMNS, F.lit(1).alias("entry"))), "entry")


REPORT = "batch string, loaded_files long, rejected_files long, event_rows long, removed_events long, reenriched_events long"


def land_batch(wh: Warehouse, batch: str, lines: DataFrame) -> None:
    """Load the files of one landing batch and bring `customers` up to date; tables of earlier batches are added to.

    Only the days are rewritten that the new events touch, or that have events
    of products whose attributes change. What the batch changes is written down
    before any of it is changed, so a batch that stopped midway can be landed
    again and still reports the same.
    """
    spark = wh.spark
    staged = loading.stage_event_records(lines)
    files = loading.load_staged_files(Warehouse(spark, wh.path("_landed")), staged, loading.valid_event_files(lines))
    new = loading.accepted_records(staged).where(in_month_union(F.col("table_name"))).select(*EVENT_COLUMNS)
    found, loaded_items, rejected_items = accepted_items(lines)
    for path in rejected_items:
        log.warning("rejected item file %s", path)

    before = wh.read("best_items") if wh.exists("best_items") else spark.createDataFrame([], BEST_ITEM)
    after = cut_lineage(items.best_item_per_product(before.unionByName(found.select(*ITEM_COLUMNS, F.struct("path", "line_no").alias("load_seq")))), "best-items")
    changed = cut_lineage(products_that_change(before, after), "changed-products")
    days = build.days_to_rebuild(new)
    if not wh.exists(f"_reports/batch={batch}"):
        removed = again = 0
        if wh.exists("customers"):
            raw = wh.read("customers_raw").where(F.col("part") != batch)
            gone = cut_lineage(events_removed_by(new, raw, days), "removed-events")
            of_changed = lambda events: events.join(changed, "product_id", "left_semi").count()
            removed, again = gone.count(), of_changed(build.stored_customers(wh)) - of_changed(gone)
        states = [state for _, _, state, _ in files]
        loaded = states.count(loading.LOADED)
        row = (batch, loaded + len(loaded_items), len(states) - loaded + len(rejected_items), sum(n for *_, n in files), removed, again)
        wh.write_new(f"_reports/batch={batch}", spark.createDataFrame([row], REPORT).drop("batch"))

    if not wh.exists(f"items/batch={batch}"):
        wh.write_new(f"items/batch={batch}", found)
    if wh.exists("customers"):
        build.enrich_again(wh, changed, after)
    if days:
        build.merge_new_rows(wh, batch, new, after)
    wh.replace("best_items", after)
    rows = build.stored_customers(wh).count() if wh.exists("customers") else 0
    wh.write_new(f"_finished/batch={batch}", spark.createDataFrame([(rows,)], "customers_rows long"))


def refresh_customers_by_batch(spark: SparkSession, folder: str, root: str | None = None, max_batches: int | None = None) -> DataFrame:
    """Land the batches one by one, in name order; what each loaded, rejected and changed.

    Pass the `root` of an earlier run to go on after its last finished batch;
    `max_batches` stops after that many batches in this call.
    """
    wh = Warehouse.for_run(spark, "refresh_customers_by_batch", root)
    lines = tables.batch_lines(spark, folder)
    names = [r.batch for r in lines.select("batch").distinct().orderBy("batch").collect()]  # one row per batch
    for batch in [b for b in names if not wh.exists(f"_finished/batch={b}")][:max_batches]:
        of_batch = F.col("path").startswith(f"events/{batch}/") | F.col("path").startswith(f"items/{batch}/")
        land_batch(wh, batch, lines.where(of_batch).drop("batch"))
    if not wh.exists("_finished"):
        return spark.createDataFrame([], f"{REPORT}, customers_rows long")
    read = lambda name: spark.read.schema(f"{name[1]}, batch string").parquet(wh.path(name[0]))
    reports, ends = read(("_reports", REPORT.removeprefix("batch string, "))), read(("_finished", "customers_rows long"))
    return reports.join(ends, "batch").select(*(c.split()[0] for c in REPORT.split(", ")), "customers_rows")


CHANGE_COLUMNS = ["change", *(c for c in FUSED_COLUMNS if c != "price")]


def best_items_of(records: DataFrame) -> DataFrame:
    return items.best_item_per_product(records.select(*ITEM_COLUMNS, F.struct("path", "line_no").alias("load_seq")))


def events_without(gone: DataFrame, raw: DataFrame, batch: str) -> DataFrame:
    """Events that enter or leave `customers` when a batch's rows `gone` are taken out of `raw`: change, time and key.

    An event is stored if its key has no row at most the tolerance before it. Both
    states are judged in one pass over the touched keys and days.
    """
    touched = gone.select(*EVENT_KEY).distinct()
    near = build.null_safe_join(build.rows_near(raw, build.days_to_rebuild(gone)), touched, EVENT_KEY, "left_semi")
    timed = dedup.stored_with_and_without(near, F.col("part") != batch)
    left, came = F.col("stored") & ~F.col("stored_without"), ~F.col("stored") & F.col("stored_without")
    change = F.when(left, "withdrawn").when(came, "restored").alias("change")
    untimed = gone.where("event_time IS NULL").select(F.lit("withdrawn").alias("change"), "event_time", *EVENT_KEY)
    return timed.select(change, "event_time", *EVENT_KEY).where("change IS NOT NULL").unionByName(untimed)


def changes_without(gone: DataFrame, raw: DataFrame, batch: str, before: DataFrame, after: DataFrame, stored: DataFrame) -> DataFrame:
    """Every event of `customers` (`stored`) that taking a batch out removes, brings back or enriches anew.

    `before` and `after` are the best items with and without the batch.
    Withdrawn events show the attributes that they had, the others those they get.
    """
    moved = cut_lineage(events_without(gone, raw, batch), "moved-events")
    out = F.col("change") == "withdrawn"
    changed = products_that_change(before, after)
    # Events without a time have no identity of their own: those of other batches stay, so they are read from the raw rows.
    timed = build.null_safe_join(stored.where("event_time IS NOT NULL"), moved.where(out), ["event_time", *EVENT_KEY], "left_anti")
    untimed = raw.where((F.col("part") != batch) & F.col("event_time").isNull())
    staying = timed.select("event_time", *EVENT_KEY).unionByName(untimed.select("event_time", *EVENT_KEY)).join(changed, "product_id", "left_semi")
    anew = staying.withColumn("change", F.lit("reenriched")).unionByName(moved.where(~out))
    return enrich.enrich_events(moved.where(out), before).select(*CHANGE_COLUMNS).unionByName(enrich.enrich_events(anew, after).select(*CHANGE_COLUMNS))


def withdraw_batch(wh: Warehouse, batch: str, lines: DataFrame) -> DataFrame:
    """Take a landed batch out of the warehouse again; returns the events of `customers` that this changes.

    `lines` are the batch's files. Their rows leave the month tables, the items
    and `customers`, of which only the touched days are rewritten. What is taken
    out moves to a folder of its own, `_withdrawn`, so nothing is lost. The batch
    can be landed again afterwards. A batch that never landed changes nothing.
    """
    spark = wh.spark
    nothing = spark.createDataFrame([], T.StructType([T.StructField("change", T.StringType()), *(FUSED[c] for c in CHANGE_COLUMNS[1:])]))
    if not wh.exists(f"items/batch={batch}"):
        return nothing
    best, rest = wh.read("best_items"), F.col("batch").cast("string") != batch
    after = cut_lineage(best_items_of(wh.read("items").where(rest)), "best-items")
    taken = f"_withdrawn/{uuid.uuid4().hex[:12]}"
    if wh.exists("customers"):
        raw = wh.read("customers_raw").withColumn("part", F.col("part").cast("string"))
        gone = cut_lineage(raw.where(F.col("part") == batch), "withdrawn-rows")
        wh.write_new(f"{taken}/changes", changes_without(gone, raw, batch, best, after, build.stored_customers(wh)))
        changed = cut_lineage(products_that_change(best, after), "changed-products")
        build.refresh_kept(wh, gone, raw.where(F.col("part") != batch), after)
        build.enrich_again(wh, changed, after)
        for day in [r.day for r in gone.select("day").distinct().collect()]:  # at most one a calendar day
            part = f"day={day or '__HIVE_DEFAULT_PARTITION__'}/part={batch}"
            wh.move_in(f"customers_raw/{part}", f"{taken}/customers_raw/{part}")
    else:
        wh.write_new(f"{taken}/changes", nothing)
    wh.replace("best_items", after)
    files = loading.valid_event_files(lines).select("table_name", F.md5("path").alias("file")).collect()  # one row per file
    parts = [f"_landed/{f.table_name}/file={f.file}" for f in files] + [f"{kind}/batch={batch}" for kind in ("items", "_reports", "_finished")]
    for part in parts:
        if wh.exists(part):
            wh.move_in(part, f"{taken}/{part}")
    return wh.read(f"{taken}/changes")


def withdraw_landed_batch(spark: SparkSession, folder: str, batch: str = "b0003", root: str | None = None) -> DataFrame:
    """Take one batch out of the warehouse and list the events of `customers` that this removes, brings back or changes.

    Pass the `root` of a run of refresh_customers_by_batch to withdraw from its
    warehouse; without one, all batches are landed first, the others as one.
    """
    wh = Warehouse.for_run(spark, "withdraw_landed_batch", root)
    lines = tables.batch_lines(spark, folder)
    of_batch = lines.where(F.col("batch") == batch).drop("batch")
    if root is None:
        land_batch(wh, "others", lines.where(F.col("batch") != batch).drop("batch"))
        if not of_batch.isEmpty():
            land_batch(wh, batch, of_batch)
    return withdraw_batch(wh, batch, of_batch)
