"""Loading landed CSV files (given as lines in `csv_lines`) into warehouse tables.

Parsing is strict: one bad record rejects its whole file, and every file enters
its table in a step of its own, so a rejected file leaves its table as it was.
All files are parsed in one distributed pass and written by one job.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.names import in_month_union
from shoplake.operators import dedup, enrich, rows
from shoplake.schemas import EVENT, EVENT_COLUMNS, FUSED, ITEM_COLUMNS
from shoplake.session import cut_lineage
from shoplake.sources import landed, tables
from shoplake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED, REJECTED, SKIPPED = "loaded", "rejected", "skipped"
# Item files whose records are checked; only the first kind is loaded.
ITEM_FILE_NAMES = ("item.csv", "item_old.csv")


def discover_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Event files the month loader takes; creates an empty table per valid new name."""
    found = landed.discover_event_files(tables.landed_files(spark, folder))
    wh = Warehouse.for_run(spark, "discover_event_files")
    listing = found.collect()  # one row per landed file
    for row in sorted({r.table_name for r in listing if r.valid}):
        wh.create(row, EVENT)
    for r in listing:
        if not r.valid:
            log.warning("file %s gives no valid table name (%r); nothing created", r.path, r.table_name)
    return found


def landed_record_schema() -> str:
    """Schema of loaded month-file records, as a DDL string."""
    return ("table_name string, path string, line_no long, event_time timestamp, event_type string, "
            "product_id int, price decimal(8,2), user_id long, user_session string")


def stage_event_records(lines: DataFrame) -> DataFrame:
    """Typed records of every valid event file, parsed once and written down."""
    recs = landed.event_file_records(lines, materialize=False, open_text=False)
    return cut_lineage(recs.select("table_name", "path", "line_no", "reason", *EVENT_COLUMNS), "event-records")


def accepted_records(staged: DataFrame) -> DataFrame:
    """The records of the files without a bad record."""
    bad = staged.where(F.col("reason").isNotNull()).select("path").distinct()
    return staged.join(bad, "path", "left_anti").select("table_name", "path", "line_no", *EVENT_COLUMNS)


def file_verdicts(staged: DataFrame, files: DataFrame) -> list:
    """Per valid file: path, table_name, file (a name for its folder), records and bad records.

    Files come from discovery, so a header-only file appears with no records.
    """
    counts = staged.groupBy("path").agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("bad"))
    return (
        files.select("path", "table_name").join(counts, "path", "left")
        .select("path", "table_name", F.md5("path").alias("file"), F.coalesce("records", F.lit(0)).alias("records"),
                F.coalesce("bad", F.lit(0)).alias("bad"))
        .orderBy("path").collect()
    )


def valid_event_files(files: DataFrame) -> DataFrame:
    return landed.discover_event_files(files).where("valid").select("path", "table_name")


def load_staged_files(wh: Warehouse, staged: DataFrame, files: DataFrame) -> list[tuple[str, str, str, int]]:
    """Add each accepted file to its table; returns (path, table_name, state, rows loaded) per file.

    One job writes the rows of all files, split by file. Each file then enters
    its table as a folder of its own, in one step, so a stopped load can be
    repeated: files that are in their table already are left as they are.
    """
    # Blocks of lines spread a large file over tasks, and keep the parts of a small one together.
    block = F.floor(F.col("line_no") / F.lit(landed.LINES_PER_BLOCK))
    good = accepted_records(staged).repartition("path", block)
    written = wh.stage(good.select("table_name", F.md5("path").alias("file"), *EVENT_COLUMNS), "table_name", "file")
    report = []
    for v in file_verdicts(staged, files):
        if v.bad:
            log.warning("rejected %s: %d bad records; table %s unchanged", v.path, v.bad, v.table_name)
            report.append((v.path, v.table_name, REJECTED, 0))
            continue
        part = f"{v.table_name}/file={v.file}"
        if not wh.exists(part):
            if v.records:
                wh.move_in(f"{written}/table_name={v.table_name}/file={v.file}", part)
            else:
                wh.write_new(part, wh.spark.createDataFrame([], EVENT))
        report.append((v.path, v.table_name, LOADED, int(v.records)))
    return report


def load_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every valid month file into its table; a file with a bad record loads nothing."""
    wh = Warehouse.for_run(spark, "load_month_files")
    lines = tables.csv_lines(spark, folder)
    staged = stage_event_records(lines)
    load_staged_files(wh, staged, valid_event_files(tables.landed_files(spark, folder)))
    return accepted_records(staged)


def item_records(lines: DataFrame, names: tuple[str, ...] = ("item.csv",)) -> DataFrame:
    return landed.item_file_records(lines, names, open_text=False)


def load_items_table(wh: Warehouse, lines: DataFrame, table: str = "items") -> DataFrame:
    """Load every items folder's item.csv into `table`, with row ids in load order.

    Refuses to run when the table exists. Rejected files contribute no rows, and
    the table is written in one write, so a failure leaves no table behind.
    """
    if wh.exists(table):
        raise FileExistsError(f"table {table} already exists")
    recs = item_records(lines)
    bad = recs.where(F.col("reason").isNotNull()).select("path").distinct()
    for r in bad.collect():  # one row per rejected file
        log.warning("rejected item file %s", r.path)
    good = recs.join(bad, "path", "left_anti")
    numbered = rows.number_rows(
        good, ["path", "line_no"], [F.col("path"), F.floor(F.col("line_no") / F.lit(rows.ROWS_PER_BLOCK))])
    out = numbered.select("path", "line_no", "row_id", *ITEM_COLUMNS)
    if out.isEmpty():
        return out
    wh.write_new(table, out)
    return wh.read(table)


def load_item_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Load item.csv files into the items table, keeping duplicates and load order."""
    wh = Warehouse.for_run(spark, "load_item_catalogue")
    return load_items_table(wh, tables.csv_lines(spark, folder))


def bad_records(lines: DataFrame) -> DataFrame:
    """Every record strict loading rejects: path, line_no, line, reason."""
    ev = landed.event_file_records(lines)
    it = landed.item_file_records(lines, ITEM_FILE_NAMES)
    cols = ["path", "line_no", F.col("text").alias("line"), "reason"]
    return ev.where(F.col("reason").isNotNull()).select(*cols).unionByName(
        it.where(F.col("reason").isNotNull()).select(*cols))


def quarantine_bad_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected record, with its reason, to the `quarantine` table."""
    wh = Warehouse.for_run(spark, "quarantine_bad_csv_lines")
    wh.write_new("quarantine", bad_records(tables.csv_lines(spark, folder)))
    return wh.read("quarantine")


def csv_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, records, bad records and which loader takes it."""
    lines = tables.csv_lines(spark, folder)
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    split = cut_lineage(landed.split_records(lines, open_text=False), "records")
    recs = split.where(F.col("line_no") != 1).groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    events = valid_event_files(lines).select("path", F.lit("events").alias("_ev"))
    items_ = landed.item_files(lines).select("path", F.lit("items").alias("_it"))
    kinds = [(events, landed.EVENT_FIELDS), (landed.item_files(lines, ITEM_FILE_NAMES), landed.ITEM_FIELDS)]
    checked = [landed.check_records(split.join(files, "path", "left_semi"), fields, materialize=False).select("path", "reason")
               for files, fields in kinds]
    bad = reduce(DataFrame.unionByName, checked).groupBy("path").agg(F.count("reason").alias("_bad"))
    loader = F.coalesce(F.col("_ev"), F.col("_it"), F.lit("none"))
    return (
        counts.join(recs, "path", "left").join(events, "path", "left").join(items_, "path", "left")
        .join(bad, "path", "left")
        .select(
            "path", "lines", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            loader.alias("loader"), F.coalesce("_bad", F.lit(0)).cast("long").alias("bad_records"),
        )
        .withColumn("loadable", (F.col("loader") != "none") & (F.col("bad_records") == 0))
    )


def resume_month_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Restart a stopped month load from the load log; report every valid file's state.

    The first run copies the given load log into the warehouse; passing the
    `root` of that run again continues from the log as it now stands. Only files
    that the log does not name as loaded are parsed. A file that entered its
    table just before a stop, and so is missing in the log, is logged by the
    next run and not loaded again.
    """
    wh = Warehouse.for_run(spark, "resume_month_load", root)
    if not wh.exists("load_log"):
        wh.write_new("load_log", tables.load_log(spark, folder))
    prior = wh.read("load_log")
    last_attempt, last_run = prior.agg(F.coalesce(F.max("attempt_id"), F.lit(-1)), F.coalesce(F.max("run_id"), F.lit(-1))).first()
    done = prior.where(F.col("status") == LOADED).select("path").distinct()
    lines = tables.csv_lines(spark, folder)
    files = valid_event_files(tables.landed_files(spark, folder))
    staged = stage_event_records(lines.join(done, "path", "left_anti"))
    report = load_staged_files(Warehouse(spark, wh.path("_landed")), staged, files.join(done, "path", "left_anti"))
    attempts = [
        (last_attempt + n, last_run + 1, path, table, LOADED if state == LOADED else "failed", count if state == LOADED else None)
        for n, (path, table, state, count) in enumerate(report, 1)
    ]
    entries = spark.createDataFrame(
        attempts, "attempt_id long, run_id long, path string, table_name string, status string, rows_loaded long")
    now = F.current_timestamp()
    wh.append("load_log", entries.withColumn("started_at", now).withColumn("finished_at", now).select(*prior.columns))
    skipped = files.join(done, "path", "left_semi").select(
        "path", "table_name", F.lit(SKIPPED).alias("state"), F.lit(0).cast("long").alias("rows"))
    return skipped.unionByName(spark.createDataFrame(report, skipped.schema))


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The whole build: landed CSV files to the enriched customers table.

    `folder` holds the table csv_lines, or the files themselves: event files in
    folders below events/ and item files in folders below items/.
    """
    wh = Warehouse.for_run(spark, "build_customers")
    lines = tables.csv_lines(spark, folder)
    found = landed.discover_event_files(tables.landed_files(spark, folder))
    for r in found.where("NOT valid").collect():  # one row per such file
        log.warning("rejected %s: it gives no valid table name (%r)", r.path, r.table_name)
    # Landed tables have a folder of their own: a file may be named like one of this job's tables.
    month_files = Warehouse(spark, wh.path("_landed"))
    load_staged_files(month_files, stage_event_records(lines), found.where("valid").select("path", "table_name"))
    load_items_table(wh, lines)
    month_tables = in_union(spark, month_files.tables())
    wh.create("customers", EVENT)
    if month_tables:
        union = reduce(DataFrame.unionAll, [month_files.read(t).select(*EVENT_COLUMNS) for t in month_tables])
        wh.append("customers", dedup.canonical_sessions(union))
    wh.replace("customers", dedup.kept_events(wh.read("customers")))
    if wh.exists("items"):
        items_tbl = wh.read("items").withColumnRenamed("row_id", "load_seq")
        fused = enrich.fuse_customers(wh.read("customers"), items_tbl)
    else:
        fused = wh.read("customers").select(
            *EVENT_COLUMNS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in FUSED.fields[6:]])
    wh.replace("customers", fused)
    return wh.read("customers")


def in_union(spark: SparkSession, names: list[str]) -> list[str]:
    """Those of the given tables whose names let them enter the customers union."""
    listed = spark.createDataFrame([(n,) for n in names], "name string")
    return [r.name for r in listed.where(in_month_union(F.col("name"))).orderBy("name").collect()]
