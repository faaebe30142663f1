"""Streaming jobs: files and events arrive over time; results equal the batch jobs.

Every job reads its input table as a file stream and handles each micro-batch
with `foreachBatch`. Each batch's output is written under a folder named after
the batch id with overwrite mode, so a batch replayed after a restart (the
stream's checkpoint records which batches committed) replaces its own output
instead of adding to it. Repeat removal keeps all rows seen so far and
recomputes only the keys a batch touches, so late rows are never dropped and
can still turn a stored row into a repeat.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.names import in_month_union
from shoplake.functions.uuid import packed_text, unpacked_text
from shoplake.operators import dedup, rows
from shoplake.plans import analytics, build, loading
from shoplake.schemas import EVENT_COLUMNS, FUSED_COLUMNS
from shoplake.sources import landed, tables
from shoplake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files of input table `name` (schema taken from the table).

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is picked out of its parent folder by name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(stream: DataFrame, wh: Warehouse, name: str, handle) -> None:
    """Run `handle(batch_df, batch_id)` over everything available, then stop.

    The checkpoint lets a restarted run continue after the last committed batch.
    """
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", wh.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _month_rows(stream: DataFrame) -> DataFrame:
    return dedup.canonical_sessions(
        stream.where(in_month_union(F.col("source_table"))).select(*EVENT_COLUMNS))


def stream_events_per_minute(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw month-table events per one-minute window and event type, however late.

    Each batch writes its own partial counts; the result sums them, so no
    aggregation state grows in the stream.
    """
    wh = Warehouse.for_run(spark, "stream_events_per_minute", root)
    src = table_stream(spark, folder, "shop_events")
    timed = src.where(in_month_union(F.col("source_table")) & F.col("event_time").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("event_time", "1 minute").start.alias("window_start"), "event_type").agg(
            F.count(F.lit(1)).alias("events"))
        counts.write.mode("overwrite").parquet(wh.path(f"minute_counts/batch={batch_id}"))

    run_to_end(timed, wh, "minute_counts", handle)
    if not wh.exists("minute_counts"):
        return spark.createDataFrame([], "window_start timestamp, event_type string, events long")
    return wh.read("minute_counts").groupBy("window_start", "event_type").agg(
        F.sum("events").cast("long").alias("events"))


def _merge_stream(spark: SparkSession, folder: str, job: str, catalog: DataFrame | None, root: str | None = None) -> Warehouse:
    wh = Warehouse.for_run(spark, job, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        build.merge_new_rows(wh, str(batch_id), batch, catalog)
        batch.unpersist()

    run_to_end(_month_rows(table_stream(spark, folder, "shop_events")), wh, job, handle)
    return wh


def _with_short_sessions(rows_: DataFrame, totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Totals of rows, computed with session ids in their short form."""
    found = totals(rows_.withColumn("user_session", packed_text(F.col("user_session"))))
    return found.withColumn("user_session", unpacked_text(F.col("user_session")))


def _update_session_days(wh: Warehouse, raw: DataFrame, days: list) -> None:
    """Replace the totals that sessions have on the given days, from the kept ones of their raw rows; other days are not read."""
    def totals(near: DataFrame) -> DataFrame:
        kept = dedup.remove_repeat_events(near.select(*EVENT_COLUMNS), ties=["price"], by_day_of="user_session")
        return analytics.session_summary_of(kept.where(build.on_days(days)), "day")

    of_sessions = build.rows_near(raw, days).where(F.col("user_session").isNotNull())
    wh.replace_partitions("session_days", _with_short_sessions(of_sessions, totals), "day", days)


def stream_remove_repeat_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Kept month-table events, maintained as rows stream in (late rows included).

    Pass the `root` of an earlier run to restart from its stream checkpoint.
    """
    wh = _merge_stream(spark, folder, "stream_remove_repeat_events", None, root=root)
    return wh.read("customers").select(*EVENT_COLUMNS) if wh.exists("customers") else \
        spark.createDataFrame([], build.EVENT)


def stream_fuse_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Kept events with catalogue attributes, upserted as events stream in."""
    catalog = tables.catalog_rows(spark, folder)
    wh = _merge_stream(spark, folder, "stream_fuse_events", catalog, root=root)
    return wh.read("customers").select(*FUSED_COLUMNS) if wh.exists("customers") else \
        spark.createDataFrame([], build.FUSED)


def stream_session_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-session totals, updated when a session's kept rows change."""
    wh = Warehouse.for_run(spark, "stream_session_totals", root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        raw, days = build.store_raw_rows(wh, str(batch_id), batch), build.days_to_rebuild(batch)
        if days:
            _update_session_days(wh, raw, days)
        batch.unpersist()

    run_to_end(_month_rows(table_stream(spark, folder, "shop_events")), wh, "stream_session_totals", handle)
    nothing = analytics.session_summary_of(spark.createDataFrame([], build.EVENT))
    if not wh.exists("session_days"):
        return nothing
    return _with_short_sessions(spark.read.schema(nothing.schema).parquet(wh.path("session_days")), analytics.merged_sessions)


def _record_batch_files(wh: Warehouse, batch_id: int, report: list[tuple[str, str, str, int]]) -> None:
    wh.spark.createDataFrame(report, "path string, table_name string, state string, rows long").write.mode(
        "overwrite").parquet(wh.path(f"handled_files/batch={batch_id}"))


def _batches_of(files: DataFrame, touched: DataFrame) -> Column:
    """A condition on `batch` that holds for the batches with any of the touched files; it prunes partitions."""
    found = files.join(touched, "path", "left_semi").select("batch").distinct()
    return F.col("batch").isin([r.batch for r in found.collect()])  # mostly one: files arrive complete


def _lines_so_far(wh: Warehouse, batch: DataFrame, batch_id: int) -> DataFrame:
    """Store a batch's lines; give all lines up to now of the files it touches.

    A file's lines may arrive in several batches, so each touched file is judged
    again as a whole. Only the batches that had lines of these files are read.
    """
    batch.select("path", "line_no", "line").write.mode("overwrite").parquet(wh.path(f"landed_lines/batch={batch_id}"))
    wh.read(f"landed_lines/batch={batch_id}").select("path").distinct().write.mode("overwrite").parquet(wh.path(f"landed_files/batch={batch_id}"))
    touched = wh.read(f"landed_files/batch={batch_id}")
    held = _batches_of(wh.read("landed_files").where(F.col("batch") <= batch_id), touched)
    return wh.read("landed_lines").where(held).join(touched, "path", "left_semi").select("path", "line_no", "line")


def _latest(records: DataFrame, judged: DataFrame) -> DataFrame:
    """Of the records of each file, those of the last batch that judged it."""
    return records.join(judged.groupBy("path").agg(F.max("batch").alias("batch")), ["path", "batch"], "left_semi")


def _loaded_records(wh: Warehouse) -> DataFrame:
    """Records of accepted files by batch and UTC day; a file that was judged again has some in several batches."""
    schema = f"{loading.landed_record_schema()}, batch int, day date"
    return wh.spark.read.schema(schema).parquet(wh.path("loaded_records"))


def _load_batch_files(wh: Warehouse, lines: DataFrame, batch_id: int) -> list[tuple[str, str, str, int]]:
    """Parse and judge the event files with the given lines, and put their rows into their tables.

    Each file has a folder of its own in its table. Only the folders of these
    files are replaced.
    """
    recs = landed.event_file_records(lines, materialize=False, open_text=False).select(
        "table_name", "path", "line_no", "reason", *EVENT_COLUMNS)
    recs.write.mode("overwrite").parquet(wh.path(f"staged_event_records/batch={batch_id}"))
    staged = wh.read(f"staged_event_records/batch={batch_id}")
    good = loading.accepted_records(staged).withColumn("day", F.to_date("event_time"))
    good.repartitionByRange("day", "event_time").write.mode("overwrite").partitionBy("day").parquet(wh.path(f"loaded_records/batch={batch_id}"))
    month_tables, report, files = Warehouse(wh.spark, wh.path("_landed")), [], {}
    for v in loading.file_verdicts(staged, loading.valid_event_files(lines)):  # one row per file of the batch
        if v.bad:
            log.warning("rejected %s: %d bad records", v.path, v.bad)
        report.append((v.path, v.table_name, loading.REJECTED if v.bad else loading.LOADED, 0 if v.bad else int(v.records)))
        if not v.bad or month_tables.exists(v.table_name):  # a rejected file alone makes no table
            files.setdefault(v.table_name, []).append(v.file)
    for table, parts in files.items():
        rows_of = good.where(F.col("table_name") == table).select(F.md5("path").alias("file"), *EVENT_COLUMNS)
        month_tables.replace_partitions(table, rows_of, "file", parts)
        for part in parts:
            if not month_tables.exists(f"{table}/file={part}"):  # keeps a table without rows readable
                month_tables.write_new(f"{table}/file={part}", wh.spark.createDataFrame([], build.EVENT))
    _record_batch_files(wh, batch_id, report)
    return report


def stream_load_landed_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load month files as they land; restarts never load a file twice."""
    wh = Warehouse.for_run(spark, "stream_load_landed_files", root)
    run_to_end(table_stream(spark, folder, "csv_lines"), wh, "load",
               lambda batch, batch_id: _load_batch_files(wh, _lines_so_far(wh, batch, batch_id), batch_id))
    cols = ["table_name", "path", "line_no", *EVENT_COLUMNS]
    if not wh.exists("loaded_records"):
        return spark.createDataFrame([], loading.landed_record_schema())
    return _latest(_loaded_records(wh), wh.read("handled_files")).select(*cols)


def stream_quarantine_bad_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine bad landed records as files arrive."""
    wh = Warehouse.for_run(spark, "stream_quarantine_bad_lines", root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _lines_so_far(wh, batch, batch_id)
        loading.bad_records(lines).write.mode("overwrite").parquet(wh.path(f"quarantine/batch={batch_id}"))

    run_to_end(table_stream(spark, folder, "csv_lines"), wh, "quarantine", handle)
    if not wh.exists("quarantine"):
        return spark.createDataFrame([], "path string, line_no long, line string, reason string")
    return _latest(wh.read("quarantine"), wh.read("landed_files")).select("path", "line_no", "line", "reason")


def stream_build_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the enriched customers table current as month and item files land.

    Rows that a batch adds to the accepted files, or takes away because a file
    turned out bad, change `customers` day partition by day partition. When an
    item file lands, the days with events of its products are enriched again.
    """
    wh = Warehouse.for_run(spark, "stream_build_customers", root)

    def catalogue() -> DataFrame | None:
        """Accepted item records numbered in load order, as catalogue rows."""
        if not wh.exists("item_records"):
            return None
        recs = _latest(wh.read("item_records"), wh.read("landed_files"))
        good = recs.join(recs.where(F.col("reason").isNotNull()).select("path").distinct(), "path", "left_anti")
        numbered = rows.number_rows(
            good, ["path", "line_no"], [F.col("path"), F.floor(F.col("line_no") / F.lit(rows.ROWS_PER_BLOCK))],
            "load_seq")
        return numbered.select("load_seq", "product_id", "category_id", "category_code", "brand")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _lines_so_far(wh, batch, batch_id)
        report = _load_batch_files(wh, lines, batch_id)
        new_items = landed.item_file_records(lines, open_text=False)
        has_items = not new_items.isEmpty()
        if has_items:
            new_items.write.mode("overwrite").parquet(wh.path(f"item_records/batch={batch_id}"))
        catalog = catalogue()
        if catalog is None:
            catalog = spark.createDataFrame([], build.CATALOG_ROW)
        touched = wh.read(f"landed_files/batch={batch_id}")
        if has_items and wh.exists("customers"):
            products = wh.read("item_records").where(_batches_of(wh.read("landed_files"), touched)).join(touched, "path", "left_semi").select("product_id").distinct()
            build.enrich_again(wh, products, catalog)
        if report:
            loaded = _loaded_records(wh).where(in_month_union(F.col("table_name")))
            judged = wh.read("handled_files")
            # The touched files' rows as they are now and as they were merged before.
            changed = loaded.where(_batches_of(judged, touched)).join(touched, "path", "left_semi")
            now = _latest(loaded, judged)
            build.refresh_kept(wh, changed, now, catalog)

    run_to_end(table_stream(spark, folder, "csv_lines"), wh, "build", handle)
    if not wh.exists("customers"):
        return spark.createDataFrame([], build.FUSED)
    return build.stored_customers(wh).select(*FUSED_COLUMNS)


# Reference statement (DuckDB) of what the per-minute stream ends with.
EVENTS_PER_MINUTE_SQL = """
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', event_time))) AS window_start, event_type,
       count(*) AS events
FROM shop_events
WHERE regexp_full_match(source_table, '(?s)data_202._...') AND event_time IS NOT NULL
GROUP BY 1, 2"""
