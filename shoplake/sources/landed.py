"""Landed CSV files, given as one row per physical line, turned into typed rows.

A file is the set of lines sharing a path. Records may span lines when a quoted
field holds a line break, so a line starts a record exactly when the number of
quotes before it in its file is even. That prefix count is computed with a
two-level scan: lines are cut into fixed-size blocks of line numbers, each block
is scanned in its own task, and only one small summary row per block crosses
blocks. No file, however large, is ever handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import csvtext
from shoplake.functions.names import is_plain_identifier
from shoplake.session import cut_lineage

# Lines per scan block: bounds the rows any one task sorts when splitting records.
LINES_PER_BLOCK = 1 << 16
# Lines of records with line breaks whose numbers are broadcast, at most: about 100 bytes each.
BROADCAST_LINES = 1_000_000

# Column layout of the two landed file kinds: (name, kind) in file order.
EVENT_FIELDS = [
    ("event_time", "timestamp"), ("event_type", "text"), ("product_id", "int"),
    ("price", "price"), ("user_id", "bigint"), ("user_session", "uuid"),
]
ITEM_FIELDS = [("product_id", "int"), ("category_id", "bigint"), ("category_code", "text"), ("brand", "text")]


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def is_event_file(path: Column) -> Column:
    """Whether the month loader takes a file: one under events/ whose name contains '.csv' (case-sensitive)."""
    return path.startswith("events/") & file_name(path).contains(".csv")


def event_table(path: Column) -> Column:
    """The table an event file loads into: its name with every '.csv' removed, lower-cased."""
    return F.lower(F.replace(file_name(path), F.lit(".csv"), F.lit("")))


def is_item_file(path: Column, names: tuple[str, ...] = ("item.csv",)) -> Column:
    """Whether a file lies under items/ and its name is exactly one of `names`."""
    return path.startswith("items/") & file_name(path).isin(*names)


def discover_event_files(files: DataFrame) -> DataFrame:
    """Event files the month loader takes, with the table each loads into.

    `files` has a column path, in any number of rows a file. The table name is
    valid when it is a plain identifier. Output: path, file_name, table_name, valid.
    """
    path = F.col("path")
    return files.where(is_event_file(path)).select("path").distinct().select(
        "path", file_name(path).alias("file_name"), event_table(path).alias("table_name"), is_plain_identifier(event_table(path)).alias("valid"))


def item_files(files: DataFrame, names: tuple[str, ...] = ("item.csv",)) -> DataFrame:
    """Paths under items/ whose file name is exactly one of `names`."""
    return files.where(is_item_file(F.col("path"), names)).select("path").distinct()


def split_records(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK, open_text: bool = True) -> DataFrame:
    """Group physical lines into CSV records.

    Input: path, line_no, line (rows repeated at one path and line_no are copies).
    Output: path, line_no (first line of the record), text (its lines joined by
    a line break), n_lines, closed (False when a quote is still open at the end
    of the file). Such an open record runs from its quote to the end of the file;
    without `open_text` its text is left empty, so no task holds the rest of a file.
    Where a file's first line ends in a carriage return, its lines end in both
    marks, and each record loses the one at its end; those within quotes stay.
    """
    blk = F.floor(F.col("line_no") / F.lit(lines_per_block))
    base = lines.select("path", "line_no", "line").withColumn("_blk", blk)
    w = Window.partitionBy("path", "_blk").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    scanned = (
        base.withColumn("_dup", F.coalesce(F.lag("line_no").over(w) == F.col("line_no"), F.lit(False)))
        .where(~F.col("_dup"))
        .withColumn("_q", csvtext.quote_parity(F.col("line")))
        .withColumn("_x", (F.coalesce(F.sum("_q").over(before), F.lit(0)) % 2).cast("int"))
        .withColumn("_last0", F.max(F.when(F.col("_x") == 0, F.col("line_no"))).over(upto))
        .withColumn("_last1", F.max(F.when(F.col("_x") == 1, F.col("line_no"))).over(upto))
    )
    # The scanned lines feed the block summary and both record branches; write
    # them once to the shared checkpoint folder instead of re-running the scan.
    scanned = cut_lineage(scanned, "scanned-lines")
    # One summary row per block: its quote parity and, for either parity entering
    # the block, the last line in it that would start a record.
    blocks = scanned.groupBy("path", "_blk").agg(
        (F.sum("_q") % 2).cast("int").alias("_tot"),
        F.max(F.when(F.col("_x") == 0, F.col("line_no"))).alias("_b0"),
        F.max(F.when(F.col("_x") == 1, F.col("line_no"))).alias("_b1"),
        F.max((F.col("line_no") == 1) & F.col("line").endswith("\r")).alias("_cr"),
    )
    bw = Window.partitionBy("path").orderBy("_blk")
    blocks = (
        blocks.withColumn("_carry", (F.coalesce(F.sum("_tot").over(bw.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)) % 2).cast("int"))
        .withColumn("_bstart", F.when(F.col("_carry") == 0, F.col("_b0")).otherwise(F.col("_b1")))
        .withColumn("_before", F.max("_bstart").over(bw.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_open", (F.sum("_tot").over(Window.partitionBy("path")) % 2) == 1)
        .withColumn("_last", F.max("_bstart").over(Window.partitionBy("path")))
        .withColumn("_cr", F.max("_cr").over(Window.partitionBy("path")))
        .select("path", "_blk", "_carry", "_before", "_cr", F.when(F.col("_open"), F.col("_last")).alias("_open_rec"))
    )
    tagged = (
        scanned.join(blocks, ["path", "_blk"])
        .withColumn("_start", ((F.col("_carry") + F.col("_x")) % 2) == 0)
        .withColumn("_rec", F.coalesce(F.when(F.col("_carry") == 0, F.col("_last0")).otherwise(F.col("_last1")),
                                       F.col("_before")))
    )
    text = lambda found: F.when(F.col("_cr") & found.endswith("\r"), F.left(found, F.length(found) - 1)).otherwise(found)
    one_line = F.col("_start") & (F.col("_q") == 0)
    single = tagged.where(one_line).select(
        "path", "line_no", text(F.col("line")).alias("text"), F.lit(1).cast("long").alias("n_lines"),
        F.lit(True).alias("closed"),
    )
    part = F.struct("line_no", "line")
    if not open_text:
        part = F.when(~F.col("_rec").eqNullSafe(F.col("_open_rec")), part)
    # Only the rare lines of multi-line records are grouped (a small shuffle).
    multi = (
        tagged.where(~one_line)
        .groupBy("path", F.col("_rec").alias("line_no"))
        .agg(
            F.sort_array(F.collect_list(part)).alias("_parts"),
            F.count(F.lit(1)).alias("n_lines"),
            (F.sum("_q") % 2 == 0).alias("closed"),
            F.max("_cr").alias("_cr"),
        )
        .select("path", "line_no", text(F.array_join(F.col("_parts.line"), "\n")).alias("text"), "n_lines", "closed")
    )
    return single.unionByName(multi)


def join_broken_lines(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records, without a shuffle of records that have one line.

    For files that hold each line once, close every quote and have a bounded size,
    such as exported ones. Columns as in `split_records`. Only the numbers of lines
    with an odd number of quotes, at which texts with line breaks begin and end, are sorted.
    """
    ends = lines.where(csvtext.quote_parity(F.col("line")) == 1).select("path", "line_no")
    in_file = Window.partitionBy("path").orderBy("line_no")
    spans = ends.select("path", F.col("line_no").alias("first"), F.lead("line_no").over(in_file).alias("last"), (F.row_number().over(in_file) % 2 == 1).alias("opens"))
    of_record = F.explode(F.sequence("first", F.coalesce("last", "first"))).alias("line_no")
    inner = cut_lineage(spans.where("opens").select("path", "first", F.col("last").isNotNull().alias("closed"), of_record), "broken-lines")
    if inner.count() <= BROADCAST_LINES:
        inner = F.broadcast(inner)
    whole = lines.join(inner, ["path", "line_no"], "left_anti").select(
        "path", "line_no", F.col("line").alias("text"), F.lit(1).cast("long").alias("n_lines"), F.lit(True).alias("closed"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = lines.join(inner, ["path", "line_no"]).groupBy("path", "first", "closed").agg(parts.alias("parts"), F.count(F.lit(1)).alias("n_lines"))
    return whole.unionByName(joined.select("path", F.col("first").alias("line_no"), F.array_join("parts.line", "\n").alias("text"), "n_lines", "closed"))


def check_records(records: DataFrame, fields: list[tuple[str, str]], materialize: bool = True) -> DataFrame:
    """Decode and type-check data records (the header record at line 1 is dropped).

    Adds one typed column per field and `reason`: NULL for a good record, else
    'blank', 'field_count', or the first column whose value fails its type.
    With `materialize` the result is written once and read back, so later filters on `reason`
    do not re-run the parse; callers that write the result right away skip it.
    """
    data = records.where(F.col("line_no") != 1)
    well_formed = F.col("closed") & F.col("text").rlike(csvtext.RECORD_REGEX)
    raw = csvtext.raw_fields(F.col("text"))
    n = len(fields)
    shaped = data.withColumn("_raw", F.when(well_formed, raw)).withColumn(
        "_count_ok", F.coalesce(F.size("_raw") == n, F.lit(False)))
    decoded = [csvtext.field_value(F.try_element_at(F.col("_raw"), F.lit(i + 1))).alias(f"_t{i}") for i in range(n)]
    shaped = shaped.select("*", *decoded)
    reason = F.when(F.col("closed") & (F.col("text") == ""), F.lit("blank")).when(~F.col("_count_ok"), F.lit("field_count"))
    for i, (name, kind) in enumerate(fields):
        reason = reason.when(~csvtext.value_ok(F.col(f"_t{i}"), kind), F.lit(name))
    typed = [
        F.when(F.col("_count_ok"), csvtext.typed_value(F.col(f"_t{i}"), kind)).alias(name)
        for i, (name, kind) in enumerate(fields)
    ]
    checked = shaped.select(*[c for c in records.columns], *typed, reason.alias("reason"))
    if not materialize:
        return checked
    # A filter on `reason` would otherwise be pushed below these projections and
    # repeat the whole parse inside it; cut the lineage once so filters stay cheap.
    return cut_lineage(checked, "checked-records")


def event_file_records(lines: DataFrame, materialize: bool = True, open_text: bool = True) -> DataFrame:
    """Typed records of every valid event file, with table_name and reason."""
    path = F.col("path")
    chosen = lines.where(is_event_file(path) & is_plain_identifier(event_table(path)))
    recs = check_records(split_records(chosen, open_text=open_text), EVENT_FIELDS, materialize)
    return recs.withColumn("table_name", event_table(path))


def item_file_records(lines: DataFrame, names: tuple[str, ...] = ("item.csv",), open_text: bool = True) -> DataFrame:
    """Typed records of the chosen item files, with reason."""
    chosen = lines.where(is_item_file(F.col("path"), names))
    return check_records(split_records(chosen, open_text=open_text), ITEM_FIELDS)
