"""Mix sources to target weights: Pfair scheduling of blocks of rows, with SQL functions only.

Time is counted in blocks. At any time each source is due its share by weight of
the blocks so far; when a source runs out, the others share at their weights. A
source's k-th block may not run before k blocks of it are due (the release) and
must have run when k + 1 are (the deadline). Taking the earliest deadline among
released blocks meets all deadlines, so at any time each source is less than one
block away from its target, however long the mix is. No row is dropped or repeated.

Cycles of slots are scheduled side by side. Which blocks have run when a cycle
begins depends only on blocks released since the longest wait before, so each
cycle's schedule starts one cycle early, with the right number of blocks run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.words import packed, prepare, read_documents, unpacked

#: Rows in a block, and the fewest blocks in a cycle.
BLOCK_ROWS, CYCLE = 16, 500
#: Rows of one source that are numbered together, on average.
NUMBERED = 4096
#: Shares this close to a whole number of blocks count as whole.
ROUNDING = 1e-6


def root_weights(frame: DataFrame, source: str = "source", power: float = 0.5) -> DataFrame:
    """source, weight: row counts raised to a power below 1, which gives small sources more than their share."""
    return frame.groupBy(F.col(f"`{source}`").alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def _key(source: str) -> Column:
    """Null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("_source")


def _numbered(frame: DataFrame, source: str, id: str) -> DataFrame:
    """Number the rows of each source from 0 in an order drawn by hash, in parts that no source's size makes large."""
    parts = F.greatest(F.lit(1), F.ceil(F.lit(frame.count() / NUMBERED))).cast("int")
    rows = frame.withColumn("_source", _key(source)).withColumn("_drawn", F.xxhash64(f"`{id}`")).withColumn("_part", F.pmod("_drawn", parts))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_source", "_part").agg(F.count("*").alias("n")).select("_source", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy("_source", "_part").orderBy("_drawn", f"`{id}`")) - 1
    return rows.withColumn("_number", number).join(offsets, ["_source", "_part"]).withColumn("_number", F.col("_number") + F.col("_offset"))


def _blocks(sources: DataFrame, totals: DataFrame) -> DataFrame:
    """_source, block, release, deadline of every block, and the columns `total` and `length` of `totals`."""
    spread = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = sources.withColumn("part", F.explode(F.expr(f"sequence(0L, (blocks - 1) div {NUMBERED})"))).repartition(spread, "_source", "part")
    each = parts.withColumn("block", F.explode(F.expr(f"sequence(part * {NUMBERED}, least(blocks, (part + 1) * {NUMBERED}) - 1)")))
    # When a source is due `done` blocks, each other one is due as many for its weight, or all it has.
    due = lambda done: F.aggregate("every", F.lit(0.0), lambda sum, x: sum + F.least(x["blocks"].cast("double"), x["weight"] * (done / F.col("weight"))))
    return each.crossJoin(F.broadcast(totals)).select(
        "_source",
        "block",
        F.floor(due(F.col("block")) + ROUNDING).alias("release"),
        F.ceil(due(F.col("block") + 1) - ROUNDING).alias("deadline"),
        "total",
        "length",
    )


def _earliest_deadlines(events: Column, ahead: Column, start: Column, end: Column) -> Column:
    """The block that runs in each slot from `start` to `end`.

    `events` has the blocks released at each slot, in order; those released
    before the start come first, at -1, and the first `ahead` of them have run.
    """

    def slot(state: Column, t: Column) -> Column:
        event = F.get(events, state["next"])
        due = F.coalesce(event["at"] == t, F.lit(False))
        waiting = F.when(due, F.concat(state["waiting"], event["released"])).otherwise(state["waiting"])
        run = lambda x: F.struct(x.alias("waiting"), F.array_min(x).alias("first"))
        return F.transform(
            F.transform(F.array(waiting), run),
            lambda x: F.struct(
                F.filter(x["waiting"], lambda y: y != x["first"]).alias("waiting"),
                (state["next"] + due.cast("int")).alias("next"),
                F.concat(state["order"], F.array(x["first"])).alias("order"),
            ),
        )[0]

    def piece(state: Column, first: Column) -> Column:
        # Orders are built in short pieces, as appending copies an array.
        begin = F.struct(state["waiting"], state["next"], F.slice(events[0]["released"], 1, 0).alias("order"))
        done = F.aggregate(F.sequence(first, F.least(first + CYCLE, end) - 1), begin, slot)
        return F.transform(F.array(done), lambda x: F.struct(x["waiting"], x["next"], F.concat(state["orders"], F.array(x["order"])).alias("orders")))[0]

    early, released = events[0]["at"] == -1, events[0]["released"]
    left = F.when(early, F.slice(released, ahead + 1, F.size(released))).otherwise(F.slice(released, 1, 0))
    begin = F.struct(left.alias("waiting"), early.cast("int").alias("next"), F.slice(F.array(released), 1, 0).alias("orders"))
    return F.aggregate(F.sequence(start, end - 1, F.lit(CYCLE).cast("long")), begin, piece, lambda state: F.flatten(state["orders"]))


def schedule_blocks(sources: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """_source, block, release, deadline, slot of every block of every source.

    `sources`: _source, blocks (how many it has), weight (above 0). Releases,
    deadlines and slots count blocks from the start of the mix. Cycles have
    `cycle` slots, or as many as the longest time from a release to its deadline.
    """
    sources = sources.select("_source", F.col("blocks").cast("long"), F.col("weight").cast("double"))
    longest = F.ceil(F.least(F.sum("blocks").cast("double"), F.sum("weight") / F.min("weight"))) + 2
    totals = sources.agg(F.collect_list(F.struct("blocks", "weight")).alias("every"), F.sum("blocks").alias("total"), F.greatest(F.lit(cycle), longest).cast("long").alias("length"))
    blocks = _blocks(sources, totals)
    # Blocks that have run by the start of the cycle before, besides those that were due by then.
    past = Window.partitionBy().orderBy("cycle").rangeBetween(Window.unboundedPreceding, -2)
    ended = blocks.groupBy(F.expr("(deadline - 1) div length").alias("cycle")).agg(F.count("*").alias("n"), F.first("length").alias("length"))
    ahead = ended.select("cycle", (F.greatest(F.lit(0), F.col("cycle") - 1) * F.col("length") - F.coalesce(F.sum("n").over(past), F.lit(0))).cast("int").alias("ahead"))
    seen = blocks.withColumn("cycle", F.explode(F.expr("sequence(release div length, least((deadline - 1) div length + 1, (total - 1) div length))")))
    seen = seen.withColumn("start", F.greatest(F.lit(0), F.col("cycle") - 1) * F.col("length")).withColumn("end", F.least("total", (F.col("cycle") + 1) * F.col("length")))
    at = F.when(F.col("release") < F.col("start"), F.lit(-1)).otherwise(F.col("release")).cast("long").alias("at")
    released = seen.groupBy("cycle", "start", "end", "length", at).agg(F.array_sort(F.collect_list(F.struct("deadline", "_source", "block", "release"))).alias("released"))
    cycles = released.groupBy("cycle", "start", "end", "length").agg(F.array_sort(F.collect_list(F.struct("at", "released"))).alias("events")).join(ahead, "cycle")
    order = _earliest_deadlines(F.col("events"), F.col("ahead"), F.col("start"), F.col("end"))
    slots = cycles.select("cycle", "start", "length", F.posexplode(order).alias("place", "run")).withColumn("slot", F.col("start") + F.col("place"))
    return slots.where("slot >= cycle * length").select("run._source", "run.block", "run.release", "run.deadline", "slot")


def mix_sources(frame: DataFrame, weights: DataFrame | None = None, source: str = "source", id: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Append block, release, deadline, slot and position: where each row stands in the mix.

    `weights` has columns source, weight; by default `root_weights`. A source
    without a weight above 0 counts as having the smallest one given. Rows of a
    source are shuffled by a hash of `id`; rows that repeat an id keep places
    of their own. position sorts by slot, then by place in the block. Null is a
    source like any other; an empty table stays empty.
    """
    prepare(frame.sparkSession)
    weights = root_weights(frame, source) if weights is None else weights
    given = weights.where("weight > 0").groupBy(_key("source")).agg(F.max("weight").alias("weight"))
    made = ["block", "release", "deadline", "slot", "position"]
    kept = [c for c in frame.columns if c not in made]
    marked = frame.select(packed(kept), F.col(f"`{source}`").alias("source"), F.col(f"`{id}`").alias("id"))
    rows = _numbered(marked, "source", "id").withColumn("block", F.floor(F.col("_number") / block_rows))
    sizes = frame.groupBy(_key(source)).agg(F.ceil(F.count("*") / block_rows).alias("blocks")).join(given, "_source", "left")
    least = F.coalesce(F.min("weight").over(Window.partitionBy()), F.lit(1.0))
    blocks = schedule_blocks(sizes.withColumn("weight", F.coalesce("weight", least)))
    position = (F.col("slot") * block_rows + F.col("_number") % block_rows).alias("position")
    return rows.join(blocks, ["_source", "block"]).select(*unpacked(kept), *made[:4], position)


def in_mixed_order(frame: DataFrame, weights: DataFrame | None = None, source: str = "source", id: str = "doc_id") -> DataFrame:
    """All rows in the order of the mix, part after part, with their columns as they were."""
    marked = frame.select(F.struct(*(F.col(f"`{c}`") for c in frame.columns)).alias("_row"), F.col(f"`{source}`").alias("source"), F.col(f"`{id}`").alias("id"))
    return mix_sources(marked, weights, "source", "id").repartitionByRange("position").sortWithinPartitions("position").select("_row.*")


def with_file_positions(frame: DataFrame) -> DataFrame:
    """Append position, counted from 0 over the Parquet files that one write made, in the order it wrote them.

    `frame` is what was read back from that write. Spark reads large files
    first, so the order of the rows that it returns says nothing.
    """
    kept, file = [c for c in frame.columns if c != "position"], frame.metadataColumn("_metadata")
    rows = frame.select(packed(kept), file["file_name"].alias("_file"), file["row_index"].alias("_row"))
    # Task numbers, and the numbers of a task's files, grow longer than their padding.
    written = Window.orderBy(F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long"), F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count("*").alias("n")).select("_file", F.coalesce(F.sum("n").over(written), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(files), "_file").select(*unpacked(kept), (F.col("_before") + F.col("_row")).alias("position"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document stands in a mix that gives small sources more than their share."""
    return mix_sources(read_documents(spark, folder).select("doc_id", "source"))
