"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them.

Documents whose sets of word shingles are alike enough are linked, and linked
documents form groups. No document, band or group has a cap. What keeps large
groups cheap:

* Documents with equal sets are represented by one of them.
* In each band bucket all members are first compared with the smallest one
  only, and the links found are merged to groups. Members that share a group by
  then need no further comparison.
* The few others are compared with all members of their bucket, block by block,
  as arrays within tasks; only links that join two groups come out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import lists
from shoplake.llm.components import connected_components
from shoplake.llm.words import extended, free_name, mixed, prepare, read_documents, span_hashes, word_hashes
from shoplake.session import cut_lineage

SHINGLE, SIMILAR = 5, 0.8
#: Minima per band, and the chance that a pair at the threshold shares no band.
BAND_ROWS, MISSED = 5, 1e-5
#: Sets compared with each other in one task: so many on each side.
BLOCK = 256
#: Rows, at most, of the map that tells tasks which texts are needed again.
WORDS = 1 << 20


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `shingle` lower-cased words; a shorter text is one run, an empty one has none."""
    words, first = word_hashes(texts, lower=True)
    size = np.diff(first)
    runs = np.where(size >= shingle, size - shingle + 1, np.minimum(size, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    hashes = span_hashes(words, starts, starts + np.repeat(np.minimum(size, shingle), runs))
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """For each set (none is empty) one key for each band; sets that share all minima of a band share its key."""
    draw = np.random.default_rng(11)
    factors = draw.integers(1 << 31, size=bands * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(1 << 32, size=bands * BAND_ROWS, dtype=np.uint32)
    keys, i = np.empty((len(sets), bands), np.int64), 0
    while i < len(sets):  # as many sets at once as fit the processor's cache
        j, total = i + 1, len(sets[i])
        while j < len(sets) and total + len(sets[j]) <= 1 << 15:
            total += len(sets[j])
            j += 1
        values = (np.concatenate(sets[i:j]) >> np.uint64(32)).astype(np.uint32)
        at = np.concatenate([[0], np.cumsum([len(x) for x in sets[i : j - 1]], dtype=np.int64)]) if j > i + 1 else np.zeros(1, np.int64)
        least = np.stack([np.minimum.reduceat(values * f + s, at) for f, s in zip(factors, shifts)], axis=1).astype(np.uint64)
        key = np.tile(np.arange(bands, dtype=np.uint64), (j - i, 1))
        for row in range(BAND_ROWS):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + least[:, row::BAND_ROWS])
        keys[i:j], i = key.view(np.int64), j
    return keys


def _signatures(documents: DataFrame, shingle: int, bands: int) -> DataFrame:
    """id, n_shingles, a 128-bit key of the set, and its band keys."""
    schema = extended(documents, ["id"], {"n_shingles": "long", "key_a": "long", "key_b": "long", "bands": "array<long>"})

    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column(1), shingle)
            full = [i for i, x in enumerate(sets) if len(x)]
            keys = band_keys([sets[i] for i in full], bands)
            told = [np.zeros(0, np.int64)] * len(sets)
            for i, key in zip(full, keys):
                told[i] = key
            sums = np.array([(x.sum(dtype=np.uint64), mixed(x ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for x in sets], np.uint64).reshape(-1, 2).view(np.int64)
            n = np.array([len(x) for x in sets], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()), lists(told, np.int64)], names=schema.names)

    return documents.mapInArrow(run, schema)


def _sets(documents: DataFrame, shingle: int) -> DataFrame:
    """id, shingles: the hashes of each document's whole set, 8 bytes each."""
    schema = extended(documents, ["id"], {"shingles": "binary"})

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in shingle_sets(batch.column(1), shingle)], pa.binary())], names=schema.names)

    return documents.mapInArrow(run, schema)


def _of_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of the distinct `ids`; few others reach the shuffle.

    A map of WORDS x 64 bits, sent to all tasks, marks the hashes of the ids.
    """
    word, bit = f"pmod(shiftright(xxhash64(id), 6), {WORDS})", "cast(xxhash64(id) & 63 as int)"
    marks = ids.groupBy(F.expr(word).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("mark"))
    marked = documents.join(F.broadcast(marks), F.expr(f"word = {word} and shiftright(mark, {bit}) & 1 = 1"))
    return marked.drop("word", "mark").join(ids, "id")


def alike(common: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether intersections of given sizes make sets of given sizes similar, in whole numbers."""
    return 100 * common >= percent * (one + other - common)


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Those rows (a, b, one, other) whose two sets are similar, as links a, b."""
    schema = extended(pairs, ["a", "b"], {})

    def run(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                common = len(one) + len(other) - len(np.unique(np.concatenate([one, other])))
                keep.append(bool(alike(common, len(one), len(other), percent)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, schema)


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    sets = [*left, *right]
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(left), len(right)), np.float32), 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        tile = np.zeros((len(sets), width), np.float32)
        tile[row[a:b], column[a:b] - low] = 1
        common += tile[: len(left)] @ tile[len(left) :].T
    return common.astype(np.int64)


def _links_of_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links between a block's left and right members that join two groups.

    Rows: block, on_left, id, component, shingles. A block holds a bounded number of rows.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def run(block: pa.Table) -> pa.Table:
        ids, group = block.column("id").to_pylist(), block.column("component").to_pylist()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in block.column("shingles")]
        on_left = np.array(block.column("on_left").to_pylist())
        left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
        found = []
        if len(left) and len(right):
            size = np.array([len(x) for x in sets])
            common = intersections([sets[i] for i in left], [sets[i] for i in right])
            merged = {x: x for x in group}

            def root(x):
                while merged[x] != x:
                    merged[x] = x = merged[merged[x]]
                return x

            for i, j in np.argwhere(alike(common, size[left][:, None], size[right], percent)).tolist():
                i, j = left[i], right[j]
                if (x := root(group[i])) != (y := root(group[j])):
                    merged[x] = y
                    found.append((ids[i], ids[j]))
        of = block.schema.field("id").type
        return pa.table({"a": pa.array([a for a, _ in found], of), "b": pa.array([b for _, b in found], of)})

    return rows.groupBy("block").applyInArrow(run, f"a {kind}, b {kind}")


def near_duplicate_groups(frame: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similar: float = SIMILAR) -> DataFrame:
    """One row per id: `id`, n_shingles (size of its set), component (smallest id of its group).

    Two documents are linked if the intersection of their sets is at least
    `similar` (two decimals) of the union. Texts without a word have an empty
    set and are linked with nothing. Rows that repeat an id count as one
    document, linked by any of its texts; rows without an id form one row that
    has no component.
    """
    prepare(frame.sparkSession)
    percent = round(100 * similar)
    bands = math.ceil(math.log(MISSED) / math.log(1 - similar**BAND_ROWS))
    documents = frame.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))

    signed = cut_lineage(_signatures(documents, shingle, bands), "near-signatures")
    copies = signed.where("n_shingles > 0 and id is not null").groupBy("key_a", "key_b").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    told = signed.join(copies, ["key_a", "key_b"], "left").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first", "id")).otherwise(F.col("id")).alias("first"), "bands")
    banded = told.where("id = first").select("id", "n_shingles", F.explode("bands").alias("band"))

    # Buckets of one band that hold the same members as another's are left out.
    buckets = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last"), F.count("*").alias("members"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")).where("pivot < last")
    buckets = buckets.groupBy("pivot", "last", "members", "who").agg(F.min("band").alias("band")).select("band", "pivot", "members")
    members = cut_lineage(banded.join(buckets, "band"), "near-members")
    sets = cut_lineage(_sets(_of_ids(documents, members.select("id").distinct()), shingle), "near-sets")

    sizes = members.select(F.col("id").alias("pivot"), F.col("n_shingles").alias("m")).distinct()
    pairs = members.where("id > pivot").select("id", "pivot", "n_shingles").distinct().join(sizes, "pivot").where(f"100 * least(n_shingles, m) >= {percent} * greatest(n_shingles, m)")
    pairs = pairs.select("id", "pivot").join(sets.withColumnRenamed("shingles", "one"), "id").join(sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("other")), "pivot")
    links = connected_components(_confirmed(pairs.select(F.col("pivot").alias("a"), F.col("id").alias("b"), "one", "other"), percent))

    rest = _unsettled(members, links)
    more = _links_of_blocks(rest.join(sets, "id"), percent)
    everything = links.toDF("a", "b").unionByName(more).unionByName(told.where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = connected_components(everything)
    return (
        told.select("id", "n_shingles")
        .join(groups, "id", "left")
        .groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "id")).alias("component"))
        .withColumnRenamed("id", id)
    )


def _unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks of members still to be compared: block, on_left, id, component.

    In a bucket whose members (the pivot aside, which was compared with all)
    lie in several groups, those outside the largest one are put on the left
    and all are on the right, in blocks of about BLOCK each.
    """
    named = cut_lineage(members.where("id > pivot and members > 2").join(links, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component")), "near-named")
    by_group = named.groupBy("band", "component").agg(F.count("*").alias("n"))
    open_ = by_group.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    each = named.join(open_.select("band", "main", blocks(F.col("n")).alias("rights"), blocks(F.col("n") - F.col("most")).alias("lefts")), "band")
    part = lambda n: F.pmod(F.xxhash64("id", "band"), n).cast("int")
    to = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = each.where("component != main").select("*", part(F.col("lefts")).alias("i"), to("rights").alias("j")).withColumn("on_left", F.lit(True))
    right = each.select("*", part(F.col("rights")).alias("j"), to("lefts").alias("i")).withColumn("on_left", F.lit(False))
    return left.unionByName(right).select(F.xxhash64("band", "i", "j").alias("block"), "on_left", "id", "component")


def drop_near_duplicates(frame: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similar: float = SIMILAR) -> DataFrame:
    """Keep one document of each group, that with the smallest id, and all documents without an id.

    Of rows that repeat the id of a kept document, any one stays.
    """
    groups = near_duplicate_groups(frame, id, text, shingle, similar)
    gone = groups.where(F.col(f"`{id}`") > F.col("component")).select(id)
    unnamed = F.when(F.col(f"`{id}`").isNull(), F.monotonically_increasing_id())
    number = free_name(frame, "_unnamed")
    kept = frame.join(gone, id, "left_anti").withColumn(number, unnamed).dropDuplicates([id, number])
    return kept.select(*(F.col(f"`{c}`") for c in frame.columns))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 runs of three words."""
    groups = near_duplicate_groups(read_documents(spark, folder), shingle=3, similar=0.85)
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))
