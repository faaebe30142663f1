"""Repeated passages: a relative Lempel-Ziv parse of every text against the texts before it.

A text's 50-word windows are cut into phrases: windows in a row that share
their minimiser, the smallest hash among the short word runs inside them. Equal
passages are cut alike wherever they lie, so the minimiser's hash names the one
reference block that can hold a phrase. The parse is greedy, longest factors first:

1. A phrase that an earlier text has as a whole is one factor.
2. At the boundaries of such factors, where a phrase differs from all earlier
   ones but its block holds others, its windows are looked up one by one.

Overlapping and touching factors join to the spans that are repeated. Counts per
key are aggregated before the shuffle, so that a passage many texts share costs
no more than any other, and the second step sees each distinct phrase once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import add_columns, extended, free_name, prepare, read_documents, span_hashes, split_words, utf8, word_hashes
from shoplake.session import cut_lineage

WINDOW = 50
#: Words in the short runs among which minimisers are chosen.
ANCHOR = 8


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` values, the place of its smallest one, the first on ties."""
    best, at, done = values, np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        later = best[step:] < best[:-step]
        at = np.where(later, at[step:], at[:-step])
        best = np.where(later, best[step:], best[:-step])
        done += step
    return at


def phrases(words: np.ndarray, first: np.ndarray, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Phrases of the texts whose word hashes are given: row, start, windows, block, phrase (a hash of the words).

    `start` counts words from the start of the text.
    """
    size = np.diff(first)
    windows = np.maximum(size - window + 1, 0)
    if not windows.any():
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "windows", "block", "phrase")}
    row = np.repeat(np.arange(len(size)), windows)
    start = np.arange(len(row)) + np.repeat(first[:-1] - (np.cumsum(windows) - windows), windows)
    short = np.arange(len(words) - anchor + 1)
    runs = span_hashes(words, short, short + anchor)
    at = _smallest(runs, window - anchor + 1)[start]
    cut = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    many = np.diff(np.append(cut, len(row)))
    begin = start[cut]
    # The minimiser's place within the phrase is part of what makes phrases equal.
    inside = (at[cut] - begin).astype(np.uint64)
    phrase = span_hashes(words, begin, begin + many + window - 1) + inside * np.uint64(0x9E3779B97F4A7C15)
    return {"row": row[cut], "start": begin - first[row[cut]], "windows": many, "block": runs[at[cut]].view(np.int64), "phrase": phrase.view(np.int64)}


def _phrase_table(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    schema = extended(documents, ["id"], {"start": "int", "windows": "int", "block": "long", "phrase": "long"})

    def run(batches):
        for batch in batches:
            found = phrases(*word_hashes(batch.column(1)), window, anchor)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found["row"])), *(pa.array(found[k].astype(t)) for k, t in (("start", np.int32), ("windows", np.int32), ("block", np.int64), ("phrase", np.int64)))],
                names=schema.names,
            )

    return documents.mapInArrow(run, schema)


def _window_table(texts: DataFrame, window: int) -> DataFrame:
    """For rows id, text, parts (start, windows, block): one row for each window: block, hash, id, start."""
    schema = extended(texts, ["id"], {"start": "int", "block": "long", "hash": "long"})

    def run(batches):
        for batch in batches:
            words, first = word_hashes(batch.column(1))
            parts = batch.column(2)
            row = np.repeat(np.arange(len(batch)), np.diff(parts.offsets.to_numpy()))
            start, windows, block = (x.to_numpy() for x in parts.flatten().flatten())
            inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            start, row, block = (np.repeat(x, windows) for x in (start, row, block))
            start = start + inner
            at = start + first[row]
            order = np.argsort(at, kind="stable")
            hashes = np.empty(len(at), np.uint64)
            hashes[order] = span_hashes(words, at[order], at[order] + window)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(block), pa.array(hashes.view(np.int64))], names=schema.names)

    return texts.mapInArrow(run, schema)


def repeated_spans(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """For each id with repeated words: spans, an array of (start, end) in words, end exclusive; they may overlap.

    `documents` has columns id, text. A word is repeated if a window of `window`
    words around it also starts in a text with a smaller id.
    """
    found = cut_lineage(_phrase_table(documents, window, anchor), "phrases")
    known = cut_lineage(found.groupBy("block", "phrase").agg(F.min("id").alias("first"), F.count("*").alias("n")), "known-phrases")
    shared = known.where("n > 1").select("block", "phrase", "first")
    whole = found.join(shared, ["block", "phrase"]).where("id > first").select("id", "start", F.expr("start + windows").alias("last"))

    # Blocks that hold several different phrases: of each phrase, the earliest text's copy.
    several = known.groupBy("block").agg(F.min("phrase").alias("a"), F.max("phrase").alias("b")).where("a < b").select("block")
    edges = found.join(known.join(several, "block", "left_semi").select("block", "phrase", F.col("first").alias("id")), ["block", "phrase", "id"])
    parts = edges.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "block")).alias("parts"))
    single = cut_lineage(_window_table(documents.join(parts, "id"), window), "phrase-windows")
    earliest = single.groupBy("block", "hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("block", "hash", "first")
    some = single.join(earliest, ["block", "hash"]).where("id > first").select("id", "start", F.expr("start + 1").alias("last"))
    return whole.unionByName(some).groupBy("id").agg(F.collect_list(F.struct("start", (F.col("last") + window - 1).alias("end"))).alias("spans"))


def kept_words(text: pa.Array, spans: pa.Array) -> tuple[list[int], list[int], list[str]]:
    """For each text: its words, how many of them spans cover, and the others joined by a space."""
    data, offsets = utf8(text)
    starts, ends, first = split_words(data, offsets)
    raw, counts, gone, kept = data.tobytes(), [], [], []
    for i, given in enumerate(spans.to_pylist()):
        a, b = first[i], first[i + 1]
        covered = np.zeros(b - a + 1, np.int64)
        for span in given or ():
            covered[span["start"]] += 1
            covered[span["end"]] -= 1
        keep = np.flatnonzero(np.cumsum(covered)[:-1] == 0) + a
        counts.append(int(b - a))
        gone.append(int(b - a - len(keep)))
        kept.append(b" ".join([raw[x:y] for x, y in zip(starts[keep].tolist(), ends[keep].tolist())]).decode())
    return counts, gone, kept


def drop_repeated_passages(frame: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Append n_words, n_removed and kept_text: the text without its repeated words, the rest joined by single spaces.

    The smallest id keeps a passage. Null and empty texts have no words. Texts
    without an id, and repeats within one id, are left whole.
    """
    prepare(frame.sparkSession)
    documents = frame.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    name = free_name(frame, "_spans")
    spans = repeated_spans(documents.where("id is not null"), window).toDF(id, name)
    fields = {"n_words": "long", "n_removed": "long", "kept_text": "string"}
    return add_columns(frame.join(spans, id, "left"), fields, kept_words, [text, name]).drop(name)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the passages of 50 words or more that an earlier one has."""
    kept = drop_repeated_passages(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
