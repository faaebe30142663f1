"""Words of Arrow text columns as arrays: splitting and hashing whole batches at once.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. Texts stay UTF-8 bytes throughout, so no string is built per word.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.session import configure

# Arrow batches are cut at this many bytes, so that a Python worker's memory
# does not depend on how long the texts of a table are.
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 16
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators: the library's own, and small Arrow batches."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    # Python workers on this machine find the library where this process found it;
    # on other machines the package is installed or shipped with the job.
    home, found = str(Path(__file__).parents[2]), spark.sparkContext.environment
    if home not in (paths := found.get("PYTHONPATH", "").split(os.pathsep)):
        found["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
    return spark


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Table `name` of a folder of Parquet tables."""
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column in a row, and where each text begins and ends; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z in lower case."""
    return _LOWER[data]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    if n > len(_powers.get(base, ())):
        steps = np.full(max(n, 2 * _CHUNK), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps)
        if n > 2 * _CHUNK:  # a table for one giant word or text is not kept
            return table
        _powers[base] = table
    return _powers[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span values[start:end]; equal spans hash alike wherever they lie.

    Spans must be sorted by start. They may overlap; the work is done in pieces
    of bounded size, each as long as its longest span at least.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + _CHUNK, "left")))
        high = int(ends[i:j].max())
        terms = values[low:high].astype(np.uint64)
        terms += np.uint64(1)
        terms *= _power(_BASE, high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(terms, out=total[1:])
        at = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[at]) * _power(_INVERSE, high - low + 1)[at]
        i = j
    return mixed(out)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the number of its first word (with the total at the end)."""
    inside = ~_SEPARATOR[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and for each text the number of its first word."""
    data, offsets = utf8(column)
    starts, ends, first = split_words(data, offsets)
    return span_hashes(lowered(data) if lower else data, starts, ends), first


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of the frame has it: for helper columns."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def packed(columns: list[str], name: str = "_given") -> Column:
    """These columns as one struct, so that none of them can clash with a helper column."""
    return (F.struct(*(F.col(f"`{c}`") for c in columns)) if columns else F.lit(None).cast("int")).alias(name)


def unpacked(columns: list[str], name: str = "_given") -> list[Column]:
    """What `packed` has put away."""
    return [F.col(name).getField(c).alias(c) for c in columns]


def extended(frame: DataFrame, kept: list[str], fields: dict[str, str]) -> StructType:
    """Schema of the columns `kept` of a frame, then of `fields` (name: SQL type)."""
    return StructType([*(frame.schema[c] for c in kept), *(StructType.fromDDL(f"`{n}` {t}")[0] for n, t in fields.items())])


def add_columns(frame: DataFrame, fields: dict[str, str], compute, needs: list[str]) -> DataFrame:
    """Append columns computed batch by batch; a column of the same name is replaced.

    `compute` gets the columns `needs` of a batch and returns one list or array
    for each of `fields` (name: SQL type).
    """
    kept = [c for c in frame.columns if c not in fields]
    schema = extended(frame, kept, fields)
    order = {c: i for i, c in enumerate(frame.columns)}
    places = [order[c] for c in needs]
    types = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            made = compute(*(batch.column(i) for i in places))
            columns = [batch.column(order[c]) for c in kept] + [
                x if isinstance(x, pa.Array) else pa.array(x, types.field(name).type) for name, x in zip(fields, made)
            ]
            yield pa.RecordBatch.from_arrays(columns, names=types.names)

    # Columns are found by their place, as Spark can't pass on names with a dot in them here.
    return frame.toDF(*map(str, range(len(frame.columns)))).mapInArrow(run, schema)
