"""The row that follows each row in the order of an id, for tables of any size and ids of any spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.words import packed, unpacked

#: Ranges of ids that are sorted on their own: one per so many rows, up to a limit, as the end of each is part of the plan.
ROWS_PER_RANGE, RANGES = 500, 20_000


def _array(values: list, kind: str) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _range_of(value: Column, ends: list[int]) -> Column:
    """Number of ranges that end before the value, by bisection; `ends` are sorted."""
    if not ends:
        return F.lit(0)
    steps, known = _array([1 << b for b in reversed(range(len(ends).bit_length()))], "int"), _array(ends, "bigint")
    before = lambda n: (n <= len(ends)) & (F.get(known, n - 1) < value)
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(before(n + step), n + step).otherwise(n))


def range_ends(ids: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> list[int]:
    """The largest id of each of several ranges with about equally many rows; only the column of ids is read."""
    (name,), n = ids.columns, ids.count()
    parts = min(RANGES, -(-n // rows_per_range))
    cuts = []
    if parts > 1:
        shares = _array([i / parts for i in range(1, parts)], "double")
        cuts = sorted(set(ids.agg(F.percentile_approx(name, shares, 10 * RANGES)).first()[0] or []))
    # Cuts may be rounded for very large ids, so the ids that really end the ranges are looked up: one row a range.
    found = ids.dropna().groupBy(_range_of(F.col(name), cuts).alias("range")).agg(F.max(name).alias("end"))
    return sorted(r.end for r in found.collect())


def with_following(frame: DataFrame, order: str, columns: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Append next_<column> for each of `columns`: its value in the row with the next smaller `order`, an integer.

    The last row is followed by the first. Rows without an id come last; rows
    with equal ids stand in the order of `columns`. Other columns are kept,
    whatever they are called; those named next_<column> are replaced. Each range
    of ids is sorted on its own, and the row that ends a range is copied into the
    range before it in the same pass, so `frame` is computed once.
    """
    ends = range_ends(frame.select(F.col(f"`{order}`").cast("long").alias("id")), rows_per_range)
    kept = [c for c in frame.columns if c not in {f"next_{x}" for x in columns}]
    given = frame.select(packed(frame.columns), F.col(f"`{order}`").cast("long").alias("_id"))
    values = unpacked(columns)
    placed = given.withColumn("_range", _range_of(F.col("_id"), ends))
    if ends:
        is_end = F.get(_array(ends, "bigint"), F.col("_range")) == F.col("_id")
        homes = F.when(is_end, F.array("_range", (F.col("_range") + 1) % len(ends))).otherwise(F.array("_range"))
    else:
        homes = F.array("_range")
    copied = placed.select("*", F.posexplode(homes).alias("_copy", "_part")).drop("_range")
    along = Window.partitionBy("_part").orderBy("_copy", F.desc_nulls_last("_id"), *values)
    found = copied.select("_given", "_copy", *(F.lead(value).over(along).alias(f"_next{i}") for i, value in enumerate(values)))
    return found.where("_copy = 0").select(*unpacked(kept), *(F.col(f"_next{i}").alias(f"next_{c}") for i, c in enumerate(columns)))
