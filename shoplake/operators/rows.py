"""Row ids in a given order, id ranges, and the id upper bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 20


def number_rows(df: DataFrame, order_cols: list[str], blocks: list[Column], name: str = "row_id") -> DataFrame:
    """Number rows 1..N without gaps in the order `order_cols` (a total order).

    `blocks` are coarse columns, non-decreasing along that order (for example a
    position divided by a block size). Each block is numbered in its own task;
    block sizes are summed into offsets on a table with one row per block.
    """
    names = [f"_blk{i}" for i in range(len(blocks))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(blocks, names)])
    sizes = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select(*[F.col(n).alias(f"_o{n}") for n in names], "_offset")
    local = Window.partitionBy(*names).orderBy(*order_cols)
    numbered = keyed.withColumn("_local", F.row_number().over(local))
    same_block = [numbered[n].eqNullSafe(offsets[f"_o{n}"]) for n in names]
    return (
        numbered.join(offsets, same_block)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .select(*df.columns, name)
    )


def number_by_position(df: DataFrame, position: str, name: str = "row_id",
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number rows 1..N by a unique numeric position column."""
    return number_rows(df, [position], [F.floor(F.col(position) / F.lit(rows_per_block))], name)


def position_runs(df: DataFrame, position: str) -> list[tuple[int, int]]:
    """Where each run of positions begins and how many rows it has, in order.

    `position` holds stored values of `monotonically_increasing_id`: they rise by
    one within each task that wrote rows and jump from task to task.
    """
    runs = df.groupBy(F.shiftright(position, 33)).agg(F.min(position).alias("first"), F.count(F.lit(1)).alias("size"))
    return sorted((r["first"], r["size"]) for r in runs.collect())  # one small row a task


def rows_by_position(df: DataFrame, position: str, runs: list[tuple[int, int]], first: int, last: int, name: str = "row_id") -> DataFrame:
    """The rows with ids `first` to `last` (from 1, without gaps, in the order of `position`), with the id as `name`.

    Only the stored positions are compared, so a scan skips files without such rows.
    """
    before, found, row_id = 0, F.lit(False), None
    for start, size in runs:
        low, high = max(first, before + 1), min(last, before + size)
        if low <= high:
            here = F.col(position).between(start + low - before - 1, start + high - before - 1)
            found, shifted = found | here, F.col(position) + F.lit(before + 1 - start)
            row_id = F.when(here, shifted) if row_id is None else row_id.when(here, shifted)
        before += size
    return df.where(found).withColumn(name, F.lit(None).cast("long") if row_id is None else row_id)


def slice_by_id_range(df: DataFrame, start: int = 1, size: int = 100_000, id_col: str = "row_id") -> DataFrame:
    """Rows whose id lies in [start, start + size)."""
    return df.where((F.col(id_col) >= F.lit(start)) & (F.col(id_col) < F.lit(start + size)))


def delete_rows_by_id(df: DataFrame, ids: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows whose id is not in the first column of `ids`; repeated, unknown and NULL ids delete nothing more."""
    return df.join(ids.select(F.col(ids.columns[0]).alias(id_col)), id_col, "left_anti").select(df.columns)


def keep_rows_by_id(df: DataFrame, ids: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows whose id is in the first column of `ids`, each once however often its id is given."""
    return df.join(ids.select(F.col(ids.columns[0]).alias(id_col)), id_col, "left_semi").select(df.columns)


def max_row_id(df: DataFrame, id_col: str = "row_id", name: str = "max_id") -> DataFrame:
    """One row: the largest id, NULL for an empty input."""
    return df.agg(F.max(F.col(id_col)).cast("long").alias(name))
