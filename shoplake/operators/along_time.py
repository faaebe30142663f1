"""Values of earlier rows of the same key, found without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.dedup import BUCKET_US


def last_values_before(df: DataFrame, keys: list[str], time: str, value: str, among: dict[str, Column],
                       bucket_us: int = BUCKET_US) -> DataFrame:
    """Add the value of the row just before each row, by time and then value, once for each entry of `among`.

    An entry names the new column and says which rows count as earlier ones. Times
    and values must not be NULL. A key's rows are split into time buckets; the
    last row of the buckets before is carried into each as one small row.
    """
    us = F.unix_micros(F.col(time))
    rows = df.withColumn("_us", us).withColumn("_b", F.floor(us / F.lit(bucket_us)))
    at = F.struct("_us", value)
    ends = rows.groupBy(*keys, "_b").agg(*(F.max(F.when(counts, at)).alias(f"_{name}") for name, counts in among.items()))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_b", *(F.max(f"_{name}").over(earlier).alias(f"_{name}") for name in among)).where(
        F.coalesce(*(F.col(f"_{name}._us") for name in among)).isNotNull())
    own = rows.select("*", *(F.when(counts, at).alias(f"_{name}") for name, counts in among.items()))
    both = own.withColumn("_own", F.lit(True)).unionByName(carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    before = Window.partitionBy(*keys, "_b").orderBy("_own", "_us", value).rowsBetween(Window.unboundedPreceding, -1)
    found = both.select(*df.columns, "_own", *(F.last(f"_{name}", ignorenulls=True).over(before)[value].alias(name) for name in among))
    return found.where("_own").drop("_own")
