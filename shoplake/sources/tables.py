"""The raw input tables, read by name from a folder of Parquet files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import configure, configure_tables, cut_lineage

log = logging.getLogger(__name__)

# File parts (of 128 MB or less) whose row ids are broadcast: about 100 bytes each.
BROADCAST_PARTS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    configure_tables(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows of the month tables, with the month table each row sits in."""
    return read_table(spark, folder, "shop_events")


def catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item catalogue rows with their load position."""
    return read_table(spark, folder, "catalog_rows")


def batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files of several landing batches, one physical line per row; `batch` is the folder below events/ or items/."""
    return read_table(spark, folder, "batch_lines").withColumn("batch", F.split_part("path", F.lit("/"), F.lit(2)))


def _has_line_table(spark: SparkSession, folder: str) -> bool:
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/csv_lines.parquet")
    return table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(table)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files, one physical line per row; where no such table is kept, the files under `folder`."""
    return read_table(spark, folder, "csv_lines") if _has_line_table(spark, folder) else csv_file_lines(spark, folder)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The path of each landed file, from the table csv_lines or from a listing of `folder`."""
    return read_table(spark, folder, "csv_lines").select("path").distinct() if _has_line_table(spark, folder) else csv_file_list(spark, folder)


def csv_file_list(spark: SparkSession, folder: str) -> DataFrame:
    """Paths within `folder` of all files below it; no file is opened.

    Files whose names begin with '_' are left out: Spark takes them for
    unfinished output and doesn't read them.
    """
    configure(spark)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = len(fs.makeQualified(root).toUri().getPath()) + 1
    found, paths = fs.listFiles(root, True), []
    while found.hasNext():
        path = found.next().getPath()
        if path.getName().startswith("_"):
            log.warning("file %s is not read, as its name begins with '_'", path)
        else:
            paths.append((path.toUri().getPath()[start:],))
    return spark.createDataFrame(paths, "path string")


def csv_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files under `folder` with '.csv' in their name: path within it, line_no (from 1), line.

    Lines end at line feeds only, so a carriage return stays in the text. Spark
    reads a large file in parts. Row ids rise by one from line to line of a part,
    so the first id of each part and the sizes of the parts before it number the
    lines: one small row a part is joined, and no text is shuffled.
    """
    configure(spark)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getRawPath()
    inner = F.split(F.col("_metadata.file_path"), rf"\Q{root}/\E", 2)[1]
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*").option("lineSep", "\n").text(folder)
    lines = files.select(
        F.url_decode(F.replace(inner, F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"))
    parts = cut_lineage(lines.groupBy("path", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size")), "file-parts")
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = parts.select("path", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    if parts.count() <= BROADCAST_PARTS:
        shift = F.broadcast(shift)
    return lines.join(shift, ["path", "part"]).select("path", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts of earlier load runs."""
    return read_table(spark, folder, "load_log")
