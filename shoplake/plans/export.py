"""Export of `customers` as CSV files that other tools, and this library's own loader, read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import build
from shoplake.schemas import FUSED_COLUMNS
from shoplake.sources import landed, tables
from shoplake.sources.warehouse import Warehouse

# Session ids are exported as they are stored, so any text comes back.
EXPORT_FIELDS = [(name, "text" if kind == "uuid" else kind) for name, kind in [*landed.EVENT_FIELDS, *landed.ITEM_FIELDS[1:]]]
# A quote within quotes is doubled; NULL is an empty field and the empty string a quoted one.
DIALECT = {"header": True, "escape": '"', "nullValue": "", "emptyValue": '""', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Records of a file, at most, so that reading one back never needs more than one task can hold.
RECORDS_PER_FILE = 1 << 20


def write_monthly_csv(customers: DataFrame, path: str, by_time: bool = False) -> None:
    """Write rows of `customers` as UTF-8 CSV files with a header, in one folder `month=YYYY-MM` per UTC month.

    Rows are spread by time, unless they are already (`by_time`), so a task writes
    few months and a large month has several files. Rows without a time get a
    folder of their own.
    """
    text = {"event_time": F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'")}
    spread = customers if by_time else customers.repartitionByRange("event_time", "user_id", "product_id")
    spread = spread.withColumn("month", F.date_format("event_time", "yyyy-MM"))
    spread.select("month", *(text.get(name, F.col(name)).alias(name) for name in FUSED_COLUMNS)).write.partitionBy("month").options(**DIALECT, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_monthly_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported rows with their month, from the files alone."""
    records = landed.check_records(landed.join_broken_lines(tables.csv_file_lines(spark, path)), EXPORT_FIELDS, materialize=False)
    month = F.regexp_extract("path", r"^month=([0-9]+-[0-9]{2})/", 1)
    return records.select(F.nullif(month, F.lit("")).alias("month"), *FUSED_COLUMNS)


def export_customers_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the enriched customers table as monthly CSV files; returns what the files hold."""
    path = Warehouse.for_run(spark, "export_customers_to_csv").path("customers_csv")
    rows = build.month_rows(tables.shop_events(spark, folder))
    write_monthly_csv(build.fused_by_time(rows, tables.catalog_rows(spark, folder)), path, by_time=True)
    return read_monthly_csv(spark, path)
