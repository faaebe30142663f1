"""Table and file names: the month-table pattern and month-name parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations of data_YYYY_mon table names, in calendar order.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def in_month_union(name: Column) -> Column:
    """True when a table name matches data_202?_??? (each ? one arbitrary character).

    Written with plain string functions, so the per-row cost stays low on large scans.
    """
    prefix = name.startswith("data_202")
    match = (F.char_length(name) == 13) & prefix & (F.substring(name, 10, 1) == "_")
    # The bare prefix beside the null-safe test can be pushed into a Parquet scan.
    return prefix & F.coalesce(match, F.lit(False))


def month_start_of_table(name: Column) -> Column:
    """First day of the month a data_YYYY_mon table name stands for; NULL for other names."""
    parts = F.regexp_extract(name, r"^data_([0-9]{4})_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\z", 0)
    year = F.regexp_extract(name, r"^data_([0-9]{4})_[a-z]{3}\z", 1)
    mon = F.regexp_extract(name, r"^data_[0-9]{4}_([a-z]{3})\z", 1)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mon)
    return F.when(
        parts != "",
        F.make_date(year.cast("int"), month_no.cast("int"), F.lit(1)),
    )


def is_plain_identifier(name: Column) -> Column:
    """A letter or underscore, then only letters, digits and underscores."""
    return F.coalesce(name.rlike(r"^[A-Za-z_][A-Za-z0-9_]*\z"), F.lit(False))
