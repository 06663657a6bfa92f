"""History inputs: the bulk history table and the archive of raw lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions.validity import is_valid_record
from cardspend.sources.records import parse_records
from cardspend.sources.tables import read_table

ARCHIVE_PREFIX = "archive/card-transactions/"
# yyyy/MM/dd/HH folder of an archived file, the hour the file arrived.
_FOLDER = r"^archive/card-transactions/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/"


def read_card_txn(spark: SparkSession, root: str) -> DataFrame:
    """Bulk history, one row per purchase, columns as sent."""
    return read_table(spark, root, "card_txn")


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited records (JSON or single-quoted dict reprs) from files.

    Returns the six wire fields plus ``is_valid``; lines that are not one
    complete record have all fields null.
    """
    lines = spark.read.text(path)
    return parse_records(lines, "value", []).withColumn("is_valid", is_valid_record())


def archive_folder_date(path_col: str = "path"):
    """Arrival date of an archived line, from its yyyy/MM/dd folder."""
    p = F.col(path_col)
    day = F.substring(p, len(ARCHIVE_PREFIX) + 1, len("yyyy/MM/dd"))
    return F.when(p.rlike(_FOLDER), F.translate(day, "/", "-").try_cast("date"))


def archive_arrival_hour(path_col: str = "path"):
    """Arrival hour of an archived line as a UTC timestamp."""
    hour = F.regexp_extract(F.col(path_col), _FOLDER, 4)
    return F.timestamp_seconds(F.unix_date(archive_folder_date(path_col)).cast("long") * 86400
                               + F.when(hour != "", hour.cast("int")) * 3600)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse archived lines into wire fields and flag the valid records.

    One row per line; repeated lines in other files stay separate rows.
    """
    return parse_records(lines, "line", ["path", "line_no"]).withColumn("is_valid", is_valid_record())


def read_archive_range(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Archived lines whose arrival folder date lies in [start, end].

    Selection is by folder, so a late line counts on the day it landed. The
    path range is a plain string comparison, which Parquet can use to skip
    row groups; the folder date is then checked exactly.
    """
    lo = f"{ARCHIVE_PREFIX}{start:%Y/%m/%d}/"
    hi = f"{ARCHIVE_PREFIX}{end + dt.timedelta(days=1):%Y/%m/%d}/"
    folder = archive_folder_date()
    return (lines.where((F.col("path") >= lo) & (F.col("path") < hi))
            .where(folder.between(F.lit(start), F.lit(end)))
            .select("path", "line_no", "line"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_lines")
