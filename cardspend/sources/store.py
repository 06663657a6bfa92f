"""The summary store and versioned live tables, on plain Parquet folders.

Summaries are partitioned by their period (month, or quarter for
percentiles), and those with a row per holder also into parts by name. A write
goes to new folders and then publishes a state: which folder holds each period
of each table, and the cutoff. It replaces exactly the periods present in its
input, which must be complete, so a rerun never duplicates rows. Readers see
the state before or after a write, never half of one, and several tables can
change at once. Replaced folders stay, since readers may still use them;
``current_folders`` tells which are in use.

    <root>/<table>/build=<id>/month=yyyy-MM/part=<n>/
    <root>/state/<number>.json

Live tables are written by streaming micro-batches as versions, one folder
per batch id; replaying a batch id overwrites its own folder. Readers take
the newest version of each key.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.functions.calendar import month_label
from cardspend.schema import SUMMARY_LAYOUT
from cardspend.sources.files import Folder

TOTAL = T.DecimalType(28, 2)
AMOUNT = T.DecimalType(18, 2)


def _fields(*pairs):
    return T.StructType([T.StructField(n, t) for n, t in pairs])


# Stored columns of each summary, period column last (it is the folder).
STORED = {
    "daily_summary": _fields(("name", T.StringType()), ("date", T.DateType()),
                             ("total_transaction", TOTAL), ("maximum_transaction", AMOUNT),
                             ("month", T.StringType())),
    "day_of_week_summary": _fields(("name", T.StringType()), ("day_of_week", T.IntegerType()),
                                   ("date", T.DateType()), ("total_transaction", TOTAL),
                                   ("maximum_transaction", AMOUNT), ("month", T.StringType())),
    "monthly_summary": _fields(("name", T.StringType()), ("total_transaction", TOTAL),
                               ("maximum_transaction", AMOUNT), ("month", T.StringType())),
    "monthly_summary_all_users": _fields(("total_transaction", TOTAL), ("maximum_transaction", AMOUNT),
                                         ("distinct_users", T.LongType()), ("month", T.StringType())),
    "user_category_summary": _fields(("name", T.StringType()), ("trans_type", T.StringType()),
                                     ("total_transaction", TOTAL), ("month", T.StringType())),
    "category_summary_all_users": _fields(("trans_type", T.StringType()), ("total_transaction", TOTAL),
                                          ("distinct_users", T.LongType()), ("month", T.StringType())),
    "quarterly_category_percentile": _fields(("category", T.StringType()),
                                             ("twenty_fifth", T.DoubleType()), ("fiftieth", T.DoubleType()),
                                             ("seventy_fifth", T.DoubleType()), ("ninetieth", T.DoubleType()),
                                             ("quarter", T.StringType())),
}

# Column order in which each summary is handed out.
COLUMNS = {
    "daily_summary": ["name", "date", "total_transaction", "maximum_transaction"],
    "day_of_week_summary": ["name", "day_of_week", "date", "total_transaction", "maximum_transaction"],
    "monthly_summary": ["name", "month", "total_transaction", "maximum_transaction"],
    "monthly_summary_all_users": ["month", "total_transaction", "maximum_transaction", "distinct_users"],
    "user_category_summary": ["name", "trans_type", "month", "total_transaction"],
    "category_summary_all_users": ["month", "trans_type", "total_transaction", "distinct_users"],
    "quarterly_category_percentile": ["category", "quarter", "twenty_fifth", "fiftieth",
                                      "seventy_fifth", "ninetieth"],
}


# Order in which a keyed read hands out rows, as the holder and issuer pages
# show them: keys ascending, then the period newest first (categories of a
# month in ascending order); a leading '-' means descending.
READ_ORDER = {
    "daily_summary": ["name", "-date"],
    "day_of_week_summary": ["name", "day_of_week", "-date"],
    "monthly_summary": ["name", "-month"],
    "monthly_summary_all_users": ["-month"],
    "user_category_summary": ["name", "trans_type", "-month"],
    "category_summary_all_users": ["-month", "trans_type"],
    "quarterly_category_percentile": ["category", "-quarter"],
}


def _order_columns(table: str):
    return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in READ_ORDER[table]]


@dataclass(frozen=True)
class State:
    """What a summary store holds: the build of each period by table, the history cutoff it covers (None before
    a full build), and into how many parts holders are split."""
    number: int = 0
    cutoff: str | None = None
    parts: int = 1
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def read_state(spark: SparkSession, root: str) -> State:
    folder = Folder(spark, root)
    names = [n for n in folder.names("state") if n.endswith(".json")]
    return State(**json.loads(folder.read(f"state/{names[-1]}"))) if names else State()


def publish(spark: SparkSession, root: str, builds: dict[str, dict[str, str]], cutoff: dt.date | None = None,
            replace_all: bool = False, parts: int | None = None, notes: dict | None = None) -> None:
    """Make staged periods current, all at once.

    Other periods and notes stay, unless ``replace_all``; a missing ``cutoff`` leaves the stored one.
    """
    while True:
        old = read_state(spark, root)
        tables = builds if replace_all else old.tables | {t: old.tables.get(t, {}) | new for t, new in builds.items()}
        state = State(old.number + 1, cutoff.isoformat() if cutoff else old.cutoff, parts or old.parts, tables,
                      ({} if replace_all else old.notes) | (notes or {}))
        try:
            return Folder(spark, root).write_new(f"state/{state.number:09}.json", json.dumps(vars(state)))
        except FileExistsError:  # another job published meanwhile
            continue


def current_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders that the current state uses; a storage's own clean-up may remove older others."""
    return [f"{table}/build={build}/{SUMMARY_LAYOUT[table][1]}={period}"
            for table, builds in read_state(spark, root).tables.items() for period, build in builds.items()]


def holder_part(name, parts: int):
    return F.pmod(F.xxhash64(name), F.lit(parts)).cast("int")


def stage_summary(df: DataFrame, table: str, root: str, parts: int = 1) -> dict[str, str]:
    """Write a summary to new folders that no reader sees yet; returns the build of each period.

    Rows are gathered by period and part, in tasks of like size, so each task
    writes few files. Files are sorted by key, so Parquet statistics let key lookups
    skip most row groups. Nothing is sampled: ``df`` is computed once.
    """
    keys, period = SUMMARY_LAYOUT[table]
    if period not in df.columns:
        df = df.withColumn(period, month_label("date"))
    schema = STORED[table]
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df = df.withColumn("part", holder_part("name", parts) if "name" in keys else F.lit(0))
    order = [period, "part"] + [k for k in keys if k != period]
    build = uuid.uuid4().hex
    path = f"{root.rstrip('/')}/{table}/build={build}"
    (df.hint("rebalance", F.col(period), F.col("part")).sortWithinPartitions(*order)
       .write.mode("errorifexists").partitionBy(period, "part").parquet(path))
    names = Folder(df.sparkSession, path).names()
    return {n.removeprefix(f"{period}="): build for n in names if n.startswith(f"{period}=")}


def read_staged(spark: SparkSession, table: str, root: str, builds: dict[str, str]) -> DataFrame:
    """The rows of some periods, with all stored columns and their part."""
    period = SUMMARY_LAYOUT[table][1]
    schema = T.StructType(STORED[table].fields + [T.StructField("part", T.IntegerType()), T.StructField("build", T.StringType())])
    if not builds:
        return spark.createDataFrame([], schema)
    base = f"{root.rstrip('/')}/{table}"
    return spark.read.schema(schema).option("basePath", base).parquet(
        *[f"{base}/build={build}/{period}={p}" for p, build in sorted(builds.items())])


def write_summary(df: DataFrame, table: str, root: str) -> None:
    """Persist a summary by key, replacing only the periods present in ``df``."""
    parts = read_state(df.sparkSession, root).parts
    publish(df.sparkSession, root, {table: stage_summary(df, table, root, parts)})


def read_summary(spark: SparkSession, table: str, root: str, ordered: bool = False,
                 periods: list[str] | None = None) -> DataFrame:
    """A stored summary with its declared schema, columns in handed-out order.

    ``periods`` limits the read to those months (quarters for percentiles);
    the filter is on the folder column, so other periods are never listed or
    read. ``ordered=True`` sorts rows in the table's read order (keys
    ascending, newest period first); leave it off for reads that feed
    further jobs.
    """
    builds = read_state(spark, root).tables.get(table, {})
    df = read_staged(spark, table, root, builds)
    if periods is not None:
        df = df.where(F.col(SUMMARY_LAYOUT[table][1]).isin(periods))
    df = df.select(*COLUMNS[table])
    return df.orderBy(*_order_columns(table)) if ordered else df


def lookup_summary(summary: DataFrame, names: DataFrame | None = None,
                   start: dt.date | None = None, end: dt.date | None = None,
                   period: str = "date") -> DataFrame:
    """Rows of a summary for many holders at once, ``start <= period < end``.

    Holders are matched exactly with a semi join, so the name list is never
    brought to the driver.
    """
    out = summary
    if start is not None:
        out = out.where(F.col(period) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(period) < F.lit(end))
    if names is not None:
        out = out.join(names.select("name").where(F.col("name").isNotNull()), "name", "left_semi")
    return out


def lookup_stored(spark: SparkSession, table: str, root: str, names: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of a stored summary with a date for many holders, ``start <= date < end``.

    Only the months of the range are opened, and of these only the parts that
    hold one of the names; the part numbers, never the names, pass the driver.
    """
    state = read_state(spark, root)
    months = {f"{start + dt.timedelta(days=i):%Y-%m}" for i in range((end - start).days)}
    parts = [r[0] for r in names.where(F.col("name").isNotNull()).select(holder_part("name", state.parts)).distinct().collect()]
    stored = read_staged(spark, table, root, {p: b for p, b in state.tables.get(table, {}).items() if p in months})
    return lookup_summary(stored.where(F.col("part").isin(parts)).select(*COLUMNS[table]), names, start, end)


def read_cutoff(spark: SparkSession, root: str) -> dt.date | None:
    """The history cutoff that the stored summaries cover, or None when no build has completed."""
    cutoff = read_state(spark, root).cutoff
    return dt.date.fromisoformat(cutoff) if cutoff else None


def check_cutoff(spark: SparkSession, root: str, expected: dt.date) -> None:
    """Stop if the stored summaries cover history up to another day."""
    stored = read_cutoff(spark, root)
    if stored != expected:
        raise ValueError(f"stored cutoff is {stored}, expected {expected}; nothing changed")


def write_version(batch: DataFrame, batch_id: int, path: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Store one micro-batch's rows as version ``batch_id``; replays overwrite it."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(path))


def write_nonempty_version(batch: DataFrame, batch_id: int, path: str,
                           partition_cols: tuple[str, ...] = ()) -> None:
    """``write_version`` for a streaming micro-batch, skipping empty ones.

    The batch is persisted while it is checked and written, so the
    micro-batch plan (and its state store update) runs once; if an executor
    is lost, Spark recomputes the lost blocks from the same state version.
    """
    batch.persist()
    try:
        if not batch.isEmpty():
            write_version(batch, batch_id, path, partition_cols)
    finally:
        batch.unpersist()


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Newest version of each key of a versioned table."""
    stored = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(stored).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], stored)  # no batch has held a row yet
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields])
