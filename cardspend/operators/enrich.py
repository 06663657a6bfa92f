"""Typed, validated history and the quarantine of rows that fail validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.functions.amounts import cents
from cardspend.functions.calendar import event_time
from cardspend.functions.validity import invalid_reason, parsed_date
from cardspend.schema import HISTORY_COLUMNS, WIRE_FIELDS
from cardspend.sources.records import parse_records

QUARANTINE_COLUMNS = ["source", "ref", "raw", "reason"]


def _wire_json() -> Column:
    return F.to_json(F.struct(*[F.col(f) for f in WIRE_FIELDS]))


def _parsed_reason() -> Column:
    any_field = F.greatest(*[F.col(f).isNotNull() for f in WIRE_FIELDS])
    return F.when(~any_field, F.lit("not one complete record")).otherwise(invalid_reason())


def card_txn_records(card_txn: DataFrame) -> DataFrame:
    """History table rows tagged with their source and, if they fail validation, their text and the reason."""
    judged = card_txn.select(*WIRE_FIELDS, invalid_reason().alias("reason"))
    return judged.select(
        F.lit("card_txn").alias("source"), F.lit(None).cast("string").alias("ref"),
        F.when(F.col("reason").isNotNull(), _wire_json()).alias("raw"), *WIRE_FIELDS, "reason")


def line_records(lines: DataFrame) -> DataFrame:
    """Archived lines parsed and tagged like ``card_txn_records``."""
    return parse_records(lines, "line", [
        F.lit("txn_lines").alias("source"),
        F.concat_ws(":", F.col("path"), F.col("line_no").cast("string")).alias("ref"),
        F.col("line").alias("raw")]).withColumn("reason", _parsed_reason())


def message_records(messages: DataFrame) -> DataFrame:
    """Live messages parsed and tagged like ``card_txn_records``."""
    return parse_records(messages, "value", [
        F.lit("txn_messages").alias("source"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        F.col("value").alias("raw")], single_quotes=False).withColumn("reason", _parsed_reason())


def typed(records: DataFrame, *others) -> DataFrame:
    """Typed history columns of records that passed validation, and ``others``.

    For other records, each column may be null or hold what could be read."""
    d = parsed_date(F.col("date"))
    text = F.col("date")
    # a valid date is yyyy-MM-dd text, so its labels come straight from the text
    month = F.substring(text, 1, 7)
    quarter = F.concat(F.substring(text, 1, 4), F.lit("-Q"),
                       (F.floor((F.substring(text, 6, 2).try_cast("int") + 2) / 3)).cast("string"))
    return records.select(
        F.col("source"), d.alias("date"), month.alias("month"),
        quarter.alias("quarter"), F.col("day_of_week"), F.col("time"),
        F.col("name"), F.col("trans_type"), cents("amount").alias("amount"),
        event_time(d, F.col("time")).alias("event_ts"), *others)


def checked(records: DataFrame, *others) -> DataFrame:
    """Typed history columns of valid records; key, text and reason of rejected ones; and ``others``."""
    valid = F.col("reason").isNull()
    values = [c for c in HISTORY_COLUMNS if c != "source"]
    rows = typed(records, "ref", "raw", "reason", *others)
    added = rows.columns[len(HISTORY_COLUMNS) + 3:]
    return rows.select("source", *[F.when(valid, F.col(c)).alias(c) for c in values],
                       *[F.when(~valid, F.col(c)).alias(c) for c in ("ref", "raw", "reason")], *added)


def enrich(records: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """History with month, quarter, cent amounts and event time.

    ``records`` come from ``card_txn_records`` / ``line_records`` (any union
    of them). By default an invalid record stops the job with its reason;
    ``on_invalid="drop"`` leaves such rows out (keep them with ``quarantine``).
    Identical rows stay separate purchases.
    """
    if on_invalid == "fail":
        guard = F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(
            F.lit("invalid transaction record ("), F.col("reason"), F.lit("): "),
            F.coalesce(F.col("raw"), F.lit("null"))))).otherwise(F.lit(True))
        kept = records.where(guard)
    elif on_invalid == "drop":
        kept = records.where(F.col("reason").isNull())
    else:
        raise ValueError("on_invalid must be 'fail' or 'drop'")
    return typed(kept).select(*HISTORY_COLUMNS)


def quarantine(*tagged: DataFrame) -> DataFrame:
    """Every tagged record that fails validation, with its source, key, raw text and reason."""
    out = None
    for df in tagged:
        bad = df.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        out = bad if out is None else out.unionByName(bad)
    return out
