"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardspend import schema as S

KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "card_txn": S.CARD_TXN,
    "txn_lines": S.TXN_LINES,
    "txn_messages": S.TXN_MESSAGES,
    "holder_requests": S.HOLDER_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(root, name))
