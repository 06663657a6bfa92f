"""Parsing of transaction records held as text.

Live messages are JSON objects; archived history lines are mostly Python
dict reprs with single quotes. Both parse with Spark's JSON reader given the
explicit wire schema: single-quoted keys and strings are accepted in history
lines (messages must be strict JSON), a field
of the wrong kind (a quoted amount) becomes null on its own, and anything
that is not exactly one complete object leaves all six fields null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.schema import WIRE

# NaN and Infinity are not JSON numbers. History lines may use single quotes
# (Python dict reprs); live messages must be strict JSON.
LINE_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "true"}
MESSAGE_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# String fields are read as variants, which know whether the value was a string:
# as plain strings, a JSON number or object would be taken by its text.
_READ_AS = [T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in WIRE]
# The record stands before an end mark, which is reached only if the text is closed.
_ENCLOSED = T.ArrayType(T.StructType([*_READ_AS, T.StructField("end_mark", T.LongType())]))


def _string(field: str) -> Column:
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")).alias(field)


def parse_records(df: DataFrame, text: str, keep: list, single_quotes: bool = True) -> DataFrame:
    """``keep`` columns of ``df`` plus the six wire fields parsed from ``text``.

    The text is parsed as the first of two array elements; the second holds a
    hash of the text, which no text can contain by intent or accident. So
    trailing content, a stray bracket, a second object, a bare value or a
    blank line is rejected instead of silently accepted. The text is parsed once,
    into a hidden column, which a generator (``inline_outer``) turns into the
    six fields: one row for a complete record, one row of nulls otherwise.
    Filters on the fields cannot move below a generator, so the JSON parse is
    never repeated per field. A string field whose value is not a quoted
    string is null.
    """
    options = LINE_OPTIONS if single_quotes else MESSAGE_OPTIONS
    mark = F.xxhash64(text)
    enclosed = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(',{"end_mark":'), mark.cast("string"), F.lit("}]")), _ENCLOSED, options)
    staged = df.select(*keep, enclosed.alias("_parsed"), mark.alias("_mark"))
    kept = [c for c in staged.columns if c not in ("_parsed", "_mark")]
    complete = (F.size("_parsed") == 2) & (F.col("_parsed")[1]["end_mark"] == F.col("_mark"))
    fields = staged.select(*kept, F.inline_outer(F.when(complete, F.slice("_parsed", 1, 1))))
    return fields.select(*kept, *[_string(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in WIRE])
