"""Spellings of holders' names that mean the same holder."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical(name: str) -> str:
    """A form that case, white space and Unicode composition don't change, but accents do."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    return names.map(canonical)


def resolve_names(spellings: DataFrame) -> DataFrame:
    """(spelling, holder, purchases) of each distinct spelling in (spelling, purchases).

    The holder is the spelling with the most purchases among those with the same
    canonical form, ties by byte order; null when none has a purchase. Only
    distinct spellings are normalised, in Python; all else is grouping.
    """
    counted = spellings.where(F.col("spelling").isNotNull()).groupBy("spelling").agg(F.sum("purchases").alias("purchases")) \
        .withColumn("canonical", canonical_name("spelling"))
    best = counted.where(F.col("purchases") > 0).groupBy("canonical").agg(
        F.min(F.struct((-F.col("purchases")).alias("n"), F.col("spelling").alias("holder"))).alias("best"))
    return counted.join(best, "canonical", "left").select("spelling", F.col("best.holder").alias("holder"), "purchases")
