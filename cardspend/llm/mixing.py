"""Mix sources to target weights by Poisson replication.

A source's repetition rate is its target share of all characters over its
present share. Each document is repeated as often as a Poisson variable with
that mean says, read off the distribution at a number hashed from the seed and
the document, so a rerun gives the same mixture. The copies are then shuffled
over all partitions.

* Null is a source like any other. Texts that are null or empty have no
  characters, but are repeated at their source's rate.
* Repeated rows draw the same number, so they are repeated alike.
* Sources without a given weight, or with weight 0, are left out.
* Other columns pass through; a column named ``copy`` is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.llm.storage import stored

# Present shares are raised to this power when no weights are given, which
# lifts small sources without making all equal.
SMOOTHING = 0.7


def target_rates(documents: DataFrame, weights: dict[str | None, float] | None = None,
                 source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: its characters and its repetition rate."""
    sizes = documents.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double").alias("_chars"))
    if weights is None:
        weighed = sizes.withColumn("_weight", F.pow("_chars", F.lit(SMOOTHING)))
    else:
        given = documents.sparkSession.createDataFrame(list(weights.items()), "_name string, _weight double")
        weighed = sizes.join(given, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
    total = weighed.agg(F.sum("_chars").alias("_all_chars"), F.sum("_weight").alias("_all_weight"))
    return weighed.join(F.broadcast(total)).select(  # one row
        "_source", F.coalesce(F.try_divide(F.col("_weight") * F.col("_all_chars"), F.col("_all_weight") * F.col("_chars")),
                              F.lit(1.0)).alias("rate"))


def poisson(rate: Column, uniform: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``uniform``.

    Sums the distribution's terms from ten standard deviations below the mean to ten
    above it; a double holds no probability beyond them. Each term follows from the
    one before. The first is exp(-rate) at count 0 for rates up to 500; for larger ones,
    where that underflows, Stirling's series gives its logarithm.
    """
    margin = 10 * F.sqrt(rate) + 20
    first = F.when(rate > 500, F.floor(rate - margin)).otherwise(0).cast("int")
    log_term = first * F.log(rate / first) + first - rate - F.log(2 * math.pi * first) / 2 \
        - 1 / (12 * first) + 1 / (360 * F.pow(first.cast("double"), 3))
    term = F.exp(F.when(first > 0, log_term).otherwise(-rate))
    start = F.struct(term.alias("term"), term.alias("below"), first.alias("count"))

    def step(at: Column, k: Column) -> Column:
        term = at["term"] * rate / k
        return F.struct(term.alias("term"), (at["below"] + term).alias("below"),
                        (at["count"] + (at["below"] <= uniform).cast("int")).alias("count"))

    return F.aggregate(F.sequence(first + 1, F.ceil(rate + margin).cast("int")), start, step, lambda at: at["count"])


def mix(documents: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0,
        source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents repeated to the target weights, in random order, numbered by ``copy`` from 1.

    The rates, a row for each source, are stored first: Spark then knows their size, and
    broadcasts them instead of shuffling texts by source."""
    rates = stored(target_rates(documents, weights, source, text), "rates")
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    uniform = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    # the document travels as one column, so that no name of it can clash
    drawn = documents.select(F.struct(*[c for c in documents.columns if c != "copy"]).alias("document"),
                             F.col(source).alias("of"), uniform.alias("uniform"))
    repeated = drawn.join(rates, F.col("of").eqNullSafe(F.col("_source"))) \
        .withColumn("copies", poisson(F.col("rate"), F.col("uniform"))).where("copies > 0") \
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repeated.withColumn("order", F.xxhash64(F.lit(seed + 1), F.col("document")[key], F.col("copy"))) \
        .repartition(partitions, "order").sortWithinPartitions("order").select("document.*", "copy")
