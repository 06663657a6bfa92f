"""Segments of holders who divide their spend among categories alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = 20


def category_spend(history: DataFrame) -> DataFrame:
    """(name, trans_type, amount): what each holder spent in each category, by purchases above 0."""
    return history.where(F.col("amount") > 0).groupBy("name", "trans_type").agg(F.sum("amount").alias("amount"))


def category_shares(history: DataFrame, categories: int = CATEGORIES) -> DataFrame:
    """(name, shares) of each holder's purchases above 0: one share for each of the largest categories, one for the rest.

    ``history`` is read twice; stored ``category_spend`` gives the same shares from fewer rows."""
    bought = history.where(F.col("amount") > 0)
    largest = bought.groupBy("trans_type").agg(F.sum("amount").alias("total")).orderBy(F.desc("total"), "trans_type").limit(categories)
    names = [r["trans_type"] for r in largest.collect()]  # a fixed number
    spent = [F.sum(F.when(F.col("trans_type") == n, F.col("amount")).otherwise(0)) for n in names]
    other = F.sum(F.when(F.col("trans_type").isin(names), 0).otherwise(F.col("amount")))
    return bought.groupBy("name").agg(F.array(*[x.cast("double") for x in (*spent, other)]).alias("spent"), F.sum("amount").cast("double").alias("total")) \
        .select("name", F.transform("spent", lambda x: x / F.col("total")).alias("shares"))


def segment(shares: DataFrame, k: int = 5, starts: int = 3) -> DataFrame:
    """(name, shares, segment) by k-means, the best of several starts; ``shares`` is read many times and should be stored."""
    vectors = shares.withColumn("features", array_to_vector("shares"))
    models = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, predictionCol="segment").fit(vectors) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(vectors).drop("features")


def segment_means(segments: DataFrame) -> DataFrame:
    """(segment, holders, mean_shares) of each segment."""
    return segments.select("segment", F.posexplode("shares").alias("i", "share")).groupBy("segment", "i") \
        .agg(F.count("*").alias("holders"), F.avg("share").alias("share")).groupBy("segment") \
        .agg(F.max("holders").alias("holders"), F.array_sort(F.collect_list(F.struct("i", "share"))).alias("items")) \
        .select("segment", "holders", F.col("items.share").alias("mean_shares"))
