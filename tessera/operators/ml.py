"""K-means and random-forest models on ``features array<double>`` columns, with pyspark.ml.

Vectors stay ``array<double>`` outside the model calls; ``array_to_vector`` converts them at the
boundary. Assignment to given centres is a column expression (squared distances to a handful of
literal centres, then the smallest), so it runs in the JVM without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PART_ROWS = 20_000  # rows of one partition of a model's training data


def _with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    # Guarded so that rows with a null array (possible before a validity filter runs) never reach the
    # conversion, whatever order the optimizer evaluates predicates in.
    return df.withColumn("_vec", F.when(F.col(col).isNotNull(), array_to_vector(col)))


def _placed(df: DataFrame, *by: str) -> DataFrame:
    """``df`` with its rows dealt and sorted by content, so that a seeded fit does not depend on cores or files."""
    parts = -(-df.count() // PART_ROWS) or 1
    return df.repartition(parts, *by).sortWithinPartitions(*by)


def kmeans_fit(df: DataFrame, k: int = 4, max_iter: int = 100, seed: int = 0, init_mode: str = "random") -> KMeansModel:
    """Lloyd's k-means from random initial centres, one run, on unscaled features.

    The tolerance is 0, so iterations stop only when no centre moves (or at ``max_iter``).
    """
    km = KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init_mode, tol=0.0, featuresCol="_vec",
                predictionCol="cluster")
    return km.fit(_with_vector(_placed(df, "features")))


def kmeans_predict(df: DataFrame, model: KMeansModel) -> DataFrame:
    """``df`` plus ``cluster`` (int), the nearest of the model's centres."""
    out = model.transform(_with_vector(df)).drop("_vec")
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a literal point, in doubles."""
    c = F.array(*[F.lit(float(v)) for v in centre])
    diffs = F.zip_with(features, c, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest centre (0-based); ties go to the smaller number."""
    d = F.array(*[squared_distance(features, c) for c in centres])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans_assign(df: DataFrame, centres: Sequence[Sequence[float]], col: str = "features") -> DataFrame:
    """``df`` plus ``cluster``: the nearest of the given centres."""
    return df.withColumn("cluster", nearest_centre(F.col(col), centres))


def cluster_members(assigned: DataFrame, name: str = "name") -> DataFrame:
    """``(cluster, names)``: names of each cluster, sorted by code point, duplicates kept."""
    return assigned.groupBy("cluster").agg(F.sort_array(F.collect_list(name)).alias("names"))


def cluster_profile(assigned: DataFrame, col: str = "features", mean_col: str = "mean_features") -> DataFrame:
    """``(cluster, members, mean)``: member count and element-wise mean of each non-empty cluster."""
    prof = _with_vector(assigned, col).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), Summarizer.mean(F.col("_vec")).alias("_mean")
    )
    return prof.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("members").cast("bigint").alias("members"),
        vector_to_array("_mean").alias(mean_col),
    )


def forest_fit(
    df: DataFrame,
    num_trees: int = 3,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 12345,
    impurity: str = "gini",
    subset: str = "auto",
) -> RandomForestClassificationModel:
    """Random forest on ``(features, label)`` with all features continuous."""
    rf = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed, impurity=impurity,
        featureSubsetStrategy=subset, featuresCol="_vec", labelCol="label",
    )
    return rf.fit(_with_vector(_placed(df, "features", "label")))


def forest_predict(df: DataFrame, model: RandomForestClassificationModel, voting: str = "hard") -> DataFrame:
    """``df`` plus ``prediction`` (double).

    ``voting='hard'`` takes the class most trees vote for (ties to the smaller class), as the
    original tree ensembles did; ``'soft'`` takes the class of the averaged tree probabilities,
    which is what ``RandomForestClassificationModel.transform`` returns.
    """
    data = _with_vector(df)
    if voting == "soft":
        out = model.setFeaturesCol("_vec").setPredictionCol("_pred").transform(data)
        return out.select(*df.columns, F.col("_pred").cast("double").alias("prediction"))
    if voting != "hard":
        raise ValueError("voting must be 'hard' or 'soft'")
    votes = []
    for i, tree in enumerate(model.trees):
        tree = tree.copy()
        tree.setFeaturesCol("_vec").setPredictionCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setProbabilityCol(
            f"_q{i}"
        )
        data = tree.transform(data).drop(f"_r{i}", f"_q{i}")
        votes.append(F.col(f"_p{i}"))
    counts = F.array(
        *[sum((v == F.lit(float(c))).cast("int") for v in votes) for c in range(model.numClasses)]
    )
    pred = (F.array_position(counts, F.array_max(counts)) - 1).cast("double")
    return data.select(*df.columns, pred.alias("prediction"))
