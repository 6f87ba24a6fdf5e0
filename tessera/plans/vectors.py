"""Model jobs over the CSV vector files (tables ``spec_lines`` and ``labeled_lines``).

Parsed vectors are written once to the shared folder before a model is fitted: the fits pass over
the data many times, and the stored copy keeps them from re-parsing text on every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.operators import ml
from tessera.plans.common import output_dir
from tessera.session import fresh_dir, read_table
from tessera.sources import vectors
from tessera.sources.text import list_text, tuple_line, write_lines


def spec_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spec_lines")


def labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_lines")


def parse_named_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, name, features)`` of every valid spec line (quotes kept in names); the others are quarantined."""
    vectors.named_vector_rejects(spec_lines(spark, data_dir)).write.parquet(fresh_dir(spark, "quarantine", "spec_lines"))
    return vectors.parse_named_vectors(spec_lines(spark, data_dir))


def parse_labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, set_name, features, label)``, the label null on test lines; invalid lines are quarantined."""
    vectors.labeled_vector_rejects(labeled_lines(spark, data_dir)).write.parquet(fresh_dir(spark, "quarantine", "labeled_lines"))
    return vectors.parse_labeled_vectors(labeled_lines(spark, data_dir))


def vector_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, line_no, line)``: non-blank lines of either vector file that do not parse."""
    return vectors.vector_line_rejects(spec_lines(spark, data_dir), labeled_lines(spark, data_dir))


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(parse_named_vectors(spark, data_dir), "parsed")


def kmeans_assignments(spark: SparkSession, data_dir: str, k: int = 4, max_iter: int = 100, seed: int = 0):
    specs = _specs(spark, data_dir)
    model = ml.kmeans_fit(specs, k, max_iter, seed)
    return ml.kmeans_predict(specs, model)


def kmeans_cars_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4) -> DataFrame:
    """``(cluster, names)``: k-means groups of the spec vectors, written as ``(cluster,[a, b])`` lines."""
    groups = materialize(ml.cluster_members(kmeans_assignments(spark, data_dir, k)), "groups")
    write_lines(groups, tuple_line("cluster", list_text("names")), output_dir(spark, "kmeans_cars_job", out_dir))
    return groups


def kmeans_cars_members(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """``(line_no, name, cluster)``: the fitted group of every spec vector, one row each."""
    return kmeans_assignments(spark, data_dir, k).select("line_no", "name", F.col("cluster").cast("int").alias("cluster"))


def kmeans_centres(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """``(cluster, members, centre)``: each fitted cluster's size and centre (the mean of its members)."""
    prof = ml.cluster_profile(kmeans_assignments(spark, data_dir, k), mean_col="centre")
    return prof.select("cluster", "members", "centre")


def fixed_centres(specs: DataFrame, k: int = 4) -> list[list[float]]:
    """Features of the ``k`` valid lines with the smallest line numbers, in line order."""
    return [list(r["features"]) for r in specs.orderBy("line_no").limit(k).collect()]


def kmeans_assign_fixed_centres(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """``(line_no, name, cluster)``: nearest of the first ``k`` valid spec vectors, ties to the smaller number."""
    specs = _specs(spark, data_dir)
    return ml.kmeans_assign(specs, fixed_centres(specs, k)).select("line_no", "name", "cluster")


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """``(cluster, members, mean_features)`` under the fixed centres."""
    specs = _specs(spark, data_dir)
    return ml.cluster_profile(ml.kmeans_assign(specs, fixed_centres(specs, k)))


def _forest_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(parse_labeled_vectors(spark, data_dir), "parsed")
    return parsed.where(F.col("set_name") == "train"), parsed.where(F.col("set_name") == "test")


def random_forest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(line_no, prediction, features)``: majority vote of a 3-tree forest for each test vector.

    Written as ``(prediction,[x,y,...])`` lines.
    """
    train, test = _forest_inputs(spark, data_dir)
    model = ml.forest_fit(train)
    pred = materialize(ml.forest_predict(test, model, "hard").select("line_no", "prediction", "features"), "pred")
    write_lines(pred, tuple_line("prediction", list_text("features", ",")), output_dir(spark, "random_forest_job", out_dir))
    return pred


def forest_soft_vote_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, prediction, features)`` of the same forest with averaged tree probabilities."""
    train, test = _forest_inputs(spark, data_dir)
    model = ml.forest_fit(train)
    return ml.forest_predict(test, model, "soft").select("line_no", "prediction", "features")


def forest_cross_validation_job(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """``(fold, label, lines, correct)``: how many unseen training lines of each label the forest predicts.

    A line's fold is its number modulo ``folds``; each fold is predicted by a forest fitted on the others.
    Where the others have no lines, nothing is predicted and ``correct`` is 0.
    """
    train, _ = _forest_inputs(spark, data_dir)
    known = train.where("label IN (0, 1)").withColumn("fold", F.pmod("line_no", F.lit(folds)).cast("bigint"))
    sizes = {r["fold"]: r["count"] for r in known.groupBy("fold").count().collect()}
    scored = known.limit(0).withColumn("prediction", F.lit(0.0))
    for fold in sorted(sizes):
        rest, held = known.where(F.col("fold") != fold), known.where(F.col("fold") == fold)
        if len(sizes) > 1:
            scored = scored.unionByName(ml.forest_predict(held, ml.forest_fit(rest), "hard"))
        else:
            scored = held.withColumn("prediction", F.lit(None).cast("double"))
    hit = F.coalesce((F.col("prediction") == F.col("label")).cast("bigint"), F.lit(0))
    return scored.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("lines"), F.sum(hit).cast("bigint").alias("correct"))
