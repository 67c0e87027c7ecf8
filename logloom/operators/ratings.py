"""Rating-table statistics, a stand-in predictor, squared errors and latest rows per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_stats_per_item(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings, n_users, mean_rating`` (repeated pairs count again in n_ratings)."""
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))


def rating_stats_per_user(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, n_items, mean_rating``."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """``rating, n, share``: frequency of each rating value and its share of all rows.

    The per-value counts are a handful of rows, so the total is taken over them with an
    unpartitioned window instead of a second pass over the ratings.
    """
    counts = ratings.groupBy("rating").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, n, min_rating, max_rating, n_values`` for pairs rated twice or more."""
    return (ratings.groupBy("user_id", "item_id")
            .agg(F.count("*").alias("n"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"),
                 F.count_distinct("rating").alias("n_values"))
            .where("n >= 2"))


def top_items_by_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``rank, item_id, n_ratings, mean_rating``: the ``k`` most rated items (ties by item_id)."""
    stats = ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"),
                                           F.avg("rating").alias("mean_rating"))
    top = stats.orderBy(F.desc("n_ratings"), F.asc("item_id")).limit(k)
    w = Window.orderBy(F.desc("n_ratings"), F.asc("item_id"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "item_id",
                      "n_ratings", "mean_rating")


def rating_matrix_density(ratings: DataFrame) -> DataFrame:
    """``n_ratings, n_users, n_items, n_pairs, density`` of the user-item matrix.

    Distinct pairs are counted from a per-pair pre-aggregate, so each distinct count works on a
    column of already-reduced rows.
    """
    pairs = ratings.groupBy("user_id", "item_id").agg(F.count("*").alias("k"))
    out = pairs.agg(F.sum("k").cast("bigint").alias("n_ratings"),
                    F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("item_id").alias("n_items"),
                    F.count("*").alias("n_pairs"))
    return out.withColumn("density", F.col("n_pairs").cast("double") /
                          (F.col("n_users").cast("double") * F.col("n_items")))


def item_mean_predictions(ratings: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each rating row with ``prediction`` = mean rating of its item (a stand-in predictor).

    The means are those of ``known`` ratings if given; rows of items without any are dropped.
    """
    means = (known or ratings).groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    return ratings.join(means, "item_id")


def squared_error(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """``n, mse``: mean of (rating - prediction)^2, one term per row of ``scored``."""
    err = F.col("rating").cast("double") - F.col(prediction).cast("double")
    return scored.agg(F.count("*").alias("n"), F.avg(err * err).alias("mse"))


def item_mean_pair_squared_error(ratings: DataFrame) -> DataFrame:
    """``n, mse`` of the item-mean predictor over :func:`join_predictions_per_pair`, without that join.

    Each of a pair's k ratings meets the same prediction k times, so the pair's count, sum and sum
    of squares give its share of the error.
    """
    rating = F.col("rating").cast("double")
    pairs = ratings.groupBy("user_id", "item_id").agg(
        F.count("*").alias("k"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"))
    means = pairs.groupBy("item_id").agg((F.sum("total") / F.sum("k")).alias("mean"))
    error = F.expr("k * (squares - 2 * mean * total + k * mean * mean)")
    n = F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0))
    return pairs.join(means, "item_id").agg(n.alias("n"), F.try_divide(F.sum(error), n).alias("mse"))


def join_predictions_per_pair(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """The original evaluation join: every rating row meets every prediction of its pair.

    A pair rated k times with k predictions yields k*k rows, weighting it k squared in the mean.
    Kept to reproduce that figure; :func:`squared_error` on scored rows is the plain one.
    """
    return (ratings.select("user_id", "item_id", "rating")
            .join(predictions.select("user_id", "item_id", "prediction"),
                  ["user_id", "item_id"], "inner"))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, line_id``: the row with the highest line_id of each pair."""
    best = F.max_by(F.struct("rating", "line_id"), "line_id")
    return (ratings.groupBy("user_id", "item_id").agg(best.alias("b"))
            .select("user_id", "item_id", "b.rating", "b.line_id"))
