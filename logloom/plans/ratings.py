"""Rating jobs over a folder of collected tables (``rating_lines``, ``score_requests``).

Each job is a function of ``(spark, tables_dir)``. Jobs that fit a model save it below the
shared folder (``spark.checkpoint.dir``) so scoring jobs can load it.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import ratings as R
from logloom.operators import recommend
from logloom.operators.approx import approx_distinct_per_key
from logloom.operators.best_items import best_items
from logloom.operators.upsert import merge_latest, read_latest
from logloom.session import ensure_checkpoint_dir, materialize, run_dir
from logloom.sources.ratings import (load_rating_lines, load_ratings, split_rating_lines,
                                     with_parsed_fields)
from logloom.sources.tables import read_table

RATING_COLUMNS = ("line_id", "user_id", "item_id", "rating")
QUALITY_SCHEMA = ("n_users bigint, precision double, recall double, baseline_precision double, "
                  "baseline_recall double")
# The ratings file that arrives after the others.
LATE_FILE = "ratings-late.tsv"

# Shared SQL: valid ratings parsed from the raw lines.
_RATINGS_SQL = r"""
f AS (
  SELECT line_id, file_name, line, string_split(line, chr(9)) AS parts FROM rating_lines),
g AS (
  SELECT line_id, file_name, line,
         regexp_replace(parts[1], '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS a,
         regexp_replace(parts[2], '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS b,
         regexp_replace(parts[3], '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS c
  FROM f),
p AS (
  SELECT line_id, file_name, line,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS INTEGER) END AS item_id,
         CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS rating
  FROM g),
ratings AS (
  SELECT line_id, user_id, item_id, rating FROM p
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
"""


def parsed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse rating lines, write the ratings table and its quarantine, return the ratings.

    One write holds both, parted by ``valid``; the raw text is kept of rejected lines only.
    """
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "ratings")
    rejected = ~F.col("valid")
    parsed = with_parsed_fields(load_rating_lines(spark, tables_dir)).select(
        *RATING_COLUMNS, F.when(rejected, F.col("file_name")).alias("file_name"),
        F.when(rejected, F.col("line")).alias("line"), "valid")
    parsed.write.partitionBy("valid").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out).where("valid").select(*RATING_COLUMNS)


PARSED_RATINGS_SQL = "WITH" + _RATINGS_SQL + "SELECT * FROM ratings"


def rejected_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines that do not parse, kept verbatim."""
    return split_rating_lines(load_rating_lines(spark, tables_dir))[1]


REJECTED_RATING_LINES_SQL = "WITH" + _RATINGS_SQL + """
SELECT line_id, file_name, line FROM p
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL
"""


def rating_stats_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per item."""
    return R.rating_stats_per_item(load_ratings(spark, tables_dir))


RATING_STATS_PER_ITEM_SQL = "WITH" + _RATINGS_SQL + """
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating FROM ratings GROUP BY item_id
"""


def rating_stats_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, items and mean rating per user."""
    return R.rating_stats_per_user(load_ratings(spark, tables_dir))


RATING_STATS_PER_USER_SQL = "WITH" + _RATINGS_SQL + """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating FROM ratings GROUP BY user_id
"""


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rating value occurs."""
    return R.rating_distribution(load_ratings(spark, tables_dir))


RATING_DISTRIBUTION_SQL = "WITH" + _RATINGS_SQL + """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ratings GROUP BY rating
"""


def repeated_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs rated more than once, with the spread of their ratings."""
    return R.repeated_rating_pairs(load_ratings(spark, tables_dir))


REPEATED_RATING_PAIRS_SQL = "WITH" + _RATINGS_SQL + """
SELECT user_id, item_id, count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT rating) AS n_values
FROM ratings GROUP BY user_id, item_id HAVING count(*) >= 2
"""


def top_items_by_ratings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most rated items."""
    return R.top_items_by_ratings(load_ratings(spark, tables_dir), k)


TOP_ITEMS_BY_RATINGS_SQL = "WITH" + _RATINGS_SQL + """,
s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
      FROM ratings GROUP BY item_id),
r AS (SELECT row_number() OVER (ORDER BY n_ratings DESC, item_id ASC) AS rank, * FROM s)
SELECT rank, item_id, n_ratings, mean_rating FROM r WHERE rank <= 10
"""


def rating_matrix_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and fill of the user-item matrix."""
    return R.rating_matrix_density(load_ratings(spark, tables_dir))


RATING_MATRIX_DENSITY_SQL = "WITH" + _RATINGS_SQL + """,
s AS (SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
             count(DISTINCT item_id) AS n_items,
             count(DISTINCT (user_id, item_id)) AS n_pairs FROM ratings)
SELECT *, n_pairs::DOUBLE / (n_users::DOUBLE * n_items) AS density FROM s
"""


def rating_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error of the item-mean predictor, one term per rating row."""
    return R.squared_error(R.item_mean_predictions(load_ratings(spark, tables_dir)))


_ITEM_MEAN_SQL = """,
m AS (SELECT item_id, avg(rating) AS prediction FROM ratings GROUP BY item_id),
scored AS (SELECT r.user_id, r.item_id, r.rating, m.prediction
           FROM ratings r JOIN m ON r.item_id = m.item_id),
joined AS (SELECT a.user_id, a.item_id, a.rating, b.prediction
           FROM ratings a JOIN scored b ON a.user_id = b.user_id AND a.item_id = b.item_id)
"""

RATING_MSE_SQL = "WITH" + _RATINGS_SQL + _ITEM_MEAN_SQL + """
SELECT count(*) AS n, avg((rating - prediction) * (rating - prediction)) AS mse FROM scored
"""


def ratings_joined_to_pair_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating joined to every item-mean prediction of its pair (k*k rows per pair)."""
    ratings = load_ratings(spark, tables_dir)
    return R.join_predictions_per_pair(ratings, R.item_mean_predictions(ratings))


RATINGS_JOINED_TO_PAIR_PREDICTIONS_SQL = ("WITH" + _RATINGS_SQL + _ITEM_MEAN_SQL +
                                               "SELECT user_id, item_id, rating, prediction "
                                               "FROM joined")


def rating_mse_pair_squared_weighting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error over the per-pair join, where a pair rated k times weighs k squared."""
    return R.item_mean_pair_squared_error(load_ratings(spark, tables_dir))


RATING_MSE_PAIR_SQUARED_WEIGHTING_SQL = "WITH" + _RATINGS_SQL + _ITEM_MEAN_SQL + """
SELECT count(*) AS n, avg((rating - prediction) * (rating - prediction)) AS mse FROM joined
"""


def _by_arrival(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid ratings of the earlier files, and those of the file that arrives after them."""
    parsed = with_parsed_fields(load_rating_lines(spark, tables_dir)).where("valid")
    late = F.col("file_name").eqNullSafe(LATE_FILE)
    return parsed.where(~late).select(*RATING_COLUMNS), parsed.where(late).select(*RATING_COLUMNS)


def ratings_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest rating per pair: a first load, then a merge of the late file into it."""
    table = run_dir(spark, "latest-ratings")
    for version, batch in enumerate(_by_arrival(spark, tables_dir), start=1):
        merge_latest(spark, table, batch, version)
    return read_latest(spark, table)


RATINGS_LATEST_UPSERT_SQL = "WITH" + _RATINGS_SQL + """
SELECT user_id, item_id, arg_max(rating, line_id) AS rating, max(line_id) AS line_id
FROM ratings GROUP BY user_id, item_id
"""


def approx_distinct_raters_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per item (HyperLogLog sketch, about 1.6% relative error)."""
    return approx_distinct_per_key(load_ratings(spark, tables_dir), "item_id", "user_id",
                                   "n_users_est")


# --- ALS -------------------------------------------------------------------------------------


def fit_and_save(spark: SparkSession, tables_dir: str) -> tuple[ALSModel, str, DataFrame]:
    """Parse and quarantine the rating lines, fit the rank-10 model on the valid ratings and
    save it; returns (model, model path, ratings table)."""
    ensure_checkpoint_dir(spark)
    ratings = parsed_ratings(spark, tables_dir)
    model = recommend.train_als(ratings)
    path = run_dir(spark, "als-model")
    model.save(path)
    return model, path, ratings


def als_train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, fit and save the model, score every training rating once, report ``n, mse``."""
    model, _, ratings = fit_and_save(spark, tables_dir)
    scored = recommend.predict(model, ratings)
    return R.squared_error(scored)


def _saved_model(spark: SparkSession, tables_dir: str, model_path: str | None) -> ALSModel:
    """The model saved at ``model_path``, or without one a model fitted and saved now."""
    return ALSModel.load(model_path or fit_and_save(spark, tables_dir)[1])


def als_factors(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """User and item factors of the saved rank-10 model."""
    return recommend.factors(_saved_model(spark, tables_dir, model_path))


def predicted_ratings(spark: SparkSession, tables_dir: str,
                      model_path: str | None = None) -> DataFrame:
    """Predictions for requested pairs whose user and item both occur in the training data."""
    requests = read_table(spark, tables_dir, "score_requests").select(
        "request_id", "user_id", "item_id")
    return recommend.predict(_saved_model(spark, tables_dir, model_path), requests)


def als_top_items_per_user(spark: SparkSession, tables_dir: str, k: int = 10,
                           model_path: str | None = None) -> DataFrame:
    """Ten best-scoring items for each requesting user known to the model."""
    users = read_table(spark, tables_dir, "score_requests").select("user_id")
    return recommend.recommend_for_users(_saved_model(spark, tables_dir, model_path), users, k)


def new_ratings_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the earlier rating files and save the model; then score the late file with it."""
    ensure_checkpoint_dir(spark)
    earlier, new = _by_arrival(spark, tables_dir)
    path = run_dir(spark, "als-model")
    recommend.train_als(earlier).save(path)
    return score_new_ratings(spark, path, new)


def score_new_ratings(spark: SparkSession, model_path: str, ratings: DataFrame) -> DataFrame:
    """``ratings`` with the predictions of a saved model, which is only read.

    Ratings of users or items that the model has not seen are dropped. The mean squared error over
    the others is written as JSON below ``new-rating-errors`` in the shared folder.
    """
    scored = materialize(recommend.predict(ALSModel.load(model_path), ratings), "new-rating-scores")
    R.squared_error(scored).write.json(run_dir(spark, "new-rating-errors"))
    return scored


def als_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a model without every tenth user; later give those users factors of their own.

    Returns the fixed item factors and the new users' factors, each with its number of ratings.
    """
    ensure_checkpoint_dir(spark)
    ratings = materialize(load_ratings(spark, tables_dir), "ratings")
    late = F.col("user_id") % 10 == 0
    path = run_dir(spark, "als-model")
    known = ratings.where(~late)
    if known.isEmpty():
        return spark.createDataFrame([], "kind string, id int, n_ratings bigint, features array<float>")
    recommend.train_als(known).save(path)
    counts = known.groupBy(F.col("item_id").alias("id")).agg(F.count("*").alias("n_ratings"))
    items = ALSModel.load(path).itemFactors.join(counts, "id")
    return (items.select(F.lit("item").alias("kind"), "id", "n_ratings", "features")
            .unionByName(add_new_users(path, ratings.where(late)).select(
                F.lit("new_user").alias("kind"), "id", "n_ratings", "features")))


def add_new_users(model_path: str, ratings: DataFrame) -> DataFrame:
    """Factors of the users in ``ratings`` by a saved model, which is only read."""
    return recommend.new_user_factors(ratings, ALSModel.load(model_path).itemFactors)


def als_recommendation_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Precision and recall of recommended items on held-out ratings, beside those of popular items.

    Every fifth rating is held out. Nobody is recommended an item they have rated before, and an item is
    relevant if the user rates it 4 or more in the held-out part. The recommendations are written below
    ``recommended-items`` in the shared folder.
    """
    ensure_checkpoint_dir(spark)
    ratings = materialize(load_ratings(spark, tables_dir), "ratings")
    held = F.col("line_id") % 5 == 0
    train, test = ratings.where(~held), ratings.where(held)
    rated = train.select("user_id", "item_id").distinct()
    relevant = (test.where("rating >= 4").select("user_id", "item_id").distinct()
                .join(rated.select("user_id").distinct(), "user_id", "left_semi")
                .join(rated.select("item_id").distinct(), "item_id", "left_semi")
                .join(rated, ["user_id", "item_id"], "left_anti"))
    relevant = materialize(relevant, "relevant-items")
    users = relevant.select("user_id").distinct()
    if users.isEmpty():
        return spark.createDataFrame([(0, None, None, None, None)], QUALITY_SCHEMA)
    rated = rated.join(users, "user_id", "left_semi")
    path = run_dir(spark, "recommended-items")
    recommend.recommend_for_users(recommend.train_als(train), users, k, rated).write.parquet(path)
    popularity = train.groupBy(F.col("item_id").alias("id")).agg(
        F.array(F.count("*").cast("float")).alias("features"))
    one = users.select(F.col("user_id").alias("id"), F.array(F.lit(1.0).cast("float")).alias("features"))
    popular = best_items(one, popularity, k, rated)

    def hits(found: DataFrame, name: str) -> DataFrame:
        both = found.join(relevant, ["user_id", "item_id"], "left_semi")
        return both.groupBy("user_id").agg(F.count("*").alias(name))

    per_user = (relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
                .join(hits(spark.read.parquet(path), "hits"), "user_id", "left")
                .join(hits(popular, "popular_hits"), "user_id", "left").fillna(0))
    return per_user.agg(
        F.count("*").alias("n_users"), F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("n_relevant")).alias("recall"),
        F.avg(F.col("popular_hits") / k).alias("baseline_precision"),
        F.avg(F.col("popular_hits") / F.col("n_relevant")).alias("baseline_recall"))


def als_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare six models by their error on held-out ratings; refit and save the best on all."""
    ensure_checkpoint_dir(spark)
    ratings = materialize(load_ratings(spark, tables_dir), "ratings")
    held = F.col("line_id") % 5 == 0
    results = recommend.select_model(ratings.where(~held), ratings.where(held))
    rank, reg = next((rank, reg) for rank, reg, *_, chosen in results if chosen)
    if not ratings.isEmpty():
        recommend.train_als(ratings, rank, reg_param=reg).save(run_dir(spark, "als-model"))
    return spark.createDataFrame(results, "rank int, reg double, n_test bigint, rmse double, "
                                          "baseline_rmse double, chosen boolean")


def als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on ratings whose line_id is not a multiple of 5 and score the others."""
    ensure_checkpoint_dir(spark)
    ratings = load_ratings(spark, tables_dir)
    held = F.col("line_id") % 5 == 0
    train, test = ratings.where(~held), ratings.where(held)
    model = recommend.train_als(train)
    scored = recommend.predict(model, test)
    n_train = train.count()
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    return scored.agg(F.lit(n_train).cast("bigint").alias("n_train"),
                      F.count("*").alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse"))


def als_similar_items(spark: SparkSession, tables_dir: str, k: int = 5,
                      model_path: str | None = None) -> DataFrame:
    """For each of the ten most rated items, the five items with the closest factor direction."""
    model = _saved_model(spark, tables_dir, model_path)
    top = R.top_items_by_ratings(load_ratings(spark, tables_dir), 10).select("item_id")
    query_rows = (model.itemFactors.join(top, model.itemFactors.id == top.item_id)
                  .select("id", "features").collect())
    queries = [(r["id"], list(r["features"])) for r in query_rows]
    return recommend.cosine_neighbours(model.itemFactors, queries, k)
