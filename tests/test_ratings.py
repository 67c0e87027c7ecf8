"""Rating parsing, statistics, upserts and the ALS model."""

import math

import pytest
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import functions as F

from frames import rows
from logloom.operators import ratings as R
from logloom.plans import ratings
from logloom.sources.ratings import load_rating_lines, parse_rating_lines, read_rating_file


def test_parse_keeps_valid_lines_and_quarantines_the_rest(spark, tables):
    good = rows(ratings.parsed_ratings(spark, tables))
    bad = sorted(r.line_id for r in ratings.rejected_rating_lines(spark, tables).collect())
    assert (13, 4, 10, -1) in good          # sign, surrounding spaces, negative rating kept
    assert (4, 2, 30, 1) in good            # CR at the end of the line
    assert bad == sorted([8, 9, 10, 11, 12, 14])
    assert len(good) + len(bad) == 14


def test_strict_parse_fails_on_bad_line(spark, tables):
    with pytest.raises(Exception):
        parse_rating_lines(load_rating_lines(spark, tables), strict=True).collect()


def test_read_rating_file_round_trip(spark, tmp_path):
    p = tmp_path / "ratings.tsv"
    p.write_text("2\t20\t3\textra\n1\t10\t5\n")
    got = rows(read_rating_file(spark, str(p)), "user_id", "item_id", "rating")
    assert got == [(1, 10, 5), (2, 20, 3)]
    bad = tmp_path / "bad.tsv"
    bad.write_text("2\t20\t4.5\n")
    with pytest.raises(Exception):
        read_rating_file(spark, str(bad)).collect()


def test_statistics(spark, tables):
    items = {r.item_id: r for r in ratings.rating_stats_per_item(spark, tables).collect()}
    assert (items[30].n_ratings, items[30].n_users) == (3, 2)
    dens = ratings.rating_matrix_density(spark, tables).first()
    assert (dens.n_ratings, dens.n_users, dens.n_items, dens.n_pairs) == (8, 4, 3, 7)
    rep = rows(ratings.repeated_rating_pairs(spark, tables))
    assert rep == [(3, 30, 2, 3, 5, 2)]
    dist = {r.rating: r.share for r in ratings.rating_distribution(spark, tables).collect()}
    assert math.isclose(sum(dist.values()), 1.0)


def test_pair_join_weighs_repeats_squared(spark, tables):
    joined = ratings.ratings_joined_to_pair_predictions(spark, tables)
    assert joined.count() == 6 + 4      # six single pairs, one pair rated twice -> 2*2
    plain = ratings.rating_mse(spark, tables).first()
    weighted = ratings.rating_mse_pair_squared_weighting(spark, tables).first()
    assert plain.n == 8 and weighted.n == 10


def test_upsert_is_order_independent_and_idempotent(spark, tables, tmp_path):
    from logloom.operators.upsert import merge_latest, read_latest
    parsed = ratings.parsed_ratings(spark, tables)
    a, b = parsed.where("line_id <= 6"), parsed.where("line_id > 6")
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    merge_latest(spark, one, a, 1)
    merge_latest(spark, one, b, 2)
    merge_latest(spark, two, b, 1)
    merge_latest(spark, two, a, 2)
    first = rows(read_latest(spark, two))
    merge_latest(spark, two, a, 3)
    assert rows(read_latest(spark, one)) == first == rows(read_latest(spark, two))
    assert (3, 30, 3, 7) in rows(read_latest(spark, one), "user_id", "item_id", "rating",
                                 "line_id")


def test_als_jobs_on_collected_tables(spark, small_dir):
    res = ratings.als_train_and_evaluate(spark, small_dir).first()
    parsed = ratings.parsed_ratings(spark, small_dir)
    var = parsed.agg(F.var_pop("rating")).first()[0]
    assert res.n == parsed.count() and 0 <= res.mse < var
    preds = ratings.predicted_ratings(spark, small_dir)
    seen_users = parsed.select("user_id").distinct()
    seen_items = parsed.select("item_id").distinct()
    expected = (spark.read.parquet(small_dir + "/score_requests.parquet")
                .join(seen_users, "user_id", "left_semi").join(seen_items, "item_id", "left_semi"))
    assert preds.count() == expected.count()
    holdout = ratings.als_holdout_rmse(spark, small_dir).first()
    assert holdout.n_train == parsed.where(F.col("line_id") % 5 != 0).count()
    assert holdout.rmse >= 0 and math.isfinite(holdout.rmse)


def test_top_items_and_similar_items_are_ranked(spark, small_dir):
    recs = ratings.als_top_items_per_user(spark, small_dir).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append((r.rank, r.score))
    for ranked in by_user.values():
        scores = [s for _, s in sorted(ranked)]
        assert scores == sorted(scores, reverse=True) and len(scores) <= 10
    sims = ratings.als_similar_items(spark, small_dir).collect()
    assert len({r.item_id for r in sims}) == 10
    assert all(-1.0001 <= r.similarity <= 1.0001 and r.item_id != r.similar_item_id for r in sims)


def test_saved_model_loads(spark, small_dir):
    _, path, _ = ratings.fit_and_save(spark, small_dir)
    assert ALSModel.load(path).rank == 10


def test_top_items_by_ratings(spark, tables):
    top = rows(ratings.top_items_by_ratings(spark, tables), "rank", "item_id", "n_ratings")
    assert top == [(1, 10, 3), (2, 30, 3), (3, 20, 2)]


def test_squared_error_helper(spark):
    df = spark.createDataFrame([(1, 2.0), (3, 3.0)], "rating int, prediction double")
    r = R.squared_error(df).first()
    assert (r.n, r.mse) == (2, 0.5)
