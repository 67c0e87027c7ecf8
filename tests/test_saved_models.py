"""Scoring with a saved factor model, and the choice between candidate models."""

import pytest
from logloom.plans import ratings

from frames import rows


def test_only_the_late_file_is_scored(spark, tables):
    assert rows(ratings.new_ratings_saved_model(spark, tables), "line_id", "rating") == [(7, 3)]


def test_the_model_with_the_lowest_error_is_chosen(spark, tables):
    found = ratings.als_model_selection(spark, tables).collect()
    assert sorted((r["rank"], r.reg) for r in found) == [
        (5, 0.01), (5, 0.1), (10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)]
    # One held-out rating: 2, of an item rated 3 in training.
    assert {(r.n_test, r.baseline_rmse) for r in found} == {(1, 1.0)}
    assert [r.rmse for r in found if r.chosen] == [min(r.rmse for r in found)]
