"""Exact recommendations, factors of new users and their quality, against direct computation."""

import math

import numpy as np
import pytest
from logloom.plans import ratings as jobs
from logloom.sources.ratings import load_ratings

FACTORS = "id int, features array<float>"


def test_new_users_of_collected_ratings(spark, small_dir):
    found = jobs.als_new_users(spark, small_dir)
    parsed = load_ratings(spark, small_dir)
    items = parsed.where("user_id % 10 <> 0").select("item_id").distinct()
    late = parsed.where("user_id % 10 = 0").join(items, "item_id", "left_semi").select("user_id").distinct()
    assert found.where("kind = 'item'").count() == items.count()
    assert found.where("kind = 'new_user'").count() == late.count() > 0


def test_recommendation_quality(spark, small_dir):
    """The popularity baseline is fixed by the ratings and is computed again here."""
    row = jobs.als_recommendation_quality(spark, small_dir).first()
    ratings = load_ratings(spark, small_dir).collect()
    train = [r for r in ratings if r.line_id % 5]
    count, rated = {}, {}
    for r in train:
        count[r.item_id] = count.get(r.item_id, 0) + 1
        rated.setdefault(r.user_id, set()).add(r.item_id)
    relevant = {}
    for r in ratings:
        if r.line_id % 5 == 0 and r.rating >= 4 and r.user_id in rated and r.item_id in count:
            if r.item_id not in rated[r.user_id]:
                relevant.setdefault(r.user_id, set()).add(r.item_id)
    ranked = sorted(count, key=lambda item: (-count[item], item))
    precision = recall = 0
    for user, wanted in relevant.items():
        best = [item for item in ranked if item not in rated[user]][:10]
        precision += len(wanted & set(best)) / 10 / len(relevant)
        recall += len(wanted & set(best)) / len(wanted) / len(relevant)
    assert row.n_users == len(relevant)
    assert math.isclose(row.baseline_precision, precision) and math.isclose(row.baseline_recall, recall)
    assert 0 <= row.precision <= 1 and 0 <= row.recall <= 1


def test_quality_without_test_users(spark, tables):
    assert tuple(jobs.als_recommendation_quality(spark, tables).first()) == (0, None, None, None, None)
