"""Indexes, daily summaries, user sets and templates against exact answers."""

import os

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from frames import rows
from logloom.functions.text import utc_day
from logloom.operators.summaries import add_to_daily_summaries, frequent_messages
from logloom.operators.templates import learn_templates


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def erased(line, names=("o'dell", "mira", "zoë")):
    return regex.sub(rf"(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(names)})(?![\p{{L}}\p{{Nd}}])", "erased", line)


def test_daily_summaries_of_many_messages(spark, tmp_path):
    """Made-up messages, more than a summary can track; adding a batch again changes nothing."""
    path = str(tmp_path / "days")
    day = F.expr("date'2026-03-01' + cast(id % 3 as int)")
    message = F.when(F.col("id") % 100 == 0, "often").when(F.col("id") % 350 == 1, "seldom").otherwise(
        F.concat(F.lit("once "), "id"))
    for batch, start in (("a", 0), ("b", 150_000), ("a", 0)):
        add_to_daily_summaries(spark.range(start, start + 150_000).select(day.alias("day"), message.alias("message")),
                               path, batch)
    found = {row.message: row.n_est for row in frequent_messages(spark, path, "2026-03-01", "2026-03-02").collect()}
    assert found.keys() == {"often", "seldom"}
    assert abs(found["often"] - 2000) <= 200 and abs(found["seldom"] - 571) <= 200
    assert frequent_messages(spark, path, "2026-04-01", "2026-04-02").count() == 0


def test_made_up_templates_are_recovered(spark):
    messages = [("a", f"disk sd{'abc'[i % 3]} failed after {i} hours", None) for i in range(60)]
    messages += [("b", f"user {chr(97 + i % 26)}{chr(97 + i // 3)} left", None) for i in range(60)]
    messages += [("a", " []\t", None), ("a", None, None)]
    for partitions in (1, 7):
        frame = spark.createDataFrame(messages, "host string, message string, event_time timestamp")
        assert rows(learn_templates(frame.repartition(partitions)), "template", "n_lines", "n_hosts") == [
            ("disk sda failed after <*> hours", 20, 1), ("disk sdb failed after <*> hours", 20, 1),
            ("disk sdc failed after <*> hours", 20, 1), ("user <*> left", 60, 1)]
