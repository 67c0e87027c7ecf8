"""Column expressions: host labels, session users, messages, programs and event times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.functions import text as T


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")) \
        .first()["o"]


@pytest.mark.parametrize("path,host", [
    ("/srv/logs/iliad", "iliad"),
    ("/srv/logs/odyssey/", "odyssey"),
    ("/srv/logs/odyssey///", "odyssey"),
    ("hdfs://archive/logs/marten-1", "marten-1"),
    ("s3a://bucket/raw/lynx-13,old", "lynx-13,old"),
    ("plain", "plain"),
])
def test_host_label(spark, path, host):
    assert _one(spark, T.host_label, path) == host


PREFIX = "Mar  1 10:00:00 h systemd: Starting Session 1 of "


@pytest.mark.parametrize("ending,pattern,split", [
    ("user bob.", "bob", "bob"),
    ("user bob.\t ", "bob", "bob"),
    ("user bob", "bob", "bo"),
    ("user john.doe.", "john.doe", "john.doe"),
    ("user ec2-user.", "ec2-user", ""),
    ("user user1.", "user1", "1"),
    ("user superuser2.", "superuser2", "2"),
    ("user zoé.", "zoé", "zoé"),
    ("user bob.\r", "bob", "bob"),
    ("user", None, ""),
])
def test_session_user_rules(spark, ending, pattern, split):
    line = PREFIX + ending
    assert _one(spark, T.session_user, line) == pattern
    assert _one(spark, T.session_user_split_rule, line) == split


def test_split_rule_without_lowercase_user_keeps_line(spark):
    line = PREFIX + "User bob."
    assert _one(spark, T.session_user_split_rule, line) == line[:-1]
    assert _one(spark, T.session_user, line) == "bob"


def test_session_marker_case(spark):
    df = spark.createDataFrame([("a systemd: starting session 3 of user x.",),
                                ("a systemd: Started Session 3 of user x.",)], "line string")
    got = df.select(T.is_session_start("line").alias("ci"),
                    T.is_session_start("line", case_sensitive=True).alias("cs")).collect()
    assert [(r.ci, r.cs) for r in got] == [(True, False), (False, False)]


def test_error_message_between_host_occurrences(spark):
    df = spark.createDataFrame([
        ("Mar  2 09:03:00 odyssey cron: Error reading odyssey table", "odyssey"),
        ("traceback: error without a host name", "odyssey"),
        ("x pike-1,old app[7]: failed error", "pike-1,old")], "line string, host string")
    got = [r.m for r in df.select(T.error_message("line", "host").alias("m")).collect()]
    assert got == [" cron: Error reading ", None, " app[7]: failed error"]


def test_program_name(spark):
    df = spark.createDataFrame([
        ("Mar  1 00:00:00 h1 sshd[42]: error", "h1"),
        ("Mar  1 00:00:00 h1 kernel: I/O error", "h1"),
        ("Mar  1 00:00:00 h1 no separator error", "h1"),
        ("traceback: error", "h1")], "line string, host string")
    got = [r.p for r in df.select(T.program_name("line", "host").alias("p")).collect()]
    assert got == ["sshd", "kernel", None, None]


@pytest.mark.parametrize("line,expected", [
    ("Mar  1 00:05:32 h x", dt.datetime(2026, 3, 1, 0, 5, 32)),
    ("Mar 10 23:59:59 h", dt.datetime(2026, 3, 10, 23, 59, 59)),
    ("Feb 29 00:00:00 h", None),
    ("Mar 01 10:00:00 h", None),
    ("", None),
    ("traceback: x", None),
    ("Mar  1 24:00:00 h", None),
])
def test_event_time(spark, line, expected):
    got = _one(spark, T.event_time, line)
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=None) == expected


def test_mask_digits(spark):
    assert _one(spark, T.mask_digits, " kernel[123]: sector 9 at 0x1f") == \
        " kernel[#]: sector # at #x#f"


def test_event_days_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("Mar  1 23:30:00 h x",), ("Mar  2 00:10:00 h y",)],
                                   "line string")
        got = df.select(T.utc_day(T.event_time("line")).alias("d"),
                        F.unix_seconds(T.floor_time(T.event_time("line"), 3600)).alias("h")
                        ).collect()
        assert [str(r.d) for r in got] == ["2026-03-01", "2026-03-02"]
        assert [r.h % 3600 for r in got] == [0, 0]
        assert got[0].h == int(dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_program_is_the_text_after_the_first_host(spark):
    rows = [("Mar  1 10:00:00 h1 relay h1 sshd[1]: error", "relay h1 sshd"), ("h1 cron: error", "cron"),
            ("no such label: error", None)]
    frame = spark.createDataFrame([(line, "h1") for line, _ in rows], "line string, host string")
    assert [r[0] for r in frame.select(T.program_name("line", "host")).collect()] == [p for _, p in rows]
