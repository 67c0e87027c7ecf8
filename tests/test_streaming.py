"""Streams fed in several files, stopped and restarted, end equal to the batch results."""

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import rows
from logloom.operators import activity, sessions
from logloom.sources.tables import labelled_lines, unique_lines
from logloom.streaming import logs as S
from logloom.streaming import ratings as RS
from logloom.sources.ratings import split_rating_lines


def _split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` numbered Parquet files in arrival (line_id) order."""
    ordered = df.withColumn("_part", F.ntile(n).over(Window.orderBy("line_id")))
    for i in range(1, n + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(f"{folder}/part-{i:03d}")


@pytest.fixture
def arriving(spark, tables, tmp_path):
    """The fixture lines delivered as three files, with a redelivered copy in a later file."""
    lines = spark.read.parquet(tables + "/log_lines.parquet")
    stage = tmp_path / "stage"
    _split_into_files(spark, lines, str(stage), 3)
    copy = lines.where("line_id = 101")
    copy.coalesce(1).write.parquet(str(stage / "part-004"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return stage, inbox, spark.read.parquet(tables + "/log_sources.parquet"), lines


def _deliver(stage, inbox, names):
    for name in names:
        for f in (stage / name).glob("*.parquet"):
            shutil.copy(f, inbox / f"{name}.parquet")


def _stream(spark, inbox, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(inbox))


def test_ingest_survives_restart_without_loss_or_copies(spark, arriving, tmp_path):
    stage, inbox, sources, lines = arriving
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _deliver(stage, inbox, ["part-001", "part-002"])
    S.ingest_line_stream(_stream(spark, inbox, lines.schema), sources, out, ckpt)
    _deliver(stage, inbox, ["part-003", "part-004"])
    S.ingest_line_stream(_stream(spark, inbox, lines.schema), sources, out, ckpt)
    S.ingest_line_stream(_stream(spark, inbox, lines.schema), sources, out, ckpt)
    got = spark.read.parquet(out)
    expected = unique_lines(labelled_lines(lines, sources), S.LINE_TABLE_COLUMNS)
    assert got.count() == got.select("line_id").distinct().count() == expected.count()
    assert rows(got.select(*S.LINE_TABLE_COLUMNS)) == rows(expected)


def test_session_counts_and_windows_after_restart(spark, arriving, tmp_path):
    stage, inbox, sources, lines = arriving
    _deliver(stage, inbox, ["part-001"])
    for step in (["part-002", "part-003"], ["part-004"]):
        S.stream_session_counts(_stream(spark, inbox, lines.schema), sources,
                                str(tmp_path / "d"), str(tmp_path / "c"))
        S.stream_error_windows(_stream(spark, inbox, lines.schema), sources,
                               str(tmp_path / "e"), str(tmp_path / "ce"))
        _deliver(stage, inbox, step)
    S.stream_session_counts(_stream(spark, inbox, lines.schema), sources,
                            str(tmp_path / "d"), str(tmp_path / "c"))
    S.stream_error_windows(_stream(spark, inbox, lines.schema), sources,
                           str(tmp_path / "e"), str(tmp_path / "ce"))
    logs = labelled_lines(lines, sources)
    counts = S.read_delta_table(spark, str(tmp_path / "d"), ["host", "user_name"], "n_sessions")
    assert rows(counts) == rows(sessions.sessions_per_user(sessions.session_starts(logs)))
    windows = S.read_delta_table(spark, str(tmp_path / "e"), ["host", "window_start"], "n_errors")
    from logloom.operators import errors
    batch = errors.error_burst_windows(errors.error_messages(logs, with_time=True), 1)
    assert rows(windows) == rows(batch.select("host", "window_start", "n_errors"))


def test_visits_merge_late_starts(spark, arriving, tmp_path):
    stage, inbox, sources, lines = arriving
    # deliver the last file first: its starts arrive before earlier ones
    _deliver(stage, inbox, ["part-003"])
    S.stream_user_visits(_stream(spark, inbox, lines.schema), sources, str(tmp_path / "v"),
                         str(tmp_path / "c"))
    _deliver(stage, inbox, ["part-001", "part-002", "part-004"])
    S.stream_user_visits(_stream(spark, inbox, lines.schema), sources, str(tmp_path / "v"),
                         str(tmp_path / "c"))
    got = S.read_visit_table(spark, str(tmp_path / "v"))
    logs = labelled_lines(lines, sources)
    expected = activity.login_visits(sessions.session_starts(logs, with_time=True))
    assert rows(got) == rows(expected)


def test_rating_stream_partitions_lines(spark, tables, tmp_path):
    raw = spark.read.parquet(tables + "/rating_lines.parquet")
    stage = tmp_path / "stage"
    _split_into_files(spark, raw, str(stage), 2)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for step in (["part-001"], ["part-002"]):
        _deliver(stage, inbox, step)
        RS.ingest_rating_stream(_stream(spark, inbox, raw.schema), str(tmp_path / "r"),
                                str(tmp_path / "q"), str(tmp_path / "c"))
    good, bad = split_rating_lines(raw)
    assert rows(spark.read.parquet(str(tmp_path / "r"))) == rows(good)
    assert rows(spark.read.parquet(str(tmp_path / "q"))) == rows(bad)


def test_a_replayed_batch_is_replaced(spark, tmp_path):
    """Between the attempts a folder was registered under another host."""
    write, path = S._delta_sink(str(tmp_path / "d"), ["host", "user_name"]), str(tmp_path / "d")
    schema = "host string, user_name string"
    write(spark.createDataFrame([("a", "mira"), ("a", "mira")], schema), 0)
    write(spark.createDataFrame([("a", "zoe"), ("b", "mira")], schema), 1)
    write(spark.createDataFrame([("a", "zoe"), ("c", "mira")], schema), 1)
    counts = S.read_delta_table(spark, path, ["host", "user_name"], "n")
    assert rows(counts) == [("a", "mira", 2), ("a", "zoe", 1), ("c", "mira", 1)]
