"""Text log folders (read, write, order, overwrite) and the estimating operators."""

import gzip
import math
import random

from pyspark.sql import functions as F

from frames import rows
from logloom.operators import approx
from logloom.plans import estimates, ingest, logs
from logloom.sources.logfiles import read_host_folders, read_host_logs, read_logs, write_host_logs


def test_read_logs_keeps_blank_lines_cr_and_reads_gzip(spark, tmp_path):
    host = tmp_path / "iliad"
    host.mkdir()
    (host / "messages").write_bytes(b"a\r\n\nb\rc\n")
    with gzip.open(host / "old.gz", "wb") as f:
        f.write(b"x\ny\n")
    (host / "_SUCCESS").write_text("")
    got = sorted(r.line for r in read_logs(spark, str(host)).collect())
    assert got == sorted(["a\r", "", "b\rc", "x", "y"])


def test_read_host_logs_labels_and_refuses_ambiguous_paths(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "m").write_text(f"line of {name}\n")
    df = read_host_logs(spark, [str(tmp_path / "a") + "/", str(tmp_path / "b")])
    assert rows(df, "host", "line") == [("a", "line of a"), ("b", "line of b")]
    import pytest
    with pytest.raises(ValueError):
        read_host_logs(spark, [str(tmp_path / "a"), str(tmp_path / "a") + "/"])


def test_write_host_logs_keeps_order_and_other_hosts(spark, tmp_path):
    out = str(tmp_path / "out")
    data = [("h1", 1, "f", i, i, f"l{i}\r" if i % 7 == 0 else f"l{i}") for i in range(1, 400)]
    data += [("h,2", 2, "f", i, 1000 + i, f"m{i}") for i in range(1, 50)]
    random.Random(1).shuffle(data)
    df = spark.createDataFrame(data, "host string, source_id bigint, file_name string, "
                                     "line_no bigint, line_id bigint, line string")
    write_host_logs(df.repartition(7), out, num_partitions=5)
    back = read_host_folders(spark, out)
    h1 = [r.line for r in back.where("host = 'h1'").orderBy("position").collect()]
    assert h1 == [f"l{i}\r" if i % 7 == 0 else f"l{i}" for i in range(1, 400)]
    # rewriting only h1 keeps h,2 as it was
    write_host_logs(df.where("host = 'h1'").limit(3), out)
    back = read_host_folders(spark, out)
    assert back.where("host = 'h,2'").count() == 49
    assert back.where("host = 'h1'").count() == 3


def test_write_host_log_folders_job(spark, tables):
    got = rows(ingest.write_host_log_folders(spark, tables))
    table = rows(ingest.log_ingest(spark, tables), "host", "line_id", "line")
    assert got == table


def test_hash_sample_is_repeatable_and_near_fraction(spark):
    df = spark.range(200000).withColumnRenamed("id", "line_id")
    a = approx.hash_sample(df, "line_id", 0.01, 7)
    b = approx.hash_sample(df.repartition(13), "line_id", 0.01, 7)
    assert rows(a) == rows(b)
    n = a.count()
    assert abs(n - 2000) < 3 * math.sqrt(2000)


def test_sampled_counts_within_bounds(spark, small_dir):
    exact = dict(rows(logs.host_line_counts(spark, small_dir), "host", "n_lines"))
    for r in estimates.sampled_host_line_counts(spark, small_dir).collect():
        n = exact[r.host]
        assert abs(r.n_lines_est - n) <= 3 * math.sqrt(99 * n) + 100


def test_frequent_items_bounds(spark):
    # made-up skewed stream of messages: a few heavy ones and a long tail
    rng = random.Random(3)
    data = ([("hot-a",)] * 3000 + [("hot-b",)] * 800 + [("mid",)] * 150 +
            [(f"tail-{rng.randrange(5000)}",) for _ in range(20000)])
    rng.shuffle(data)
    df = spark.createDataFrame(data, "message string").repartition(6)
    got = {r.item: r.n_est for r in approx.frequent_items(df, "message", 0.01, 250).collect()}
    total = len(data)
    exact = {"hot-a": 3000, "hot-b": 800, "mid": 150}
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got and abs(got[m] - n) <= 0.005 * total
    assert all(v >= 0.005 * total for v in got.values())
    import pytest
    with pytest.raises(ValueError):
        approx.frequent_items(df, "message", 0.01, 50)


def test_approx_top_errors_against_exact(spark, small_dir):
    errs = logs.error_messages(spark, small_dir).where(F.col("message").isNotNull())
    total = errs.count()
    exact = {r.message: r.n for r in errs.groupBy("message").agg(F.count("*").alias("n"))
             .collect()}
    got = {r.message: r.n_est for r in estimates.approx_top_error_messages(spark, small_dir)
           .collect()}
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got
    for m, est in got.items():
        assert exact[m] >= 0.005 * total and abs(est - exact[m]) <= 0.005 * total


def test_quantiles_are_close_to_exact_ranks(spark, small_dir):
    from logloom.sources.tables import load_logs, unique_lines
    lines = unique_lines(load_logs(spark, small_dir), ["line_id", "host", "line"])
    lengths = {}
    for r in lines.select("host", F.char_length("line").alias("n")).collect():
        lengths.setdefault(r.host, []).append(r.n)
    for r in estimates.approx_line_length_quantiles(spark, small_dir).collect():
        vals = sorted(lengths[r.host])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - math.floor(0.01 * n)), min(n, rank + math.floor(0.01 * n))
            assert vals[lo - 1] <= v <= vals[hi - 1]


def test_approx_distinct_raters_close(spark, small_dir):
    from logloom.plans import ratings
    exact = {r.item_id: r.n_users for r in ratings.rating_stats_per_item(spark, small_dir)
             .collect()}
    for r in ratings.approx_distinct_raters_per_item(spark, small_dir).collect():
        assert abs(r.n_users_est - exact[r.item_id]) <= 0.15 * exact[r.item_id]


def test_read_log_tree_labels_hosts_in_one_scan(spark, tmp_path):
    from logloom.sources.logfiles import read_log_tree
    for host, lines in (("iliad", "a\nb\n"), ("pike-1,old", "c\n")):
        (tmp_path / host).mkdir()
        (tmp_path / host / "messages").write_text(lines)
    got = rows(read_log_tree(spark, str(tmp_path)), "host", "line")
    assert got == [("iliad", "a"), ("iliad", "b"), ("pike-1,old", "c")]


def test_source_folders_with_any_line_end(spark, tmp_path):
    """Made-up files with LF, CR and CRLF, one of them compressed; folder 9 is not registered."""
    from logloom.sources.logfiles import read_source_folders
    for folder in ("1", "2", "9"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "messages").write_bytes(b"a\r\n\nb\rc\n")
    (tmp_path / "2" / "old.gz").write_bytes(gzip.compress(b"d\r\n"))
    sources = spark.createDataFrame([(1, "/srv/logs/iliad/"), (2, "/srv/logs/pike-1,old")],
                                    "source_id bigint, source_path string")
    lines = [(1, "iliad", "messages", line) for line in ("", "a", "b", "c")]
    lines += [(2, "pike-1,old", "messages", line) for line in ("", "a", "b", "c")]
    assert rows(read_source_folders(spark, str(tmp_path), sources)) == [
        *lines, (2, "pike-1,old", "old.gz", "d")]
    kept = read_source_folders(spark, str(tmp_path), sources.where("source_id = 1"), line_end="\n")
    assert rows(kept, "line") == [("",), ("a\r",), ("b\rc",)]


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    lines = spark.createDataFrame([("h", i, f"l{i}") for i in range(50)], "host string, line_id bigint, line string")
    write_host_logs(lines, str(tmp_path / "out"), order=["line_id"])
    back = read_host_folders(spark, str(tmp_path / "out"))
    assert [row.line for row in back.orderBy("position").collect()] == [f"l{i}" for i in range(50)]
    back.createOrReplaceTempView("numbered_lines")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM numbered_lines").first()[0]
    assert plan.count("- Window (") == 1


def test_source_folders_are_read_without_a_task_for_each(spark, tmp_path, monkeypatch):
    """Made-up files in 60 folders; lines and their ends may lie across chunks, and large files are split."""
    from logloom.sources import logfiles
    for folder in range(60):
        (tmp_path / str(folder)).mkdir()
        (tmp_path / str(folder) / "messages").write_bytes(b"first\r\nsecond\r\r\nlast" + b"x" * folder)
    sources = spark.range(60).selectExpr("id AS source_id", "concat('/srv/logs/h', id) AS source_path")
    expected = sorted((i, f"h{i}", "messages", line) for i in range(60)
                      for line in ("first", "second", "", "last" + "x" * i))
    for chunk, large in ((1, 1 << 20), (7, 1 << 20), (1 << 20, 40)):
        monkeypatch.setattr(logfiles, "CHUNK_BYTES", chunk)
        monkeypatch.setattr(logfiles, "LARGE_FILE", large)
        found = logfiles.read_source_folders(spark, str(tmp_path), sources)
        assert sorted(map(tuple, found.collect())) == expected
        if large > 40:
            assert found.rdd.getNumPartitions() <= 4
