"""Anonymisation delivery by delivery against a plain Python run over the same deliveries."""

import os
import re
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.operators import anonymize
from logloom.operators.anonymize import anonymize_longest
from logloom.operators.deliveries import anonymize_deliveries, read_dictionary
from logloom.plans import privacy
from logloom.sources.tables import load_logs

NAME = re.compile(r"(?i)of user (\S+?)\.?\s*$")


def plain_deliveries(lines):
    """``lines`` are (line_id, host, delivery, line); names are replaced longest first."""
    known, out = {}, {}
    for delivery in sorted({line[2] for line in lines}):
        arrived = [line for line in lines if line[2] == delivery]
        for host in {line[1] for line in arrived}:
            starts = (NAME.search(line) for _, own, _, line in arrived
                      if own == host and "systemd: Starting Session " in line)
            names = known.setdefault(host, {})
            for name in sorted({match[1] for match in starts if match and match[1]} - names.keys(), key=str.encode):
                names[name] = f"user-{len(names)}"
        for line_id, host, _, line in arrived:
            names = known[host]
            if names:
                pattern = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
                line = re.sub(pattern, lambda match: names[match[0]], line)
            out[line_id] = (host, line)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_collected_files(spark, data_root, name):
    folder = os.path.join(data_root, name)
    columns = ["line_id", "host", "file_name", "line"]
    lines = [tuple(row) for row in load_logs(spark, folder).select(*columns).distinct().collect()]
    found = privacy.anonymize_new_deliveries(spark, folder).collect()
    assert len(found) == len(lines)
    assert {row.line_id: (row.host, row.line) for row in found} == plain_deliveries(lines)


def start(user):
    return f"Mar  1 10:00:01 h systemd: Starting Session 1 of user {user}."


def test_deliveries_one_by_one(spark):
    """Made-up deliveries: known users keep their pseudonyms, and repeating one changes nothing."""
    lines = [(1, "h", "day1", start("mira")), (2, "h", "day1", "zoe and mira"), (3, "g", "day1", "mira"),
             (4, "h", "day2", start("ann")), (5, "h", "day2", "zoe, ann, miras"), (6, "h", "day3", start("zoe"))]
    schema = "line_id long, host string, delivery string, line string"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dictionary, output = folder + "/names", folder + "/lines"

    def state():
        return (sorted(map(tuple, spark.read.parquet(output).collect())),
                sorted((row.host, row.user_name, row.ordinal) for row in read_dictionary(spark, dictionary).collect()))

    for day in ("day1", "day2", "day3"):
        anonymize_deliveries(spark.createDataFrame([line for line in lines if line[2] == day], schema),
                             dictionary, output)
    before = state()
    assert before[1] == [("h", "ann", 1), ("h", "mira", 0), ("h", "zoe", 2)]
    assert {row[0]: row[2] for row in before[0]} == {
        line_id: line for line_id, (_, line) in plain_deliveries(lines).items()}
    anonymize_deliveries(spark.createDataFrame(lines[:2], schema), dictionary, output)
    repeated = state()
    assert [row for row in repeated[0] if row[1] == "h"] == [row for row in before[0] if row[1] == "h"]
    assert repeated[1] == before[1]
    for root, _, files in os.walk(output):
        assert not any(b"zoe" in open(os.path.join(root, name), "rb").read() for name in files if "day3" in root)


def test_a_condition_is_checked_beside_the_line(spark):
    """Made-up names: the longer one is only known from the second delivery on."""
    names = spark.createDataFrame([("h", "ann", 0, "user-0", "1"), ("h", "anna", 1, "user-1", "2")],
                                  "host string, user_name string, ordinal bigint, pseudonym string, since string")
    lines = spark.createDataFrame([(1, "h", "1", "by anna"), (2, "h", "2", "by anna")],
                                  "line_id bigint, host string, delivery string, line string")
    found = anonymize_longest(lines, names, condition=lambda hit: hit["since"] <= F.col("delivery"))
    assert {row.line_id: row.line for row in found.collect()} == {1: "by user-0a", 2: "by user-1"}


def test_copies_of_a_delivered_line_are_written_once(spark):
    """Made-up lines, each delivered three times."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [(i, "h", "day1", f"line {i}") for i in range(40)] * 3
    anonymize_deliveries(spark.createDataFrame(lines, "line_id long, host string, delivery string, line string"),
                         folder + "/names", folder + "/lines")
    assert sorted(row.line_id for row in spark.read.parquet(folder + "/lines").collect()) == list(range(40))


def test_lines_of_a_delivery_are_rewritten_without_nested_columns(spark, monkeypatch):
    # Spark sizes up nested columns for every row that goes to Python.
    texts = spark.createDataFrame([(1, "h", "d1", "bob, ann"), (2, "h", "d2", "bob, ann")],
                                  "line_id long, host string, delivery string, line string")
    names = spark.createDataFrame([("h", "ann", "user-1", "d2"), ("h", "bob", "user-0", "d1")],
                                  "host string, user_name string, pseudonym string, since string")
    given, run = [], type(texts).mapInArrow
    monkeypatch.setattr(type(texts), "mapInArrow", lambda df, *args: given.append(df.schema) or run(df, *args))
    lines = {r.line_id: r.line for r in anonymize_longest(texts, names, until="delivery").collect()}
    assert lines == {1: "user-0, ann", 2: "user-0, user-1"}
    assert given and not [f.name for schema in given for f in schema if hasattr(f.dataType, "elementType")]


@pytest.mark.parametrize("few", [0, 50])
def test_hosts_that_share_a_place_keep_their_own_names(monkeypatch, few):
    """Made-up lines of two hosts whose hashes are equal, so that their lines are mixed, in several batches."""
    monkeypatch.setattr(anonymize, "FEW_NAMES", few)
    columns = ["line_id", "host", "delivery", "line", "names", "place"]
    names = {"g": '[{"user_name": "ann", "pseudonym": "user-0", "since": "d1"}]',
             "h": '[{"user_name": "anna", "pseudonym": "user-0", "since": "d2"},'
                  ' {"user_name": "ann", "pseudonym": "user-1", "since": "d1"}]'}
    rows = [(None, host, None, None, text, 0) for host, text in names.items()]
    rows += [(1, "g", "d1", "anna", None, 1), (2, "h", "d1", "anna", None, 2), (2, "h", "d1", "anna", None, 2),
             (3, "g", "d2", "by an", None, 3), (4, "g", "d2", "na, ann", None, 4), (5, "h", "d2", "", None, 5),
             (6, "h", "d2", "annanna ann", None, 6), (7, "h", "d2", None, None, 7), (8, "f", "d2", "ann", None, 8)]
    schema = pa.schema([(name, pa.int64() if name in ("line_id", "place") else pa.string()) for name in columns])
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    for size in (1, 2, 3, len(rows)):
        run = anonymize._rewriter(anonymize._longest_names, "line", "line_id", "delivery", columns[:4])
        found = pa.Table.from_batches(list(run(iter(table.to_batches(max_chunksize=size)))))
        assert list(zip(*(found.column(name).to_pylist() for name in ("line_id", "line")))) == [
            (1, "user-0a"), (2, "user-1a"), (3, "by an"), (4, "na, user-0"), (5, ""),
            (6, "user-0nna user-1"), (7, None), (8, "ann")]
