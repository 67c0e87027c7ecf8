"""Shared fixtures: one local Spark session, small hand-built tables, and the test-data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("logloom-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch + "/shared")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def ts(day: int, h: int, m: int, s: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)


# Two hosts in the style of the original inputs; all names and events are made up for the test.
# odyssey is registered twice (live and backup folder, one with a trailing slash), and one
# folder has a comma in its name. Line 5 of iliad is blank; one line is delivered twice.
SOURCES = [
    (1, "/srv/logs/iliad", "dc1", ts(1, 0, 0), False),
    (2, "/srv/logs/odyssey/", "dc1", ts(1, 0, 0), False),
    (3, "hdfs://backup/odyssey", None, ts(1, 0, 0), True),
    (4, "s3a://bucket/raw/pike-1,old", "edge", ts(1, 0, 0), False),
    (5, "/srv/logs/idle-host", "dc2", ts(1, 0, 0), False),
]

ILIAD = [
    "Mar  1 10:00:01 iliad systemd: Starting Session 1 of user achille.",
    "Mar  1 10:00:01 iliad systemd: Started Session 1 of user achille.",
    "Mar  1 10:05:00 iliad systemd: Starting Session 2 of user hector.",
    "Mar  1 10:06:00 iliad systemd: Starting Session 3 of user achille.",
    "",
    "Mar  1 10:07:00 iliad systemd: Starting Session 4 of user root.",
    "Mar  1 10:08:00 iliad su: (to root) achille on pts/0",
    "Mar  1 10:09:00 iliad kernel: I/O error on sda",
    "Mar  1 10:10:00 iliad kernel: I/O error on sda",
    "Mar  1 10:11:00 iliad sshd: ERROR hector denied by root",
    "Mar  1 10:40:00 iliad systemd: Starting Session 5 of user achilles.",
    "Mar  1 10:45:00 iliad sudo: hector : TTY=pts/1 ; PWD=/home/hector ; USER=root ; COMMAND=/bin/ls -l\r",
    "Mar  1 10:46:00 iliad sshd[42]: Accepted publickey for hector from 10.0.0.1 port 42 ssh2",
    "Mar  1 10:47:00 iliad sshd[43]: Accepted publickey for hector from 10.0.0.2 port 43 ssh2",
]

ODYSSEY = [
    "Mar  2 09:00:00 odyssey systemd: Starting Session 1 of user ulysse.",
    "Mar  2 09:01:00 odyssey systemd: Starting Session 2 of user root.",
    "Mar  2 09:02:00 odyssey systemd: starting session 3 of user hector.",
    "Mar  2 09:03:00 odyssey cron: Error reading odyssey table",
    "traceback: error without a host name",
    "Mar  2 09:31:00 odyssey systemd: Starting Session 4 of user ulysse.\t ",
    "Mar  2 10:30:00 odyssey systemd: Starting Session 5 of user ulysse",
]

PIKE = [
    "Mar  3 00:00:00 pike-1,old systemd: Starting Session 9 of user Kalo.",
    "Mar  3 00:00:05 pike-1,old systemd: Starting Session 10 of user kalo.",
    "Mar  3 00:01:00 pike-1,old app[7]: 0 errors, terror averted",
]

# Login logs of the same hosts: sessions, one number used again after a reboot, and SSH attempts.
ILIAD_LOGINS = [
    "Mar  1 10:00:00 iliad systemd: Starting Session 1 of user achille.",
    "Mar  1 10:02:00 iliad systemd: Starting Session c4 of user hector.",
    "Mar  1 10:05:00 iliad systemd: starting session 2 of user root",
    "Mar  1 10:05:00 iliad systemd-logind: Removed session 2.",
    "Mar  1 10:10:00 iliad systemd-logind: Removed session 1.",
    "Mar  1 10:20:00 iliad systemd-logind: Removed session c4.",
    "Mar  1 11:00:00 iliad systemd: Starting Session 3 of user hector.",
    "Mar  1 12:00:00 iliad systemd: Starting Session 3 of user root.",
    "Mar  1 12:30:00 iliad systemd-logind: Removed session 3.\r",
    "Mar  1 12:40:00 iliad systemd-logind: Removed session 3.",
    "Mar  1 13:00:00 iliad sshd[7]: message repeated 9 times: "
    "[ Failed password for invalid user  from 10.0.0.9 port 5 ssh2]",
    "Mar  1 13:30:00 iliad sshd[7]: Failed none for root from 10.0.0.9 port 5 ssh2",
]
ODYSSEY_LOGINS = [
    "Mar  1 13:20:00 odyssey sshd[8]: Failed publickey for a from b from 10.0.0.9 port 6 ssh2",
    "Mar  1 14:00:00 odyssey sshd[9]: Accepted password for root from 10.0.0.9 port 7 ssh2",
    "Mar  1 14:00:01 odyssey sshd[9]: Accepted password for ulysse from 10.0.0.9 port 8 ssh2",
]


def _login_rows():
    rows = [(100 * source_id + no, source_id, "secure-20260301", no, text, None)
            for source_id, lines in ((1, ILIAD_LOGINS), (2, ODYSSEY_LOGINS))
            for no, text in enumerate(lines, start=1)]
    return rows + rows[:12:5]       # redelivered copies


def _log_rows():
    rows = []
    line_id = 100
    for source_id, lines in ((1, ILIAD), (2, ODYSSEY[:4]), (3, ODYSSEY[4:]), (4, PIKE)):
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, source_id, "messages-20260301", no, text,
                         ts(1, 12, 0) if no % 3 else None))
    rows.append(rows[2])            # a redelivered copy of one line
    rows.append((999, 77, "messages-20260301", 1, "Mar  1 00:00:00 ghost x", None))  # unknown folder
    return rows


RATING_LINES = [
    (1, "ratings-a.tsv", "1\t10\t5"),
    (2, "ratings-a.tsv", "1\t20\t3\t1772951054"),
    (3, "ratings-a.tsv", "2\t10\t4"),
    (4, "ratings-a.tsv", "2\t30\t1\r"),
    (5, "ratings-b.tsv", "3\t20\t2"),
    (6, "ratings-b.tsv", "3\t30\t5"),
    (7, "ratings-late.tsv", "3\t30\t3"),
    (8, "ratings-b.tsv", "user\titem\trating"),
    (9, "ratings-b.tsv", "2\t20"),
    (10, "ratings-b.tsv", "2\t20\t4.5"),
    (11, "ratings-b.tsv", ""),
    (12, "ratings-b.tsv", "2 20 4"),
    (13, "ratings-b.tsv", " +4\t 10 \t-1"),
    (14, "ratings-b.tsv", "4\t10\t99999999999"),
]

SCORE_REQUESTS = [
    (1, 1, 30, ts(5, 0, 0)),
    (2, 9, 10, ts(5, 0, 1)),    # unseen user
    (3, 2, 20, ts(5, 0, 2)),
    (4, 1, 30, ts(5, 0, 3)),    # repeated pair
    (5, 1, 99, ts(5, 0, 4)),    # unseen item
]


@pytest.fixture(scope="session")
def tables(spark) -> str:
    """A folder of small tables with the collector's schemas (made up for the tests)."""
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    spark.createDataFrame(SOURCES, "source_id bigint, source_path string, site string, "
                          "registered_at timestamp, compressed boolean") \
        .coalesce(1).write.parquet(root + "/log_sources.parquet")
    for name, lines in (("log_lines", _log_rows()), ("auth_lines", _login_rows())):
        spark.createDataFrame(lines, "line_id bigint, source_id bigint, file_name string, "
                              "line_no bigint, line string, received_at timestamp") \
            .coalesce(1).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame(RATING_LINES, "line_id bigint, file_name string, line string") \
        .coalesce(1).write.parquet(root + "/rating_lines.parquet")
    spark.createDataFrame(SCORE_REQUESTS, "request_id bigint, user_id int, item_id int, "
                          "requested_at timestamp") \
        .coalesce(1).write.parquet(root + "/score_requests.parquet")
    return root
