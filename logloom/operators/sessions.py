"""Login sessions: session-start lines, their users, and users across hosts.

Inputs are *labelled logs*: ``line_id, host, line, ...`` rows, possibly holding redelivered
copies (see :func:`logloom.sources.tables.labelled_lines`). Every operator counts a line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import (contains_all, event_time, is_session_start, session_user,
                                    session_user_split_rule)
from logloom.sources.tables import unique_lines


def filter_lines(logs: DataFrame, literals: list[str], case_sensitive: bool = False) -> DataFrame:
    """``line_id, host, line`` of the lines containing every literal (plain text, not patterns)."""
    return unique_lines(logs, ["line_id", "host", "line"],
                        contains_all("line", literals, case_sensitive))


def session_starts(logs: DataFrame, case_sensitive: bool = False, rule: str = "pattern",
                   with_time: bool = False) -> DataFrame:
    """One row per session-start line: ``line_id, host, user_name`` (+ ``event_time``).

    ``rule='pattern'`` takes the name from the 'of user <name>.' ending and drops lines without
    it; ``rule='split'`` cuts the text after the last 'user' and keeps every start, empty names
    included. ``case_sensitive=True`` accepts only the exact-case marker.
    """
    if rule == "pattern":
        name = session_user("line")
    elif rule == "split":
        name = session_user_split_rule("line")
    else:
        raise ValueError(f"unknown rule {rule!r}")
    cols = [F.col("line_id"), F.col("host"), name.alias("user_name")]
    if with_time:
        cols.append(event_time("line").alias("event_time"))
    starts = logs.where(is_session_start("line", case_sensitive)).select(*cols)
    return starts.where(F.col("user_name").isNotNull()).distinct()


def zero_fill(counts: DataFrame, hosts: DataFrame, *columns: str) -> DataFrame:
    """Left-join per-host counts onto every host label, turning missing counts into 0."""
    out = hosts.join(counts, "host", "left")
    return out.fillna(0, subset=list(columns))


def user_login_count(logs: DataFrame, hosts: DataFrame, user: str) -> DataFrame:
    """``host, n_sessions``: lines containing 'starting session' and 'user <name>' in any case.

    A plain substring test, so longer names starting with ``user`` also count and 'systemd:'
    is not required. Every host appears, with 0 when nothing matches.
    """
    matched = unique_lines(logs, ["line_id", "host"],
                           contains_all("line", ["starting session", "user " + user]))
    return zero_fill(matched.groupBy("host").agg(F.count("*").alias("n_sessions")),
                     hosts, "n_sessions")


def user_login_count_exact(starts: DataFrame, hosts: DataFrame, user: str) -> DataFrame:
    """``host, n_sessions``: session starts whose extracted name equals ``user`` exactly."""
    counts = (starts.where(F.col("user_name") == F.lit(user))
              .groupBy("host").agg(F.count("*").alias("n_sessions")))
    return zero_fill(counts, hosts, "n_sessions")


def distinct_users(starts: DataFrame) -> DataFrame:
    """``host, user_name``: each user that started a session on each host."""
    return starts.select("host", "user_name").distinct()


def sessions_per_user(starts: DataFrame) -> DataFrame:
    """``host, user_name, n_sessions``: session-start lines per user and host."""
    return starts.groupBy("host", "user_name").agg(F.count("*").alias("n_sessions"))


def users_per_host(starts: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, n_users``: distinct session users of every host (0 without any)."""
    counts = distinct_users(starts).groupBy("host").agg(F.count("*").alias("n_users"))
    return zero_fill(counts, hosts, "n_users")


def user_host_pairs(*starts: DataFrame) -> DataFrame:
    """``user_name, host``: distinct pairs over one or more session-start frames."""
    pairs = starts[0].select("user_name", "host")
    for more in starts[1:]:
        pairs = pairs.unionByName(more.select("user_name", "host"))
    return pairs.distinct()


def hosts_per_user(pairs: DataFrame) -> DataFrame:
    """``user_name, hosts, n_hosts``: the byte-sorted set of hosts of each user."""
    return (pairs.groupBy("user_name")
            .agg(F.sort_array(F.collect_list("host")).alias("hosts"))
            .withColumn("n_hosts", F.size("hosts").cast("bigint")))


def multi_host_users(pairs: DataFrame, min_hosts: int = 2) -> DataFrame:
    """``user_name, n_hosts`` for users with session starts on at least ``min_hosts`` hosts."""
    return (pairs.groupBy("user_name").agg(F.count("*").alias("n_hosts"))
            .where(F.col("n_hosts") >= min_hosts))


def single_host_users(pairs: DataFrame) -> DataFrame:
    """``user_name, host`` for users whose session starts all fall on one host."""
    return (pairs.groupBy("user_name")
            .agg(F.count("*").alias("n"), F.min("host").alias("host"))
            .where("n = 1").select("user_name", "host"))


def users_on_both_hosts(logs: DataFrame, host_a: str, host_b: str) -> DataFrame:
    """``user_name`` of users seen on both hosts, exact-case marker on ``host_a`` only.

    Reproduces the original two-host report, which matched the marker case-sensitively on its
    first input and case-insensitively on its second; swapping the hosts may change the result.
    """
    a = session_starts(logs.where(F.col("host") == host_a), case_sensitive=True)
    b = session_starts(logs.where(F.col("host") == host_b), case_sensitive=False)
    return (a.select("user_name").distinct()
            .join(b.select("user_name").distinct(), "user_name", "left_semi"))


def case_variant_users(starts: DataFrame) -> DataFrame:
    """``folded_name, variants, n_sessions`` for names that differ only in letter case.

    'Kalo' and 'kalo' are different users to every other report; listing them together shows
    identities that were probably meant to be one. Variants are byte-sorted.
    """
    per_name = starts.groupBy("user_name").agg(F.count("*").alias("n"))
    return (per_name.groupBy(F.lower("user_name").alias("folded_name"))
            .agg(F.sort_array(F.collect_list("user_name")).alias("variants"),
                 F.sum("n").cast("bigint").alias("n_sessions"))
            .where(F.size("variants") >= 2))


def users_on_every_host(pairs: DataFrame) -> DataFrame:
    """``user_name, n_hosts`` for users with session starts on every host that has any.

    Such accounts (root, deploy, backup and monitoring users) are shared service identities
    rather than people.
    """
    n_hosts = pairs.select("host").distinct().agg(F.count("*").alias("all_hosts"))
    per_user = pairs.groupBy("user_name").agg(F.count("*").alias("n_hosts"))
    return (per_user.join(n_hosts, per_user["n_hosts"] == n_hosts["all_hosts"], "left_semi")
            .select("user_name", "n_hosts"))
