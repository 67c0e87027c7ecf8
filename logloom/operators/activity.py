"""User activity: su and sudo use, SSH logins, session timing, visits and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import event_time, floor_time, utc_day
from logloom.sources.tables import unique_lines

# 'su: (to <target>) <user> on ' – an identity switch with su (sudo lines do not match).
SU_PATTERN = r"su: \(to (\S+?)\) (\S+) on "
# 'sudo: <user> : ... COMMAND=<command>' – a command run with sudo.
SUDO_PATTERN = r"sudo: (\S+) : .*COMMAND=(.*)$"
# 'Accepted <method> for <user> from <address> port ' – an accepted SSH login.
SSH_PATTERN = r"Accepted (\S+) for (\S+) from (\S+) port "


def su_switches(logs: DataFrame, with_time: bool = False) -> DataFrame:
    """``line_id, host, user_name, target_user`` (+ ``event_time``) for each su line."""
    line = F.col("line")
    columns = ["line_id", "host", F.regexp_extract(line, SU_PATTERN, 2).alias("user_name"),
               F.regexp_extract(line, SU_PATTERN, 1).alias("target_user")]
    if with_time:
        columns.append(event_time(line).alias("event_time"))
    return unique_lines(logs, columns, line.rlike(SU_PATTERN))


def privilege_switches(logs: DataFrame) -> DataFrame:
    """``host, user_name, target_user, n``: su switches of identity."""
    return su_switches(logs).groupBy("host", "user_name", "target_user").agg(
        F.count("*").alias("n"))


def sudo_runs(logs: DataFrame, with_time: bool = False) -> DataFrame:
    """``line_id, host, user_name, command`` (+ ``event_time``) for each command run with sudo.

    White space at the end of a command is dropped.
    """
    line = F.col("line")
    columns = ["line_id", "host", F.regexp_extract(line, SUDO_PATTERN, 1).alias("user_name"),
               F.regexp_replace(F.regexp_extract(line, SUDO_PATTERN, 2), r"\s+$", "")
               .alias("command")]
    if with_time:
        columns.append(event_time(line).alias("event_time"))
    return unique_lines(logs, columns, line.rlike(SUDO_PATTERN))


def sudo_commands(logs: DataFrame) -> DataFrame:
    """``host, user_name, command, n``: commands run with sudo."""
    return sudo_runs(logs).groupBy("host", "user_name", "command").agg(F.count("*").alias("n"))


def ssh_logins_per_user(logs: DataFrame) -> DataFrame:
    """``host, user_name, n_logins, n_addresses``: accepted SSH logins and client addresses."""
    line = F.col("line")
    logins = unique_lines(logs, [
        "line_id", "host",
        F.regexp_extract(line, SSH_PATTERN, 2).alias("user_name"),
        F.regexp_extract(line, SSH_PATTERN, 3).alias("address")], line.rlike(SSH_PATTERN))
    return logins.groupBy("host", "user_name").agg(
        F.count("*").alias("n_logins"), F.count_distinct("address").alias("n_addresses"))


def hourly_session_starts(starts: DataFrame) -> DataFrame:
    """``host, hour, n_starts, n_users`` from session starts with ``event_time``."""
    return (starts.where(F.col("event_time").isNotNull())
            .groupBy("host", floor_time("event_time", 3600).alias("hour"))
            .agg(F.count("*").alias("n_starts"), F.count_distinct("user_name").alias("n_users")))


def new_users_per_day(starts: DataFrame) -> DataFrame:
    """``day, n_new_users``: users by the UTC day of their earliest timed session start."""
    first = (starts.where(F.col("event_time").isNotNull())
             .groupBy("user_name").agg(F.min("event_time").alias("first_time")))
    return first.groupBy(utc_day("first_time").alias("day")).agg(F.count("*").alias("n_new_users"))


def user_activity_summary(starts: DataFrame, su: DataFrame) -> DataFrame:
    """One row per session user: hosts, sessions, first and last timed session, su switches."""
    profile = starts.groupBy("user_name").agg(
        F.count_distinct("host").alias("n_hosts"),
        F.count("*").alias("n_sessions"),
        F.min("event_time").alias("first_session"),
        F.max("event_time").alias("last_session"))
    su_counts = su.groupBy("user_name").agg(F.count("*").alias("n_su"))
    return profile.join(su_counts, "user_name", "left").fillna(0, subset=["n_su"])


def login_visits(starts: DataFrame, gap_seconds: int = 1800,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Visits per ``(host, user_name)``: timed starts split where the gap exceeds ``gap_seconds``.

    Two phases keep a very active user from landing in one task with all its starts: visits are
    first cut inside time buckets, then neighbouring pieces closer than the gap are merged. The
    second phase sees at most a few pieces per bucket, however many starts a user has.
    """
    timed = (starts.where(F.col("event_time").isNotNull())
             .select("host", "user_name", "event_time",
                     floor_time("event_time", bucket_seconds).alias("bucket")))
    pieces = sessionize(timed, ["host", "user_name", "bucket"], "event_time", "event_time",
                         gap_seconds, F.count("*").alias("n_starts"))
    return sessionize(pieces, ["host", "user_name"], "visit_start", "visit_end", gap_seconds,
                       F.sum("n_starts").cast("bigint").alias("n_starts"))


def sessionize(df: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int,
                count_expr) -> DataFrame:
    """Merge rows of ``keys`` whose [start, end] spans are within ``gap_seconds`` of each other."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_visit = (prev_end.isNull() |
                 ((F.unix_micros(start) - F.unix_micros(prev_end)) > gap_seconds * 1_000_000))
    numbered = (df.withColumn("_new", new_visit.cast("int"))
                .withColumn("_visit", F.sum("_new").over(
                    w.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min(start).alias("visit_start"), F.max(end).alias("visit_end"), count_expr).select(
        "host", "user_name", "visit_start", "visit_end", "n_starts")
