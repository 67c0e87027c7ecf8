"""Login logs: how long sessions last, how many are open at once, and attacks over SSH.

Inputs are labelled lines (``line_id, host, line``), possibly with redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import event_time, is_session_start, session_user
from logloom.operators.timeline import running_total, sums_around
from logloom.session import materialize
from logloom.sources.tables import unique_lines

# The number of a session, in the line that starts it and in the line that removes it.
STARTED_PATTERN = r"(?i)systemd: starting session (\S+)"
REMOVED_PATTERN = r"Removed session (\S+?)\.?\s*$"
# A failed attempt, or several that syslog folded into one line. Only LF ends a line in (?d) mode.
FAILED_PATTERN = (r"(?d)sshd\[\d+\]: (message repeated (\d+) times: \[ )?"
                  r"Failed (password|publickey) for (invalid user )?(.*) from (\S+) port \d+")
ACCEPTED_PATTERN = r"sshd\[\d+\]: Accepted (\S+) for (\S+) from (\S+) port "


def session_durations(logs: DataFrame) -> DataFrame:
    """One row per timed session start, with the time at which that session was removed.

    Session numbers start over when a host reboots, so a removal belongs to the latest start of
    its number on its host. In time order, the removal that ends a session is then the row right
    after its start; if another start follows, the removal was lost or the host rebooted.
    """
    line = F.col("line")
    is_start = is_session_start(line) & session_user(line).isNotNull()
    events = unique_lines(logs, [
        "line_id", "host", F.when(is_start, session_user(line)).alias("user_name"),
        F.when(is_start, F.regexp_extract(line, STARTED_PATTERN, 1))
        .otherwise(F.regexp_extract(line, REMOVED_PATTERN, 1)).alias("session"),
        event_time(line).alias("started_at"), (~is_start).alias("is_removal")],
        is_start | line.rlike(REMOVED_PATTERN))
    in_order = Window.partitionBy("host", "session").orderBy("started_at", "is_removal", "line_id")
    ended = F.when(F.lead("is_removal").over(in_order), F.lead("started_at").over(in_order))
    return (events.where("started_at IS NOT NULL").withColumn("ended_at", ended)
            .where(~F.col("is_removal")).drop("is_removal")
            .withColumn("duration_seconds",
                        F.unix_seconds("ended_at") - F.unix_seconds("started_at")))


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """``host, n_open, reached_at``: most sessions open at once, and when that first happened.

    ``sessions`` comes from :func:`session_durations`. A session is open from its start up to, but
    not in, the second of its end; those without an end or of no length do not count.
    """
    changes = (sessions.where("duration_seconds > 0")
               .select("host", F.explode(F.array(
                   F.struct(F.unix_seconds("started_at").alias("second"), F.lit(1).alias("n")),
                   F.struct(F.unix_seconds("ended_at").alias("second"), F.lit(-1).alias("n"))))
                       .alias("change"))
               .groupBy("host", "change.second").agg(F.sum("change.n").alias("n")))
    return (running_total(changes, ["host"]).groupBy("host")
            .agg(F.max(F.struct("total", (-F.col("second")).alias("earliest"))).alias("peak"))
            .select("host", F.col("peak.total").alias("n_open"),
                    F.timestamp_seconds(-F.col("peak.earliest")).alias("reached_at")))


def failed_attempts(logs: DataFrame) -> DataFrame:
    """``line_id, host, user_name, address, n_attempts, event_time`` of each line that reports some."""
    line = F.col("line")
    repeats = F.regexp_extract(line, FAILED_PATTERN, 2).try_cast("bigint")
    return unique_lines(logs, [
        "line_id", "host", F.regexp_extract(line, FAILED_PATTERN, 5).alias("user_name"),
        F.regexp_extract(line, FAILED_PATTERN, 6).alias("address"),
        F.coalesce(repeats, F.lit(1)).alias("n_attempts"), event_time(line).alias("event_time")],
        line.rlike(FAILED_PATTERN))


def failed_ssh_logins(logs: DataFrame) -> DataFrame:
    """Failed attempts per host, user name and client address, with the first and last time."""
    return failed_attempts(logs).groupBy("host", "user_name", "address").agg(
        F.sum("n_attempts").alias("n_attempts"), F.min("event_time").alias("first_attempt"),
        F.max("event_time").alias("last_attempt"))


def ssh_break_ins(logs: DataFrame, min_failed: int = 10, period_seconds: int = 3600) -> DataFrame:
    """Accepted logins from an address with many failed attempts shortly before, on any host."""
    line = F.col("line")
    logins = unique_lines(logs, [
        "line_id", "host", F.regexp_extract(line, ACCEPTED_PATTERN, 2).alias("user_name"),
        F.regexp_extract(line, ACCEPTED_PATTERN, 3).alias("address"),
        event_time(line).alias("login_at")], line.rlike(ACCEPTED_PATTERN))
    timed = logins.where("login_at IS NOT NULL").withColumn("second", F.unix_seconds("login_at"))
    failed = failed_attempts(logs).where("event_time IS NOT NULL").select(
        "address", F.unix_seconds("event_time").alias("second"), F.col("n_attempts").alias("n"))
    before = sums_around(timed, failed, ["address"], {"n_failed": (-period_seconds, 0)})
    return (timed.join(before.where(F.col("n_failed") >= min_failed), ["address", "second"])
            .select("line_id", "host", "user_name", "address", "login_at", "n_failed"))


def compromised_accounts(break_ins: DataFrame, switches: DataFrame) -> DataFrame:
    """``host, user_name, compromised_at``: accounts that intruders could have reached, and since when.

    ``break_ins`` has ``host, user_name, login_at``; ``switches`` has ``host, user_name, target_user,
    event_time``. A switch of identity by a compromised user compromises the target from then on. Each
    round follows the switches of the accounts that the last one reached, or reached earlier than known;
    what it finds is written to the shared folder, and the rounds end when nothing changes.
    """
    account = ["host", "user_name"]
    reached = materialize(break_ins.groupBy(*account).agg(F.min("login_at").alias("since")), "compromised")
    latest = reached
    while not latest.isEmpty():
        followed = (switches.join(latest, account).where("event_time >= since")
                    .groupBy("host", F.col("target_user").alias("user_name")).agg(F.min("event_time").alias("at")))
        latest = materialize(followed.join(reached, account, "left").where("since IS NULL OR at < since")
                             .select(*account, F.col("at").alias("since")), "compromised")
        reached = materialize(reached.unionByName(latest).groupBy(*account).agg(F.min("since").alias("since")),
                              "compromised")
    return reached.withColumnRenamed("since", "compromised_at")
