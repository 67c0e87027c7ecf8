"""Per-host line reports: counts, error rates, daily activity, data quality and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import event_time, is_error_line, is_session_start, session_user, utc_day
from logloom.operators.sessions import zero_fill
from logloom.sources.tables import unique_lines


def host_line_counts(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, n_lines``: distinct lines of every host, blank lines included (0 without lines)."""
    counts = unique_lines(logs, ["line_id", "host"]).groupBy("host").agg(
        F.count("*").alias("n_lines"))
    return zero_fill(counts, hosts, "n_lines")


def host_error_counts(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, n_errors``: lines whose lower-cased text contains 'error' (a line counts once)."""
    counts = unique_lines(logs, ["line_id", "host"], is_error_line("line")).groupBy("host").agg(
        F.count("*").alias("n_errors"))
    return zero_fill(counts, hosts, "n_errors")


def host_error_rate(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, n_lines, n_errors, error_rate`` with the rate null for hosts without lines.

    One pass: each distinct line carries its error flag through a single aggregation.
    """
    flagged = unique_lines(logs, ["line_id", "host", is_error_line("line").alias("is_error")])
    counts = flagged.groupBy("host").agg(
        F.count("*").alias("n_lines"),
        F.count_if("is_error").alias("n_errors"))
    out = zero_fill(counts, hosts, "n_lines", "n_errors")
    return out.withColumn("error_rate", F.when(
        F.col("n_lines") > 0, F.col("n_errors").cast("double") / F.col("n_lines")))


def host_daily_activity(logs: DataFrame) -> DataFrame:
    """``host, day, n_lines, n_session_starts, n_errors`` per host and UTC event day.

    Lines without a syslog time stamp form the null-day group of their host. Session starts are
    named starts only (the 'of user <name>.' ending must be present).
    """
    flagged = unique_lines(logs, [
        "line_id", "host", utc_day(event_time("line")).alias("day"),
        (is_session_start("line") & session_user("line").isNotNull()).alias("is_start"),
        is_error_line("line").alias("is_error")])
    return flagged.groupBy("host", "day").agg(
        F.count("*").alias("n_lines"),
        F.count_if("is_start").alias("n_session_starts"),
        F.count_if("is_error").alias("n_errors"))


def log_quality_report(logs: DataFrame, hosts: DataFrame, long_line: int = 1000) -> DataFrame:
    """Per host: ``n_lines, n_blank, n_no_time, n_no_host, n_cr, n_long`` (zeros for idle hosts).

    Blank lines are excluded from the time and host checks; lengths count Unicode characters.
    """
    line = F.col("line")
    blank = line == F.lit("")
    flagged = unique_lines(logs, [
        "line_id", "host",
        blank.alias("blank"),
        (~blank & event_time(line).isNull()).alias("no_time"),
        (~blank & (F.instr(line, F.col("host")) == 0)).alias("no_host"),
        line.endswith("\r").alias("cr"),
        (F.char_length(line) > long_line).alias("long")])
    counts = flagged.groupBy("host").agg(
        F.count("*").alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.count_if("no_time").alias("n_no_time"),
        F.count_if("no_host").alias("n_no_host"),
        F.count_if("cr").alias("n_cr"),
        F.count_if("long").alias("n_long"))
    return zero_fill(counts, hosts, "n_lines", "n_blank", "n_no_time", "n_no_host", "n_cr",
                     "n_long")


def late_lines_per_host(logs: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """``host, n_late, max_delay_seconds``: lines received over ``threshold_seconds`` late.

    Delay is ``received_at`` minus the syslog event time, in microseconds; lines without either
    are skipped. Only hosts with at least one late line appear.
    """
    delays = unique_lines(logs, [
        "line_id", "host",
        (F.unix_micros("received_at") - F.unix_micros(event_time("line"))).alias("delay_us")])
    late = delays.where(F.col("delay_us") > threshold_seconds * 1_000_000)
    return late.groupBy("host").agg(
        F.count("*").alias("n_late"),
        F.floor(F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"))


def redelivered_lines(raw_lines: DataFrame) -> DataFrame:
    """``line_id, source_id, n_copies`` for lines delivered more than once (raw rows, no dedup)."""
    return (raw_lines.groupBy("line_id")
            .agg(F.count("*").alias("n_copies"), F.first("source_id").alias("source_id"))
            .where("n_copies >= 2").select("line_id", "source_id", "n_copies"))


def site_error_rates(logs: DataFrame) -> DataFrame:
    """``site, n_hosts, n_lines, n_errors, error_rate`` per data-centre site.

    ``logs`` needs the ``site`` of the folder each line was read from; folders without a site
    form the null group. Lines count once per line_id, under the site of their folder.
    """
    flagged = unique_lines(logs, ["line_id", "site", "host",
                                  is_error_line("line").alias("is_error")])
    per_host = flagged.groupBy("site", "host").agg(
        F.count("*").alias("n"), F.count_if("is_error").alias("e"))
    return (per_host.groupBy("site")
            .agg(F.count("*").alias("n_hosts"), F.sum("n").cast("bigint").alias("n_lines"),
                 F.sum("e").cast("bigint").alias("n_errors"))
            .withColumn("error_rate", F.col("n_errors").cast("double") / F.col("n_lines")))
