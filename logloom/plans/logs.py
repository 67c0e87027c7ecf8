"""Log jobs over a folder of collected tables (``log_sources``, ``log_lines``).

Each job is a function of ``(spark, tables_dir)`` returning a lazy DataFrame. Where the result
is exact, a ``*_SQL`` constant beside the job states it in plain SQL over the same tables; the
tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import activity, errors, reports, sessions
from logloom.sources import logfiles
from logloom.sources.tables import load_hosts, load_logs, read_table

# User name used by the original session-count report.
DEFAULT_USER = "mira"
# The two hosts of the original two-host report, in its argument order.
DEFAULT_HOST_A = "gw-core"
DEFAULT_HOST_B = "relay-east"

# Shared SQL: hosts of folders, and distinct labelled lines.
BASE_SQL = r"""
src AS (
  SELECT source_id, source_path,
         regexp_extract(regexp_replace(source_path, '/+$', ''), '[^/]*$') AS host
  FROM log_sources),
hosts AS (SELECT DISTINCT host FROM src),
ln AS (
  SELECT DISTINCT l.line_id, s.host, l.line
  FROM log_lines l JOIN src s ON l.source_id = s.source_id),
starts AS (
  SELECT line_id, host, regexp_extract(line, '(?i)of user (\S+?)\.?\s*$', 1) AS user_name
  FROM ln
  WHERE contains(lower(line), 'systemd: starting session ')
    AND regexp_matches(line, '(?i)of user (\S+?)\.?\s*$'))
"""


def host_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every registered host, each line counted once."""
    return reports.host_line_counts(load_logs(spark, tables_dir), load_hosts(spark, tables_dir))


HOST_LINE_COUNTS_SQL = "WITH" + BASE_SQL + """
SELECT h.host, count(ln.line_id) AS n_lines
FROM hosts h LEFT JOIN ln ON ln.host = h.host GROUP BY h.host
"""


def user_login_count(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Session-start lines per host that mention ``user`` by the loose substring rule."""
    return sessions.user_login_count(load_logs(spark, tables_dir), load_hosts(spark, tables_dir),
                                     user)


USER_LOGIN_COUNT_SQL = "WITH" + BASE_SQL + f"""
SELECT h.host, count(ln.line_id) AS n_sessions
FROM hosts h LEFT JOIN ln ON ln.host = h.host
  AND contains(lower(ln.line), 'starting session')
  AND contains(lower(ln.line), 'user {DEFAULT_USER}')
GROUP BY h.host
"""


def user_login_count_exact(spark: SparkSession, tables_dir: str,
                           user: str = DEFAULT_USER) -> DataFrame:
    """Session starts per host whose extracted user name equals ``user`` exactly."""
    logs = load_logs(spark, tables_dir)
    return sessions.user_login_count_exact(sessions.session_starts(logs),
                                           load_hosts(spark, tables_dir), user)


USER_LOGIN_COUNT_EXACT_SQL = "WITH" + BASE_SQL + f"""
SELECT h.host, count(s.line_id) AS n_sessions
FROM hosts h LEFT JOIN starts s ON s.host = h.host AND s.user_name = '{DEFAULT_USER}'
GROUP BY h.host
"""


def distinct_session_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that started a login session on each host."""
    return sessions.distinct_users(sessions.session_starts(load_logs(spark, tables_dir)))


DISTINCT_SESSION_USERS_SQL = "WITH" + BASE_SQL + "SELECT DISTINCT host, user_name FROM starts"


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login sessions per user and host."""
    return sessions.sessions_per_user(sessions.session_starts(load_logs(spark, tables_dir)))


SESSIONS_PER_USER_SQL = "WITH" + BASE_SQL + """
SELECT host, user_name, count(*) AS n_sessions FROM starts GROUP BY host, user_name
"""


def users_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct session users of every registered host."""
    return sessions.users_per_host(sessions.session_starts(load_logs(spark, tables_dir)),
                                   load_hosts(spark, tables_dir))


USERS_PER_HOST_SQL = "WITH" + BASE_SQL + """
SELECT h.host, count(DISTINCT s.user_name) AS n_users
FROM hosts h LEFT JOIN starts s ON s.host = h.host GROUP BY h.host
"""


def session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session-start line with its user name."""
    return sessions.session_starts(load_logs(spark, tables_dir))


SESSION_STARTS_SQL = "WITH" + BASE_SQL + "SELECT line_id, host, user_name FROM starts"


def session_starts_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts found by the exact-case marker only."""
    return sessions.session_starts(load_logs(spark, tables_dir), case_sensitive=True)


SESSION_STARTS_CASE_SENSITIVE_SQL = "WITH" + BASE_SQL + r"""
SELECT line_id, host, regexp_extract(line, '(?i)of user (\S+?)\.?\s*$', 1) AS user_name
FROM ln
WHERE contains(line, 'systemd: Starting Session ')
  AND regexp_matches(line, '(?i)of user (\S+?)\.?\s*$')
"""


def session_starts_split_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts with the user name cut by the split rule (empty names kept)."""
    return sessions.session_starts(load_logs(spark, tables_dir), rule="split")


SESSION_STARTS_SPLIT_RULE_SQL = "WITH" + BASE_SQL + r""",
cut AS (
  SELECT line_id, host,
         regexp_replace(string_split(line, 'user')[-1],
                        '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS tail
  FROM ln WHERE contains(lower(line), 'systemd: starting session '))
SELECT line_id, host, substr(tail, 1, greatest(length(tail) - 1, 0)) AS user_name FROM cut
"""


def lines_containing_all(spark: SparkSession, tables_dir: str,
                         literals: tuple[str, ...] = ("starting session", "user "),
                         case_sensitive: bool = False) -> DataFrame:
    """Lines containing every given literal text."""
    return sessions.filter_lines(load_logs(spark, tables_dir), list(literals), case_sensitive)


LINES_CONTAINING_ALL_SQL = "WITH" + BASE_SQL + """
SELECT line_id, host, line FROM ln
WHERE contains(lower(line), 'starting session') AND contains(lower(line), 'user ')
"""


def user_host_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, host) pairs of session starts."""
    return sessions.user_host_pairs(sessions.session_starts(load_logs(spark, tables_dir)))


USER_HOST_PAIRS_SQL = "WITH" + BASE_SQL + "SELECT DISTINCT user_name, host FROM starts"


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.user_host_pairs(sessions.session_starts(load_logs(spark, tables_dir)))


def hosts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted set of hosts of each session user."""
    return sessions.hosts_per_user(_pairs(spark, tables_dir))


HOSTS_PER_USER_SQL = "WITH" + BASE_SQL + """,
pairs AS (SELECT DISTINCT user_name, host FROM starts)
SELECT user_name, list_sort(list(host)) AS hosts, count(*) AS n_hosts
FROM pairs GROUP BY user_name
"""


def multi_host_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with session starts on more than one host."""
    return sessions.multi_host_users(_pairs(spark, tables_dir))


MULTI_HOST_USERS_SQL = "WITH" + BASE_SQL + """
SELECT user_name, count(DISTINCT host) AS n_hosts FROM starts
GROUP BY user_name HAVING count(DISTINCT host) >= 2
"""


def single_host_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose session starts all fall on one host, with that host."""
    return sessions.single_host_users(_pairs(spark, tables_dir))


SINGLE_HOST_USERS_SQL = "WITH" + BASE_SQL + """
SELECT user_name, min(host) AS host FROM starts
GROUP BY user_name HAVING count(DISTINCT host) = 1
"""


def multi_host_users_asymmetric(spark: SparkSession, tables_dir: str,
                                host_a: str = DEFAULT_HOST_A,
                                host_b: str = DEFAULT_HOST_B) -> DataFrame:
    """Users on both hosts, exact-case marker on the first host only."""
    return sessions.users_on_both_hosts(load_logs(spark, tables_dir), host_a, host_b)


MULTI_HOST_USERS_ASYMMETRIC_SQL = "WITH" + BASE_SQL + rf""",
a AS (SELECT DISTINCT regexp_extract(line, '(?i)of user (\S+?)\.?\s*$', 1) AS user_name FROM ln
      WHERE host = '{DEFAULT_HOST_A}' AND contains(line, 'systemd: Starting Session ')
        AND regexp_matches(line, '(?i)of user (\S+?)\.?\s*$')),
b AS (SELECT DISTINCT user_name FROM starts WHERE host = '{DEFAULT_HOST_B}')
SELECT user_name FROM a WHERE user_name IN (SELECT user_name FROM b)
"""


def host_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines of every registered host."""
    return reports.host_error_counts(load_logs(spark, tables_dir), load_hosts(spark, tables_dir))


HOST_ERROR_COUNTS_SQL = "WITH" + BASE_SQL + """
SELECT h.host, count(ln.line_id) AS n_errors
FROM hosts h LEFT JOIN ln ON ln.host = h.host AND contains(lower(ln.line), 'error')
GROUP BY h.host
"""


def host_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, error lines and error share of every registered host."""
    return reports.host_error_rate(load_logs(spark, tables_dir), load_hosts(spark, tables_dir))


HOST_ERROR_RATE_SQL = "WITH" + BASE_SQL + """,
c AS (SELECT h.host, count(ln.line_id) AS n_lines,
             count(ln.line_id) FILTER (WHERE contains(lower(ln.line), 'error')) AS n_errors
      FROM hosts h LEFT JOIN ln ON ln.host = h.host GROUP BY h.host)
SELECT host, n_lines, n_errors,
       CASE WHEN n_lines > 0 THEN n_errors::DOUBLE / n_lines END AS error_rate FROM c
"""

# SQL expression for the syslog event time of ``line`` (year 2026, UTC); null when malformed.
EVENT_TIME_SQL = r"""(CASE WHEN regexp_matches(line,
  '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ( [1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
  THEN try_strptime('2026 ' || substr(line, 1, 3) || ' ' || trim(substr(line, 5, 2)) || ' '
                    || substr(line, 8, 8), '%Y %b %-d %H:%M:%S') END)"""


def host_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, session starts and error lines per host and event day."""
    return reports.host_daily_activity(load_logs(spark, tables_dir))


HOST_DAILY_ACTIVITY_SQL = "WITH" + BASE_SQL + f""",
t AS (SELECT line_id, host, line, CAST({EVENT_TIME_SQL} AS DATE) AS day FROM ln)
SELECT host, day, count(*) AS n_lines,
       count(*) FILTER (WHERE contains(lower(line), 'systemd: starting session ')
                         AND regexp_matches(line, '(?i)of user (\\S+?)\\.?\\s*$')) AS n_session_starts,
       count(*) FILTER (WHERE contains(lower(line), 'error')) AS n_errors
FROM t GROUP BY host, day
"""


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of blank, untimed, host-less, CR-terminated and very long lines per host."""
    return reports.log_quality_report(load_logs(spark, tables_dir), load_hosts(spark, tables_dir))


LOG_QUALITY_REPORT_SQL = "WITH" + BASE_SQL + f""",
t AS (SELECT line_id, host, line, {EVENT_TIME_SQL} AS ts FROM ln)
SELECT h.host, count(t.line_id) AS n_lines,
       count(t.line_id) FILTER (WHERE t.line = '') AS n_blank,
       count(t.line_id) FILTER (WHERE t.line <> '' AND t.ts IS NULL) AS n_no_time,
       count(t.line_id) FILTER (WHERE t.line <> '' AND NOT contains(t.line, h.host)) AS n_no_host,
       count(t.line_id) FILTER (WHERE suffix(t.line, chr(13))) AS n_cr,
       count(t.line_id) FILTER (WHERE length(t.line) > 1000) AS n_long
FROM hosts h LEFT JOIN t ON t.host = h.host GROUP BY h.host
"""


def late_lines_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received more than an hour after their event time, per host, with the worst delay."""
    return reports.late_lines_per_host(load_logs(spark, tables_dir))


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines the collector delivered more than once."""
    return reports.redelivered_lines(read_table(spark, tables_dir, "log_lines"))


REDELIVERED_LINES_SQL = """
SELECT line_id, min(source_id) AS source_id, count(*) AS n_copies
FROM log_lines GROUP BY line_id HAVING count(*) >= 2
"""


def _errors(spark: SparkSession, tables_dir: str, with_time: bool = False) -> DataFrame:
    return errors.error_messages(load_logs(spark, tables_dir), with_time=with_time)


def error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each error line with its message."""
    return _errors(spark, tables_dir)


_ERRORS_SQL = """,
errs AS (
  SELECT line_id, host,
         CASE WHEN contains(line, host) THEN split_part(line, host, 2) END AS message
  FROM ln WHERE contains(lower(line), 'error'))
"""

ERROR_MESSAGES_SQL = "WITH" + BASE_SQL + _ERRORS_SQL + "SELECT line_id, host, message FROM errs"


def error_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct error message of each host with its number of lines."""
    return errors.error_message_counts(_errors(spark, tables_dir))


ERROR_MESSAGE_COUNTS_SQL = "WITH" + BASE_SQL + _ERRORS_SQL + """
SELECT host, message, count(*) AS n FROM errs GROUP BY host, message
"""


def top_error_messages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent error messages of each host."""
    return errors.top_error_messages(_errors(spark, tables_dir), k)


TOP_ERROR_MESSAGES_SQL = "WITH" + BASE_SQL + _ERRORS_SQL + """,
c AS (SELECT host, message, count(*) AS n FROM errs GROUP BY host, message),
r AS (SELECT host, message, n,
             row_number() OVER (PARTITION BY host ORDER BY n DESC, message ASC NULLS LAST) AS rank
      FROM c)
SELECT host, rank, message, n FROM r WHERE rank <= 5
"""


def top_error_messages_global(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent error messages over all hosts."""
    return errors.top_error_messages_global(_errors(spark, tables_dir), k)


TOP_ERROR_MESSAGES_GLOBAL_SQL = "WITH" + BASE_SQL + _ERRORS_SQL + """,
c AS (SELECT message, count(*) AS n, count(DISTINCT host) AS n_hosts FROM errs
      WHERE message IS NOT NULL GROUP BY message),
r AS (SELECT row_number() OVER (ORDER BY n DESC, message ASC) AS rank, message, n, n_hosts FROM c)
SELECT rank, message, n, n_hosts FROM r WHERE rank <= 20
"""


def error_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error messages grouped into templates by masking digit runs."""
    return errors.error_templates(_errors(spark, tables_dir))


ERROR_TEMPLATES_SQL = "WITH" + BASE_SQL + _ERRORS_SQL + """
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS template, count(*) AS n,
       count(DISTINCT host) AS n_hosts
FROM errs WHERE message IS NOT NULL GROUP BY 1
"""


def error_counts_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines per host and logging program."""
    return errors.error_counts_by_program(load_logs(spark, tables_dir))


ERROR_COUNTS_BY_PROGRAM_SQL = "WITH" + BASE_SQL + r""",
e AS (SELECT host, line, substr(line, strpos(line, host || ' ') + length(host) + 1) AS rest,
             contains(line, host || ' ') AS has_host
      FROM ln WHERE contains(lower(line), 'error'))
SELECT host,
       CASE WHEN has_host AND regexp_matches(rest, '[\[:]')
            THEN regexp_extract(rest, '^([^\[:]*)', 1) END AS program,
       count(*) AS n_errors
FROM e GROUP BY 1, 2
"""


def error_burst_windows(spark: SparkSession, tables_dir: str, min_errors: int = 3) -> DataFrame:
    """Ten-minute windows with at least ``min_errors`` error lines on one host."""
    return errors.error_burst_windows(_errors(spark, tables_dir, with_time=True), min_errors)


def daily_error_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-days whose error count is far above the host's daily level."""
    return errors.daily_error_anomalies(_errors(spark, tables_dir, with_time=True))


def hourly_session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts and distinct users per host and event hour."""
    starts = sessions.session_starts(load_logs(spark, tables_dir), with_time=True)
    return activity.hourly_session_starts(starts)


def privilege_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """su switches of identity by host, user and target."""
    return activity.privilege_switches(load_logs(spark, tables_dir))


PRIVILEGE_SWITCHES_SQL = "WITH" + BASE_SQL + r"""
SELECT host, regexp_extract(line, 'su: \(to (\S+?)\) (\S+) on ', 2) AS user_name,
       regexp_extract(line, 'su: \(to (\S+?)\) (\S+) on ', 1) AS target_user, count(*) AS n
FROM ln WHERE regexp_matches(line, 'su: \(to (\S+?)\) (\S+) on ') GROUP BY 1, 2, 3
"""


def sudo_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands run with sudo by host, user and command."""
    return activity.sudo_commands(load_logs(spark, tables_dir))


def ssh_logins_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted SSH logins and client addresses per user and host."""
    return activity.ssh_logins_per_user(load_logs(spark, tables_dir))


SSH_LOGINS_PER_USER_SQL = "WITH" + BASE_SQL + r""",
s AS (SELECT line_id, host,
             regexp_extract(line, 'Accepted (\S+) for (\S+) from (\S+) port ', 2) AS user_name,
             regexp_extract(line, 'Accepted (\S+) for (\S+) from (\S+) port ', 3) AS address
      FROM ln WHERE regexp_matches(line, 'Accepted (\S+) for (\S+) from (\S+) port '))
SELECT host, user_name, count(*) AS n_logins, count(DISTINCT address) AS n_addresses
FROM s GROUP BY 1, 2
"""


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per session user."""
    logs = load_logs(spark, tables_dir)
    return activity.user_activity_summary(sessions.session_starts(logs, with_time=True),
                                          activity.su_switches(logs))


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose first timed session start falls on each day."""
    starts = sessions.session_starts(load_logs(spark, tables_dir), with_time=True)
    return activity.new_users_per_day(starts)


def login_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts of each user and host grouped into visits split by 30 quiet minutes."""
    starts = sessions.session_starts(load_logs(spark, tables_dir), with_time=True)
    return activity.login_visits(starts)


def host_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host label of each registered folder, with ambiguity flags."""
    return logfiles.host_labels(read_table(spark, tables_dir, "log_sources"))


HOST_LABELS_SQL = "WITH" + BASE_SQL + """
SELECT source_id, source_path, host, count(*) OVER (PARTITION BY host) AS n_folders,
       contains(host, ',') AS has_comma
FROM src
"""


def log_lines_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled lines with every column (the input of ingest and write jobs)."""
    logs = load_logs(spark, tables_dir, with_path=True)
    return logs.select("line_id", "host", "source_id", "source_path", "file_name", "line_no",
                       "line", "received_at").distinct()


_TIMED_STARTS_SQL = f""",
tstarts AS (
  SELECT line_id, host, regexp_extract(line, '(?i)of user (\\S+?)\\.?\\s*$', 1) AS user_name,
         {EVENT_TIME_SQL} AS ts
  FROM ln
  WHERE contains(lower(line), 'systemd: starting session ')
    AND regexp_matches(line, '(?i)of user (\\S+?)\\.?\\s*$'))
"""

_TIMED_ERRORS_SQL = f""",
terrs AS (
  SELECT line_id, host, {EVENT_TIME_SQL} AS ts FROM ln WHERE contains(lower(line), 'error'))
"""

LATE_LINES_PER_HOST_SQL = "WITH" + BASE_SQL.replace(
    "SELECT DISTINCT l.line_id, s.host, l.line",
    "SELECT DISTINCT l.line_id, s.host, l.line, l.received_at") + f""",
d AS (SELECT host, epoch_us(received_at) - epoch_us({EVENT_TIME_SQL}) AS delay_us FROM ln)
SELECT host, count(*) AS n_late, CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d WHERE delay_us > 3600000000 GROUP BY host
"""

ERROR_BURST_WINDOWS_SQL = "WITH" + BASE_SQL + _TIMED_ERRORS_SQL + """
SELECT host, to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start, count(*) AS n_errors
FROM terrs WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3
"""

DAILY_ERROR_ANOMALIES_SQL = "WITH" + BASE_SQL + _TIMED_ERRORS_SQL + """,
d AS (SELECT host, CAST(ts AS DATE) AS day, count(*) AS n_errors FROM terrs
      WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'
      GROUP BY 1, 2),
s AS (SELECT host, sum(n_errors) / 30.0 AS mean,
             sqrt(greatest(sum(n_errors * n_errors) / 30.0 - (sum(n_errors) / 30.0) ^ 2, 0)) AS std
      FROM d GROUP BY host)
SELECT d.host, d.day, d.n_errors, s.mean, s.std FROM d JOIN s ON d.host = s.host
WHERE s.std > 0 AND d.n_errors > s.mean + 3 * s.std
"""

HOURLY_SESSION_STARTS_SQL = "WITH" + BASE_SQL + _TIMED_STARTS_SQL + """
SELECT host, date_trunc('hour', ts) AS hour, count(*) AS n_starts,
       count(DISTINCT user_name) AS n_users
FROM tstarts WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SUDO_COMMANDS_SQL = "WITH" + BASE_SQL + r"""
SELECT host, regexp_extract(line, 'sudo: (\S+) : .*COMMAND=(.*)$', 1) AS user_name,
       regexp_replace(regexp_extract(line, 'sudo: (\S+) : .*COMMAND=(.*)$', 2), '\s+$', '')
         AS command,
       count(*) AS n
FROM ln WHERE regexp_matches(line, 'sudo: (\S+) : .*COMMAND=(.*)$') GROUP BY 1, 2, 3
"""

USER_ACTIVITY_SUMMARY_SQL = "WITH" + BASE_SQL + _TIMED_STARTS_SQL + r""",
su AS (SELECT regexp_extract(line, 'su: \(to (\S+?)\) (\S+) on ', 2) AS user_name,
              count(*) AS n_su
       FROM ln WHERE regexp_matches(line, 'su: \(to (\S+?)\) (\S+) on ') GROUP BY 1),
p AS (SELECT user_name, count(DISTINCT host) AS n_hosts, count(*) AS n_sessions,
             min(ts) AS first_session, max(ts) AS last_session FROM tstarts GROUP BY 1)
SELECT p.*, coalesce(su.n_su, 0) AS n_su FROM p LEFT JOIN su ON p.user_name = su.user_name
"""

NEW_USERS_PER_DAY_SQL = "WITH" + BASE_SQL + _TIMED_STARTS_SQL + """,
f AS (SELECT user_name, min(ts) AS first_ts FROM tstarts WHERE ts IS NOT NULL GROUP BY 1)
SELECT CAST(first_ts AS DATE) AS day, count(*) AS n_new_users FROM f GROUP BY 1
"""

LOGIN_VISITS_SQL = "WITH" + BASE_SQL + _TIMED_STARTS_SQL + """,
g AS (SELECT host, user_name, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS nv
      FROM tstarts WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY host, user_name ORDER BY ts)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY host, user_name ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vid FROM g)
SELECT host, user_name, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n_starts
FROM v GROUP BY host, user_name, vid
"""

ERROR_WINDOWS_SQL = "WITH" + BASE_SQL + _TIMED_ERRORS_SQL + """
SELECT host, to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start, count(*) AS n_errors
FROM terrs WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def case_variant_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session users whose names differ only in letter case."""
    return sessions.case_variant_users(sessions.session_starts(load_logs(spark, tables_dir)))


CASE_VARIANT_USERS_SQL = "WITH" + BASE_SQL + """,
n AS (SELECT user_name, count(*) AS n FROM starts GROUP BY user_name)
SELECT lower(user_name) AS folded_name, list_sort(list(user_name)) AS variants,
       sum(n) AS n_sessions
FROM n GROUP BY lower(user_name) HAVING count(*) >= 2
"""


def users_on_every_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session users seen on every host that has session starts (shared service accounts)."""
    return sessions.users_on_every_host(_pairs(spark, tables_dir))


USERS_ON_EVERY_HOST_SQL = "WITH" + BASE_SQL + """
SELECT user_name, count(DISTINCT host) AS n_hosts FROM starts GROUP BY user_name
HAVING count(DISTINCT host) = (SELECT count(DISTINCT host) FROM starts)
"""


def site_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, error lines and error share per data-centre site of the log folders."""
    lines = read_table(spark, tables_dir, "log_lines")
    sources = read_table(spark, tables_dir, "log_sources")
    folders = logfiles.host_labels(sources).select("source_id", "host").join(
        sources.select("source_id", "site"), "source_id")
    return reports.site_error_rates(lines.join(folders, "source_id"))


SITE_ERROR_RATES_SQL = """
WITH src AS (
  SELECT source_id, site,
         regexp_extract(regexp_replace(source_path, '/+$', ''), '[^/]*$') AS host
  FROM log_sources),
ln AS (
  SELECT DISTINCT l.line_id, s.site, s.host, contains(lower(l.line), 'error') AS is_error
  FROM log_lines l JOIN src s ON l.source_id = s.source_id)
SELECT site, count(DISTINCT host) AS n_hosts, count(*) AS n_lines,
       count(*) FILTER (WHERE is_error) AS n_errors,
       (count(*) FILTER (WHERE is_error))::DOUBLE / count(*) AS error_rate
FROM ln GROUP BY site
"""
