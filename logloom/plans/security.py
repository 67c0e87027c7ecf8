"""Jobs over the login logs (``auth_lines``), and on outages in the system logs.

Each job is a function of ``(spark, tables_dir)`` with its answer in plain SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import activity, logins, outages
from logloom.plans.logs import BASE_SQL, EVENT_TIME_SQL
from logloom.sources.tables import load_logs

_TIMED_LINES_SQL = "WITH" + BASE_SQL + f""",
timed AS (SELECT line_id, host, line, {EVENT_TIME_SQL} AS ts FROM ln)
"""
_TIMED_AUTH_SQL = _TIMED_LINES_SQL.replace("log_lines", "auth_lines")


def _auth_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_logs(spark, tables_dir, table="auth_lines")


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each login session lasted; no end where its removal line is missing."""
    return logins.session_durations(_auth_logs(spark, tables_dir))


_SESSIONS_SQL = r""",
s AS (SELECT line_id, host, regexp_extract(line, '(?i)of user (\S+?)\.?\s*$', 1) AS user_name,
             regexp_extract(line, '(?i)systemd: starting session (\S+)', 1) AS session, ts
      FROM timed WHERE ts IS NOT NULL AND contains(lower(line), 'systemd: starting session ')
        AND regexp_matches(line, '(?i)of user (\S+?)\.?\s*$')),
r AS (SELECT line_id, host, regexp_extract(line, 'Removed session (\S+?)\.?\s*$', 1) AS session, ts
      FROM timed WHERE ts IS NOT NULL AND regexp_matches(line, 'Removed session (\S+?)\.?\s*$')),
owned AS (SELECT r.line_id, r.ts, max({'ts': s.ts, 'line_id': s.line_id}).line_id AS start_id
          FROM r JOIN s ON r.host = s.host AND r.session = s.session AND s.ts <= r.ts
          GROUP BY r.line_id, r.ts),
ends AS (SELECT start_id, min(ts) AS ended_at FROM owned GROUP BY start_id),
durations AS (
  SELECT s.line_id, s.host, s.user_name, s.session, s.ts AS started_at, e.ended_at,
         date_diff('second', s.ts, e.ended_at) AS duration_seconds
  FROM s LEFT JOIN ends e ON s.line_id = e.start_id)
"""

SESSION_DURATIONS_SQL = _TIMED_AUTH_SQL + _SESSIONS_SQL + "SELECT * FROM durations"


def peak_open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most login sessions open at once on each host, and when that was first so."""
    return logins.peak_open_sessions(session_durations(spark, tables_dir))


# The number of open sessions can only reach a new high when one starts.
PEAK_OPEN_SESSIONS_SQL = _TIMED_AUTH_SQL + _SESSIONS_SQL + """,
d AS (SELECT * FROM durations WHERE ended_at > started_at),
t AS (SELECT DISTINCT host, started_at AS moment FROM d),
c AS (SELECT t.host, t.moment, count(*) AS n FROM t
      JOIN d ON d.host = t.host AND d.started_at <= t.moment AND d.ended_at > t.moment GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY n DESC, moment) AS place FROM c)
SELECT host, n AS n_open, moment AS reached_at FROM k WHERE place = 1
"""


def failed_ssh_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed SSH attempts by host, user name and client address, to spot brute-force sources."""
    return logins.failed_ssh_logins(_auth_logs(spark, tables_dir))


_FAILED_RE = (r"'sshd\[\d+\]: (message repeated (\d+) times: \[ )?"
              r"Failed (password|publickey) for (invalid user )?(.*) from (\S+) port \d+'")
_FAILED_SQL = f""",
failed AS (
  SELECT line_id, host, regexp_extract(line, {_FAILED_RE}, 5) AS user_name,
         regexp_extract(line, {_FAILED_RE}, 6) AS address,
         coalesce(TRY_CAST(regexp_extract(line, {_FAILED_RE}, 2) AS BIGINT), 1) AS attempts, ts
  FROM timed WHERE regexp_matches(line, {_FAILED_RE}))
"""

FAILED_SSH_LOGINS_SQL = _TIMED_AUTH_SQL + _FAILED_SQL + """
SELECT host, user_name, address, sum(attempts) AS n_attempts, min(ts) AS first_attempt,
       max(ts) AS last_attempt
FROM failed GROUP BY 1, 2, 3
"""


def ssh_break_ins(spark: SparkSession, tables_dir: str, min_failed: int = 10) -> DataFrame:
    """SSH logins that follow many failed attempts from their address within the last hour."""
    return logins.ssh_break_ins(_auth_logs(spark, tables_dir), min_failed)


SSH_BREAK_INS_SQL = _TIMED_AUTH_SQL + _FAILED_SQL + r""",
accepted AS (
  SELECT line_id, host, ts,
         regexp_extract(line, 'sshd\[\d+\]: Accepted (\S+) for (\S+) from (\S+) port ', 2) AS user_name,
         regexp_extract(line, 'sshd\[\d+\]: Accepted (\S+) for (\S+) from (\S+) port ', 3) AS address
  FROM timed
  WHERE ts IS NOT NULL
    AND regexp_matches(line, 'sshd\[\d+\]: Accepted (\S+) for (\S+) from (\S+) port '))
SELECT a.line_id, a.host, a.user_name, a.address, a.ts AS login_at, sum(f.attempts) AS n_failed
FROM accepted a JOIN failed f
  ON f.address = a.address AND f.ts BETWEEN a.ts - INTERVAL 60 MINUTE AND a.ts
GROUP BY 1, 2, 3, 4, 5 HAVING sum(f.attempts) >= 10
"""


def host_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than six hours in which a host logged nothing."""
    return outages.host_silences(load_logs(spark, tables_dir))


HOST_SILENCES_SQL = _TIMED_LINES_SQL + """,
g AS (SELECT host, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS silent_from, ts AS silent_to
      FROM timed WHERE ts IS NOT NULL)
SELECT *, date_diff('second', silent_from, silent_to) AS silent_seconds
FROM g WHERE silent_to - silent_from > INTERVAL 6 HOUR
"""


def restart_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines of a service in the day before and the day after each restart by sudo."""
    return outages.restart_outcomes(load_logs(spark, tables_dir))


RESTART_OUTCOMES_SQL = _TIMED_LINES_SQL + r""",
runs AS (
  SELECT line_id, host, ts, regexp_extract(line, 'sudo: (\S+) : .*COMMAND=(.*)$', 1) AS user_name,
         regexp_extract(regexp_replace(
           regexp_extract(line, 'sudo: (\S+) : .*COMMAND=(.*)$', 2), '\s+$', ''),
           'systemctl restart (\S+)$', 1) AS service
  FROM timed WHERE ts IS NOT NULL AND regexp_matches(line, 'sudo: (\S+) : .*COMMAND=(.*)$')),
rests AS (
  SELECT host, ts, substr(line, strpos(line, host || ' ') + length(host) + 1) AS rest
  FROM timed
  WHERE ts IS NOT NULL AND contains(lower(line), 'error') AND contains(line, host || ' ')),
errs AS (SELECT host, ts, regexp_extract(rest, '^([^\[:]*)', 1) AS program FROM rests
         WHERE regexp_matches(rest, '[\[:]'))
SELECT r.line_id, r.host, r.user_name, r.service, r.ts AS restarted_at,
       count(e.ts) FILTER (WHERE e.ts < r.ts AND e.ts >= r.ts - INTERVAL 24 HOUR) AS n_errors_before,
       count(e.ts) FILTER (WHERE e.ts >= r.ts AND e.ts < r.ts + INTERVAL 24 HOUR) AS n_errors_after
FROM runs r LEFT JOIN errs e ON e.host = r.host AND e.program = r.service
WHERE r.service <> '' GROUP BY 1, 2, 3, 4, 5
"""


def compromised_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that SSH intruders could have reached by su, since when, and their sudo commands since."""
    logs = load_logs(spark, tables_dir)
    found = logins.compromised_accounts(ssh_break_ins(spark, tables_dir), activity.su_switches(logs, with_time=True))
    account = ["host", "user_name"]
    commands = (activity.sudo_runs(logs, with_time=True).join(found, account).where("event_time >= compromised_at")
                .groupBy(*account).agg(F.count("*").alias("n_commands")))
    return found.join(commands, account, "left").fillna(0, ["n_commands"])


COMPROMISED_ACCOUNTS_SQL = ("WITH RECURSIVE" + _TIMED_LINES_SQL.removeprefix("WITH") + r""",
broken AS (SELECT host, user_name, min(login_at) AS since FROM (""" + SSH_BREAK_INS_SQL + r""") GROUP BY 1, 2),
su AS (
  SELECT host, ts, regexp_extract(line, 'su: \(to (\S+?)\) (\S+) on ', 2) AS user_name,
         regexp_extract(line, 'su: \(to (\S+?)\) (\S+) on ', 1) AS target
  FROM timed WHERE ts IS NOT NULL AND regexp_matches(line, 'su: \(to (\S+?)\) (\S+) on ')),
reached AS (
  SELECT * FROM broken
  UNION SELECT su.host, su.target, su.ts FROM reached r JOIN su USING (host, user_name) WHERE su.ts >= r.since),
found AS (SELECT host, user_name, min(since) AS compromised_at FROM reached GROUP BY 1, 2),
sudo AS (
  SELECT host, ts, regexp_extract(line, 'sudo: (\S+) : .*COMMAND=(.*)$', 1) AS user_name
  FROM timed WHERE regexp_matches(line, 'sudo: (\S+) : .*COMMAND=(.*)$'))
SELECT f.host, f.user_name, f.compromised_at, count(s.ts) AS n_commands
FROM found f LEFT JOIN sudo s ON s.host = f.host AND s.user_name = f.user_name AND s.ts >= f.compromised_at
GROUP BY 1, 2, 3
""")
