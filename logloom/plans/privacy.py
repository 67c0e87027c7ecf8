"""Anonymisation jobs: pseudonym dictionaries, rewritten logs, leak checks and safe reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import anonymize as A
from logloom.functions.text import is_error_line, utc_day
from logloom.operators import errors, sessions
from logloom.operators.deliveries import anonymize_deliveries
from logloom.plans.logs import BASE_SQL, EVENT_TIME_SQL
from logloom.session import job_dir, materialize, remove_on_exit, run_dir
from logloom.sources.logfiles import write_host_logs
from logloom.sources.tables import load_logs

_TEXT_COLUMNS = ["line_id", "host", "line", "source_id", "file_name", "line_no"]


def _texts(logs: DataFrame) -> DataFrame:
    """The lines with what their order needs; copies are still there, and dropped where lines are rewritten."""
    return logs.select(*_TEXT_COLUMNS)


def _dictionary(logs: DataFrame) -> DataFrame:
    """The per-host pseudonym dictionary, kept in executor storage while the job runs.

    It is read more than once (sized, then broadcast or joined), so it is computed once and
    persisted. It is deliberately not written to the shared folder: the map undoes the
    pseudonyms, so it never lands on storage next to the anonymised output. A lost executor
    recomputes its part from the logs.
    """
    return A.pseudonym_map(sessions.session_starts(logs, case_sensitive=True)).persist(
        StorageLevel.MEMORY_AND_DISK)


def user_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's session users in byte order, numbered from zero."""
    return A.user_ordinals(sessions.session_starts(load_logs(spark, tables_dir)))


_STARTS_CS_SQL = r""",
cs AS (
  SELECT DISTINCT host, regexp_extract(line, '(?i)of user (\S+?)\.?\s*$', 1) AS user_name
  FROM ln WHERE contains(line, 'systemd: Starting Session ')
    AND regexp_matches(line, '(?i)of user (\S+?)\.?\s*$')),
dict AS (
  SELECT host, user_name,
         row_number() OVER (PARTITION BY host ORDER BY user_name) - 1 AS ordinal
  FROM cs WHERE user_name <> '')
"""


def _user_ordinals_sql() -> str:
    return "WITH" + BASE_SQL + """,
u AS (SELECT DISTINCT host, user_name FROM starts WHERE user_name <> '')
SELECT host, row_number() OVER (PARTITION BY host ORDER BY user_name) - 1 AS ordinal, user_name
FROM u
"""


def pseudonym_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host dictionary of known users and their pseudonyms."""
    return _dictionary(load_logs(spark, tables_dir))


def _pseudonym_map_sql() -> str:
    return ("WITH" + BASE_SQL + _STARTS_CS_SQL +
            "SELECT host, user_name, ordinal, 'user-' || ordinal AS pseudonym FROM dict")


def global_pseudonym_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pseudonym per user across all hosts."""
    starts = sessions.session_starts(load_logs(spark, tables_dir), case_sensitive=True)
    return A.global_pseudonym_map(starts)


def _global_pseudonym_map_sql() -> str:
    return "WITH" + BASE_SQL + _STARTS_CS_SQL + """,
g AS (SELECT user_name, count(DISTINCT host) AS n_hosts FROM cs WHERE user_name <> ''
      GROUP BY user_name)
SELECT user_name, row_number() OVER (ORDER BY user_name) - 1 AS ordinal,
       'user-' || (row_number() OVER (ORDER BY user_name) - 1) AS pseudonym, n_hosts FROM g
"""


def anonymized_lines_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line rewritten with the global pseudonyms, longest name first at each position.

    A host knows the users that started a session on it; each of them is replaced by its one
    global pseudonym, so the same user reads the same on every host and anonymised logs can
    still be joined across hosts.
    """
    logs = load_logs(spark, tables_dir)
    starts = sessions.session_starts(logs, case_sensitive=True)
    # Kept, as it is read twice and far smaller than the logs.
    known = starts.where("user_name <> ''").select("host", "user_name").distinct().persist()
    dictionary = known.join(A.global_pseudonym_map(known), "user_name").select(
        "host", "user_name", "ordinal", "pseudonym").persist(StorageLevel.MEMORY_AND_DISK)
    return A.anonymize_longest(_texts(logs), dictionary).select("line_id", "host", "line")


def anonymized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line rewritten with the per-host dictionary, longest name first at each position."""
    logs = load_logs(spark, tables_dir)
    return A.anonymize_longest(_texts(logs), _dictionary(logs))


def anonymize_and_write_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite every line and write one text folder per host; returns the rewritten rows.

    The output folder is stable below the shared folder, so a rerun replaces the folders of the
    hosts it writes. The dictionary is never written.
    """
    rewritten = materialize(anonymized_lines(spark, tables_dir), "anonymized-lines")
    write_host_logs(rewritten, job_dir(spark, "anonymized-logs"))
    return rewritten.select("host", "line_id", "line")


def anonymize_new_deliveries(spark: SparkSession, tables_dir: str, dictionary_dir: str | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Anonymise the collected files delivery by delivery; returns the rewritten lines.

    All files of one name, over all hosts, are one delivery. The first run takes those that have piled
    up, the second the newest one, with the dictionary that the first has kept. Without
    ``dictionary_dir`` that goes to a folder of its own and is deleted when the application ends.
    """
    if dictionary_dir is None:
        dictionary_dir = run_dir(spark, "pseudonym-dictionary")
        remove_on_exit(spark, dictionary_dir)
    output_dir = output_dir or run_dir(spark, "anonymized-deliveries")
    lines = _texts(load_logs(spark, tables_dir)).select(
        "line_id", "host", F.col("file_name").alias("delivery"), "line")
    newest = lines.select("delivery").distinct().agg(F.max("delivery")).first()[0]
    for arrived in (F.col("delivery") < newest, F.col("delivery") == newest):
        anonymize_deliveries(lines.where(arrived), dictionary_dir, output_dir)
    return spark.read.schema("line_id bigint, host string, line string, delivery string").parquet(
        output_dir).select("line_id", "host", "line")


def anonymized_lines_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line rewritten by the original first-match rule (other names stay in clear)."""
    logs = load_logs(spark, tables_dir)
    out = A.anonymize_first_match(_texts(logs).select("line_id", "host", "line"),
                                  _dictionary(logs))
    return out.select("line_id", "host", "line")


def _first_match_sql() -> str:
    return "WITH" + BASE_SQL + _STARTS_CS_SQL + """,
d AS (SELECT host, list(user_name ORDER BY ordinal) AS names FROM dict GROUP BY host),
s1 AS (SELECT ln.line_id, ln.host, ln.line, d.names,
              list_filter(coalesce(d.names, []), lambda n: contains(ln.line, n))[1] AS nm
       FROM ln LEFT JOIN d ON ln.host = d.host),
r1 AS (SELECT line_id, host, names,
              CASE WHEN nm IS NULL THEN line
                   ELSE replace(line, nm, 'user-' || (list_position(names, nm) - 1)) END AS line
       FROM s1),
s2 AS (SELECT line_id, host, line, names,
              CASE WHEN contains(line, 'su:')
                   THEN list_filter(coalesce(names, []), lambda n: contains(line, n))[1] END AS nm
       FROM r1)
SELECT line_id, host,
       CASE WHEN nm IS NULL THEN line
            ELSE replace(line, nm, 'user-' || (list_position(names, nm) - 1)) END AS line
FROM s2
"""


def anonymization_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines where a known name survives the first-match rewrite."""
    logs = load_logs(spark, tables_dir)
    texts = _texts(logs).select("line_id", "host", "line").dropDuplicates(["line_id"])
    dictionary = A.marked_pseudonyms(_dictionary(logs))
    rewritten = A.anonymize_first_match(texts, dictionary, keep_names=True)
    return A.leaked_names(texts, rewritten, dictionary).select("line_id", "host", "leaked")


def anonymized_top_errors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top error messages per host computed on the anonymised lines.

    Only original error lines are rewritten: a pseudonym 'user-<digits>' cannot form the word
    'error' with its neighbours, so rewriting never turns a line into an error line (it can
    turn one into a non-error line, which the error test on the rewritten text handles).
    """
    logs = load_logs(spark, tables_dir)
    error_texts = _texts(logs.where(is_error_line("line")))
    rewritten = A.anonymize_longest(error_texts, _dictionary(logs))
    return errors.top_error_messages(errors.error_messages(rewritten.select(
        "line_id", "host", "line")), k)


def reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How small a crowd hides each pseudonymous user from someone who knows of one of their logins.

    The crowd of a login is everyone who started a session on the same host and day. Users appear by
    their global pseudonym only.
    """
    starts = sessions.session_starts(load_logs(spark, tables_dir), case_sensitive=True, with_time=True)
    place = ["host", "day"]
    seen = (starts.where("event_time IS NOT NULL AND user_name <> ''")
            .select("host", utc_day("event_time").alias("day"), "user_name").distinct())
    crowds = seen.groupBy(*place).agg(F.count("*").alias("crowd"))
    return (seen.join(crowds, place).groupBy("user_name")
            .agg(F.count("*").alias("n_sightings"), F.count_if(F.col("crowd") == 1).alias("n_unique"),
                 F.min("crowd").alias("smallest_crowd"))
            .join(A.global_pseudonym_map(starts), "user_name")
            .select("pseudonym", "n_sightings", "n_unique", "smallest_crowd"))


def _reidentification_risk_sql() -> str:
    return "WITH" + BASE_SQL + _STARTS_CS_SQL + f""",
g AS (SELECT user_name, 'user-' || (row_number() OVER (ORDER BY user_name) - 1) AS pseudonym
      FROM (SELECT DISTINCT user_name FROM cs WHERE user_name <> '')),
t AS (
  SELECT DISTINCT host, CAST({EVENT_TIME_SQL} AS DATE) AS day,
         regexp_extract(line, '(?i)of user (\\S+?)\\.?\\s*$', 1) AS user_name
  FROM ln WHERE contains(line, 'systemd: Starting Session ') AND {EVENT_TIME_SQL} IS NOT NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY host, day) AS crowd FROM t WHERE user_name <> '')
SELECT pseudonym, count(*) AS n_sightings, count(*) FILTER (crowd = 1) AS n_unique, min(crowd) AS smallest_crowd
FROM c JOIN g USING (user_name) GROUP BY pseudonym
"""


USER_ORDINALS_SQL = _user_ordinals_sql()
PSEUDONYM_MAP_SQL = _pseudonym_map_sql()
GLOBAL_PSEUDONYM_MAP_SQL = _global_pseudonym_map_sql()
ANONYMIZED_LINES_FIRST_MATCH_SQL = _first_match_sql()
REIDENTIFICATION_RISK_SQL = _reidentification_risk_sql()
