"""Each query with an exact SQL statement gives the same rows as that SQL run in DuckDB.

Runs on the smallest collected tables and on the hand-built fixture tables.
"""

import datetime as dt
import math
import os

import duckdb
import pytest

from logloom.plans import ingest, logs, privacy, ratings, security, streams

CASES = {
    "host_line_counts": (logs.host_line_counts, logs.HOST_LINE_COUNTS_SQL),
    "user_login_count": (logs.user_login_count, logs.USER_LOGIN_COUNT_SQL),
    "user_login_count_exact": (logs.user_login_count_exact, logs.USER_LOGIN_COUNT_EXACT_SQL),
    "distinct_session_users": (logs.distinct_session_users, logs.DISTINCT_SESSION_USERS_SQL),
    "sessions_per_user": (logs.sessions_per_user, logs.SESSIONS_PER_USER_SQL),
    "users_per_host": (logs.users_per_host, logs.USERS_PER_HOST_SQL),
    "session_starts": (logs.session_starts, logs.SESSION_STARTS_SQL),
    "session_starts_case_sensitive": (logs.session_starts_case_sensitive,
                                      logs.SESSION_STARTS_CASE_SENSITIVE_SQL),
    "session_starts_split_rule": (logs.session_starts_split_rule,
                                  logs.SESSION_STARTS_SPLIT_RULE_SQL),
    "lines_containing_all": (logs.lines_containing_all, logs.LINES_CONTAINING_ALL_SQL),
    "user_host_pairs": (logs.user_host_pairs, logs.USER_HOST_PAIRS_SQL),
    "hosts_per_user": (logs.hosts_per_user, logs.HOSTS_PER_USER_SQL),
    "multi_host_users": (logs.multi_host_users, logs.MULTI_HOST_USERS_SQL),
    "single_host_users": (logs.single_host_users, logs.SINGLE_HOST_USERS_SQL),
    "host_error_counts": (logs.host_error_counts, logs.HOST_ERROR_COUNTS_SQL),
    "host_error_rate": (logs.host_error_rate, logs.HOST_ERROR_RATE_SQL),
    "host_daily_activity": (logs.host_daily_activity, logs.HOST_DAILY_ACTIVITY_SQL),
    "log_quality_report": (logs.log_quality_report, logs.LOG_QUALITY_REPORT_SQL),
    "late_lines_per_host": (logs.late_lines_per_host, logs.LATE_LINES_PER_HOST_SQL),
    "redelivered_lines": (logs.redelivered_lines, logs.REDELIVERED_LINES_SQL),
    "error_messages": (logs.error_messages, logs.ERROR_MESSAGES_SQL),
    "error_message_counts": (logs.error_message_counts, logs.ERROR_MESSAGE_COUNTS_SQL),
    "top_error_messages": (logs.top_error_messages, logs.TOP_ERROR_MESSAGES_SQL),
    "top_error_messages_global": (logs.top_error_messages_global,
                                  logs.TOP_ERROR_MESSAGES_GLOBAL_SQL),
    "error_templates": (logs.error_templates, logs.ERROR_TEMPLATES_SQL),
    "error_counts_by_program": (logs.error_counts_by_program, logs.ERROR_COUNTS_BY_PROGRAM_SQL),
    "error_burst_windows": (logs.error_burst_windows, logs.ERROR_BURST_WINDOWS_SQL),
    "daily_error_anomalies": (logs.daily_error_anomalies, logs.DAILY_ERROR_ANOMALIES_SQL),
    "hourly_session_starts": (logs.hourly_session_starts, logs.HOURLY_SESSION_STARTS_SQL),
    "privilege_switches": (logs.privilege_switches, logs.PRIVILEGE_SWITCHES_SQL),
    "sudo_commands": (logs.sudo_commands, logs.SUDO_COMMANDS_SQL),
    "ssh_logins_per_user": (logs.ssh_logins_per_user, logs.SSH_LOGINS_PER_USER_SQL),
    "user_activity_summary": (logs.user_activity_summary, logs.USER_ACTIVITY_SUMMARY_SQL),
    "new_users_per_day": (logs.new_users_per_day, logs.NEW_USERS_PER_DAY_SQL),
    "login_visits": (logs.login_visits, logs.LOGIN_VISITS_SQL),
    "host_labels": (logs.host_labels, logs.HOST_LABELS_SQL),
    "case_variant_users": (logs.case_variant_users, logs.CASE_VARIANT_USERS_SQL),
    "users_on_every_host": (logs.users_on_every_host, logs.USERS_ON_EVERY_HOST_SQL),
    "site_error_rates": (logs.site_error_rates, logs.SITE_ERROR_RATES_SQL),
    "session_durations": (security.session_durations, security.SESSION_DURATIONS_SQL),
    "peak_open_sessions": (security.peak_open_sessions, security.PEAK_OPEN_SESSIONS_SQL),
    "failed_ssh_logins": (security.failed_ssh_logins, security.FAILED_SSH_LOGINS_SQL),
    "ssh_break_ins": (security.ssh_break_ins, security.SSH_BREAK_INS_SQL),
    "compromised_accounts": (security.compromised_accounts, security.COMPROMISED_ACCOUNTS_SQL),
    "reidentification_risk": (privacy.reidentification_risk, privacy.REIDENTIFICATION_RISK_SQL),
    "host_silences": (security.host_silences, security.HOST_SILENCES_SQL),
    "restart_outcomes": (security.restart_outcomes, security.RESTART_OUTCOMES_SQL),
    "log_ingest": (ingest.log_ingest, ingest.LOG_INGEST_SQL),
    "write_host_log_folders": (ingest.write_host_log_folders, ingest.WRITE_HOST_LOG_FOLDERS_SQL),
    "user_ordinals": (privacy.user_ordinals, privacy.USER_ORDINALS_SQL),
    "pseudonym_map": (privacy.pseudonym_map, privacy.PSEUDONYM_MAP_SQL),
    "global_pseudonym_map": (privacy.global_pseudonym_map, privacy.GLOBAL_PSEUDONYM_MAP_SQL),
    "anonymized_lines_first_match": (privacy.anonymized_lines_first_match,
                                     privacy.ANONYMIZED_LINES_FIRST_MATCH_SQL),
    "parsed_ratings": (ratings.parsed_ratings, ratings.PARSED_RATINGS_SQL),
    "rejected_rating_lines": (ratings.rejected_rating_lines, ratings.REJECTED_RATING_LINES_SQL),
    "rating_stats_per_item": (ratings.rating_stats_per_item, ratings.RATING_STATS_PER_ITEM_SQL),
    "rating_stats_per_user": (ratings.rating_stats_per_user, ratings.RATING_STATS_PER_USER_SQL),
    "rating_distribution": (ratings.rating_distribution, ratings.RATING_DISTRIBUTION_SQL),
    "repeated_rating_pairs": (ratings.repeated_rating_pairs, ratings.REPEATED_RATING_PAIRS_SQL),
    "top_items_by_ratings": (ratings.top_items_by_ratings, ratings.TOP_ITEMS_BY_RATINGS_SQL),
    "rating_matrix_density": (ratings.rating_matrix_density, ratings.RATING_MATRIX_DENSITY_SQL),
    "rating_mse": (ratings.rating_mse, ratings.RATING_MSE_SQL),
    "ratings_joined_to_pair_predictions": (
        ratings.ratings_joined_to_pair_predictions,
        ratings.RATINGS_JOINED_TO_PAIR_PREDICTIONS_SQL),
    "rating_mse_pair_squared_weighting": (ratings.rating_mse_pair_squared_weighting,
                                       ratings.RATING_MSE_PAIR_SQUARED_WEIGHTING_SQL),
    "ratings_latest_upsert": (ratings.ratings_latest_upsert, ratings.RATINGS_LATEST_UPSERT_SQL),
    "log_stream_ingest": (streams.log_stream_ingest, ingest.LOG_STREAM_INGEST_SQL),
    "streaming_session_counts": (streams.streaming_session_counts, logs.SESSIONS_PER_USER_SQL),
    "streaming_error_windows": (streams.streaming_error_windows, logs.ERROR_WINDOWS_SQL),
    "streaming_user_visits": (streams.streaming_user_visits, logs.LOGIN_VISITS_SQL),
    "rating_stream_ingest": (streams.rating_stream_ingest, ratings.PARSED_RATINGS_SQL),
}

TABLES = ["log_lines", "auth_lines", "log_sources", "rating_lines", "score_requests"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def _compare(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    dcols, drows = _duck(folder, sql)
    exp = sorted((tuple(_norm(r[dcols.index(c)]) for c in cols) for r in drows), key=repr)
    assert got == exp


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_collected_tables(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_fixture_tables(spark, tables, name):
    _compare(spark, tables, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, data_root, name):
    """The copy with nulls, repeated rows and repeated keys, when the data folder has it."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables in this data folder")
    _compare(spark, odd, name)
