"""Login sessions, SSH attacks and outages against values worked out by hand."""

import datetime as dt

from logloom.operators import logins, outages
from logloom.sources.tables import load_logs

from frames import rows


def at(*fields):
    return dt.datetime(2026, 3, *fields)


def logs(spark, *lines):
    """Labelled lines of host ``pike``, each delivered twice (made up for the test)."""
    numbered = [(i, "pike", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(numbered * 2, "line_id bigint, host string, line string")


def test_a_session_ends_with_the_next_removal_of_its_number(spark, tables):
    sessions = logins.session_durations(load_logs(spark, tables, table="auth_lines"))
    assert rows(sessions, "session", "user_name", "duration_seconds") == [
        ("1", "achille", 600), ("2", "root", 0), ("3", "hector", None), ("3", "root", 1800),
        ("c4", "hector", 1080)]


def test_most_open_sessions_and_when(spark, tables):
    sessions = logins.session_durations(load_logs(spark, tables, table="auth_lines"))
    assert rows(logins.peak_open_sessions(sessions)) == [("iliad", 2, at(1, 10, 2))]


def test_a_session_that_ends_as_another_starts_does_not_overlap_it(spark):
    lines = logs(spark, "Mar  1 10:00:00 pike systemd: Starting Session 1 of user a.",
                 "Mar  1 11:30:00 pike systemd-logind: Removed session 1.",
                 "Mar  1 11:30:00 pike systemd: Starting Session 2 of user b.",
                 "Mar  1 13:00:00 pike systemd-logind: Removed session 2.")
    assert rows(logins.peak_open_sessions(logins.session_durations(lines))) == [
        ("pike", 1, at(1, 10, 0))]


def test_failed_attempts_count_folded_lines_and_odd_names(spark, tables):
    failed = logins.failed_ssh_logins(load_logs(spark, tables, table="auth_lines"))
    assert rows(failed) == [
        ("iliad", "", "10.0.0.9", 9, at(1, 13, 0), at(1, 13, 0)),
        ("odyssey", "a from b", "10.0.0.9", 1, at(1, 13, 20), at(1, 13, 20))]


def test_break_ins_count_attempts_of_the_last_hour_on_any_host(spark, tables):
    found = logins.ssh_break_ins(load_logs(spark, tables, table="auth_lines"))
    assert rows(found, "user_name", "login_at", "n_failed") == [("root", at(1, 14, 0), 10)]


def test_only_gaps_longer_than_the_limit_are_silences(spark):
    lines = logs(spark, "Mar  1 00:00:00 pike a", "Mar  1 06:00:00 pike b", "no time",
                 "Mar  1 12:00:01 pike c", "Mar  1 11:00:00 pike d", "Mar  2 23:00:00 pike e")
    assert rows(outages.host_silences(lines)) == [
        ("pike", at(1, 12, 0, 1), at(2, 23, 0), 125999)]


def test_errors_before_and_after_a_restart(spark):
    lines = logs(
        spark,
        "Mar  2 10:00:00 pike sudo: ann : TTY=pts/0 ; COMMAND=/bin/systemctl restart nginx ",
        "Mar  1 10:00:00 pike nginx[1]: error", "Mar  1 09:59:59 pike nginx[1]: error",
        "Mar  2 10:00:00 pike nginx[1]: error", "Mar  3 09:59:59 pike nginx[1]: error",
        "Mar  3 10:00:00 pike nginx[1]: error", "Mar  2 11:00:00 pike cron[1]: error",
        "Mar  5 10:00:00 pike sudo: bob : TTY=pts/0 ; COMMAND=/bin/systemctl restart cups")
    assert rows(outages.restart_outcomes(lines), "user_name", "service", "n_errors_before",
                "n_errors_after") == [("ann", "nginx", 1, 2), ("bob", "cups", 0, 0)]
