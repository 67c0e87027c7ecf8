"""Log reports on the hand-built fixture tables, with expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from frames import rows
from logloom.plans import estimates, logs


def test_host_line_counts_counts_blank_and_copies_once(spark, tables):
    got = dict(rows(logs.host_line_counts(spark, tables), "host", "n_lines"))
    # odyssey is two folders (one with a trailing slash); the unknown folder is not a host.
    assert got == {"iliad": 14, "odyssey": 7, "pike-1,old": 3, "idle-host": 0}


def test_user_login_count_loose_rule(spark, tables):
    got = dict(rows(logs.user_login_count(spark, tables, "achille"), "host", "n_sessions"))
    # 'achilles' also matches; the 'Started Session' line does not.
    assert got == {"iliad": 3, "odyssey": 0, "pike-1,old": 0, "idle-host": 0}
    exact = dict(rows(logs.user_login_count_exact(spark, tables, "achille"),
                      "host", "n_sessions"))
    assert exact == {"iliad": 2, "odyssey": 0, "pike-1,old": 0, "idle-host": 0}


def test_sessions_per_user(spark, tables):
    got = rows(logs.sessions_per_user(spark, tables))
    assert got == sorted([
        ("iliad", "achille", 2), ("iliad", "achilles", 1), ("iliad", "hector", 1),
        ("iliad", "root", 1), ("odyssey", "hector", 1), ("odyssey", "root", 1),
        ("odyssey", "ulysse", 3), ("pike-1,old", "Kalo", 1), ("pike-1,old", "kalo", 1)], key=repr)
    total = logs.session_starts(spark, tables).count()
    assert sum(r[2] for r in got) == total


def test_users_per_host_and_estimate(spark, tables):
    exact = dict(rows(logs.users_per_host(spark, tables), "host", "n_users"))
    assert exact == {"iliad": 4, "odyssey": 3, "pike-1,old": 2, "idle-host": 0}
    est = dict(rows(estimates.approx_distinct_users_per_host(spark, tables),
                    "host", "n_users_est"))
    assert est == exact


def test_errors_count_lines_not_words(spark, tables):
    got = dict(rows(logs.host_error_counts(spark, tables), "host", "n_errors"))
    assert got == {"iliad": 3, "odyssey": 2, "pike-1,old": 1, "idle-host": 0}
    counts = rows(logs.error_message_counts(spark, tables), "host", "n")
    assert sum(n for h, n in counts if h == "iliad") == 3


def test_top_error_messages_ties_and_nulls(spark, tables):
    got = rows(logs.top_error_messages(spark, tables), "host", "rank", "message", "n")
    odyssey = [r for r in got if r[0] == "odyssey"]
    # one message cut at the second host name, then the null (no host name) group last
    assert odyssey == [("odyssey", 1, " cron: Error reading ", 1), ("odyssey", 2, None, 1)]
    iliad = [r for r in got if r[0] == "iliad"]
    assert iliad[0] == ("iliad", 1, " kernel: I/O error on sda", 2)


def test_cross_host_users(spark, tables):
    multi = rows(logs.multi_host_users(spark, tables))
    single = rows(logs.single_host_users(spark, tables))
    assert multi == [("hector", 2), ("root", 2)]
    assert single == sorted([("Kalo", "pike-1,old"), ("achille", "iliad"),
                             ("achilles", "iliad"), ("kalo", "pike-1,old"),
                             ("ulysse", "odyssey")], key=repr)
    hosts = rows(logs.hosts_per_user(spark, tables), "user_name", "hosts", "n_hosts")
    assert ("hector", ["iliad", "odyssey"], 2) in hosts


def test_two_host_variant_is_asymmetric(spark, tables):
    ab = rows(logs.multi_host_users_asymmetric(spark, tables, "iliad", "odyssey"))
    ba = rows(logs.multi_host_users_asymmetric(spark, tables, "odyssey", "iliad"))
    # odyssey's hector only has a lower-case marker, which the first input does not accept
    assert ab == [("hector",), ("root",)]
    assert ba == [("root",)]


def test_daily_and_quality_reports(spark, tables):
    q = {r.host: r for r in logs.log_quality_report(spark, tables).collect()}
    assert (q["iliad"].n_blank, q["iliad"].n_cr, q["iliad"].n_no_time) == (1, 1, 0)
    assert (q["odyssey"].n_no_time, q["odyssey"].n_no_host) == (1, 1)
    assert q["idle-host"].n_lines == 0
    days = rows(logs.host_daily_activity(spark, tables), "host", "day", "n_lines")
    assert [r for r in days if r[0] == "odyssey" and r[1] is None] == [("odyssey", None, 1)]


def test_activity_reports(spark, tables):
    su = rows(logs.privilege_switches(spark, tables))
    assert su == [("iliad", "achille", "root", 1)]
    sudo = rows(logs.sudo_commands(spark, tables))
    assert sudo == [("iliad", "hector", "/bin/ls -l", 1)]
    ssh = rows(logs.ssh_logins_per_user(spark, tables))
    assert ssh == [("iliad", "hector", 2, 2)]


def test_login_visits_split_on_gaps(spark, tables):
    visits = rows(logs.login_visits(spark, tables).where(F.col("user_name") == "ulysse"),
                  "visit_start", "n_starts")
    # 09:00 and 09:31 are 31 minutes apart; 10:30 is 59 minutes after 09:31
    assert [n for _, n in visits] == [1, 1, 1]
    achille = rows(logs.login_visits(spark, tables).where(F.col("user_name") == "achille"),
                   "n_starts")
    assert achille == [(2,)]


def test_components_link_users_and_hosts(spark, tables):
    comp = dict(((k, n), c) for k, n, c in rows(estimates.user_host_components(spark, tables)))
    assert comp[("host", "odyssey")] == "iliad"
    assert comp[("user", "ulysse")] == "iliad"
    assert comp[("user", "Kalo")] == "pike-1,old"


def physical_plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


@pytest.mark.parametrize("name", ["host_line_counts", "sessions_per_user", "top_error_messages",
                                  "multi_host_users", "login_visits", "error_counts_by_program"])
def test_plans_stay_in_the_jvm(spark, tables, name):
    plan = physical_plan(spark, getattr(logs, name)(spark, tables))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_name_search_is_an_equi_join(spark, tables):
    from logloom.plans import privacy
    plan = physical_plan(spark, privacy.anonymized_lines(spark, tables))
    assert "BroadcastHashJoin" in plan
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("name", ["anonymization_leak_check", "anonymized_lines", "anonymized_lines_first_match",
                                  "anonymized_lines_global", "anonymized_top_errors"])
def test_lines_are_not_cut_up_to_find_names(spark, tables, name):
    from logloom.plans import privacy
    assert "posexplode" not in physical_plan(spark, getattr(privacy, name)(spark, tables))


def test_lines_are_rewritten_where_names_are_found(spark, tables):
    from logloom.plans import privacy
    assert "hits" not in physical_plan(spark, privacy.anonymized_lines(spark, tables))


def test_both_steps_of_the_first_match_rule_take_one_search(spark, tables):
    from logloom.plans import privacy
    assert "_again" not in physical_plan(spark, privacy.anonymized_lines_first_match(spark, tables))


def test_global_pseudonyms_are_put_in_where_names_are_found(spark, tables):
    from logloom.plans import privacy
    assert "hits" not in physical_plan(spark, privacy.anonymized_lines_global(spark, tables))


def test_top_k_limits_before_the_shuffle(spark, tables):
    plan = physical_plan(spark, logs.top_error_messages(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_components_match_union_find(spark, small_dir):
    pairs = [(r.user_name, r.host) for r in logs.user_host_pairs(spark, small_dir).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, h in pairs:
        parent[find(("user", u))] = find(("host", h))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        label = min((n for k, n in members if k == "host"), key=lambda s: s.encode("utf-8"))
        for node in members:
            expected[node] = label
    got = {(r.kind, r.name): r.component
           for r in estimates.user_host_components(spark, small_dir).collect()}
    assert got == expected
