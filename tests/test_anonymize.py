"""Anonymisation against straightforward Python versions of the same rules."""

import pytest
from pyspark.sql import functions as F

from logloom.operators import anonymize as A
from logloom.plans import privacy
from logloom.sources.tables import load_logs


def longest_first(line, names):
    out, i = [], 0
    while i < len(line):
        best = max((n for n in names if line.startswith(n, i)), key=len, default=None)
        if best:
            out.append(names[best])
            i += len(best)
        else:
            out.append(line[i])
            i += 1
    return "".join(out)


def first_match(line, ordered, names):
    def step(text):
        for n in ordered:
            if n in text:
                return text.replace(n, names[n])
        return text
    once = step(line)
    return step(once) if "su:" in once else once


def _dictionaries(spark, folder):
    dic = {}
    for r in privacy.pseudonym_map(spark, folder).collect():
        dic.setdefault(r.host, []).append((r.ordinal, r.user_name, r.pseudonym))
    return {h: sorted(v) for h, v in dic.items()}


def _lines(spark, folder):
    logs = load_logs(spark, folder)
    return {r.line_id: (r.host, r.line)
            for r in logs.select("line_id", "host", "line").distinct().collect()}


@pytest.fixture(params=["fixture", "collected"])
def folder(request, tables, small_dir):
    return tables if request.param == "fixture" else small_dir


def test_dictionary_is_byte_ordered_and_dense(spark, folder):
    for host, entries in _dictionaries(spark, folder).items():
        ordinals = [o for o, _, _ in entries]
        assert ordinals == list(range(len(entries)))
        names = [n for _, n, _ in entries]
        assert names == sorted(names, key=lambda s: s.encode("utf-8"))
        assert all(p == f"user-{o}" for o, _, p in entries)


def test_longest_first_rewrite_matches_python(spark, folder):
    dic = _dictionaries(spark, folder)
    lines = _lines(spark, folder)
    got = {r.line_id: r.line for r in privacy.anonymized_lines(spark, folder).collect()}
    assert set(got) == set(lines)
    for lid, (host, line) in lines.items():
        names = {n: p for _, n, p in dic.get(host, [])}
        assert got[lid] == longest_first(line, names), line


def test_first_match_rewrite_matches_python(spark, folder):
    dic = _dictionaries(spark, folder)
    lines = _lines(spark, folder)
    got = {r.line_id: r.line
           for r in privacy.anonymized_lines_first_match(spark, folder).collect()}
    for lid, (host, line) in lines.items():
        entries = dic.get(host, [])
        names = {n: p for _, n, p in entries}
        assert got[lid] == first_match(line, [n for _, n, _ in entries], names), line


def test_fixture_examples(spark, tables):
    got = {r.line: r.line for r in privacy.anonymized_lines(spark, tables).collect()}
    assert "Mar  1 10:08:00 iliad su: (to user-3) user-0 on pts/0" in got
    # 'achilles' is a name of its own, so the longest match keeps it whole
    assert "Mar  1 10:40:00 iliad systemd: Starting Session 5 of user user-1." in got
    first = {r.line_id: r.line for r in privacy.anonymized_lines_first_match(spark, tables)
             .collect()}
    assert "Mar  1 10:11:00 iliad sshd: ERROR user-2 denied by root" in first.values()


def test_leak_check_matches_python(spark, folder):
    dic = _dictionaries(spark, folder)
    lines = _lines(spark, folder)
    rewritten = {r.line_id: r.line
                 for r in privacy.anonymized_lines_first_match(spark, folder).collect()}
    import re
    expected = {}
    for lid, (host, line) in lines.items():
        names = [n for _, n, _ in dic.get(host, [])]
        masked = re.sub(r"user-[0-9]+", "\0", rewritten[lid])
        leaked = sorted({n for n in names if n in line and n in masked},
                        key=lambda s: s.encode("utf-8"))
        if leaked:
            expected[lid] = leaked
    got = {r.line_id: list(r.leaked)
           for r in privacy.anonymization_leak_check(spark, folder).collect()}
    assert got == expected


def test_no_known_name_left_outside_pseudonyms(spark, tables):
    dic = _dictionaries(spark, tables)
    for r in privacy.anonymized_lines(spark, tables).collect():
        masked = r.line
        for _, n, p in dic.get(r.host, []):
            masked = masked.replace(p, "\0")
        # every remaining occurrence would have to overlap a longer replaced name
        assert all(n not in masked for _, n, _ in dic.get(r.host, [])
                   if len(n) > 2), r.line


def test_shuffle_path_equals_broadcast_path(spark, tables):
    logs = load_logs(spark, tables)
    texts = logs.select("line_id", "host", "line").distinct()
    dictionary = privacy.pseudonym_map(spark, tables)
    cols = ["line_id", "pos", "user_name"]
    small = A.find_names(texts, dictionary).select(*cols).collect()
    large = A.find_names(texts, dictionary, broadcast_max_rows=0,
                         key_sample=1.0).select(*cols).collect()
    filtered = A.find_names(texts, dictionary, broadcast_max_rows=0).select(*cols).collect()
    assert sorted(small) == sorted(large) == sorted(filtered) and len(small) > 0


def test_overlapping_and_prefix_names(spark):
    # made-up texts and names for the test
    texts = spark.createDataFrame([(1, "h", "mira miras amiras"), (2, "h", "no names"),
                                   (3, "h", "")], "line_id bigint, host string, line string")
    dictionary = spark.createDataFrame(
        [("h", "mira", 0, "user-0"), ("h", "miras", 1, "user-1"), ("h", "a", 2, "user-2")],
        "host string, user_name string, ordinal bigint, pseudonym string")
    got = {r.line_id: r.line for r in A.anonymize_longest(texts, dictionary).collect()}
    assert got == {1: "user-0 user-1 user-2user-1", 2: "no nuser-2mes", 3: ""}
    first = {r.line_id: r.line for r in A.anonymize_first_match(texts, dictionary).collect()}
    assert first[1] == "user-0 user-0s auser-0s"


def test_global_map_numbers_users_once(spark, tables):
    g = privacy.global_pseudonym_map(spark, tables).orderBy("ordinal").collect()
    names = [r.user_name for r in g]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
    assert [r.ordinal for r in g] == list(range(len(g)))
    assert {r.user_name: r.n_hosts for r in g}["root"] == 2


def test_anonymized_top_errors_hide_names(spark, tables):
    top = privacy.anonymized_top_errors(spark, tables).where(F.col("host") == "iliad").collect()
    assert all("hector" not in (r.message or "") for r in top)


def test_random_texts_match_python(spark):
    """Random texts over a tiny alphabet, so names overlap, nest and repeat constantly."""
    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st

    names = st.lists(st.text(alphabet="abc-", min_size=1, max_size=4), min_size=1, max_size=6,
                     unique=True)
    texts = st.lists(st.text(alphabet="abc- :su", max_size=30), min_size=1, max_size=25)

    @settings(max_examples=12, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(names=names, lines=texts)
    def check(names, lines):
        ordered = sorted(names, key=lambda s: s.encode("utf-8"))
        mapping = {n: f"user-{i}" for i, n in enumerate(ordered)}
        dictionary = spark.createDataFrame(
            [("h", n, i, mapping[n]) for i, n in enumerate(ordered)],
            "host string, user_name string, ordinal bigint, pseudonym string")
        df = spark.createDataFrame([(i, "h", t) for i, t in enumerate(lines)],
                                   "line_id bigint, host string, line string")
        longest = {r.line_id: r.line for r in A.anonymize_longest(df, dictionary).collect()}
        first = {r.line_id: r.line for r in A.anonymize_first_match(df, dictionary).collect()}
        for i, t in enumerate(lines):
            assert longest[i] == longest_first(t, mapping), (t, names)
            assert first[i] == first_match(t, ordered, mapping), (t, names)

    check()


def test_global_rewrite_uses_one_pseudonym_per_user(spark, folder):
    mapping = {r.user_name: r.pseudonym
               for r in privacy.global_pseudonym_map(spark, folder).collect()}
    per_host = {}
    for host, entries in _dictionaries(spark, folder).items():
        per_host[host] = {n: mapping[n] for _, n, _ in entries}
    lines = _lines(spark, folder)
    got = {r.line_id: r.line for r in privacy.anonymized_lines_global(spark, folder).collect()}
    assert set(got) == set(lines)
    for lid, (host, line) in lines.items():
        assert got[lid] == longest_first(line, per_host.get(host, {})), line


def test_names_with_spaces_use_the_character_scan(spark):
    # made-up names and texts; "ann lee" holds a space, so tokens cannot contain it
    texts = spark.createDataFrame([(1, "h", "by ann lee and ann"), (2, "h", "annlee")],
                                  "line_id bigint, host string, line string")
    dictionary = spark.createDataFrame(
        [("h", "ann", 0, "user-0"), ("h", "ann lee", 1, "user-1")],
        "host string, user_name string, ordinal bigint, pseudonym string")
    got = {r.line_id: r.line for r in A.anonymize_longest(texts, dictionary).collect()}
    assert got == {1: "by user-1 and user-0", 2: "user-0lee"}


def test_a_real_name_that_looks_like_a_pseudonym_leaks(spark):
    texts = spark.createDataFrame([(1, "h", "kalo met user-7"), (2, "h", "kalo alone")],
                                  "line_id long, host string, line string")
    names = A.marked_pseudonyms(spark.createDataFrame(
        [("h", "kalo", 0, "user-0"), ("h", "user-7", 1, "user-1")],
        "host string, user_name string, ordinal long, pseudonym string"))
    rewritten = A.anonymize_first_match(texts, names)
    leaks = A.leaked_names(texts, rewritten, names).collect()
    assert [(row.line_id, row.leaked) for row in leaks] == [(1, ["user-7"])]


def test_names_are_found_wherever_a_long_text_is_cut(spark):
    """Made-up texts with a long and a short name at every place around the piece borders."""
    names = spark.createDataFrame([("h", "bob", 0, "user-0"), ("h", "longest-name", 1, "user-1")],
                                  "host string, user_name string, ordinal bigint, pseudonym string")
    texts = [(i, "h", "\U0001f600" * i + "longest-name\n" + "." * i + "bob") for i in range(140)]
    frame = spark.createDataFrame(texts, "line_id bigint, host string, line string")
    expected = sorted((i, pos) for i in range(140) for pos in (i + 1, 2 * i + 14))
    for limit in (10, 0):
        hits = A.find_names(frame, names, broadcast_max_rows=limit)
        assert sorted((r.line_id, r.pos) for r in hits.collect()) == expected


def test_frequent_keys_grow_until_they_are_rare(spark):
    """Made-up logs in which most positions start with the same letters as thousands of names."""
    names = spark.createDataFrame(
        [("h", f"user{i:04}", i, f"user-{i}") for i in range(3000)] + [("h", "user", 3000, "user-3000")],
        "host string, user_name string, ordinal bigint, pseudonym string")
    texts = spark.createDataFrame([(i, "h", f"user user{i % 3000:04} user{i % 7:04}") for i in range(6000)],
                                  "line_id bigint, host string, line string")
    columns = ["line_id", "pos", "user_name"]
    small = A.find_names(texts, names).select(*columns)
    large = A.find_names(texts, names, broadcast_max_rows=0, key_sample=1.0)
    assert sorted(large.select(*columns).collect()) == sorted(small.collect())
    grams = texts.select("host", F.explode(F.expr(
        "transform(sequence(1, length(line) - 2), at -> substring(line, at, 8))")).alias("rest")).select(
            "host", F.substring("rest", 1, 3).alias("gram"), "rest").where("gram = 'use'")
    frequent = A._frequent_keys(grams, 8, 1.0)
    size = F.when(F.col("n_frequent") < 8, F.col("n_frequent") + 1)
    shares = A._lengthened(grams, "rest", frequent).groupBy(F.substring("rest", F.lit(1), size).alias("key")).count()
    assert shares.where("key IS NOT NULL").agg(F.max("count")).first()[0] <= 0.01 * grams.count()


@pytest.mark.parametrize("mode", ["all", "first_match"])
def test_tasks_that_rewrite_lines_get_no_nested_columns(spark, monkeypatch, mode):
    # Spark sizes up nested columns for every row that goes to Python, which made up half of the time.
    texts = spark.createDataFrame([(1, "h", "bob met zoë"), (2, "h", None), (3, "other", "bob"), (3, "other", "bob")],
                                  "line_id long, host string, line string")
    names = spark.createDataFrame([("h", "bob", 0, "user-0"), ("h", "zoë", 1, "user-1")],
                                  "host string, user_name string, ordinal long, pseudonym string")
    given, run = [], type(texts).mapInArrow
    monkeypatch.setattr(type(texts), "mapInArrow", lambda df, *args: given.append(df.schema) or run(df, *args))
    lines = {r.line_id: r.line for r in A.anonymize_logs(texts, names, mode).collect()}
    assert lines == {1: "user-0 met user-1" if mode == "all" else "user-0 met zoë", 2: None, 3: "bob"}
    assert given and not [f.name for schema in given for f in schema if hasattr(f.dataType, "elementType")]


def test_global_pseudonyms_come_from_users_that_are_kept(spark, tables, monkeypatch):
    # Otherwise the logs are searched for session starts a second time.
    given, make = [], A.global_pseudonym_map
    monkeypatch.setattr(A, "global_pseudonym_map", lambda starts: given.append(starts) or make(starts))
    assert privacy.anonymized_lines_global(spark, tables).count() > 0
    assert [starts.is_cached for starts in given] == [True]
