"""Pseudonymisation of user names in log lines.

The dictionary of a host is the byte-sorted list of users with an exact-case session-start
line there; user number ``i`` becomes ``user-<i>``. Names are matched as case-sensitive
substrings (even inside words), and only names in the dictionary are known: a user who never
started a session is not replaced anywhere.

Lines and dictionary are brought together by host. A task gets the names of a host before its lines,
builds one automaton from them, finds all names of a line in one pass over it and rewrites the line at
once. The lines of a host are dealt over several tasks, and no task holds more than one dictionary and a
batch of lines. Copies of a line meet in one task, which drops them.

A host with very many names is searched by a join instead: each name is keyed by its first few
characters, each line emits the same-length grams at every position, and the join on (host, gram)
yields candidate positions that are then checked against the full name. Texts are first cut into short
overlapping pieces, as reaching a position takes time in proportion to what lies before it. Keys that
are frequent in the texts grow by a character at a time until none holds a large share of the rows;
names that are frequent as a whole are few, and are broadcast.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.operators.numbering import number_in_groups

# Longest prefix used as the join key between names and text grams.
KEY_CHARS = 3
# Texts are searched in pieces of this many characters, or of the longest name if that is longer.
PIECE_CHARS = 64
# Hosts with at most this many names are searched by an automaton, which a task holds in memory.
AUTOMATON_MAX_NAMES = 200_000
# So many names are looked for one after the other, which is faster than an automaton for few.
FEW_NAMES = 50
# The lines of a host are dealt over this many tasks.
HOST_PARTS = 16
# A key with more than this share of the text positions grows longer.
FREQUENT_SHARE = 0.005
# Share of the text positions that frequent keys are looked for in; they only steer the shuffle.
KEY_SAMPLE = 0.01
# Pseudonym text: this prefix followed by the user's ordinal.
PSEUDONYM_PREFIX = "user-"
#: A marked pseudonym; the second step of a rewrite may have put another one inside it.
MARKED = "\u0001(?:[^\u0001\u0002]|\u0001[^\u0001\u0002]*\u0002)*\u0002"


def user_ordinals(starts: DataFrame) -> DataFrame:
    """``host, ordinal, user_name``: each host's non-empty names in byte order, from 0.

    The users are sorted in ranges of (host, name), so a host with very many users keeps many tasks
    busy. The names stay in executor storage and are not written anywhere.
    """
    users = starts.where(F.col("user_name") != "").select("host", "user_name").distinct()
    return number_in_groups(users, "host", ["user_name"]).select(
        "host", F.col("position").alias("ordinal"), "user_name")


def pseudonym_map(starts: DataFrame) -> DataFrame:
    """``host, user_name, ordinal, pseudonym`` per host (one user may differ between hosts)."""
    return user_ordinals(starts).select(
        "host", "user_name", "ordinal",
        F.concat(F.lit(PSEUDONYM_PREFIX), F.col("ordinal").cast("string")).alias("pseudonym"))


def global_pseudonym_map(starts: DataFrame) -> DataFrame:
    """``user_name, ordinal, pseudonym, n_hosts``: one pseudonym per user over all hosts."""
    users = (starts.where(F.col("user_name") != "").groupBy("user_name")
             .agg(F.count_distinct("host").alias("n_hosts")).withColumn("all", F.lit(0)))
    ordinal = F.col("position")
    return number_in_groups(users, "all", ["user_name"]).select(
        "user_name", ordinal.alias("ordinal"),
        F.concat(F.lit(PSEUDONYM_PREFIX), ordinal.cast("string")).alias("pseudonym"), "n_hosts")


def _frequent_keys(grams: DataFrame, longest: int, sample: float) -> DataFrame:
    """``host, gram, longer``: frequent keys of a host, and their frequent continuations.

    ``grams`` has ``host, gram, rest``, where ``gram`` starts the text ``rest``. Spark's frequent-items
    sketch counts every continuation of the sampled grams in bounded memory. One is only kept if its
    own beginnings are frequent too.
    """
    first = F.char_length("gram")
    last = F.when(first < KEY_CHARS, first).otherwise(F.least(F.char_length("rest"), F.lit(longest)))
    found = (grams.where(F.rand(7) < sample)
             .select("host", "gram", "rest", F.explode(F.sequence(first, last)).alias("size"))
             .agg(F.expr("approx_top_k(concat_ws('\\0', host, gram, left(rest, size)), 1000, 10000)").alias("top"),
                  F.count_if(F.col("size") == first).alias("n")).first())
    frequent: dict[tuple[str, str], set[str]] = {}
    for item in sorted(found["top"] or [], key=lambda item: len(item["item"])):
        host, gram, text = (item["item"].split("\0") + ["", ""])[:3]
        group = frequent.setdefault((host, gram), set())
        if item["count"] > FREQUENT_SHARE * found["n"] and (text == gram or text[:-1] in group):
            group.add(text)
    return grams.sparkSession.createDataFrame(
        [(host, gram, sorted(texts)) for (host, gram), texts in frequent.items() if texts],
        "host string, gram string, longer array<string>")


def _lengthened(rows: DataFrame, text: str, frequent: DataFrame) -> DataFrame:
    """Add ``n_frequent``, the length of the longest frequent key that ``text`` starts with, or 0."""
    sizes = F.transform(F.filter("longer", lambda key: F.startswith(F.col(text), key)), F.char_length)
    return (rows.join(F.broadcast(frequent), ["host", "gram"], "left")
            .withColumn("n_frequent", F.coalesce(F.array_max(sizes), F.lit(0))).drop("longer"))


def _join_names(texts: DataFrame, dictionary: DataFrame, text: str, key: str, key_sample: float) -> DataFrame:
    """``key``, ``pos``, ``nlen`` and the dictionary's columns of every name in ``texts``, by a join on grams.

    ``key_sample`` is the share of text positions by which frequent keys are judged.
    """
    named = [name for name in dictionary.columns if name != "host"]
    klen = F.least(F.length("user_name"), F.lit(KEY_CHARS))
    keys = dictionary.select(
        "host", *named, klen.alias("klen"), F.substring("user_name", 1, klen).alias("gram"),
        F.length("user_name").alias("nlen"))
    stats = keys.agg(F.collect_set("klen").alias("klens"),
                     F.collect_set(F.substring("user_name", 1, 1)).alias("firsts"),
                     F.max("nlen").alias("longest")).first()
    klens = sorted(stats["klens"])
    # Only positions whose character starts some name can start a match; the set of first
    # characters is bounded by the alphabet, whatever the size of the dictionary.
    size = max(PIECE_CHARS, stats["longest"])
    # Each match takes ``size`` characters and looks ahead for a name that starts in them.
    piece = rf"(?s)(?=(.{{1,{size + stats['longest']}}})).{{1,{size}}}"
    pieces = texts.select(key, "host", F.posexplode(
        F.regexp_extract_all(text, F.lit(piece), F.lit(1))).alias("index", "piece"))
    starts = F.sequence(F.lit(1), F.least(F.length("piece"), F.lit(size)))
    rest = F.substring("piece", F.col("at"), F.lit(stats["longest"]))
    grams = (pieces.select(key, "host", "index", "piece", F.explode(starts).alias("at"))
             .where(F.substring("piece", F.col("at"), F.lit(1)).isin(sorted(stats["firsts"])))
             .select(key, "host", (F.col("index") * size + F.col("at")).alias("pos"), rest.alias("rest"))
             .select("*", F.explode(F.array(*[
                 F.struct(F.lit(k).alias("klen"), F.substring("rest", 1, k).alias("gram"))
                 for k in klens])).alias("start"))
             .select(key, "host", "pos", "rest", "start.*"))

    def matched(positions: DataFrame, names: DataFrame, on: list[str]) -> DataFrame:
        found = positions.join(names, on).where(F.substring("rest", F.lit(1), F.col("nlen")) == F.col("user_name"))
        return found.select(key, "pos", "nlen", *named)

    frequent = _frequent_keys(grams, stats["longest"], key_sample)
    names = _lengthened(keys, "user_name", frequent)
    whole = F.col("n_frequent") >= F.col("nlen")
    longer = F.greatest("klen", F.col("n_frequent") + 1)
    # A text position whose short key is frequent as a whole can only match a broadcast name.
    rare = (_lengthened(grams, "rest", frequent).where((F.col("klen") == KEY_CHARS) | (F.col("n_frequent") == 0))
            .withColumn("name_key", F.substring("rest", F.lit(1), longer)).drop("gram", "n_frequent"))
    rare_names = (names.where(~whole).withColumn("name_key", F.substring("user_name", F.lit(1), longer))
                  .drop("gram", "n_frequent"))
    return matched(rare, rare_names, ["host", "klen", "name_key"]).unionByName(
        matched(grams, F.broadcast(names.where(whole).drop("n_frequent")), ["host", "klen", "gram"]))


def _searcher(text: str, columns: list[str]):
    """A function for ``mapInArrow`` that adds ``hits`` to texts, which follow the names of their host."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        known, automaton, names = None, None, None
        for batch in batches:
            is_text = batch.column("names").is_null()
            # ``base`` is where the names of the present host begin among those seen in this batch.
            seen, base = ([], 0) if names is None else ([names], 0)
            places, which, lengths, ends = [], [], [], [0]
            rows = zip(is_text.to_pylist(), batch.column("host").to_pylist(), batch.column(text).to_pylist())
            for row, (searched, host, line) in enumerate(rows):
                if not searched:
                    base = sum(map(len, seen))
                    names = batch.column("names")[row].values
                    seen.append(names)
                    known, automaton = host, ahocorasick.Automaton()
                    for i, name in enumerate(names.field("user_name").to_pylist()):
                        automaton.add_word(name, (i, len(name)))
                    automaton.make_automaton()
                    continue
                if line and automaton is not None and host == known:
                    for end, (i, length) in automaton.iter(line):
                        places.append(end - length + 2)
                        which.append(base + i)
                        lengths.append(length)
                ends.append(len(places))
            out = batch.filter(is_text)
            if seen:
                found = pa.concat_arrays(seen).take(pa.array(which, pa.int64()))
                fields = dict(zip((field.name for field in found.type), found.flatten()))
            else:
                fields = {field.name: pa.nulls(0, field.type) for field in batch.schema.field("names").type.value_type}
            hits = pa.StructArray.from_arrays(
                [pa.array(places, pa.int32()), pa.array(lengths, pa.int32()), *fields.values()],
                ["pos", "nlen", *fields])
            yield pa.RecordBatch.from_arrays(
                [*(out.column(name) for name in columns), pa.ListArray.from_arrays(np.array(ends, np.int32), hits)],
                [*columns, "hits"])

    return run


def with_names(texts: DataFrame, dictionary: DataFrame, text: str = "line", key: str = "line_id",
               max_names: int = AUTOMATON_MAX_NAMES, key_sample: float = KEY_SAMPLE) -> DataFrame:
    """``texts`` with ``hits``, an array of every dictionary name of the same host that occurs in the text.

    ``texts`` has ``key, host, <text>`` and any other columns; ``dictionary`` has ``host, user_name`` and
    any others. A hit has ``pos`` (from 1), ``nlen`` and the dictionary's columns but the host;
    overlapping occurrences are included. Hosts with more than ``max_names`` names are searched by a join.
    """
    dictionary = dictionary.where("host IS NOT NULL AND user_name <> ''")
    named = [name for name in dictionary.columns if name != "host"]
    _, small, large = _without_large(texts, dictionary, max_names)
    dealt = _dealt(texts, small, F.collect_list(F.struct(*named)), key).sortWithinPartitions(
        "host", F.col("names").isNull(), key)
    hit = StructType.fromDDL("pos int, nlen int")
    for name in named:
        hit.add(dictionary.schema[name].name, dictionary.schema[name].dataType)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in texts.schema)
    found = dealt.mapInArrow(_searcher(text, texts.columns), f"{schema}, hits array<{hit.simpleString()}>")
    if large is None:
        return found
    joined = _join_names(texts.join(F.broadcast(large), "host", "left_semi"),
                         dictionary.join(F.broadcast(large), "host", "left_semi"), text, key, key_sample)
    more = joined.groupBy(key).agg(F.collect_list(F.struct(
        F.col("pos").cast("int").alias("pos"), F.col("nlen").cast("int").alias("nlen"), *named)).alias("_more"))
    return found.join(more, key, "left").withColumn("hits", F.coalesce("_more", "hits")).drop("_more")


def find_names(texts: DataFrame, dictionary: DataFrame, text: str = "line",
               key: str = "line_id", broadcast_max_rows: int = AUTOMATON_MAX_NAMES,
               key_sample: float = KEY_SAMPLE) -> DataFrame:
    """The hits of :func:`with_names` as rows: ``key, pos, nlen`` and the dictionary's columns but the host.

    Hosts with more than ``broadcast_max_rows`` names are searched by a join.
    """
    return with_names(texts, dictionary, text, key, broadcast_max_rows, key_sample).select(key, F.inline("hits"))


def _prepared(names: str) -> tuple[list[tuple], object]:
    """``ordinal, name, pseudonym, since`` of the names in a JSON text, and an automaton if they are many."""
    import ahocorasick

    known = {name["user_name"]: (name.get("ordinal"), name["user_name"], name["pseudonym"], name.get("since"))
             for name in json.loads(names)}
    if len(known) <= FEW_NAMES:
        return list(known.values()), None
    automaton = ahocorasick.Automaton()
    for name, entry in known.items():
        automaton.add_word(name, entry)
    automaton.make_automaton()
    return [], automaton


def _longest_names(lines: list[str | None], names: list[tuple], automaton, until: list | None) -> list[str | None]:
    """The lines of a host with the longest name at each position replaced, from left to right.

    All lines are searched as one text, and names that reach from one line into the next do not count.
    Of names that carry the time since when they are known, those known ``until`` then count.
    """
    out, lines = list(lines), [line or "" for line in lines]
    text, ends = "".join(lines), list(accumulate(map(len, lines)))
    hits = [] if automaton is None else [(last + 1 - len(name), -len(name), pseudonym, since)
                                         for last, (_, name, pseudonym, since) in automaton.iter(text)]
    for _, name, pseudonym, since in names:
        at = text.find(name)
        while at >= 0:
            hits.append((at, -len(name), pseudonym, since))
            at = text.find(name, at + 1)
    # In the order of their places, and the longest first of those that start at one place.
    hits.sort()
    row, line_end, at, parts = 0, 0, 0, []
    for start, size, pseudonym, since in hits:
        if start < at:
            continue
        if start >= line_end:
            if parts:
                out[row], parts = "".join(parts) + text[at:line_end], []
            row = bisect_right(ends, start, row)
            line_end = ends[row]
            at = line_end - len(lines[row])
        if start - size <= line_end and (since is None or since <= until[row]):
            parts += text[at:start], pseudonym
            at = start - size
    if parts:
        out[row] = "".join(parts) + text[at:line_end]
    return out


def _first_names(lines: list[str | None], names: list[tuple], automaton, until: list | None) -> list[str | None]:
    """The lines of a host after the original rule's step, and after a second one if they then contain 'su:'."""
    out = []
    for line in lines:
        for step in range(2):
            if line and (step == 0 or "su:" in line):
                found = ([entry for entry in names if entry[1] in line] if automaton is None
                         else [entry for _, entry in automaton.iter(line)])
                if found:
                    _, name, pseudonym, _ = min(found)
                    line = line.replace(name, pseudonym)
        out.append(line)
    return out


def _values(column: pa.Array) -> list:
    """The values of a column, several times faster than by ``to_pylist`` if none is null."""
    # Numbers with nulls among them would become floats.
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


def _rewriter(rule: Callable, text: str, key: str, until: str | None, columns: list[str]):
    """A function for ``mapInArrow`` that rewrites texts, which follow the names of their host, given as JSON.

    Texts with the key of the text before them are copies and are dropped.
    """
    def changes(column: pa.Array) -> np.ndarray:
        """Whether each value but the first differs from the one before; nulls differ from everything."""
        return pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The names of hosts, with their place. Texts of the last place's hosts may go on in the next batch.
        known, names, last, given = None, None, None, {}
        for batch in batches:
            named = batch.filter(batch.column("names").is_valid())
            given.update(zip(_values(named.column("host")),
                             zip(_values(named.column("place")), named.column("names"))))
            texts = batch.select(columns).filter(batch.column("names").is_null())
            if len(texts):
                keys = texts.column(key)
                first, last = last, keys[-1].as_py()
                kept = np.append(keys[0].as_py() is None or keys[0].as_py() != first, changes(keys))
                texts = texts if kept.all() else texts.filter(pa.array(kept))
            if len(texts):
                lines, hosts = _values(texts.column(text)), texts.column("host")
                times = _values(texts.column(until)) if until else None
                starts = [0, *(np.flatnonzero(changes(hosts)) + 1).tolist()]
                for start, end, host in zip(starts, [*starts[1:], len(lines)], _values(hosts.take(pa.array(starts)))):
                    if host != known:
                        known, names = host, _prepared(given[host][1].as_py()) if host in given else None
                    if names is not None:
                        lines[start:end] = rule(lines[start:end], *names, times and times[start:end])
                texts = texts.set_column(columns.index(text), text, pa.array(lines, texts.schema.field(text).type))
            if given:
                reached = max(place for place, _ in given.values())
                given = {host: entry for host, entry in given.items() if entry[0] == reached}
            yield texts

    return run


def _without_large(texts: DataFrame, dictionary: DataFrame,
                   max_names: int) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """``texts`` and ``dictionary`` without the hosts of more than ``max_names`` names, and these hosts if any."""
    large = dictionary.groupBy("host").count().where(F.col("count") > max_names).select("host")
    if large.isEmpty():
        return texts, dictionary, None
    return (texts.join(F.broadcast(large), "host", "left_anti"),
            dictionary.join(F.broadcast(large), "host", "left_anti"), large)


def _dealt(texts: DataFrame, dictionary: DataFrame, names_of_host: Column, key: str) -> DataFrame:
    """Texts and the ``names`` of their host, dealt over tasks by host and key, in no order."""
    names = dictionary.groupBy("host").agg(names_of_host.alias("names"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    lines = texts.withColumn("part", F.pmod(F.xxhash64(key), F.lit(HOST_PARTS)).cast("int"))
    both = lines.unionByName(names.withColumn("part", parts), allowMissingColumns=True)
    return both.repartition("host", "part").drop("part")


def _rewritten(texts: DataFrame, dictionary: DataFrame, text: str, key: str, rule: Callable,
               by_hits: Callable[[DataFrame], DataFrame], until: str | None = None) -> DataFrame:
    """``texts`` rewritten by ``rule`` in the tasks that hold their host's names, one row per key.

    ``by_hits`` does the same with the result of :func:`with_names`, for hosts with very many names.
    """
    dictionary = dictionary.where("host IS NOT NULL AND user_name <> ''")
    some, names, large = _without_large(texts, dictionary, AUTOMATON_MAX_NAMES)
    named = [name for name in ("user_name", "pseudonym", "ordinal", *(["since"] if until else []))
             if name in dictionary.columns]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in texts.schema)
    # Spark sizes up every column for every row that it hands to Python, which takes long for nested ones.
    dealt = _dealt(some.select(*texts.columns), names, F.to_json(F.collect_list(F.struct(*named))), key)
    # One number, a hash of the host above one of the key, settles nearly every comparison of two rows. Names
    # have 0 below, so they stand before the texts of their host and of any other host with that hash.
    below = F.when(F.col("names").isNull(), F.shiftrightunsigned(F.xxhash64(key), 33) + 1).otherwise(0)
    out = (dealt.withColumn("place", F.shiftleft(F.hash("host").cast("bigint"), 32) + below)
           .sortWithinPartitions("place", "host", key)
           .mapInArrow(_rewriter(rule, text, key, until, texts.columns), schema))
    if large is None:
        return out
    others = texts.join(F.broadcast(large), "host", "left_semi").select(*texts.columns).dropDuplicates([key])
    return out.unionByName(by_hits(with_names(others, dictionary, text, key)).select(*texts.columns))


def _replace_longest(text: Column, hits: Column) -> Column:
    """Rewrite ``text`` left to right, replacing at each position the longest hit starting there.

    Sorting the hits by ``pos, neg_len, nlen, pseudonym`` puts them in
    position order with the longest first at a tie. A fold keeps a hit only if it starts after
    the end of the previous kept hit, and a second fold assembles the output text.
    """
    ordered = F.sort_array(F.transform(hits, lambda hit: F.struct(
        hit["pos"].alias("pos"), (-hit["nlen"]).alias("neg_len"), hit["nlen"].alias("nlen"),
        hit["pseudonym"].alias("pseudonym"))))
    init = F.struct(F.lit(1).alias("next"),
                    F.array().cast("array<struct<pos:int,neg_len:int,nlen:int,pseudonym:string>>")
                    .alias("kept"))
    kept = F.aggregate(ordered, init, lambda acc, h: F.when(
        h["pos"] >= acc["next"],
        F.struct((h["pos"] + h["nlen"]).alias("next"),
                 F.array_append(acc["kept"], h).alias("kept"))).otherwise(acc))["kept"]
    start = F.struct(F.lit(1).alias("cur"), F.lit("").alias("out"))
    built = F.aggregate(kept, start, lambda acc, h: F.struct(
        (h["pos"] + h["nlen"]).alias("cur"),
        F.concat(acc["out"], F.substring(text, acc["cur"], h["pos"] - acc["cur"]),
                 h["pseudonym"]).alias("out")))
    return F.concat(built["out"], F.substring(text, built["cur"], F.length(text) + 1))


def anonymize_longest(texts: DataFrame, dictionary: DataFrame, text: str = "line", key: str = "line_id",
                      condition: Callable[[Column], Column] | None = None, until: str | None = None) -> DataFrame:
    """Rewrite every text in one left-to-right pass, longest known name first at each position.

    Texts without a known name pass through unchanged; every ``key`` gives one output row, and rows that
    share one are copies. With ``until``, a column of ``texts``, only names whose ``since`` is not after it
    are known to a text. Any other ``condition`` gets a hit of :func:`with_names` and tells the same.
    """
    def by_hits(found: DataFrame) -> DataFrame:
        if until is not None:
            found = found.withColumn("hits", F.filter("hits", lambda hit: hit["since"] <= F.col(until)))
        if condition is not None:
            found = found.withColumn("hits", F.filter("hits", condition))
        rewritten = F.when(F.size("hits") > 0, _replace_longest(F.col(text), F.col("hits"))).otherwise(F.col(text))
        return found.withColumn(text, rewritten).drop("hits")

    if condition is not None:
        return by_hits(with_names(texts.dropDuplicates([key]), dictionary, text, key))
    return _rewritten(texts, dictionary, text, key, _longest_names, by_hits, until)


def _replace_first(text: str) -> Column:
    """``text`` with every occurrence of the lowest-ordinal name among its ``hits`` replaced."""
    first = F.array_min(F.transform("hits", lambda hit: F.struct(
        hit["ordinal"].alias("ordinal"), hit["user_name"].alias("name"), hit["pseudonym"].alias("new"))))
    return F.coalesce(F.replace(F.col(text), first["name"], first["new"]), F.col(text))


def _distinct_names(hits: str) -> Column:
    return F.array_distinct(F.transform(hits, lambda hit: hit["user_name"]))


def anonymize_first_match(texts: DataFrame, dictionary: DataFrame, text: str = "line",
                          key: str = "line_id", keep_names: bool = False) -> DataFrame:
    """The original rule: replace only the lowest-ordinal name found, again if 'su:' remains.

    Names other than the chosen one stay in clear text (they leak), and a name that is a prefix
    of a longer one cuts that longer name apart. Kept for comparison with the default rule.
    With ``keep_names`` the column ``names_before`` lists the known names of the original text.
    """
    def by_hits(found: DataFrame) -> DataFrame:
        kept = [_distinct_names("hits").alias("names_before")] if keep_names else []
        others = [name for name in texts.columns if name != text]
        once = found.select(*others, *kept, _replace_first(text).alias(text))
        again = with_names(once.withColumn("_again", F.when(F.col(text).contains("su:"), F.col(text))),
                           dictionary, "_again", key)
        return again.withColumn(text, F.coalesce(_replace_first("_again"), F.col(text))).select(
            *texts.columns, *(["names_before"] if keep_names else []))

    if keep_names:
        return by_hits(with_names(texts.dropDuplicates([key]), dictionary, text, key))
    return _rewritten(texts, dictionary, text, key, _first_names, by_hits)


def marked_pseudonyms(dictionary: DataFrame) -> DataFrame:
    """The dictionary with each pseudonym between two control characters."""
    return dictionary.withColumn("pseudonym", F.concat(F.lit("\u0001"), "pseudonym", F.lit("\u0002")))


def leaked_names(original: DataFrame, rewritten: DataFrame, dictionary: DataFrame,
                 text: str = "line", key: str = "line_id") -> DataFrame:
    """``key, host, leaked``: known names of a line still readable after its rewrite.

    A name leaks when it occurred in the original text and still occurs in the rewritten text
    outside the pseudonyms that the rewrite put in. ``rewritten`` must come from a dictionary
    with :func:`marked_pseudonyms`, so that these can be told from the same text in the original.
    If it has ``names_before``, the original texts are not searched again.

    A rewrite step replaces every occurrence of its chosen name, so a line can only leak a name
    if its original text held at least two different names; only those lines are searched again.
    """
    if "names_before" not in rewritten.columns:
        before = with_names(original, dictionary, text, key).select(key, _distinct_names("hits").alias("names_before"))
        rewritten = rewritten.join(before, key)
    masked = rewritten.where(F.size("names_before") >= 2).select(
        key, "host", "names_before", F.regexp_replace(F.col(text), MARKED, "\u0000").alias(text))
    leaked = F.sort_array(F.array_intersect("names_before", _distinct_names("hits")))
    return with_names(masked, dictionary, text, key).select(key, "host", leaked.alias("leaked")).where(
        F.size("leaked") > 0)


def anonymize_logs(texts: DataFrame, dictionary: DataFrame, mode: str = "all",
                   text: str = "line", key: str = "line_id") -> DataFrame:
    """Rewrite ``texts`` with the per-host ``dictionary``; one output row per input row.

    ``mode='all'`` replaces every known name, longest first at each position. ``mode=
    'first_match'`` applies the original rule (only the lowest-ordinal name found, a second step
    on lines containing 'su:'), which leaves other names readable. Both know only the names in
    the dictionary and match them as case-sensitive substrings, even inside words.
    """
    if mode == "all":
        return anonymize_longest(texts, dictionary, text, key)
    if mode == "first_match":
        return anonymize_first_match(texts, dictionary, text, key)
    raise ValueError(f"unknown mode {mode!r}")
