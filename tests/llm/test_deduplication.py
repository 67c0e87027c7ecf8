"""Near-duplicates, repeated passages and near vectors against brute force on small inputs."""

import re
from collections import Counter

import numpy as np

from logloom.llm import near_vectors
from logloom.llm.near_duplicates import near_duplicates
from logloom.llm.near_vectors import near_duplicate_vectors
from logloom.llm.repeated_passages import remove_repeated


def groups_of(items, linked):
    root = {item: item for item in items}

    def find(item):
        while root[item] != item:
            item = root[item]
        return item

    for one in items:
        for other in items:
            if one < other and linked(one, other):
                low, high = sorted((find(one), find(other)))
                root[high] = low
    return {item: find(item) for item in items}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    for size in (2, 5):
        sets = [shingles(text, size) for text in texts]
        expected = groups_of(range(len(texts)), lambda a, b: sets[a] and
                             len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
        for row in near_duplicates(docs, size).collect():
            assert row.n_shingles == len(sets[row.doc_id])
            assert row.component_id == expected[row.doc_id]
            assert row.kept == (row.component_id == row.doc_id)


def test_crowds_around_the_threshold_lose_no_link(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for i in range(500):
        words = list(base)
        for place in rng.choice(80, size=rng.integers(3, 8), replace=False):
            words[place] = f"x{i}-{place}"
        texts.append(" ".join(words))
    sets = [shingles(text, 2) for text in texts]
    expected = groups_of(range(500), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    assert {row.doc_id: row.component_id for row in found.collect()} == expected
    assert 1 < len(set(expected.values())) < 500


def test_a_low_estimate_does_not_hide_a_link(spark):
    # 80 of 100 words are shared; the signatures of these two pairs suggest less than 60.
    for number in (6655, 7772):
        texts = [" ".join(f"w{number}-{i}" for i in range(first, first + 90)) for first in (0, 10)]
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert [row.component_id for row in near_duplicates(frame, 1).collect()] == [0, 0]


def test_near_duplicates_of_nothing_and_without_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "alone here"), (4, None)], schema)).collect()
    assert len(rows) == 2 and all(row.kept for row in rows)


def test_repeated_windows_are_cut(docs, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(text[i:i + 35]) for text in words for i in range(len(text) - 34))
    rows = remove_repeated(docs).collect()
    assert len(rows) == len(texts) and rows[0].spans == "extra"
    for row in rows:
        own = words[row.doc_id]
        gone = {i + j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == " ".join(word for i, word in enumerate(own) if i not in gone)


def test_a_passage_repeated_in_one_text_is_cut(spark):
    text = " ".join(f"w{i % 50}" for i in range(100))
    [row] = remove_repeated(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.n_removed == 100 and row.kept == ""


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.03).tolist() for i in range(90)]
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors)]
    rows += [(90, vectors[0], 0), (91, vectors[0], None), (92, None, 0), (93, [0.0] * 16, 0),
             (94, [float("nan")] * 16, 0), (95, [None] + vectors[0][1:], 0), (96, [1.0, 2.0], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:91]}

    def linked(a, b):
        return a in unit and b in unit and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98

    expected = groups_of(range(len(rows)), linked)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for row in near_duplicate_vectors(frame).collect():
        links = sum(linked(*sorted((row.vec_id, other))) for other in range(len(rows)) if other != row.vec_id)
        assert (row.n_links, row.component_id) == (links, expected[row.vec_id])


def in_plane(degrees, rng):
    angle = np.radians(degrees)
    return [float(np.cos(angle)), float(np.sin(angle)), *(rng.normal(size=14) * 0.001).tolist()]


def test_dense_groups_joined_by_one_link_are_one(spark):
    rng = np.random.default_rng(8)
    degrees = [0] * 30 + [0.4] + [0] * 30 + [12] * 30 + [11.6] + [12] * 30
    frame = spark.createDataFrame([(i, in_plane(angle, rng), 1) for i, angle in enumerate(degrees)],
                                  "vec_id long, embedding array<double>, label int")
    for row in near_duplicate_vectors(frame).collect():
        assert (row.component_id, row.n_links) == (0, 61 if row.vec_id in (30, 91) else 60)


def test_full_lists_hide_no_link_between_groups(spark):
    rng = np.random.default_rng(8)
    units = [np.array(in_plane(angle, rng)) for angle in [0] * 60 + [0.4, 11.6] + [12] * 60 + [90] * 20]
    vectors = spark.createDataFrame(
        [(i, "1", (unit / np.linalg.norm(unit)).tobytes(), 1) for i, unit in enumerate(units)],
        "id long, label string, unit binary, copies long")
    links = [(0, i) for i in range(1, 61)] + [(61, i) for i in range(62, 122)] + [(122, i) for i in range(123, 142)]
    groups = near_vectors._complete_groups(vectors, spark.createDataFrame(links, "a long, b long"), 0.98)
    assert {row.id: row.component_id for row in groups.collect()} == {i: 0 if i < 122 else 122 for i in range(142)}


def test_rare_pairs_beside_a_large_group_are_audited(spark, monkeypatch):
    rng = np.random.default_rng(9)
    vectors = [in_plane(0, rng) for _ in range(150)] + rng.normal(size=(900, 16)).tolist()
    vectors += [vector[:-1] + [vector[-1] + 0.01] for vector in vectors[150:155]]
    frame = spark.createDataFrame([(i, vector, 1) for i, vector in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    descend = near_vectors._descend
    monkeypatch.setattr(near_vectors, "_descend", lambda *given: descend(*given).where("a < 150 AND b < 150"))
    found = {row.vec_id: row.component_id for row in near_duplicate_vectors(frame).collect()}
    assert [found[1050 + i] for i in range(5)] == [150 + i for i in range(5)]
