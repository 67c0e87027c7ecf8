"""Licence names and notices against a plain search."""

import random
import re

import pytest

from logloom.llm.licenses import CONTAINMENT, NOTICES, PHRASES, find_licenses, notice_words

MIT = NOTICES[0][1]


def plain_licenses(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(start, label) for phrase, label in PHRASES.items() for start in range(len(words))
              if words[start:start + len(phrase.split())] == phrase.split()]
    labels, best = {label for _, label in places}, 0.0
    for label, notice in NOTICES:
        wanted, length = set(notice_words(notice)), len(notice_words(notice))
        share = max((len(wanted & set(words[start:start + 2 * length])) / len(wanted)
                     for start in range(0, len(words), length)), default=0)
        if share >= CONTAINMENT:
            labels.add(label)
            best = max(best, share)
    starts = [start for start, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            sorted({label for _, label in places}), sorted(labels), 1.0 if places else pytest.approx(best))


@pytest.fixture(scope="module")
def license_texts(texts):
    rng = random.Random(5)
    filler = "ka lo mi the of to in this software you may under copy license".split()
    made = list(texts)
    for _, notice in NOTICES:
        for share in (0.0, 0.1, 0.2, 0.3, 0.5):
            kept = " ".join(word for word in notice.split() if rng.random() >= share)
            start = " ".join(rng.choice(filler) for _ in range(rng.randrange(90)))
            made.append(f"{start}\n{kept.upper() if share == 0.1 else kept} {start}")
    return made + ["MIT License", "mit-license mit license", "The MIT\n\nLicense; Apache license, MIT_License.",
                   "GNU General Public License General Public License", "permit license", "éMIT license", "mİt license",
                   " ".join(filler * 40), MIT[:len(MIT) // 2] + " x" * 200 + MIT[len(MIT) // 2:]]


def test_licenses_equal_plain_search(spark, license_texts):
    docs = spark.createDataFrame([(i, text, "old", 7) for i, text in enumerate(license_texts)],
                                 "doc_id long, text string, labels string, list int")
    found = find_licenses(docs)
    assert found.columns[:3] == ["doc_id", "text", "list"]
    for row in found.collect():
        assert (row.n_words, row.n_named, row.first_word, row.last_word, row.named, row.labels,
                row.score) == plain_licenses(license_texts[row.doc_id]), license_texts[row.doc_id]
        assert row.list == 7


def test_no_documents(spark, docs):
    assert find_licenses(docs.limit(0)).count() == 0
