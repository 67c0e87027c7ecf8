"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

import random

from corpus_pipeline import cut_repeated_passages, drop_near_duplicates


def rows(docs):
    return sorted(((row.doc_id, row.text) for row in docs.collect()), key=repr)


def test_one_row_of_each_text_survives_whatever_its_id(spark):
    rng = random.Random(11)
    copied, alone, nameless, other = (
        " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(4))
    docs = spark.createDataFrame(
        [(3, copied, 0), (3, copied, 0), (None, copied, 0), (7, copied + " end", 0), (7, alone, 0),
         (None, nameless, 0), (None, nameless, 0), (3, other, 0)],
        "doc_id long, text string, n_chars long").selectExpr(
            "*", "7 AS row", "8 AS n_words", "9 AS kept", "10 AS key").repartition(3)
    kept = drop_near_duplicates(spark, docs, "")
    expected = sorted([(3, copied), (7, alone), (None, nameless), (3, other)], key=repr)
    assert rows(kept) == expected
    cut = cut_repeated_passages(spark, kept, "")
    assert rows(cut) == expected
    assert cut.columns == docs.columns
    assert {tuple(row)[3:] for row in cut.collect()} == {(7, 8, 9, 10)}
