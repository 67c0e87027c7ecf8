"""Small corpora with odd rows: nulls, blanks, copies, very long texts and clashing column names."""

import random

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ve", "su") for b in ("ra", "ne", "ti") for c in ("s", "n", "")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(7)
    shared = sentence(rng, 60)
    base = sentence(rng, 120).split()
    near = [" ".join(base[:i] + ["edited"] + base[i + 1:]) for i in (3, 50, 90)]
    return [sentence(rng, 80), shared + " end", "start " + shared, " ".join(base), *near, *near,
            None, "", " \n\t ", "one", "zoë\r\n日本語  wide   spaces \n x", "a" * 3000,
            "<|endoftext|> is text here", sentence(rng, 6000), "12 34 !!", "x y x y x y"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, "extra", i, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, spans string, component_id long, score double").repartition(3)
