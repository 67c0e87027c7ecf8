"""The randomness tests of the secret scan against plain Python, and long inputs. Strings are made up."""

import math
import random

from pyspark.sql import functions as F

from logloom.llm.secret_scan import ALPHABETS, find_secrets, randomness


def tail(z):
    z = max(-8.0, min(8.0, z))
    return 1 / (1 + math.exp(1.5976 * z + 0.07056 * z ** 3))


def plain_randomness(token):
    """Chi-squared of the letters' counts, runs above and below the middle, and serial correlation."""
    text = token.translate(str.maketrans("-_", "+/"))
    alphabet = next(letters for form, letters in zip((set("0123456789abcdef"), set("0123456789ABCDEF"),
                                                      set("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), None),
                                                     (letters for _, letters in ALPHABETS))
                    if form is None or set(token) <= form)
    places, n, size = [alphabet.index(letter) for letter in text], len(text), len(alphabet)
    spread = (size / n * sum(text.count(letter) ** 2 for letter in set(text)) - n) / (size - 1)
    variance = 2 / (9 * (size - 1))
    chi_squared = tail((max(spread, 0) ** (1 / 3) - 1 + variance) / math.sqrt(variance))
    high = [place >= size / 2 for place in places]
    expected = 2 * sum(high) * (n - sum(high)) / n
    changes = sum(one != other for one, other in zip(high, high[1:]))
    runs = 2 * tail(abs(changes - expected) / math.sqrt(max(expected * (expected - 1) / (n - 1), 0.01)))
    mean = sum(places) / n
    products = sum((one - mean) * (other - mean) for one, other in zip(places, places[1:]))
    squares = sum((place - mean) ** 2 for place in places)
    serial = 2 * tail(abs(products / max(squares, 0.01) + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(chi_squared, runs, serial))


def test_statistics_equal_plain_ones(spark):
    rng = random.Random(6)
    tokens = ["".join(rng.choices(letters, k=rng.randrange(20, 70))) + "7A"[:2 if "A" in letters else 1]
              for _, letters in ALPHABETS for _ in range(10)] + ["a1" * 15, "b" * 30 + "2", "x-_/+" * 8 + "9"]
    tokens = [token for token in tokens if any(c.isdigit() for c in token) and any(c.isalpha() for c in token)]
    rows = spark.createDataFrame([(token,) for token in tokens], "token string").select(
        "token", randomness(F.col("token")).alias("found")).collect()
    assert len(rows) > 30
    for row in rows:
        assert math.isclose(row.found, plain_randomness(row.token), rel_tol=1e-9, abs_tol=1e-12)


def test_long_strings_and_many_matches(spark):
    rng = random.Random(8)
    long = "".join(rng.choices(ALPHABETS[-1][1], k=50_000))
    digests = [f"{rng.getrandbits(128):032x}" for _ in range(2000)]
    rows = spark.createDataFrame([(1, f"é {long} "), (2, "é " + " ".join(digests))], "doc_id long, text string")
    one, many = find_secrets(rows).orderBy("doc_id").collect()
    assert [(span.kind, span.start, span.end) for span in one.spans if span.kind == "random"] == [("random", 2, 50_002)]
    assert [(span.start, span.end) for span in many.spans] == [(2 + 33 * i, 34 + 33 * i) for i in range(2000)]
