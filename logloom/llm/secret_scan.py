"""Secrets in texts: known forms, and strings that look random.

Three patterns find credentials by their form. Besides, every long run of characters of an encoding
(hexadecimal, base32, base64) is put through a battery of randomness tests: equal frequencies of
the alphabet's characters (chi-squared), the number of runs in its lower and upper half, and the
correlation of neighbouring characters. Within each class of lengths the false-discovery rate over
the whole corpus decides which strings are not random; the others are secrets.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
ENCODED = "[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Matches of a text that are handled together.
BLOCK = 128
#: Share of random strings among those that are dismissed as not random, at most.
FALSE_DISCOVERY_RATE = 0.01
DIGITS = "0123456789"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
             ("^[A-Z2-7]+$", CAPITALS + "234567"),
             (".", CAPITALS + CAPITALS.lower() + DIGITS + "+/"))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda sum_, value: sum_ + value)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(found: Column, gaps: Column, kind: str) -> Column:
    """Spans ``start, rank, kind, end, text`` of matches, from the texts of and between them.

    A position is that of the match's block plus what lies before it in the block, so a text with very
    many matches costs little more for each.
    """
    def spans(lengths: Column, before: Column) -> Column:
        def place(match: Column, number: Column) -> Column:
            block = F.floor(number / BLOCK).cast("int")
            end = (F.get(before, block) + F.aggregate(
                F.slice(lengths, block * BLOCK + 1, number - block * BLOCK + 1), F.lit(0), lambda sum_, x: sum_ + x))
            return F.struct((end - F.char_length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                            F.lit(kind).alias("kind"), end.alias("end"), match.alias("text"))

        return F.transform(found, place)

    lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                         lambda gap, match: F.char_length(gap) + F.char_length(match))
    return F.when(F.size(found) > 0, bound(lengths, lambda lengths: bound(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int")), lambda block: F.aggregate(
            F.slice(lengths, F.lit(1), block * BLOCK), F.lit(0), lambda sum_, x: sum_ + x)),
        lambda before: spans(lengths, before))))


def outside(spans: Column, others: Column) -> Column:
    """The ``spans`` that none of ``others``, which are in order, overlaps.

    Each is compared with blocks of the others first, and with single ones in the blocks it meets only.
    """
    def meets(span: Column, other: Column) -> Column:
        return (other["start"] < span["end"]) & (span["start"] < other["end"])

    blocks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(others), F.lit(1)), F.lit(BLOCK)),
        lambda first: bound(F.slice(others, first, F.lit(BLOCK)), lambda part: F.struct(
            F.array_min(part["start"]).alias("start"), F.array_max(part["end"]).alias("end"), part.alias("part"))))
    return bound(blocks, lambda blocks: F.filter(spans, lambda span: ~F.exists(
        blocks, lambda block: F.coalesce(meets(span, block), F.lit(False)) & F.exists(
            block["part"], lambda other: meets(span, other)))))


def with_matches(docs: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add ``found_<kind>`` and ``gaps_<kind>``: the matches of each pattern, and what parts them."""
    docs = docs.withColumns({f"found_{kind}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                             for kind, pattern in patterns.items()})
    return docs.withColumns({
        f"gaps_{kind}": F.when(F.size(f"found_{kind}") > 0, F.split(text, pattern, -1))
        for kind, pattern in patterns.items()})


def normal_tail(z: Column) -> Column:
    """Probability of exceeding ``z``, by the logistic approximation of the normal distribution."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def is_mixed(token: Column) -> Column:
    """Whether a token has a letter and a digit; others are words and numbers."""
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def randomness(token: Column) -> Column:
    """How likely a random string of the token's encoding is to look as irregular, from 0 to 1.

    Null for a token without both a letter and a digit: it is a word or a number.
    """
    def tests(text: Column, size: Column, places: Column, n: Column, mean: Column) -> Column:
        same = total(F.transform(F.array_distinct(F.split(text, "")), lambda letter: F.pow(
            n - F.char_length(F.replace(text, letter, F.lit(""))), F.lit(2.0))))
        spread = (size / n * same - n) / (size - 1)
        chi_squared = normal_tail((F.cbrt(F.greatest(spread, F.lit(0.0))) - (1 - 2 / (9 * (size - 1))))
                                  / F.sqrt(2 / (9 * (size - 1))))

        following = F.slice(places, F.lit(2), F.size(places))
        upper = total(F.transform(places, lambda place: F.when(place >= size / 2, 1.0).otherwise(0.0)))
        steps = F.zip_with(following, places, lambda one, other: F.when(
            (one >= size / 2) != (other >= size / 2), 1.0).otherwise(0.0))
        expected = 2 * upper * (n - upper) / n
        runs = bound(expected, lambda expected: 2 * normal_tail(F.abs(total(steps) - expected) / F.sqrt(
            F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))))

        products = F.zip_with(following, places, lambda one, other:
                              F.coalesce((one - mean) * (other - mean), F.lit(0.0)))
        squares = total(F.transform(places, lambda place: (place - mean) * (place - mean)))
        serial = 2 * normal_tail(F.abs(total(products) / F.greatest(squares, F.lit(0.01)) + 1 / n) * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(chi_squared, runs, serial))

    alphabet = F.coalesce(*(F.when(token.rlike(form), letters) for form, letters in ALPHABETS))
    given = F.struct(F.translate(token, "-_", "+/").alias("text"), alphabet.alias("alphabet"))
    result = bound(given, lambda given: bound(
        F.transform(F.split(given["text"], ""), lambda letter: F.instr(given["alphabet"], letter) - F.lit(1.0)),
        lambda places: bound(
            F.struct(F.char_length(given["alphabet"]).cast("double").alias("size"),
                     F.size(places).cast("double").alias("n"), (total(places) / F.size(places)).alias("mean")),
            lambda sums: tests(given["text"], sums["size"], places, sums["n"], sums["mean"]))))
    return F.when(is_mixed(token), result)


def length_class(token: Column) -> Column:
    """Tokens are compared with tokens of at most about half their length more."""
    return F.least(F.floor(2 * F.log2(F.char_length(token).cast("double"))), F.lit(20))


def irregular_below(docs: DataFrame, text: str = "text") -> dict[int, float]:
    """For each length class, the probability up to which a token counts as not random.

    Benjamini and Hochberg's rule over all tokens of the corpus, on counts per hundredth of a
    power of ten: a few thousand sums, whatever the number of tokens.
    """
    token = F.col("token")
    tokens = docs.select(F.explode(F.regexp_extract_all(text, F.lit(ENCODED), F.lit(0)))
                         .alias("token"))
    counts = (tokens.where(is_mixed(token))
              .select(length_class(token).alias("class"),
                      F.ceil(100 * F.log10(randomness(token) + 1e-12)).alias("power"))
              .groupBy("class", "power").agg(F.count("*").alias("n")))
    by_class = Window.partitionBy("class")
    below = F.sum("n").over(by_class.orderBy("power"))
    limit = F.pow(F.lit(10.0), F.col("power") / 100)
    rows = (counts.withColumns({"below": below, "all": F.sum("n").over(by_class), "limit": limit})
            .where(F.col("limit") * F.col("all") <= FALSE_DISCOVERY_RATE * F.col("below"))
            .groupBy("class").agg(F.max("limit").alias("limit")).collect())
    return {row["class"]: row["limit"] for row in rows}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``docs`` (with ``text``): the secrets, by position.

    A span has ``start, rank, kind, end, text``; positions count code points and ``end`` is
    exclusive. ``base_spans`` holds those of a known form, ``spans`` also strings that look random
    and lie outside them. A null text has none. Other columns stay as they are.
    """
    kept = [column for column in docs.columns if column not in ("base_spans", "spans")]
    row = F.struct(*(F.col(f"`{column}`") for column in kept)).alias("row")
    limits = irregular_below(docs)
    found = with_matches(docs.select(row, F.coalesce("text", F.lit("")).alias("whole")), "whole",
                         {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": ENCODED})
    found = found.withColumn("values", F.when(
        F.size("found_assign") > 0, F.regexp_extract_all("whole", F.lit(ASSIGN), F.lit(2))))
    spans = {kind: F.coalesce(located(F.col(f"found_{kind}"), F.col(f"gaps_{kind}"), kind), F.array())
             for kind in KINDS}
    long_values = F.filter(spans["assign"], lambda span: F.char_length(span["text"]) > 0)
    keyed = F.filter(F.arrays_zip(long_values.alias("span"), F.col("values").alias("value")),
                     lambda pair: F.char_length(pair["value"]) >= 12)
    base = F.array_sort(F.concat(F.transform(F.coalesce(keyed, F.array()), lambda pair: pair["span"]),
                                 spans["access"], spans["hex"]))

    def looks_random(span: Column) -> Column:
        least = F.lit(0.0)
        for number, limit in limits.items():
            least = F.when(length_class(span["text"]) == number, limit).otherwise(least)
        return F.coalesce(randomness(span["text"]) > least, F.lit(False))

    return (found.withColumn("base_spans", base)
            .withColumn("spans", F.array_sort(F.concat("base_spans", F.filter(
                outside(spans["random"], F.col("base_spans")), looks_random))))
            .select("row.*", "base_spans", "spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts stay as they are."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        out = F.concat(state["out"], F.substring(text, state["place"] + 1,
                                                 span["start"] - state["place"]), F.lit(mark))
        return F.when(span["start"] >= state["place"], F.struct(
            span["end"].alias("place"), out.alias("out"))).otherwise(F.struct(
                F.greatest(span["end"], state["place"]).alias("place"), state["out"].alias("out")))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["place"] + 1, F.char_length(text)))

    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(text)
    return find_secrets(docs).withColumn("text", clean).select(*(f"`{name}`" for name in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those, and all spans as text."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
