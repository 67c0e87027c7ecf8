"""Language identification by cross-parsing.

The labelled words of each language are indexed in a suffix automaton. A text is cut into the
longest phrases that occur in a language's words; in its own language these are long and few. The
language with the fewest phrases, in bits per letter, wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents per language that the automata are built from.
SAMPLE_DOCUMENTS = 60
CACHE_WORDS = 400_000
#: Bits that one language's count takes in the packed sum of a text.
FIELD = 40
LETTERS = re.compile(r"[^\W\d_]+")


def automaton(words: list[str]) -> dict[tuple[int, str], int]:
    """Transitions of a suffix automaton: from state 0 it reads exactly the words' substrings."""
    moves: list[dict[str, int]] = [{}]
    link, length = [-1], [0]
    for word in words:
        last = 0
        for letter in word:
            if letter in moves[last] and length[moves[last][letter]] == length[last] + 1:
                last = moves[last][letter]
                continue
            fresh = None if letter in moves[last] else len(moves)
            if fresh is not None:
                moves.append({})
                length.append(length[last] + 1)
                link.append(0)
            state = last
            while state >= 0 and letter not in moves[state]:
                moves[state][letter] = fresh
                state = link[state]
            if state >= 0:
                target = moves[state][letter]
                if length[target] > length[state] + 1:
                    clone = len(moves)
                    moves.append(dict(moves[target]))
                    length.append(length[state] + 1)
                    link.append(link[target])
                    link[target] = clone
                    while state >= 0 and moves[state].get(letter) == target:
                        moves[state][letter] = clone
                        state = link[state]
                    target = clone
                if fresh is None:
                    last = target
                    continue
                link[fresh] = target
            last = fresh
    return {(state, letter): to for state, found in enumerate(moves) for letter, to in found.items()}


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> dict[str, list[str]]:
    """The distinct words of up to ``sample`` documents of each language.

    ``labelled`` has ``doc_id, text, lang``; rows with a null in any of them are ignored. The
    documents are chosen by a hash of their id.
    """
    usable = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample).select("doc_id"))
    words: dict[str, set[str]] = {}
    for row in usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").collect():
        words.setdefault(row.lang, set()).update(LETTERS.findall(row.text.lower()))
    return {lang: sorted(found) for lang, found in sorted(words.items()) if found}


def identify_languages(docs: DataFrame, languages: dict[str, list[str]]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id, text``).

    ``score`` is how much shorter the winner's parse is than the next language's, from 0 to 1. A
    text that is null or holds no letter is ``und`` with score 0; digits of other forms, such as a
    superscript, are no letters. Languages that tie go by name.
    """
    names = list(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [automaton(words) for words in languages.values()]
        bits = [math.log2(2 + sum(map(len, words))) for words in languages.values()]
        known: dict[str, int] = {}

        def phrases(word: str) -> int:
            """The number of phrases in each language, one bit field for each."""
            packed = 0
            for moves in automata:
                state, count = 0, 1
                for letter in word:
                    state = moves.get((state, letter))
                    if state is None:
                        count += 1
                        state = moves.get((0, letter), 0)
                packed = packed << FIELD | count
            return packed

        def judge(text: str | None) -> tuple[str, float]:
            words = LETTERS.findall((text or "").lower())
            if not names or not any(letter.isalpha() for word in words for letter in word):
                return UNKNOWN, 0.0
            for word in set(words).difference(known):
                known[word] = phrases(word)
            packed, counts = sum(map(known.__getitem__, words)), []
            for size in reversed(bits):
                counts.append((packed & (1 << FIELD) - 1) * size)
                packed >>= FIELD
            ranked = sorted(zip(reversed(counts), names))
            return ranked[0][1], 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0

        for batch in batches:
            for begin in range(0, len(batch), 1000):
                found = [judge(text) for text in batch.column("text").slice(begin, 1000).to_pylist()]
                if len(known) > CACHE_WORDS:
                    known.clear()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, 1000),
                     pa.array([lang for lang, _ in found], pa.string()),
                     pa.array([score for _, score in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    languages = learn_languages(docs.where(~held_out()))
    return (identify_languages(docs, languages)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
