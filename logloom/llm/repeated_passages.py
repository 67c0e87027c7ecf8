"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Windows with equal words also agree on the phrase
inside them that hashes lowest, so a first count of these few phrases tells which windows can
recur at all, and a second count, of those windows, which do. Overlapping ones make up passages.
The passages of each group of documents are compiled into an Aho-Corasick automaton, and every
document is streamed through its group's automaton, which finds every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.words import Words, slices, split_words
from logloom.sources.tables import read_table

#: Longest pattern, in windows; longer passages become several that overlap.
PATTERN_WINDOWS = 1000


def remove_repeated(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a recurring window covers, wherever it stands.

    Returns the columns of ``docs`` (with ``doc_id`` and ``text``) and ``n_words, n_removed, kept``, the last
    being the remaining words joined by single spaces. Words are split at ASCII white space and
    compared as they are; a null text has none. A window recurs when its words also start
    anywhere else, in the same text or another row, and windows are judged on the texts as given.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    added = ("n_words", "n_removed", "kept")
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in added)).alias("row")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), row)

    phrases = texts.select("key", "row.text").mapInArrow(
        _lowest_phrases(window), "phrase long, key long, n long")
    recurring = phrases.groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1").select("phrase")
    hints = (phrases.join(recurring, "phrase").groupBy("key")
             .agg(F.collect_set("phrase").alias("phrases")))
    windows = texts.join(hints, "key").mapInArrow(
        _windows(window), "words long, key long, start int")
    repeated = windows.groupBy("words").agg(F.count("*").alias("n")).where("n > 1").select("words")
    starts = (windows.join(repeated, "words").groupBy("key")
              .agg(F.sort_array(F.collect_set("start")).alias("starts")))
    # Both joins read whole rows, so that Spark shuffles the texts once and reuses them.
    fields = texts.schema["row"].dataType.simpleString()
    return (texts.join(starts, "key", "left")
            .mapInArrow(_cut(window), f"row {fields}, n_words long, n_removed long, kept string")
            .select("row.*", "n_words", "n_removed", "kept"))


def _window_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of each window, and the hash of its lowest phrase."""
    size = window - window // 2
    windows, begins = words.phrases(window)
    phrases, places = words.phrases(size)
    all_phrases = np.zeros(len(words.hashes), dtype=np.uint64)
    all_phrases[places] = phrases
    lowest = all_phrases[begins]
    for shift in range(1, window - size + 1):
        np.minimum(lowest, all_phrases[begins + shift], out=lowest)
    return windows, begins, lowest


def _lowest_phrases(window: int):
    """A function that lists the lowest phrases of each text's windows.

    ``n`` is 1, or 2 for a phrase that two places of the text have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets)
                _, begins, lowest = _window_phrases(words, window)
                cuts = np.searchsorted(begins, words.first)
                found, owner, times = [np.empty(0, np.uint64)], [], []
                phrases, places = words.phrases(window - window // 2)
                ends = np.searchsorted(places, words.first)
                for i in np.flatnonzero(np.diff(cuts)):
                    own = np.unique(lowest[cuts[i]:cuts[i + 1]])
                    every = np.sort(phrases[ends[i]:ends[i + 1]])
                    found.append(own)
                    times.append(np.minimum(2, np.searchsorted(every, own, side="right")
                                            - np.searchsorted(every, own)))
                    owner.append(np.full(len(own), i + row))
                if owner:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)),
                         batch.column("key").take(pa.array(np.concatenate(owner))),
                         pa.array(np.concatenate(times))], ["phrase", "key", "n"])

    return run


def _windows(window: int):
    """A function that lists the windows whose lowest phrase is among the row's ``phrases``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hints = batch.column("phrases")
            for row, data, offsets in slices(batch.column("row").field("text")):
                words = split_words(data, offsets)
                windows, begins, lowest = _window_phrases(words, window)
                cuts = np.searchsorted(begins, words.first)
                keys, likely, counts = [], [], []
                for i in np.flatnonzero(np.diff(cuts)):
                    known = hints[int(row + i)].values.to_numpy().view(np.uint64)
                    likely.append(np.isin(lowest[cuts[i]:cuts[i + 1]], known))
                    keys.append(row + i)
                    counts.append(likely[-1].sum())
                if keys:
                    chosen = np.flatnonzero(np.concatenate(likely))
                    text = np.searchsorted(words.first, begins[chosen], side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(windows[chosen].view(np.int64)),
                         batch.column("key").take(pa.array(np.repeat(keys, counts))),
                         pa.array((begins[chosen] - words.first[text]).astype(np.int32))],
                        ["words", "key", "start"])

    return run


def _cut(window: int):
    """A function that compiles the passages at ``starts`` and removes all their occurrences."""
    import ahocorasick

    def passages(words: list[str], starts: np.ndarray) -> Iterator[tuple[str, int]]:
        """Runs of overlapping windows as text, every word between line ends, and their lengths."""
        breaks = np.flatnonzero(np.diff(starts) > 1) + 1
        for run in np.split(starts, breaks):
            for begin in range(int(run[0]), int(run[-1]) + 1, PATTERN_WINDOWS):
                end = min(begin + PATTERN_WINDOWS - 1, int(run[-1])) + window
                yield "\n" + "\n".join(words[begin:end]) + "\n", end - begin

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("row").field("text")):
                texts = [data[begin:end].tobytes().split() for begin, end in zip(offsets, offsets[1:])]
                texts = [[word.decode() for word in text] for text in texts]
                automaton = ahocorasick.Automaton()
                for i, text in enumerate(texts):
                    starts = batch.column("starts")[row + i]
                    if starts.is_valid:
                        for passage, length in passages(text, starts.values.to_numpy()):
                            automaton.add_word(passage, length)
                if len(automaton):
                    automaton.make_automaton()
                removed, kept = [], []
                for text in texts:
                    edge = np.zeros(len(text) + 1, dtype=np.int64)
                    if len(automaton) and len(text) >= window:
                        ends = np.cumsum([len(word) + 1 for word in text])
                        for end, length in automaton.iter("\n" + "\n".join(text) + "\n"):
                            last = int(np.searchsorted(ends, end)) + 1
                            edge[last - length] += 1
                            edge[last] -= 1
                    covered = np.cumsum(edge[:-1]) > 0
                    removed.append(int(covered.sum()))
                    kept.append(" ".join(word for word, gone in zip(text, covered.tolist()) if not gone))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, len(texts)),
                     pa.array([len(text) for text in texts], pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["row", "n_words", "n_removed", "kept"])

    return run


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many a recurring 35-word window covers, and the rest's digest."""
    return (remove_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
