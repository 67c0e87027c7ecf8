"""Document quality from line labels of a linear-chain conditional random field.

Each line is good or bad. Its features describe its characters and words and those of the lines
beside it, and neighbouring labels attract each other. The lines' probabilities of being good,
weighted by their lengths, make up the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.languages import held_out
from logloom.llm.words import slices, split_words
from logloom.sources.tables import read_table

#: Labelled documents that the field is fitted on, at most.
SAMPLE_DOCUMENTS = 4000
#: Longer texts are scored, but not fitted on.
SAMPLE_TEXT_BYTES = 1 << 16
STEPS = 300


@dataclass
class Lines:
    """The lines of some texts: features per line, byte lengths, and each text's first line."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Describe every line of the texts that ``slices`` gives. An empty text is one empty line."""
    breaks = np.setdiff1d(np.flatnonzero(data == 10) + 1, offsets)
    starts = np.sort(np.concatenate((offsets[:-1], breaks)))
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    length = np.diff(starts, append=len(data))

    codes = np.arange(256)
    lower, upper = (codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90)
    digit, space = (codes >= 48) & (codes <= 57), (codes <= 32)
    mark = np.isin(codes, [ord(mark) for mark in ",.;:'\"-?"])
    symbol = (codes < 128) & ~(lower | upper | digit | space | mark)

    def share(group: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(group[data])))
        return (sums[starts + length] - sums[starts]) / np.maximum(length, 1)

    words = split_words(data, offsets, fold_case=True)
    begin = words.start + np.repeat(offsets[:-1], np.diff(words.first))
    again = np.concatenate(([False], words.hashes[1:] == words.hashes[:-1]))
    sums = np.concatenate(([0], np.cumsum(again)))
    inside = np.searchsorted(begin, np.stack((starts, starts + length)))
    count = inside[1] - inside[0]
    own = np.column_stack((
        share(upper), share(digit), share(symbol), share(space), share(mark),
        (sums[inside[1]] - sums[inside[0]]) / np.maximum(count, 1),
        np.minimum(length / np.maximum(count, 1), 40) / 10, np.log1p(length) / 5, count == 1))
    own = np.column_stack((own, np.sqrt(own[:, [0, 1, 2, 5]])))
    above, below = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    above[first[:-1]] = own[first[:-1]]
    below[first[1:] - 1] = own[first[1:] - 1]
    return Lines(np.column_stack((np.ones(len(own)), own, above, below)), length, first)


@dataclass
class LineField:
    """Weights of the features for a good line, and of two equal labels in a row."""

    weights: np.ndarray
    attraction: float

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and that it has the label of the line before."""
        score = np.clip(lines.features @ self.weights, -30, 30)
        same, other = np.exp(self.attraction / 2), np.exp(-self.attraction / 2)
        number = np.diff(lines.first)
        by_size = np.argsort(-number, kind="stable")
        start, number = lines.first[:-1][by_size], number[by_size]
        evidence = np.column_stack((np.exp(-score / 2), np.exp(score / 2)))
        forward, backward = evidence.copy(), np.ones_like(evidence)
        forward /= forward.sum(axis=1, keepdims=True)
        move = np.array([[same, other], [other, same]])
        longest = int(number[0]) if len(number) else 0
        for step in range(1, longest):
            rows = start[:np.searchsorted(-number, -step)] + step
            reach = forward[rows - 1] @ move * evidence[rows]
            forward[rows] = reach / reach.sum(axis=1, keepdims=True)
        for step in range(longest - 1, 0, -1):
            rows = start[:np.searchsorted(-number, -step)] + step
            reach = (backward[rows] * evidence[rows]) @ move
            backward[rows - 1] = reach / reach.sum(axis=1, keepdims=True)
        both = forward * backward
        onward = backward * evidence
        pair = forward[:-1, :, None] * move * onward[1:, None, :]
        equal = np.concatenate(([1.0], (pair[:, 0, 0] + pair[:, 1, 1]) / pair.sum(axis=(1, 2))))
        return both[:, 1] / both.sum(axis=1), equal

    def scores(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean of each text's line probabilities."""
        weight = lines.length + 1.0
        good, _ = self.marginals(lines)
        return np.add.reduceat(good * weight, lines.first[:-1]) / np.add.reduceat(
            weight, lines.first[:-1])


def fit(texts: list[str], good: list[bool]) -> LineField:
    """Fit the field by gradient ascent; every line takes the label of its document."""
    parts = [read_lines(data, offsets) for _, data, offsets in slices(pa.array(texts, pa.string()))]
    shift = np.cumsum([0, *(len(part.length) for part in parts)])
    lines = Lines(np.concatenate([part.features for part in parts]),
                  np.concatenate([part.length for part in parts]),
                  np.concatenate([*(part.first[:-1] + add for part, add in zip(parts, shift)),
                                  shift[-1:]]))
    number = np.diff(lines.first)
    label = np.repeat(np.array(good, dtype=float), number)
    weight = np.repeat(1 / number, number)
    inner = np.ones(len(label))
    inner[lines.first[:-1]] = 0
    field = LineField(np.zeros(lines.features.shape[1]), 0.0)
    mean, square = np.zeros(len(field.weights) + 1), np.zeros(len(field.weights) + 1)
    for step in range(1, STEPS + 1):
        likely, equal = field.marginals(lines)
        slope = np.append(lines.features.T @ (weight * (label - likely)),
                          (weight * inner * (1 - equal)).sum()) / len(number)
        slope -= 1e-4 * np.append(field.weights, 10 * field.attraction)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        field = LineField(field.weights + move[:-1], min(4.0, field.attraction + move[-1]))
    return field


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit on up to ``sample`` documents with a label, chosen by a hash of their id.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, quality``. The labels are chosen before
    any text is read, and only those documents' texts leave the tasks. Rows without text or quality and
    texts of more than ``SAMPLE_TEXT_BYTES`` are not fitted on; of rows with the same id one is.
    Without any rows every score is one half.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", "quality", F.xxhash64("doc_id").alias("order")).orderBy("order").limit(sample))
    short = F.octet_length("text") <= SAMPLE_TEXT_BYTES
    rows = (docs.select("doc_id", "text").where(short).join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda row: row.order)
    if not rows:
        return LineField(np.zeros(read_lines(*next(slices(pa.array([""])))[1:]).features.shape[1]), 0.0)
    return fit([row.text for row in rows], [row.quality == 1 for row in rows])


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, score`` for each row of ``docs`` (``doc_id, text``); a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [field.scores(read_lines(data, offsets))
                      for _, data, offsets in slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.empty(0), *scores]))],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    apart = held_out(folds=5, fold=0)
    labels = read_table(spark, tables_dir, "labels").where(~apart).select("doc_id", "quality")
    field = learn_quality(docs, labels)
    return (score_quality(docs, field)
            .select("doc_id", apart.alias("held_out"), "score",
                    F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")))
