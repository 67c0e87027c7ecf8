"""Packing tokenised documents into as few fixed-length training sequences as possible.

Bins are completed one by one: the largest piece left gets the filling that wastes least, among
fillings that no other dominates. If the result needs more bins than a best-fit packing could
save, the search goes back to other fillings, and cuts every branch whose waste already rules out
a better packing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.vocabularies import read_text, tiktoken_arguments, vocabulary_path
from logloom.sources.tables import read_table

#: Documents that one task packs together. Each such shard wastes less than one sequence more
#: than a packing of the whole corpus would.
SHARD_DOCUMENTS = 20_000
#: Fillings that a shard's search may try beyond one per bin.
EXTRA_FILLINGS = 5_000


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (``doc_id, text``) and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: each document's ids with ``end_id`` at the end,
    as little-endian 32-bit integers. Only the first piece of a cut document may be shorter than
    ``capacity``. A null text is an empty one, that is ``end_id`` alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        encoding = Encoding(**tiktoken_arguments(tokenizer_json))
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(batch.column("text").slice(begin, 1000).to_pylist()):
                    found = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"),
                                      end).astype("<u4")
                    cuts = [0, *range(len(found) % capacity or capacity, len(found) + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        ids.append(found[start:stop].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, 1000).take(pa.array(rows)),
                     pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Rows are dealt to ``shards`` tasks by a hash of all their columns, and each task packs its
    own. The pieces of a sequence lie side by side from offset 0.
    """
    columns = pieces.columns

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        sequence, offset = assign(table["length"].to_numpy(), capacity)
        return (table.select(columns)
                .append_column("sequence_id", pa.array(sequence + (shard << 40)))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return (pieces.withColumn("shard", F.pmod(F.xxhash64(*columns), F.lit(shards)))
            .groupBy("shard").applyInArrow(run, f"{schema}, sequence_id long, offset long"))


def assign(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece."""
    order = np.argsort(lengths, kind="stable")
    first = np.searchsorted(lengths[order], np.arange(capacity + 2))
    used = first[:-1].copy()
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for number, filling in enumerate(fewest_bins(np.diff(first), capacity)):
        place = 0
        for length in filling:
            row = order[used[length]]
            used[length] += 1
            sequence[row], offset[row] = number, place
            place += length
    return sequence, offset


class Stock:
    """How many pieces of each length are left, with bit masks for fast look-ups."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.counts = counts.tolist()
        self.capacity = capacity
        self.left = sum(length * n for length, n in enumerate(self.counts))
        self.present = sum(1 << length for length, n in enumerate(self.counts) if n and length)
        self.mirror = sum(1 << capacity - length for length, n in enumerate(self.counts)
                          if n and length)

    def change(self, filling: tuple[int, ...], by: int) -> None:
        for length in filling:
            self.counts[length] += by
            self.left += by * length
            if self.counts[length] == (by > 0):
                self.present ^= 1 << length
                self.mirror ^= 1 << self.capacity - length

    def largest(self, limit: int) -> int:
        """The largest length left that is at most ``limit``, or 0."""
        return max(0, (self.present & ((2 << max(0, limit)) - 1)).bit_length() - 1)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two pieces that add up to ``total``, the larger one as large as possible."""
        both = self.present & (self.mirror >> self.capacity - total) & ((1 << total) - 1)
        length = both.bit_length() - 1
        if 2 * length == total and self.counts[length] < 2:
            return ()
        return (length, total - length) if length > 0 else ()

    def exactly(self, total: int) -> tuple[int, ...]:
        """The filling of ``total`` by one, two or three pieces that dominates its equals."""
        if self.present >> total & 1:
            return (total,)
        if found := self.pair(total):
            return found
        smallest = (self.present & -self.present).bit_length() - 1
        length = self.largest(total - 2 * smallest)
        while length and 3 * length >= total:
            rest = self.pair(total - length)
            if rest and all(self.counts[x] >= (length, *rest).count(x) for x in rest):
                return (length, *rest)
            length = self.largest(length - 1)
        return ()

    def fillings(self, gap: int, waste: int) -> Iterator[tuple[int, ...]]:
        """Fillings of ``gap`` that leave at most ``waste`` free, the fullest first.

        The largest piece that fits dominates every filling that adds up to less.
        """
        if not self.present or self.largest(gap) == 0:
            if gap <= waste:
                yield ()
            return
        tried = False
        for total in range(gap, max(self.largest(gap), gap - waste) - 1, -1):
            if found := self.exactly(total):
                tried = True
                yield found
        if not tried:
            yield self.greedy(gap)

    def greedy(self, gap: int) -> tuple[int, ...]:
        """Best fit: the largest piece that fits, again and again."""
        filling = []
        while length := self.largest(gap):
            filling.append(length)
            self.change((length,), -1)
            gap -= length
        self.change(tuple(filling), 1)
        return tuple(filling)


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Bins that are needed at least, counting that two pieces over half a bin never share one."""
    lengths, half = np.arange(capacity + 1), capacity // 2
    number = np.concatenate(([0], np.cumsum(counts)))
    total = np.concatenate(([0], np.cumsum(counts * lengths)))
    small = np.arange(half + 1)
    large = number[-1] - number[half + 1]
    beside = capacity - small + 1
    free = (number[beside] - number[half + 1]) * capacity - (total[beside] - total[half + 1])
    rest = total[half + 1] - total[small] - free
    return int(large + max(0, (-(-rest // capacity)).max()))


def fewest_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Bins, as tuples of piece lengths, that hold ``counts[length]`` pieces of each length."""
    stock = Stock(counts, capacity)
    least = lower_bound(counts, capacity)
    best = []
    while stock.left:
        best.append(stock.greedy(capacity))
        stock.change(best[-1], -1)
    if len(best) == least:
        return best

    stock = Stock(counts, capacity)
    spare = (len(best) - 1) * capacity - stock.left
    tries = len(best) + EXTRA_FILLINGS
    levels: list[tuple[int, Iterator[tuple[int, ...]]]] = []
    chosen: list[tuple[int, ...]] = []
    while tries and len(best) > least:
        tries -= 1
        if len(levels) == len(chosen):
            length = stock.largest(capacity)
            stock.change((length,), -1)
            levels.append((length, stock.fillings(capacity - length, spare)))
        length, options = levels[-1]
        filling = next(options, None)
        waste = capacity - length - sum(filling or ())
        if filling is not None and waste <= spare:
            stock.change(filling, -1)
            spare -= waste
            chosen.append(filling)
            if stock.left:
                continue
            best = [(length, *rest) for (length, _), rest in zip(levels, chosen)]
            spare -= capacity
        elif filling is None:
            stock.change((length,), 1)
            levels.pop()
        if not levels:
            break
        if len(chosen) == len(levels):
            filling = chosen.pop()
            stock.change(filling, 1)
            spare += capacity - levels[-1][0] - sum(filling)
    return best


def packed_documents(spark: SparkSession, tables_dir: str,
                     vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          vocabulary or vocabulary_path("byte_bpe_50k.json"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack ``docs``; the ids themselves are given by their CRC-32."""
    pieces = (token_pieces(docs, read_text(vocabulary), capacity)
              .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack(pieces, capacity, docs.count() // SHARD_DOCUMENTS + 1)
