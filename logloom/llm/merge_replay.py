"""Byte-pair encoding by replaying the merges over many words at once.

The distinct words of a stretch of the corpus are laid out in one array of tokens. An index keeps,
for each merge, the places where its pair stands. The merges are applied in rank order, each at
all its places, and only the pairs beside a merged place are looked up again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.token_counts import pre_tokens
from logloom.llm.vocabularies import SPLIT_PATTERN, read_ranks, vocabulary_path
from logloom.sources.tables import read_table

#: Characters of distinct words that a task remembers before it starts over.
CACHE_CHARS = 4_000_000


class Merges:
    """A vocabulary as a sorted list of the token pairs that merge, with the rank of each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.first = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)
        pairs = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks]
        self.keys, self.ranks = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, or -1 where the two tokens do not merge."""
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], -1)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        size = len(data)
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        tokens = self.first[data]
        following, previous = np.arange(1, size + 1), np.arange(-1, size - 1)
        following[ends[ends > 0] - 1] = size
        previous[ends[ends < size]] = -1
        merge = np.full(size, -1, dtype=np.int64)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray, after: np.ndarray) -> None:
            rank = self.rank(tokens[places], tokens[after])
            merge[places] = rank
            able = rank >= 0
            rank, places = rank[able], places[able]
            order = rank.argsort(kind="stable")
            rank, places = rank[order], places[order]
            begins = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
            for value, begin, end in zip(rank[begins[:-1]].tolist() if len(rank) else (),
                                         begins, begins[1:]):
                if value in index:
                    index[value].append(places[begin:end])
                else:
                    heapq.heappush(queue, value)
                    index[value] = [places[begin:end]]

        everywhere = np.flatnonzero(following < size)
        note(everywhere, following[everywhere])
        while queue:
            rank = heapq.heappop(queue)
            groups = index.pop(rank)
            places = groups[0] if len(groups) == 1 else np.concatenate(groups)
            places = places[merge[places] == rank]
            if len(groups) > 1:
                places.sort()
                places = places[np.diff(places, prepend=-1) > 0]
            after = following[places]
            if (after[:-1] == places[1:]).any():
                places = self._apart(places, after)
                after = following[places]
            beyond = following[after]
            tokens[places], tokens[after] = rank, -1
            merge[places] = merge[after] = -1
            following[places] = beyond
            inner = beyond < size
            previous[beyond[inner]] = places[inner]
            before = previous[places]
            starts = np.concatenate((places[inner], before[before >= 0]))
            if len(starts):
                note(starts, following[starts])
        kept = tokens >= 0
        counts = np.concatenate(([0], np.cumsum(kept)))[ends]
        return np.split(tokens[kept].astype("<u4"), counts[:-1])

    @staticmethod
    def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Leave out pairs that overlap the pair before them, from the left."""
        taken, chosen = set(), []
        for place, second in zip(places.tolist(), after.tolist()):
            if place not in taken:
                chosen.append(place)
                taken.add(second)
        return np.array(chosen, dtype=np.int64)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that some ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Replay:
    """Encodes texts from the ids of their words, which it learns for many texts at once.

    A word here reaches from one single space to the next, as the split pattern treats it alone
    there. Wider white space, such as a blank line, stays inside a word.
    """

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        self.merges = Merges(ranks)
        self.parts = regex.compile(split_pattern)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def words(self, text: str) -> list[str]:
        """The words of a text, each with the space before it."""
        head, *rest = pre_tokens(text)
        return [head, *map(" ".__add__, rest)]

    def learn(self, blocks: list[pa.Array]) -> None:
        """Encode the words of some columns of texts that are not known yet."""
        if self.size > CACHE_CHARS:
            self.known.clear()
            self.size = 0
        new = set()
        for block in blocks:
            new.update(*(self.words(text or "") for text in block.to_pylist()))
        new = list(new.difference(self.known))
        self.size += sum(map(len, new))
        split = [[word] if word[:1] == " " and word[1:].isalpha() else self.parts.findall(word) for word in new]
        parts = list(set().union(*split))
        ids = dict(zip(parts, map(np.ndarray.tobytes,
                                  self.merges.encode([part.encode() for part in parts]))))
        self.known.update((word, b"".join(map(ids.__getitem__, found)))
                          for word, found in zip(new, split))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.words(text)))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int],
                     split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs`` (``doc_id, text``); a null text is empty.

    ``ids`` are the document's tokens as little-endian 32-bit integers and ``decoded`` the bytes
    they stand for. Strings that look like special tokens are ordinary text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = Replay(ranks, split_pattern)
        for batch in batches:
            column = batch.column("text")
            blocks = [column.slice(begin, 1000) for begin in range(0, len(batch), 1000)]
            replay.learn(blocks)
            for number, block in enumerate(blocks):
                ids = [replay.encode(text or "") for text in block.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(1000 * number, 1000), pa.array(ids, pa.binary()),
                     pa.array(map(replay.merges.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str,
                      vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    ranks = read_ranks(vocabulary or vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return (encode_documents(read_table(spark, tables_dir, "documents"), ranks)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
