"""Near-duplicate documents: MinHash signatures searched with an LSH forest.

Two documents are linked when their sets of distinct word shingles overlap enough (Jaccard). The
search keeps one row per distinct set, so any number of exact copies costs one row. Each tree of
the forest sorts the signatures by its own order of hash functions; the rows around a signature
in that order share the longest prefixes with it, and its candidates are the best of them. A thin
region so accepts short common prefixes and a crowded one only long ones, whatever its size.
Every link is confirmed on the complete sets. Where near documents stay in different groups, the
groups are compared in full, so short candidate lists lose no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.hot_keys import join_spread, small_side
from logloom.llm.words import mixed, slices, split_words
from logloom.operators.graph import connected_components
from logloom.session import materialize
from logloom.sources.tables import read_table

TREES = 16
DEPTH = 8
MIN_PREFIX = 3
REACH = 64
NEIGHBOURS = 4
#: A candidate whose estimated overlap is this far below the threshold, about four standard errors
#: of the estimate, is read as well but connects no groups unless the complete sets confirm it.
MARGIN = 0.2
BLOCK_BYTES = 2 << 20


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): its set size and its group.

    Returns ``doc_id, n_shingles, component_id, kept``. Words are split at white space and A to Z
    count as lower case. A text with fewer words than a shingle is one shingle; a null or blank
    text has none and is linked with nothing. ``component_id`` is the smallest ``doc_id``
    reachable by links and ``kept`` marks that document. Rows that repeat a ``doc_id`` are each
    judged by their own text. A row without ``doc_id`` is kept: its group is null, or that of the
    documents with equal shingles.
    """
    signed = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_signer(shingle_words),
                    "doc_id long, n_shingles long, set_hash binary, signature binary"),
        "near-duplicate-signatures")
    sets = materialize(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_hash")
        .agg(F.min("doc_id").alias("set_id"), F.min_by("signature", "doc_id").alias("signature"),
             F.max("n_shingles").alias("size")),
        "near-duplicate-sets")
    candidates = materialize(_candidates(sets, threshold), "near-duplicate-candidates")
    links = _confirmed(docs, candidates, shingle_words, threshold)
    groups = (sets.join(connected_components(links).withColumnRenamed("node", "set_id"),
                        "set_id", "left")
              .select("set_hash", F.coalesce("component", "set_id").alias("component_id")))
    return (signed.join(groups, "set_hash", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id IS NULL OR doc_id = component_id")))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in slices(texts):
        words = split_words(data, offsets, fold_case=True)
        hashes, begins = words.phrases(shingle_words)
        cuts = np.searchsorted(begins, words.first)
        for i in range(len(offsets) - 1):
            found = hashes[cuts[i]:cuts[i + 1]]
            if not len(found):
                found = _sequence_hash(words.hashes[words.first[i]:words.first[i + 1]])
            yield np.unique(found)


def _sequence_hash(words: np.ndarray) -> np.ndarray:
    """One hash for a short sequence of words, or none for no words."""
    if not len(words):
        return words
    total = np.zeros(1, dtype=np.uint64)
    for word in words:
        total = mixed(total + word)
    return total


def _signer(shingle_words: int):
    """A function over Arrow batches that signs every text.

    A signature holds ``TREES * DEPTH`` two-byte digests of minimum hashes, the trees' sort keys
    one after the other, then one more bit of each for estimates.
    """
    random = np.random.default_rng(1)
    count = TREES * DEPTH
    factors = random.integers(0, 1 << 32, count, dtype=np.uint32)[:, None] | np.uint32(1)
    shifts = random.integers(0, 1 << 32, count, dtype=np.uint32)[:, None]

    def sign(hashes: np.ndarray) -> bytes:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
        for begin in range(0, len(short), 4096):
            block = short[None, begin:begin + 4096] * factors + shifts
            np.minimum(lowest, block.min(axis=1), out=lowest)
        digests = mixed(lowest.astype(np.uint64) + np.uint64(1))
        bits = np.packbits((digests >> np.uint64(40) & np.uint64(1)).astype(np.uint8))
        return (digests & np.uint64(0xFFFF)).astype(">u2").tobytes() + bits.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for hashes in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(hashes))
                sums = np.array([hashes.sum(), mixed(hashes).sum()], dtype=np.uint64)
                keys.append(sums.tobytes() if len(hashes) else None)
                signatures.append(sign(hashes) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"])

    return run


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` (a < b) of sets that are near in some tree, with their estimated overlap.

    Each tree's rows are range partitioned by its whole key, so a crowded region spreads over
    partitions. A pair that a partition border parts in one tree meets in the others.
    """
    width = 2 * DEPTH
    keyed = (sets.select("set_id", "size", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
                         .alias("tree"))
             .select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("key"),
                     "set_id", "size", F.expr(f"substring(signature, {TREES * width + 1})").alias("bits")))
    order = ["tree", "key", "set_id"]
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_neighbours(threshold), "a long, b long, overlap float")
            .groupBy("a", "b").agg(F.max("overlap").alias("overlap")))


def _neighbours(threshold: float):
    """A function over sorted Arrow batches that gives each row its best neighbours.

    Among the rows up to ``REACH`` places away that share a prefix with it, a row takes the
    ``NEIGHBOURS`` with the highest estimated overlap on either side. Where the estimate is low,
    rows are left out if their set sizes alone rule out the threshold.
    """
    count, percent = TREES * DEPTH, round(100 * threshold)

    def best(rows: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        order = np.lexsort((-overlap, rows))
        ranked = rows[order]
        place = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
        return order[place < NEIGHBOURS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            old = len(rows) - len(batch)
            held = rows.slice(max(0, len(rows) - REACH)).to_batches()
            tree, ids, sizes = (rows[name].to_numpy() for name in ("tree", "set_id", "size"))
            keys = np.frombuffer(b"".join(rows["key"].to_pylist()), ">u2").reshape(-1, DEPTH)
            region = np.cumsum(np.concatenate(([False], (tree[1:] != tree[:-1]) | (
                keys[1:, :MIN_PREFIX] != keys[:-1, :MIN_PREFIX]).any(axis=1))))
            bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(rows), -1)
            late, early, overlap = [], [], []
            for step in range(1, min(REACH, len(rows) - 1) + 1):
                row = np.arange(max(old, step), len(rows))
                row = row[region[row] == region[row - step]]
                if not len(row):
                    break
                unequal = np.bitwise_count(bits[row] ^ bits[row - step]).sum(axis=1)
                likely = 1 - 2 * unequal / count
                one, other = sizes[row], sizes[row - step]
                possible = (likely >= threshold - MARGIN) | (
                    100 * np.minimum(one, other) >= percent * np.maximum(one, other))
                row, likely = row[possible], likely[possible]
                late.append(row)
                early.append(row - step)
                overlap.append(likely)
            if late:
                late, early, overlap = map(np.concatenate, (late, early, overlap))
                chosen = np.union1d(best(late, overlap), best(early, overlap))
                one, other = ids[late[chosen]], ids[early[chosen]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other)),
                     pa.array(overlap[chosen].astype(np.float32))], ["a", "b", "overlap"])

    return run


def _confirmed(docs: DataFrame, candidates: DataFrame, shingle_words: int,
               threshold: float) -> DataFrame:
    """Links ``a, b`` that join every two documents that are joined by overlaps at the threshold.

    The two most promising candidates of each document are read first, which settles most groups,
    and with them all whose estimate is low.
    A list of candidates may still miss the one partner that links two groups. So wherever
    candidates, confirmed or not, lead from one group to others, those groups are compared whole.
    Of those with a low estimate only the confirmed ones count, so that regions do not grow.
    """
    ends = materialize(candidates.select(F.col("a").alias("doc_id")).union(candidates.select("b")).distinct(),
                       "near-duplicate-ends")
    texts = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").join(small_side(ends), "doc_id", "left_semi"),
        "near-duplicate-texts")
    best = Window.partitionBy("b").orderBy(F.desc("overlap"), "a")
    ranked = candidates.withColumn("place", F.row_number().over(best))
    promising = F.col("overlap") >= threshold - MARGIN
    pairs = materialize(ranked.where((F.col("place") <= 2) | ~promising).select("a", "b"), "near-duplicate-pairs")
    first = materialize(_linked(texts, pairs, shingle_words, threshold), "near-duplicate-links")
    regions = connected_components(
        candidates.where(promising).select("a", "b").union(first)).toDF("doc_id", "region")
    groups = connected_components(first).toDF("doc_id", "group")
    members = (texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("bytes"))
               .join(regions, "doc_id").join(groups, "doc_id", "left")
               .withColumn("group", F.coalesce("group", "doc_id")))
    return first.unionByName(materialize(
        _links_between_groups(texts, members, shingle_words, threshold), "near-duplicate-links"))


def _links_between_groups(texts: DataFrame, members: DataFrame, shingle_words: int,
                          threshold: float) -> DataFrame:
    """Links ``a, b`` between groups of one region of ``doc_id, bytes, region, group``.

    Every document outside its region's largest group is compared with all of the region. Both
    sides are dealt into blocks of about ``BLOCK_BYTES`` of text, and each pair of blocks is a task
    of its own; texts are joined only to documents so dealt. A document reports one link to each other group that a block holds.
    """
    percent = round(100 * threshold)
    blocks = (members.groupBy("region", "group").agg(F.sum("bytes").alias("bytes"))
              .groupBy("region").agg(F.sum("bytes").alias("bytes"),
                                     F.max(F.struct("bytes", "group")).alias("largest"))
              .where("bytes > largest.bytes")
              .select("region", F.col("largest.group").alias("largest"),
                      F.expr(f"ceil((bytes - largest.bytes) / {BLOCK_BYTES})").alias("rows"),
                      F.expr(f"ceil(bytes / {BLOCK_BYTES})").alias("columns")))
    dealt = join_spread(members.drop("bytes"), blocks, "region", "doc_id")
    searching = dealt.where("group != largest").select(
        "*", F.lit(True).alias("searches"), F.expr("pmod(xxhash64(doc_id), rows)").alias("row"),
        F.expr("explode(sequence(0, columns - 1))").alias("column"))
    searched = dealt.select(
        "*", F.lit(False).alias("searches"), F.expr("explode(sequence(0, rows - 1))").alias("row"),
        F.expr("pmod(xxhash64(doc_id), columns)").alias("column"))

    def compare(block: pa.Table) -> pa.Table:
        ids, group = block["doc_id"].to_numpy(), block["group"].to_numpy()
        searches = block["searches"].to_numpy()
        sets = list(shingle_sets(block["text"], shingle_words))
        sizes = np.array(list(map(len, sets)))
        starts = np.cumsum(sizes) - sizes
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        present = np.zeros(numbers.max() + 1, dtype=np.int64)
        ones, others = [], []
        for row in np.flatnonzero(searches):
            own = numbers[starts[row]:starts[row] + sizes[row]]
            present[own] = 1
            common = np.add.reduceat(present[numbers], starts)
            present[own] = 0
            near = np.flatnonzero(~searches & (group != group[row]) & (
                100 * common >= percent * (sizes[row] + sizes - common)))
            near = near[np.unique(group[near], return_index=True)[1]]
            ones.append(np.full(len(near), ids[row]))
            others.append(ids[near])
        one, other = (np.concatenate([ids[:0], *found]) for found in (ones, others))
        return pa.table({"a": np.minimum(one, other), "b": np.maximum(one, other)})

    return (searching.unionByName(searched)
            .select("region", "row", "column", "searches", "doc_id", "group").join(texts, "doc_id")
            .groupBy("region", "row", "column").applyInArrow(compare, "a long, b long"))


def _linked(texts: DataFrame, pairs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """The pairs whose complete shingle sets overlap by at least ``threshold``."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column("text_a"), shingle_words),
                       shingle_sets(batch.column("text_b"), shingle_words))
            keep = []
            for one, other in sets:
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, other = (texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")) for end in ("a", "b"))
    return (one.join(small_side(pairs), "a").join(other, "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80% or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
