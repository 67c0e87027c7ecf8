"""Near-duplicate embeddings by NN-descent.

Every vector starts with neighbours from a few random orders. Vectors that share a neighbour are
then compared with each other, each keeps the best, and this repeats as long as new links turn up.
Links at the threshold form groups. In a group larger than a neighbour list the lists are
saturated and may lack its links to another such group, so groups that lie near enough to be linked
are compared in full, block by block. An audit of some vectors against all others decides whether
the search goes on from new orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.hot_keys import join_spread
from logloom.operators.graph import connected_components
from logloom.session import materialize
from logloom.sources.tables import read_table

NEIGHBOURS = 12
ORDERS = 12
BLOCK = 1000
AUDITED = 500
RECALL = 0.995


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Two vectors are linked if their labels are equal, not null, and their cosine is at least
    ``threshold``. A vector that is null, zero, or holds nulls or values that are not finite is
    linked with nothing, and so is one of another length. ``component_id`` is the smallest
    ``vec_id`` reachable by links; a row without ``vec_id`` or label is on its own.
    """
    all_rows = materialize(
        rows.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                    F.col("embedding").cast("array<double>"))
        .mapInArrow(_unit_vectors, "vec_id long, label string, unit binary"), "vectors")
    usable = all_rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND unit IS NOT NULL")
    vectors = materialize(usable.groupBy("label", "unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    links, seed = _descend(vectors, threshold, 0), 0
    while True:
        links = materialize(links.distinct(), "vector-links")
        groups = _complete_groups(vectors, links, threshold)
        missed, enough = _audit(vectors, groups, threshold, seed)
        if missed.isEmpty():
            break
        links = links.union(missed)
        if enough:
            groups = _complete_groups(vectors, materialize(links, "vector-links"), threshold)
            break
        seed += 1
        links = links.union(_descend(vectors, threshold, seed))
    result = (vectors.join(groups, "id", "left")
              .select("label", "unit", F.coalesce("component_id", "id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (all_rows.join(result, ["label", "unit"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id IS NULL OR vec_id = component_id")))


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length 1; those that cannot be compared become null."""
    for batch in batches:
        units = []
        for vector in batch.column("embedding"):
            values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.zeros(0)
            largest = np.abs(values).max(initial=0)
            if np.isfinite(largest) and largest > 0:
                values = values / largest
                units.append((values / np.linalg.norm(values)).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())],
            ["vec_id", "label", "unit"])


def matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _descend(vectors: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Pairs ``a, b`` that join all vectors joined by links among those the search compares."""
    lists = materialize(_first_neighbours(vectors, seed), "vector-neighbours")
    units = vectors.select(F.col("id").alias("other"), "unit")
    best = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    before, joined = -1, []
    while True:
        members = lists.select("id", "other").union(lists.select("id", "id")).distinct()
        shared = (members.join(units, "other").groupBy("id")
                  .agg(F.collect_list(F.struct("other", "unit")).alias("near")))
        compared = materialize(shared.select("near.other", "near.unit").mapInArrow(
            _comparer(threshold), "id long, other long, cosine double").distinct(), "vector-pairs")
        joined.append(compared.where("cosine IS NULL").select(
            F.col("id").alias("a"), F.col("other").alias("b")))
        lists = materialize(compared.where("cosine IS NOT NULL").withColumn("place", F.row_number().over(best))
                            .where(F.col("place") <= NEIGHBOURS).drop("place"), "vector-neighbours")
        count = lists.where(F.col("cosine") >= threshold).count()
        if count <= 1.001 * before or not count:
            return reduce(DataFrame.union, joined)
        before = count


def _first_neighbours(vectors: DataFrame, seed: int) -> DataFrame:
    """Pairs ``id, other`` that stand side by side in random orders of each label's vectors.

    An order sorts by the sides of random planes on which a vector lies. It is range partitioned,
    so no label is held in one place; pairs at partition borders meet in other orders.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").to_pylist()
            sizes = np.array(list(map(len, units)))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                values = matrix([units[row] for row in rows])
                for order in range(ORDERS):
                    planes = np.random.default_rng([seed, order]).normal(size=(values.shape[1], 64))
                    sides = np.packbits(values @ planes > 0, axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), order, np.int32)),
                         pa.array([f"{size}:"] * len(rows)), batch.column("label").take(pa.array(rows)),
                         pa.array(list(map(bytes, sides)), pa.binary()),
                         batch.column("id").take(pa.array(rows))],
                        ["turn", "size", "label", "sides", "id"])

    def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            held = table.slice(max(0, len(table) - 2)).to_batches()
            ids = table["id"].to_numpy()
            space = np.array([f"{turn} {label}" for turn, label in zip(
                table["turn"].to_pylist(), table["label"].to_pylist())])
            for step in (1, 2):
                near = np.flatnonzero(space[step:] == space[:-step])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[near]), pa.array(ids[near + step])], ["id", "other"])

    order = ["turn", "label", "sides", "id"]
    return (vectors.select("id", "label", "unit")
            .mapInArrow(keys, "turn int, size string, label string, sides binary, id long")
            .select("turn", F.concat("size", "label").alias("label"), "sides", "id")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(adjacent, "id long, other long"))


def _comparer(threshold: float):
    """A function over Arrow batches that compares the members of each list with each other.

    Each member reports its three closest. Rows without a cosine join all members that are joined
    by links, so no link is lost to the length of a list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others, cosines = [], [], []
            for ids, units in zip(batch.column("other"), batch.column("unit")):
                ids, values = ids.values.to_numpy(), matrix(units.as_py())
                if len(ids) > 1:
                    cosine = values @ values.T
                    np.fill_diagonal(cosine, -2)
                    closest = np.argsort(-cosine, axis=1, kind="stable")[:, :min(3, len(ids) - 1)]
                    member, first = _joined(cosine >= threshold)
                    ones += [np.repeat(ids, closest.shape[1]), ids[member]]
                    others += [ids[closest].ravel(), ids[first]]
                    cosines += [np.take_along_axis(cosine, closest, axis=1).ravel(),
                                np.full(len(member), np.nan)]
            if ones:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ones)), pa.array(np.concatenate(others)),
                     pa.array(np.round(np.concatenate(cosines), 12), from_pandas=True)],
                    ["id", "other", "cosine"])

    return run


def _joined(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row that a symmetric matrix joins to an earlier one, and the first row so joined."""
    first = np.arange(len(near))
    rows, columns = np.nonzero(near)
    while True:
        lower = first.copy()
        np.minimum.at(lower, rows, first[columns])
        lower = lower[lower]
        if (lower == first).all():
            member = np.flatnonzero(first != np.arange(len(near)))
            return member, first[member]
        first = lower


def _audit(vectors: DataFrame, groups: DataFrame, threshold: float,
           seed: int) -> tuple[DataFrame, bool]:
    """Links ``a, b`` that run between groups, and whether no further search is needed.

    Vectors are drawn by a hash, a share at a time, and compared with all others until ``AUDITED``
    of them have links. On average ``RECALL`` of a vector's links must lie inside its group. Where links
    are rare the audit goes on, if need be through all vectors, and then has found every link itself.
    """
    grouped = materialize(vectors.join(groups.select("id", "component_id"), "id", "left").select(
        "id", "label", "unit", F.coalesce("component_id", "id").alias("component")), "audit-vectors")
    shares = -(-grouped.count() // BLOCK)
    missed = grouped.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    linked, recall = 0, 0.0
    for share in range(shares):
        chosen = grouped.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(shares)) == share).collect()
        found = materialize(grouped.mapInArrow(
            _partners(chosen, threshold), "a long, b long, links long, inside boolean"), "audited-links")
        seen = found.groupBy("a").agg(
            (F.sum(F.expr("if(inside, links, 0)")) / F.sum("links")).alias("recall"))
        count, total = seen.agg(F.count("*"), F.coalesce(F.sum("recall"), F.lit(0.0))).first()
        linked, recall = linked + count, recall + total
        missed = missed.union(found.where("NOT inside").select("a", "b"))
        if linked >= AUDITED and share < shares - 1:
            return missed, recall >= RECALL * linked
    return missed, True


def _partners(chosen: list[Row], threshold: float):
    """A function over Arrow batches that finds the links of the ``chosen`` vectors.

    For each of them and each group with partners, it gives one partner and their number.
    """
    spaces: dict[tuple[str, int], list[Row]] = {}
    for row in chosen:
        spaces.setdefault((row.label, len(row.unit)), []).append(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, component = batch.column("id").to_numpy(), batch.column("component").to_numpy()
            units = batch.column("unit").to_pylist()
            members: dict[tuple[str, int], list[int]] = {}
            for i, label in enumerate(batch.column("label").to_pylist()):
                members.setdefault((label, len(units[i])), []).append(i)
            for space in spaces.keys() & members.keys():
                left, right = spaces[space], np.array(members[space])
                own = np.array([row.id for row in left])
                near = matrix([row.unit for row in left]) @ matrix([units[i] for i in right]).T >= threshold
                one, other = np.nonzero(near & (own[:, None] != ids[right]))
                groups, group = np.unique(component[right], return_inverse=True)
                _, place, links = np.unique(one * len(groups) + group[other],
                                            return_index=True, return_counts=True)
                one, other = one[place], right[other[place]]
                home = np.array([row.component for row in left])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[one]), pa.array(ids[other]), pa.array(links),
                     pa.array(home[one] == component[other])], ["a", "b", "links", "inside"])

    return run


def _complete_groups(vectors: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """``id, component_id, links`` of each vector in a group.

    ``links`` is how many rows the vector is linked with, its own copies left out. Groups that may
    be linked with each other are compared in full, and those that are become one.
    """
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    members = materialize(vectors.join(groups, "id"), "vector-groups")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    regions = connected_components(_near_groups(members, sizes, threshold)).toDF("component", "region")
    sizes = materialize(sizes.join(regions, "component", "left")
                        .withColumn("region", F.coalesce("region", "component")), "vector-regions")
    blocks = sizes.groupBy("region").agg(_blocks(F.sum("size")))
    dealt = _block_pairs(join_spread(members, sizes.join(blocks, "region"), "component", "id"), "id")

    def count(table: pa.Table) -> pa.Table:
        ids, component = table["id"].to_numpy(), table["component"].to_numpy()
        values, copies = matrix(table["unit"].to_pylist()), table["copies"].to_numpy()
        left, right = _sides(table)
        near = values[left] @ values[right].T >= threshold
        near &= ids[left][:, None] != ids[right]
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] = near @ copies[right]
        links[right] = near.T @ copies[left]
        one, other = np.nonzero(near & (component[left][:, None] != component[right]))
        between = np.unique(np.stack([component[left][one], component[right][other]]), axis=1)
        return pa.table({
            "id": np.concatenate([ids, between[0]]),
            "links": np.concatenate([links, np.zeros(between.shape[1], np.int64)]),
            "other": pa.array([None] * len(ids) + between[1].tolist(), pa.int64())})

    compared = materialize(
        dealt.select("region", "low", "high", "block", "id", "component", "unit", "copies")
        .groupBy("region", "low", "high").applyInArrow(count, "id long, links long, other long"),
        "vector-link-counts")
    merged = connected_components(
        compared.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = (sizes.join(merged.toDF("component", "merged"), "component", "left")
             .select("component", F.coalesce("merged", "component").alias("component_id")))
    counts = compared.where("other IS NULL").groupBy("id").agg(F.sum("links").alias("links"))
    return materialize(join_spread(members.select("id", "component"), named, "component", "id")
                       .join(counts, "id").select("id", "component_id", "links"), "vector-groups")


def _near_groups(members: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` that join all groups whose full neighbour lists may hide links between them.

    A link is missing from the lists of both its ends only if each has more than ``NEIGHBOURS``
    partners in its group. Two groups can be linked only if the angle between their first vectors
    is at most the sum of both groups' reach around them and the angle of the threshold.
    """
    centres = (members.where("id = component").select("component", F.col("unit").alias("centre"))
               .join(sizes.where(F.col("size") > NEIGHBOURS), "component"))

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.array([np.frombuffer(one) @ np.frombuffer(other) for one, other in zip(
                batch.column("unit").to_pylist(), batch.column("centre").to_pylist())], dtype=float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("component"), pa.array(np.arccos(np.clip(cosine, -1, 1)))],
                ["component", "reach"])

    reach = (join_spread(members.select("id", "component", "unit"), centres, "component", "id")
             .select("component", "unit", "centre").mapInArrow(angles, "component long, reach double")
             .groupBy("component").agg(F.max("reach").alias("reach")))
    balls = materialize(
        members.where("id = component").join(reach, "component")
        .select("component", "label", F.length("unit").alias("length"), "unit", "reach"), "vector-balls")
    blocks = balls.groupBy("label", "length").agg(_blocks(F.count("*")))
    dealt = _block_pairs(balls.join(blocks, ["label", "length"]), "component")
    widest = np.arccos(threshold) + 1e-6

    def near(table: pa.Table) -> pa.Table:
        ids, reach = table["component"].to_numpy(), table["reach"].to_numpy()
        values = matrix(table["unit"].to_pylist())
        angle = np.arccos(np.clip(values @ values.T, -1, 1))
        member, first = _joined(angle <= reach[:, None] + reach + widest)
        return pa.table({"a": ids[member], "b": ids[first]})

    return dealt.groupBy("label", "length", "low", "high").applyInArrow(near, "a long, b long")


def _blocks(rows: Column) -> Column:
    return F.ceil(rows / BLOCK).cast("int").alias("blocks")


def _block_pairs(rows: DataFrame, row_id: str) -> DataFrame:
    """Deal rows into their number of ``blocks``, and copy each to all pairs ``low, high`` with its own.

    So each pair of blocks can be compared in a task of its own, however large the whole is.
    """
    return (rows.withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "partner"))
            .withColumn("high", F.greatest("block", "partner")))


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a pair's two blocks."""
    block = table["block"].to_numpy()
    return tuple(np.flatnonzero(block == table[end][0].as_py()) for end in ("low", "high"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label whose cosine is 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
