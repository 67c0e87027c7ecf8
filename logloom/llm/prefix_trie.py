"""The tree of shared beginnings of many conversations.

A node stands for a sequence of first turns; the conversations that start with it are its members.
Conversations are cut into blocks of a few turns, and one digest stands for all turns up to the end
of a block. Grouping by these digests merges equal beginnings block by block. Only where blocks with
the same beginning differ are their turns compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.hot_keys import join_by_weight
from logloom.llm.turns import TURN_ORDER, turn_digest
from logloom.operators.numbering import number_in_groups
from logloom.session import materialize

BLOCK_TURNS = 8


def node_key(sums: tuple[Column, Column]) -> Column:
    """The key of a node from two sums over its turns, each of 64 bits a turn."""
    return F.unhex(F.md5(F.concat_ws("/", *sums)))


def root_key() -> Column:
    """The key of the node without turns, where all conversations start."""
    nothing = F.lit(0).cast("decimal(30,0)")
    return node_key((nothing, nothing))


def block_paths(turns: DataFrame) -> DataFrame:
    """The blocks of every conversation: ``conv_id, block, last, parent, end, turns``.

    ``parent`` and ``end`` are the nodes before the block and after it, ``last`` is the number of the
    conversation's last block. ``turns`` lists ``depth, node, parent, n_bytes`` of each turn. A node's
    sums add a hash of each turn and its place, so every block can be summed by itself.
    """
    compact = (turns.where("conv_id IS NOT NULL")
               .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
               .select("conv_id", "turn", "role", turn_digest().alias("digest"),
                       F.octet_length("text").cast("long").alias("n_bytes")))
    numbered = number_in_groups(compact, "conv_id", TURN_ORDER,
                                lambda rows: materialize(rows, "conversation-turns"))
    one = F.xxhash64("position", "digest").cast("decimal(20,0)")
    other = F.xxhash64("digest", "position").cast("decimal(20,0)")
    in_block = Window.partitionBy("conv_id", "block").orderBy("position")
    blocks = (numbered.withColumn("block", F.floor(F.col("position") / BLOCK_TURNS))
              .select("conv_id", "block", (F.col("position") + 1).alias("depth"), "n_bytes",
                      F.sum(one).over(in_block).alias("one"), F.sum(other).over(in_block).alias("other"))
              .groupBy("conv_id", "block")
              .agg(F.sort_array(F.collect_list(F.struct("depth", "one", "other", "n_bytes"))).alias("turns")))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    final = F.element_at("turns", -1)
    blocks = blocks.select(
        "conv_id", "block", F.max("block").over(whole).alias("last"), "turns",
        *(F.coalesce(F.sum(final[name]).over(before), F.lit(0)).cast("decimal(30,0)").alias(f"{name}_before")
          for name in ("one", "other")))

    def key(turn: Column) -> Column:
        return node_key(tuple((F.col(f"{name}_before") + turn[name]).cast("decimal(30,0)")
                              for name in ("one", "other")))

    nodes = F.transform("turns", lambda turn: F.struct(
        turn["depth"].alias("depth"), key(turn).alias("node"), turn["n_bytes"].alias("n_bytes")))
    parent = node_key((F.col("one_before"), F.col("other_before")))
    return (blocks.select("conv_id", "block", "last", parent.alias("parent"), nodes.alias("nodes"))
            .select("conv_id", "block", "last", "parent", F.element_at("nodes", -1)["node"].alias("end"),
                    F.transform("nodes", lambda turn, number: F.struct(
                        turn["depth"].alias("depth"), turn["node"].alias("node"),
                        F.when(number == 0, F.col("parent")).otherwise(
                            F.get("nodes", number - 1)["node"]).alias("parent"),
                        turn["n_bytes"].alias("n_bytes"))).alias("turns")))


def merged_blocks(paths: DataFrame) -> DataFrame:
    """Each different block once: ``block, parent, end, turns, conv_id, n_convs, diverges``.

    ``conv_id`` is the smallest of its ``n_convs`` conversations; ``diverges`` tells whether other
    blocks follow the same beginning.
    """
    blocks = materialize(
        paths.groupBy("block", "parent", "end").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.first("turns").alias("turns")), "conversation-blocks")
    siblings = blocks.groupBy("parent").agg(F.count("*").alias("n_blocks"))
    return (join_by_weight(blocks, siblings, "parent", "n_blocks", blocks.count())
            .withColumn("diverges", F.col("n_blocks") > 1).drop("n_blocks"))


def per_node(blocks: DataFrame, values: dict[str, Column], *merge: Column) -> DataFrame:
    """A row for each node in ``blocks`` with ``values``, merged over blocks that diverge.

    ``values`` are expressions on the block's columns and ``turn``. Blocks without siblings share no
    node with others, so their turns need no grouping.
    """
    rows = blocks.withColumn("turn", F.explode("turns")).select(
        "diverges", *(F.col("turn")[name].alias(name) for name in ("node", "depth", "parent", "n_bytes")),
        *(value.alias(name) for name, value in values.items()))
    keys = ["node", "depth", "parent", "n_bytes"]
    return (rows.where("diverges").groupBy(*keys).agg(*merge)
            .unionByName(rows.where("NOT diverges").select(*keys, *values)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text is empty, turns without a number
    come first, and equal turn numbers go by role, then by a digest of the text. Rows without
    ``conv_id`` are left out. ``conversations`` (``conv_id``) adds conversations without turns.

    Nodes: ``node`` (a key), ``depth``, ``conv_id`` (smallest member), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree) and
    ``saved_bytes`` (bytes of turns that the subtree's conversations share with an earlier one). The
    root has depth 0; without any conversation there are no nodes. Ends: ``node, conv_id``.
    """
    paths = materialize(block_paths(turns), "conversation-paths")
    ids = paths.where("block = 0").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    ends = ids.join(paths.where("block = last").select("conv_id", "end"), "conv_id", "left").select(
        F.coalesce("end", root_key()).alias("node"), "conv_id")

    blocks = materialize(merged_blocks(paths), "conversation-merged-blocks")
    found = per_node(blocks, {"conv_id": F.col("conv_id"), "n_convs": F.col("n_convs")},
                     F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(found.join(children, "node", "left").fillna(0, ["n_children"]), "conversation-nodes")
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)

    # A node's own figures belong to its smallest member. They count for all nodes that this
    # conversation passes before: first those of later blocks, at the ends of earlier blocks.
    own = (nodes.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"))
           .agg(F.collect_list(F.struct("depth", saved.alias("saved"), leaf.alias("leaf"))).alias("own"),
                F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves")))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    after = (paths.where("last > 0").select("conv_id", "block", "end")
             .join(own.drop("own"), ["conv_id", "block"], "left")
             .select("end", F.sum("saved").over(later).alias("saved_after"),
                     F.sum("leaves").over(later).alias("leaves_after"))
             .where("leaves_after > 0 OR saved_after > 0")
             .groupBy("end").agg(F.sum("saved_after").alias("saved_after"),
                                 F.sum("leaves_after").alias("leaves_after")))
    valued = blocks.join(own.select("conv_id", "block", "own"), ["conv_id", "block"], "left").join(after, "end", "left")

    def from_here(name: str, later_sum: str) -> Column:
        deeper = F.filter(F.coalesce("own", F.array()), lambda node: node["depth"] >= F.col("turn")["depth"])
        return F.aggregate(deeper, F.coalesce(F.col(later_sum), F.lit(0)).cast("long"),
                           lambda sum_, node: sum_ + node[name].cast("long"))

    sums = per_node(valued, {"saved_bytes": from_here("saved", "saved_after"),
                             "n_leaves": from_here("leaf", "leaves_after")},
                    F.sum("saved_bytes").alias("saved_bytes"), F.sum("n_leaves").alias("n_leaves"))

    total = nodes.agg(F.count("*").alias("nodes"), F.coalesce(F.sum(saved), F.lit(0)).alias("saved"),
                      F.sum(leaf).alias("leaves"), F.count_if(F.col("depth") == 1).alias("children")).first()
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(root_key().alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id",
                    F.lit(None).cast(ids.schema["conv_id"].dataType).alias("parent_conv_id"), "n_convs",
                    F.lit(total.children).alias("n_children"), F.lit(total.leaves or 1).cast("long").alias("n_leaves"),
                    F.lit(total.saved).cast("long").alias("saved_bytes")))
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("weight"))
    parents = parents.union(root.select("node", "conv_id", "n_children"))
    below = join_by_weight(nodes, parents, "parent", "weight", total.nodes).drop("weight")
    return below.join(sums.select("node", "saved_bytes", "n_leaves"), "node").select(root.columns).union(root), ends
