"""Hash-tree manifest of a dataset, and the versions that changed rows would give it.

Every row is a leaf. The leaves of a group, such as a source, form a tree;
the trees' roots form one more, whose root stands for the whole dataset. The
work is cut into aligned blocks of nodes: one task builds the levels above a
block, the tops of all blocks are the nodes of the next layer, and so on. On
the way back, each block gets the untouched nodes beside its way to the root.
A changed row then makes a version of the tree that shares all nodes but its
own ancestors, which are the only ones copied.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.batches import Scratch, map_batches

#: Neighbours that have one parent.
RUN = 16
#: Levels above the nodes of a block that one task builds.
LEVELS = 3

_STEPS = "array<struct<left: string, right: string>>"


def digest(parts: Iterable[str]) -> str:
    """Lower-case hex SHA-256 of the texts, one after another."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(fields: Iterable[str], instead: Mapping[str, Column] | None = None) -> Column:
    """The leaf of a row: each field as its UTF-8 size, a colon and its text, or `-` if null; `instead` replaces fields."""
    texts = [(instead or {}).get(name, F.col(f"`{name}`")).cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


class BlockTree:
    """At most `height` levels above a block of nodes, in a tree with `n` nodes at the block's level."""

    def __init__(self, nodes: list[str], n: int, height: int):
        self.levels = [nodes]
        while n > 1 and len(self.levels) <= height:
            below, n = self.levels[-1], -(-n // RUN)
            self.levels.append([digest(below[i : i + RUN]) for i in range(0, len(below), RUN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def way(self, place: int, level: int = 0) -> list[tuple[str, str]]:
        """For each level from `level` to the top: the nodes left and right of the way up from a node."""
        steps = []
        for nodes in self.levels[level:-1]:
            start = place - place % RUN
            steps.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + RUN])))
            place //= RUN
        return steps


def version(node: str, way: Iterable[tuple[str, str]]) -> list[str]:
    """The nodes that a changed node copies, itself first and the new root last; all others stay shared."""
    copied = [node]
    for left, right in way:
        copied.append(digest((left, copied[-1], right)))
    return copied


def _numbered(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """`rows` with their `place` in their tree and the `n` rows of the tree, without a task that holds a whole tree."""
    sorted_rows = scratch.keep(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.withColumn("part", F.shiftright("at", 33))
    # One row for each tree in each sorted part, so these windows are small.
    parts = sorted_rows.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("start"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("start")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return sorted_rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _layers(nodes: DataFrame, height: int, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every layer above `nodes` (tree, place, n, node, ...), and one top (tree, node) for each tree."""

    def tops(batch: pa.RecordBatch) -> pa.RecordBatch:
        tree, block, n, found = batch.columns
        found = [BlockTree(x, size, height).top for x, size in zip(found.to_pylist(), n.to_pylist(), strict=True)]
        return pa.record_batch([tree, block, pa.array([-(-size // RUN**height) for size in n.to_pylist()], pa.int64()), pa.array(found, pa.string())], ["tree", "place", "n", "node"])

    layers = []
    while True:
        own = [name for name in nodes.columns if name not in ("tree", "place", "n")]
        block = F.floor(F.col("place") / RUN**height).alias("block")
        blocks = scratch.keep(nodes.groupBy("tree", block, "n").agg(F.sort_array(F.collect_list(F.struct("place", *own))).alias("nodes")))
        layers.append(blocks)
        nodes = scratch.keep(map_batches(blocks.select("tree", "block", "n", "nodes.node"), tops, "tree string, place bigint, n bigint, node string"))
        if nodes.where("n > 1").isEmpty():
            return layers, nodes.select("tree", "node")


def _ways(blocks: DataFrame, above: DataFrame, name: str, height: int) -> DataFrame:
    """(`name`, way) of every node of `blocks`, given the ways `above` (tree, block, way) their tops."""

    def ways(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, n, nodes, way = batch.columns
        steps = []
        for size, own, upper in zip(n.to_pylist(), nodes.to_pylist(), way.to_pylist(), strict=True):
            tree = BlockTree(own, size, height)
            steps += [[{"left": a, "right": b} for a, b in tree.way(i)] + upper for i in range(len(own))]
        return pa.record_batch([pa.array(steps, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))], ["way"]).add_column(0, name, names.flatten())

    kind = blocks.schema["nodes"].dataType.elementType[name].dataType.simpleString()
    return map_batches(blocks.join(above, ["tree", "block"]).select(f"nodes.{name}", "n", "nodes.node", "way"), ways, f"{name} {kind}, way {_STEPS}")


def _descend(layers: list[DataFrame], above: DataFrame, height: int, scratch: Scratch) -> DataFrame:
    """The ways (tree, block, way) above the blocks of the lowest layer, given those above each tree (tree, way)."""
    above = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(layers[1:]):
        named = blocks.withColumn("nodes", F.transform("nodes", lambda x: F.struct(F.struct("tree", x["place"].alias("block")).alias("name"), x["node"].alias("node"))))
        above = scratch.keep(_ways(named, above, "name", height).select("name.tree", "name.block", "way"))
    return above


def dataset_manifest(docs: DataFrame, fields: Iterable[str], *, group: str = "source", key: str = "doc_id", found: Mapping[str, Column] | None = None, height: int = LEVELS) -> DataFrame:
    """(key, leaf, subroot, root, siblings_sha256, version array<string>) per row of `docs`.

    `fields` are hashed into the leaf. Leaves ascend by `key` in the tree of
    their `group`, trees by the text of `group`, nulls first in both. Rows with
    equal keys are ordered by their leaf, so equal input gives an equal
    manifest. `siblings_sha256` is the digest of the nodes beside the way from
    the leaf to the root.

    `found` gives the fields of the row as they are now, where they may differ
    from those recorded. `version` lists the nodes of the tree that holds the row
    as found, from its leaf to the root; its last one equals `root` only if
    nothing has changed. An empty table has an empty manifest. Texts of any
    length are hashed whole, and columns that `fields` doesn't name aren't read.
    Each task builds `height` levels above its nodes; that changes no result.
    """
    fields, scratch = list(fields), Scratch(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    # Written first, because sorting by range reads its input twice.
    leaves = scratch.keep(docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), row_digest(fields).alias("node"), row_digest(fields, found).alias("now")))
    layers, subroots = _layers(_numbered(leaves, ["key", "node"], scratch), height, scratch)
    upper, tops = _layers(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"], scratch), height, scratch)
    root = next(iter(tops.collect()), {"node": ""})["node"]
    above = _descend(upper, tops.select("tree", F.array().cast(_STEPS).alias("way")), height, scratch)
    above = _descend(layers, scratch.keep(_ways(upper[0], above, "name", height)).withColumnRenamed("name", "tree"), height, scratch)

    def manifest(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, n, nodes, now, way, subroots = batch.columns
        rows = []
        for size, own, current, upper, subroot in zip(*(column.to_pylist() for column in (n, nodes, now, way, subroots)), strict=True):
            tree, upper = BlockTree(own, size, height), [(step["left"], step["right"]) for step in upper]
            for place, leaf in enumerate(own):
                steps = tree.way(place) + upper
                rows.append((leaf, subroot, root, digest(node for step in steps for node in step), version(current[place], steps)))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [*[pa.string()] * 4, pa.list_(pa.string())], strict=True)]
        return pa.record_batch([keys.flatten(), *columns], ["key", "leaf", "subroot", "root", "siblings_sha256", "version"])

    blocks = layers[0].join(above, ["tree", "block"]).join(subroots.withColumnRenamed("node", "subroot"), "tree")
    kind = docs.schema[key].dataType.simpleString()
    return map_batches(blocks.select("nodes.key", "n", "nodes.node", "nodes.now", "way", "subroot"), manifest, f"key {kind}, leaf string, subroot string, root string, siblings_sha256 string, version array<string>")
