"""Near-duplicate vectors found on a robust-pruned flat graph.

Vectors are dealt to the shards of their nearest centres, several for each, so
that neighbours meet in one. Each shard links a vector with its nearest ones
and with some far ones, pruned so that no two edges lead the same way; the
edges of all shards are united. A search walks greedily from the medoid of a
shard towards a vector, then widens as long as it meets vectors in range.
What it returns is measured in double precision, and its recall is audited
against all vectors for a sample; if it is too low, shards overlap more.
Vectors of dense groups, which spread over many shards, are measured against
all vectors instead, and so is every vector if no overlap is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import Scratch, map_batches, slices
from netlens.llm.components import connected_components

#: Least cosine of linked vectors.
LEAST_COSINE = 0.93
#: Vectors of a shard that it is planned for, and centres of all shards at most.
SHARD, CENTRES = 2_048, 16_384
#: Shards of a vector at first and at most.
OVERLAP, MOST_OVERLAP = 4, 64
#: Links from which on a vector's group may reach beyond its shards.
DENSE = SHARD // 4
#: Bytes of the vectors that are measured against all others at once.
BLOCK_BYTES = 16 << 20
#: Edges that a vector keeps in a shard, and how much longer a detour may be before an edge stays.
DEGREE, DETOUR = 16, 1.2
#: Vectors that a search keeps in view.
BEAM = 24
#: Linked vectors whose links are counted again by brute force, and the least share of them to be found.
AUDITED, LEAST_RECALL = 300, 0.95
#: Links up to which a vector's group is small; small and large groups are audited apart.
FEW = 8


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit binary): doubles of length 1; null for vectors that link with nothing."""

    def scale(batch: pa.RecordBatch) -> pa.RecordBatch:
        units = []
        for vector, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            x = np.array([np.nan if v is None else v for v in vector or []], float)
            top = np.abs(x).max(initial=0.0)
            units.append((x / top / np.linalg.norm(x / top)).tobytes() if label is not None and 0 < top < np.inf else None)
        return pa.record_batch([batch.column(0), batch.column(2), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return map_batches(vectors.select("vec_id", "embedding", "label"), scale, f"vec_id {kinds['vec_id']}, label {kinds['label']}, unit binary")


def shards(classes: DataFrame, overlap: int) -> DataFrame:
    """(shard, home, node, times, unit): each row of `classes` (node, times, label, unit) in the shards of its nearest centres."""
    measured = classes.select("node", "label", "unit", F.length("unit").alias("bytes"))
    space = measured.groupBy("label", "bytes").agg(F.count("*").alias("n"), F.min("unit").alias("least"))
    total = max(1, classes.count())
    chance = F.greatest(1.0 / F.col("n"), F.lit(min(1.0 / SHARD, CENTRES / total)))
    drawn = measured.join(space, ["label", "bytes"]).where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < 1_000_000 * chance)
    # At most about CENTRES vectors, and one for each label.
    found: dict[tuple, list[bytes]] = {}
    for row in drawn.select("label", "unit").union(space.select("label", "least")).distinct().collect():
        found.setdefault((row[0], len(row[1])), []).append(bytes(row[1]))
    centres, first = {}, 0
    for key in sorted(found):
        centres[key] = (first, np.frombuffer(b"".join(sorted(found[key]))).reshape(len(found[key]), -1))
        first += len(found[key])
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: list[np.ndarray] = []
        labels, units = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        groups: dict[tuple, list[int]] = {}
        for i, (label, unit) in enumerate(zip(labels, units, strict=True)):
            groups.setdefault((label, len(unit)), []).append(i)
        for key, places in groups.items():
            low, own = shared.value[key]
            near = np.argsort(-(np.frombuffer(b"".join(units[i] for i in places)).reshape(len(places), -1) @ own.T), axis=1, kind="stable")[:, :overlap]
            rows += [np.column_stack([places, near[:, k] + low, np.full(len(places), k == 0)]) for k in range(near.shape[1])]
        dealt = np.concatenate(rows) if rows else np.zeros((0, 3), int)
        kept = batch.take(pa.array(dealt[:, 0]))
        return pa.record_batch([pa.array(dealt[:, 1]), pa.array(dealt[:, 2] == 1), kept.column(0), kept.column(1), kept.column(3)], ["shard", "home", "node", "times", "unit"])

    return map_batches(classes.select("node", "times", "label", "unit"), deal, f"shard bigint, home boolean, node {classes.schema['node'].dataType.simpleString()}, times bigint, unit binary")


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def prune(apart: np.ndarray, between: np.ndarray) -> list[int]:
    """Places of the edges to keep: the nearest first, without those that a kept one leads towards.

    `apart` holds the distances of the candidates, `between` those among them.
    """
    open_, kept = np.ones(len(apart), bool), []
    for i in np.argsort(apart, kind="stable").tolist():
        if open_[i]:
            kept.append(i)
            if len(kept) == DEGREE:
                break
            open_ &= DETOUR * between[i] > apart
    return kept


def build_graph(shard: pd.DataFrame) -> pd.DataFrame:
    """(node, near): edges in both directions between the vectors of a shard."""
    shard = shard.sort_values("node", ignore_index=True)
    units, nodes, n = _matrix(shard["unit"]), shard["node"].to_numpy(), len(shard)
    edges: list[set[int]] = [set() for _ in range(n)]
    far = np.random.default_rng(n).integers(0, n, (n, DEGREE))
    for low in range(0, n, 512):
        cosines = units[low : low + 512] @ units.T
        near = np.argpartition(-cosines, min(3 * DEGREE, n - 1), axis=1)[:, : 3 * DEGREE + 1]
        for i in range(len(cosines)):
            some = np.unique(np.concatenate([near[i], far[low + i]]))
            some = some[some != low + i]
            for k in prune(1 - cosines[i, some], 1 - units[some] @ units[some].T):
                edges[low + i].add(int(some[k]))
                edges[int(some[k])].add(low + i)
    return pd.DataFrame({"node": nodes, "near": [nodes[sorted(e)] for e in edges]})


def search(units: np.ndarray, edges: list[np.ndarray], start: int, query: np.ndarray, least: float = LEAST_COSINE) -> list[int]:
    """Places with a cosine of `least` or more that a greedy walk from `start` reaches."""
    first = float(units[start] @ query)
    seen, open_, best, found = {start}, [(-first, start)], [first], [start] if first >= least else []
    while open_:
        cosine, place = heappop(open_)
        # Beyond the beam only vectors in range are worth another step.
        if len(best) == BEAM and -cosine < min(best[0], least):
            break
        new = [x for x in edges[place].tolist() if x not in seen]
        if not new:
            continue
        seen.update(new)
        for x, value in zip(new, (units[new] @ query).tolist(), strict=True):
            if value >= least:
                found.append(x)
            if len(best) < BEAM or value > best[0] or value >= least:
                heappush(open_, (-value, x))
                heappush(best, value)
                if len(best) > BEAM:
                    heappop(best)
    return found


def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """(node, n_links, root) for the vectors at home in a shard: rows linked with them, and the smallest node linked within it."""
    shard = shard.sort_values("node", ignore_index=True)
    units, nodes, times = _matrix(shard["unit"]), shard["node"].to_numpy(), shard["times"].to_numpy()
    place = pd.Series(np.arange(len(nodes)), nodes)
    # Edges of other shards count where both ends are here.
    edges = [place.reindex(near).dropna().to_numpy(int) for near in shard["near"]]
    medoid, roots = int(np.argmax(units @ units.mean(0))), list(range(len(nodes)))

    def root(x: int) -> int:
        while roots[x] != x:
            roots[x] = x = roots[roots[x]]
        return x

    home, links = np.flatnonzero(shard["home"]), []
    for i in home.tolist():
        found = [x for x in search(units, edges, medoid, units[i]) if x != i]
        links.append(int(times[i] - 1 + times[found].sum()))
        for x in found:
            low, high = sorted((root(i), root(x)))
            roots[high] = low
    out = pd.DataFrame({"node": nodes[home], "n_links": links, "root": nodes[[root(i) for i in home.tolist()]]})
    # Vectors that are at home elsewhere are still connected here.
    guests = [i for i in range(len(nodes)) if not shard["home"][i] and root(i) != i]
    return pd.concat([out, pd.DataFrame({"node": nodes[guests], "n_links": -1, "root": nodes[[root(i) for i in guests]]})]).astype({"n_links": "int64"})


def links_with_all(classes: DataFrame, block: DataFrame) -> DataFrame:
    """(node, near, n) from the vectors of `block`, some rows of `classes`, measured against all of their label.

    The sum of n over a node of the block is the number of rows that it links
    with, itself included. Each task returns its counts and, of the links, only
    as many (node, near) as connect the same vectors.
    """
    groups: dict[tuple, list[tuple]] = {}
    for row in block.select("node", "label", "unit").collect():
        groups.setdefault((row["label"], len(row["unit"])), []).append((row["node"], bytes(row["unit"])))
    shared = classes.sparkSession.sparkContext.broadcast({key: ([n for n, _ in rows], np.frombuffer(b"".join(u for _, u in rows)).reshape(len(rows), -1)) for key, rows in groups.items()})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {key: np.zeros(len(nodes), np.int64) for key, (nodes, _) in shared.value.items()}
        roots = {key: np.arange(len(nodes)) for key, (nodes, _) in shared.value.items()}
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for part in slices(batch):
                nodes, times, labels, units = (column.to_pylist() for column in part.columns)
                own: dict[tuple, list[int]] = {}
                for i, (label, unit) in enumerate(zip(labels, units, strict=True)):
                    if (label, len(unit)) in totals:
                        own.setdefault((label, len(unit)), []).append(i)
                linked: list[tuple] = []
                for key, places in own.items():
                    names, queries = shared.value[key]
                    for low in range(0, len(places), 256):
                        some = places[low : low + 256]
                        near = np.frombuffer(b"".join(units[i] for i in some)).reshape(len(some), -1) @ queries.T >= LEAST_COSINE
                        totals[key] += np.array([times[i] for i in some]) @ near
                        for k in np.flatnonzero(near.any(1)).tolist():
                            met = np.unique(roots[key][near[k]])
                            if len(met) > 1:
                                roots[key][np.isin(roots[key], met)] = met[0]
                            linked.append((nodes[some[k]], names[met[0]]))
                yield pa.record_batch([pa.array([a for a, _ in linked], kind), pa.array([b for _, b in linked], kind), pa.array([0] * len(linked), pa.int64())], ["node", "near", "n"])
        if kind is not None:
            for key, (names, _) in shared.value.items():
                yield pa.record_batch([pa.array(names, kind), pa.array([names[r] for r in roots[key].tolist()], kind), pa.array(totals[key])], ["node", "near", "n"])

    kind = classes.schema["node"].dataType.simpleString()
    return classes.select("node", "times", "label", "unit").mapInArrow(measure, f"node {kind}, near {kind}, n bigint")


def measured_links(classes: DataFrame, nodes: DataFrame, scratch: Scratch) -> DataFrame | None:
    """`links_with_all` for all `nodes` (node), block by block; None if there are none."""
    some = scratch.keep(classes.join(nodes, "node", "left_semi"))
    blocks = -(-(some.agg(F.sum(F.length("unit"))).first()[0] or 0) // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        links = scratch.keep(links_with_all(classes, some.where(F.pmod(F.xxhash64("node", F.lit("block")), F.lit(blocks)) == block)))
        found = links if found is None else found.union(links)
    return found


def audited_links(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, others): how many rows with another vector link with each vector of a sample, by brute force.

    The sample grows until AUDITED of its vectors have such links, or until it holds all vectors.
    """
    total, wanted, low, audited = classes.count(), 4 * AUDITED, 0.0, None
    while True:
        high = min(1.0, low + wanted / total)
        drawn = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(1 << 40)) / float(1 << 40)
        measured = measured_links(classes, classes.where((drawn >= low) & (drawn < high)).select("node"), scratch)
        if measured is not None:
            counts = measured.groupBy("node").agg(F.sum("n").alias("n")).where("n > 0").join(classes.select("node", "times"), "node")
            linked = scratch.keep(counts.select("node", (F.col("n") - F.col("times")).alias("others")).where("others > 0"))
            audited = linked if audited is None else audited.union(linked)
        if high >= 1 or (audited is not None and audited.count() >= AUDITED):
            return audited
        low, wanted = high, 2 * wanted


def recall(classes: DataFrame, found: DataFrame, audited: DataFrame) -> float:
    """Share of the links of `audited` that `found` (node, n_links) has: the lower one of vectors with few links and with many.

    Vectors of dense groups don't count, as they are measured against all others anyway.
    """
    there = audited.join(found.where(F.col("n_links") < DENSE), "node").join(classes.select("node", "times"), "node")
    there = there.select("others", F.least("others", F.col("n_links") - F.col("times") + 1).alias("n"), (F.col("others") > FEW).alias("many"))
    return min((r["share"] for r in there.groupBy("many").agg((F.sum("n") / F.sum("others")).alias("share")).collect()), default=1.0)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of `vectors` (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is LEAST_COSINE or
    more. Without a label, or if null, empty, zero or with null or non-finite
    components, a vector links with nothing and is kept. Vectors of different
    length never link. Equal vectors are searched once and counted as often as
    they occur. Other columns are not read.
    """
    scratch = Scratch(vectors.sparkSession, "vector-duplicates")
    units = scratch.keep(unit_vectors(vectors))
    linkable = units.where("unit is not null and vec_id is not null")
    classes = scratch.keep(linkable.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("times")))
    kind, overlap = classes.schema["node"].dataType.simpleString(), OVERLAP
    lone = units.where("unit is null or vec_id is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if classes.isEmpty():
        return lone
    audited = audited_links(classes, scratch)
    while True:
        dealt = scratch.keep(shards(classes, overlap))
        edges = dealt.groupBy("shard").applyInPandas(build_graph, f"node {kind}, near array<{kind}>")
        edges = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        found = scratch.keep(dealt.join(edges, "node").groupBy("shard").applyInPandas(search_shard, f"node {kind}, n_links bigint, root {kind}"))
        at_home = found.where("n_links >= 0").select("node", "n_links")
        enough = recall(classes, at_home, audited) >= LEAST_RECALL
        if enough or overlap >= MOST_OVERLAP:
            break
        overlap *= 2
    links = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    measured = measured_links(classes, at_home.where(F.col("n_links") >= DENSE).select("node") if enough else classes.select("node"), scratch)
    if measured is not None:
        links = links.union(measured.select("node", "near"))
        exact = measured.groupBy("node").agg(F.sum("n").alias("n")).where("n > 0")
        at_home = at_home.join(exact, "node", "left").select("node", F.coalesce(F.col("n") - 1, "n_links").alias("n_links"))
    components = connected_components(links, scratch)
    results = at_home.join(components, "node", "left").select("node", "n_links", F.coalesce("component", "node").alias("component_id"))
    members = linkable.join(classes.select("label", "unit", "node"), ["label", "unit"]).select("vec_id", "node").join(results, "node")
    return members.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")).union(lone)
