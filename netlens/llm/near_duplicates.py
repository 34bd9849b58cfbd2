"""Near-duplicate texts by an inverted join on the coordinates of MinHash signatures.

Every text is posted under each (coordinate, value) pair of its signature. Two
similar texts share at least `MATCHES` postings, so they meet in one of their
rarest ones: only those prefixes are joined, and the long lists of common
values are skipped. What meets is counted on all shared postings and then
confirmed on the full sets of word runs.

No step lists all pairs of a group. Texts with equal sets count as one. Each
text is first compared with the most typical one of its posting lists, which
connects groups of copies. In lists that still hold several components,
signatures are compared in blocks, and only pairs with enough matches go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import Scratch, map_batches
from netlens.llm.components import connected_components
from netlens.llm.hashing import mix, powers, shingle_sets

#: Words in a run.
RUN_WORDS = 5
#: Least similarity of linked texts, in percent.
SIMILAR_PERCENT = 75
#: Coordinates of a signature.
COORDINATES = 64
#: Shared coordinates that a pair needs; a pair at exactly 75 % has fewer with a chance of 1 in 3,000.
MATCHES = 36
#: Bits that hold whether an odd number of a set's hashes falls on them. Those in which two sets differ are at most as many as the hashes that they don't share.
PARITY_BITS = 2_048
#: Members of a posting list that are compared with each other at once.
BLOCK = 2_048


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest_a, digest_b, signature array<bigint>, parity binary); equal sets have equal digests."""
    factors, masks = mix(powers(COORDINATES)) | np.uint64(1), mix(powers(2 * COORDINATES)[COORDINATES:])

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(1), RUN_WORDS)
        sizes = np.array([len(s) for s in sets], np.int64)
        some = np.flatnonzero(sizes)
        out = np.zeros((len(sets), 2 + COORDINATES), np.uint64)
        if len(some):
            values, starts = np.concatenate([sets[i] for i in some]), np.cumsum(sizes[some]) - sizes[some]
            out[some, 0], out[some, 1] = np.add.reduceat(mix(values), starts), np.add.reduceat(mix(~values), starts)
            for k in range(COORDINATES):
                out[some, 2 + k] = np.minimum.reduceat((values ^ masks[k]) * factors[k], starts)
        texts = np.repeat(np.arange(len(sets)), sizes)
        places = np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(PARITY_BITS)
        odd = np.bincount(texts * PARITY_BITS + places.astype(np.int64), minlength=len(sets) * PARITY_BITS) & 1
        parity = pa.array([row.tobytes() for row in np.packbits(odd.astype(np.uint8).reshape(-1, PARITY_BITS), axis=1)], pa.binary())
        out = out.view(np.int64)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32), out[some, 2:].ravel())
        return pa.record_batch([batch.column(0), pa.array(sizes), pa.array(out[:, 0]), pa.array(out[:, 1]), lists, parity], ["doc_id", "n_shingles", "digest_a", "digest_b", "signature", "parity"])

    return map_batches(docs.select("doc_id", docs["text"].cast("string")), sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, digest_a bigint, digest_b bigint, signature array<bigint>, parity binary")


def postings(signatures: DataFrame) -> DataFrame:
    """(node, weight, rare) for nodes that can have a partner: the postings to join on, of all that they share.

    The weight is how often others share the node's postings; the text that a
    group of copies was made from has the highest one.
    """
    posted = signatures.select("node", F.posexplode("signature").alias("k", "v")).select("node", F.xxhash64("k", "v").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    by_node = posted.join(shared, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("found"))
    weight = F.aggregate("found.n", F.lit(0).cast("bigint"), lambda total, n: total + n)
    # Of the COORDINATES - MATCHES + 1 rarest, those that nobody shares need no join.
    return by_node.where(F.size("found") >= MATCHES).select("node", weight.alias("weight"), F.slice("found.key", F.lit(1), F.size("found") - (MATCHES - 1)).alias("rare"))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of `pairs` (a, b) whose full sets of runs have the least similarity."""
    both = pairs.join(texts.select("node", "text").toDF("b", "b_text"), "b").join(texts.select("node", "text").toDF("a", "a_text"), "a").select("a", "b", "a_text", "b_text")

    def confirm(batch: pa.RecordBatch) -> pa.RecordBatch:
        ours, theirs = shingle_sets(batch.column(2), RUN_WORDS), shingle_sets(batch.column(3), RUN_WORDS)
        common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(ours, theirs, strict=True)]
        linked = [100 * n >= SIMILAR_PERCENT * (len(a) + len(b) - n) for a, b, n in zip(ours, theirs, common, strict=True)]
        return pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return map_batches(both, confirm, f"a {kind}, b {kind}")


def open_members(groups: DataFrame, components: DataFrame | None) -> DataFrame:
    """The rows of `groups` (key, node, weight) in posting lists that hold several components, with `component`."""
    members = groups.withColumn("component", F.col("node"))
    if components is not None:
        members = groups.join(components, "node", "left").select("key", "node", "weight", F.coalesce("component", "node").alias("component"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return members.join(mixed.select("key"), "key")


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Each member of a posting list with the heaviest member of it."""
    pivots = members.groupBy("key").agg(F.max(F.struct("weight", "node", "component")).alias("pivot"))
    others = members.join(pivots, "key").where("component <> pivot.component")
    return others.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()


def matching_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of a posting list that lie in different components, share MATCHES coordinates and can be similar.

    Long lists are cut into blocks of about BLOCK members, and each two blocks
    meet in a run of their own, so a run fits in memory and no list waits for
    one task. Only pairs with enough matches leave the worker.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "key").select("key", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("run"), (F.col("own") <= F.col("other")).alias("first"), (F.col("own") == F.col("other")).alias("inner"), "node", "component")
    rows = dealt.join(texts.select("node", "signature", "n_shingles", "parity"), "node").repartition("run").sortWithinPartitions("run")
    kind = members.schema["node"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            runs = table["run"].to_numpy()
            # The last run may go on in the next batch.
            edges = np.concatenate([[0], np.flatnonzero(runs[1:] != runs[:-1]) + 1])
            yield _matches(table.slice(0, int(edges[-1])), edges)
            held = table.slice(int(edges[-1])).to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield _matches(table, np.array([0, len(table)]))

    return rows.select("run", "first", "inner", "node", "component", "signature", "n_shingles", "parity").mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def _matches(table: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
    nodes, components, first, inner, sizes = (table[name].to_numpy() for name in ("node", "component", "first", "inner", "n_shingles"))
    parity = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)
    signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES) if len(table) else np.zeros((0, COORDINATES), np.int64)
    found: list[np.ndarray] = []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        ours = low + np.flatnonzero(first[low:high])
        theirs = ours if inner[low] else low + np.flatnonzero(~first[low:high])
        for start in range(0, len(ours), 256):
            some = ours[start : start + 256]
            same = np.zeros((len(some), len(theirs)), np.uint8)
            for k in range(COORDINATES):
                same += signatures[some, k][:, None] == signatures[theirs, k]
            i, j = np.nonzero((same >= MATCHES) & (components[some][:, None] != components[theirs]))
            i, j = some[i], theirs[j]
            apart = np.zeros(len(i), np.int64)
            for word in range(parity.shape[1]):
                apart += np.bitwise_count(parity[i, word] ^ parity[j, word])
            # Similar sets share all but so many of their hashes.
            near = (100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * (sizes[i] + sizes[j])
            found.append(np.stack([nodes[i[near]], nodes[j[near]]]))
    pairs = np.concatenate(found, 1) if found else np.zeros((2, 0), nodes.dtype)
    return pa.record_batch([pa.array(pairs.min(0)), pa.array(pairs.max(0))], ["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of `docs` (doc_id, text).

    A group holds the documents that links reach; its component_id is its
    smallest doc_id, and only that document is kept. Null, empty and blank
    texts have no runs, so they link with nothing and are kept. Rows that
    repeat a doc_id are one document and get the same group. A row without
    doc_id has no group and is kept. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketched = scratch.keep(sketches(docs))
    known = sketched.where("doc_id is not null and n_shingles > 0")
    digest = ["digest_a", "digest_b", "n_shingles"]
    equal = known.groupBy(*digest).agg(F.min("doc_id").alias("node"))
    signatures = known.join(equal, digest).where("doc_id = node").select("node", "signature", "n_shingles", "parity")
    posted = scratch.keep(postings(signatures))
    texts = docs.select(F.col("doc_id").alias("node"), F.col("text").cast("string").alias("text"))
    texts = scratch.keep(texts.join(signatures.join(posted.select("node"), "node"), "node"))
    groups, links, components = posted.select(F.explode("rare").alias("key"), "node", "weight"), None, None
    for candidates in (pivot_pairs, lambda members: matching_pairs(members, texts)):
        members = scratch.keep(open_members(groups, components))
        if members.isEmpty():
            break
        found = scratch.keep(confirmed(candidates(members), texts))
        links = found if links is None else links.union(found)
        components = scratch.keep(connected_components(links, scratch))
    members = known.select("doc_id", *digest).join(equal, digest).select("doc_id", "n_shingles", "node")
    if components is not None:
        members = members.join(components, "node", "left").withColumn("node", F.coalesce("component", "node"))
    lone = sketched.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("node"))
    return members.select("doc_id", "n_shingles", "node").union(lone).select("doc_id", "n_shingles", F.col("node").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("node"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` without all but one document of each group of `near_duplicate_groups`; other columns are passed on.

    Of rows that repeat a doc_id, one stays.
    """
    gone = near_duplicate_groups(docs.select("doc_id", "text")).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    kept = docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
