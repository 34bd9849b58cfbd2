"""Mixing of sources to target weights by balanced sampling with the cube method.

Every document of a source shall be taken equally often on average. The whole
part of that number is taken at once; the fraction is an inclusion
probability. The flight moves the probabilities of a few documents at a time
along a direction that changes neither the expected number of documents nor
that of words, until one of them reaches 0 or 1. Blocks of a source fly on
their own; the few documents that each leaves open fly together, and what no
direction can settle lands on the rounding closest to the totals.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import Scratch, unused_names

#: Weights of the sources in order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: Times that a document may be taken.
MOST = 2
#: Documents that fly together.
BLOCK = 4_096


def source_targets(sizes: list[float], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> list[float]:
    """Words to take of each source: `share` of all words by weight, at most `most` times a source's own.

    What exceeds that bound is shared among the others by weight, until none exceeds it.
    """
    own = np.array(sizes, float)
    weight = np.resize(np.array(weights, float), len(own))
    target, open_, left = np.zeros(len(own)), own > 0, share * own.sum()
    while open_.any():
        offer = np.where(open_, weight * left / weight[open_].sum(), 0)
        full = open_ & (offer >= most * own)
        if not full.any():
            target[open_] = offer[open_]
            break
        target[full] = most * own[full]
        left -= target[full].sum()
        open_ &= ~full
    return target.tolist()


def flight(chance: np.ndarray, words: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """Move `chance` until at most two entries lie between 0 and 1, keeping its sum and its sum weighted by `words`.

    An entry heads for 1 if its coin, a value from 0 to 1, lies below its
    chance. Of the entries that move together the longest document decides the
    direction; given in descending order of words, short ones are left open.
    """
    chance = chance.copy()
    up = coins < chance
    moving: list[int] = []
    for new in np.flatnonzero((chance > 0) & (chance < 1)).tolist():
        moving.append(new)
        if len(moving) < 3:
            continue
        i, j, k = moving
        # The direction at right angles to (1, 1, 1) and to the words of the three.
        way = [float(words[k] - words[j]), float(words[i] - words[k]), float(words[j] - words[i])]
        if not any(way):
            way = [1.0, -1.0, 0.0]
        leader = next(n for n in range(3) if way[n])
        if (way[leader] > 0) != up[moving[leader]]:
            way = [-w for w in way]
        now = [float(chance[x]) for x in moving]
        step, first = min(((1 - p) / w if w > 0 else -p / w, n) for n, (p, w) in enumerate(zip(now, way, strict=True)) if w)
        for n, x in enumerate(moving):
            moved = now[n] + step * way[n]
            chance[x] = round(moved) if n == first or moved < 1e-9 or moved > 1 - 1e-9 else moved
        moving = [x for x in moving if 0 < chance[x] < 1]
    return chance


def landing(chance: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Round the last open entries so that the words taken stay closest to what they were."""
    chance = chance.copy()
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    if len(rest):
        chance[rest] = min(product((0.0, 1.0), repeat=len(rest)), key=lambda x: (abs(float(((np.array(x) - chance[rest]) * words[rest]).sum())), x))
    return chance


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(doc_id, source, fingerprint, repeats, size, source_size, target, copies): how often each document is taken.

    `docs` has doc_id, text and source; `size` is the words of the text, 0 for
    null. Sources go by code point, null last, and each gets its own weight.
    Rows that are equal in doc_id, source and text come as one with their
    number as `repeats`; each of them is taken `copies` times. A source without
    words has the target 0 and is not taken. Equal input gives equal copies.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    units = scratch.keep(docs.select("doc_id", "source", F.xxhash64("text").alias("fingerprint"), size.alias("size")).groupBy("doc_id", "source", "fingerprint", "size").agg(F.count("*").alias("repeats")))
    # One row a source.
    sources = sorted(units.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([r[1] for r in sources], weights, share)
    rows = [(r[0], int(r[1]), float(t), float(t) / r[1] if r[1] else 0.0, -(-r[2] // BLOCK)) for r, t in zip(sources, targets, strict=True)]
    known = docs.sparkSession.createDataFrame(rows, f"source {docs.schema['source'].dataType.simpleString()}, source_size bigint, target double, times double, blocks bigint")
    planned = units.join(known.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    flying = planned.withColumn("chance", F.col("times") - F.floor("times")).withColumn("block", F.pmod(F.xxhash64("doc_id", "fingerprint"), F.col("blocks")))
    settled, blocks = None, max([1, *(r[4] for r in rows)])
    while True:
        last = blocks == 1
        flown = scratch.keep(flying.groupBy("source", "block").applyInPandas(_fly(last), flying.schema))
        done = flown.where("chance in (0, 1)")
        settled = done if settled is None else settled.union(done)
        if last:
            break
        blocks = -(-2 * blocks // BLOCK)
        flying = flown.where("chance not in (0, 1)").withColumn("block", F.pmod(F.col("block"), F.lit(blocks)))
    return settled.select("doc_id", "source", "fingerprint", "repeats", "size", "source_size", "target", (F.floor("times") + F.col("chance")).cast("bigint").alias("copies"))


def _fly(last: bool):
    def fly(block: pd.DataFrame) -> pd.DataFrame:
        # Long documents first, so that what stays open at the end is short.
        block = block.assign(words=block["size"] * block["repeats"]).sort_values(["words", "fingerprint", "doc_id"], ascending=[False, True, True], ignore_index=True)
        words = block.pop("words").to_numpy(float)
        chance = flight(block["chance"].to_numpy(float), words, (block["fingerprint"].to_numpy() % 999_983) / 999_983)
        return block.assign(chance=landing(chance, words) if last else chance)

    return fly


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of `docs`, each as often as `mix` takes it."""
    key, group, text, copies, copy = unused_names(docs, "id", "source", "print", "copies", "copy")
    chosen = mix.where("copies > 0").select(F.col("doc_id").alias(key), F.col("source").alias(group), F.col("fingerprint").alias(text), F.col("copies").alias(copies))
    same = docs["doc_id"].eqNullSafe(chosen[key]) & docs["source"].eqNullSafe(chosen[group]) & (F.xxhash64(docs["text"]) == chosen[text])
    return docs.join(chosen, same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*(docs[c] for c in docs.columns))
