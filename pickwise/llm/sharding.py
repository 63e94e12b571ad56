"""Balanced shards by best-fit-decreasing packing of indivisible groups.

Rows with equal texts stay in one shard. Groups that fill at least 1/1024 of a
shard are packed one by one; the many smaller ones are first tied into bundles
by hash, so the packer sees at most ``2 * UNITS_PER_SHARD``
units per shard whatever the size of the corpus.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators.ranks import group_row_number
from pickwise.session import work_area

UNITS_PER_SHARD = 1024


class _Node:
    """A node of a treap: ordered by key, balanced by random priorities."""

    __slots__ = ("key", "priority", "left", "right")

    def __init__(self, key: tuple[int, int]):
        self.key, self.priority, self.left, self.right = key, random.random(), None, None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The nodes below ``key`` and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


def best_fit_decreasing(sizes: Iterable[tuple[object, int]], capacity: int) -> dict[object, int]:
    """The bin of each unit: largest first, each into the tightest bin that still holds it.

    Remaining capacities are the keys of a balanced tree, so a unit costs a
    logarithm of the number of bins. A unit over ``capacity`` gets a bin of its own.
    """
    tree, bins, placed = None, 0, {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], str(x[0]))):
        tree, fits = _split(tree, (size, -1))
        if fits is None:
            room, at, bins = capacity, bins, bins + 1
        else:
            tightest = fits
            while tightest.left is not None:
                tightest = tightest.left
            room, at = tightest.key
            _, fits = _split(fits, (room, at + 1))
        placed[unit] = at
        tree = _merge(tree, fits)
        low, high = _split(tree, (room - size, at))
        tree = _merge(_merge(low, _Node((room - size, at))), high)
    return placed


def fewest_capacity(sizes: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """Packs all units into ``shards`` bins of the smallest capacity at which best-fit-decreasing succeeds."""
    total, largest = sum(n for _, n in sizes), max((n for _, n in sizes), default=0)
    low = max(-(-total // shards), largest)
    high = low + largest
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried.values(), default=0) < shards:
            best, high = tried, middle
        else:
            low = middle + 1
    return best


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row; rows with equal texts share a shard.

    A row's size is the UTF-8 length of its text plus one; a null text counts
    as empty. Shard sizes are as equal as the groups allow. Slots count from 0
    in each shard by doc_id. Repeated rows each get a slot.
    """
    work_area(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_group"),
    ).checkpoint()
    bundles = shards * UNITS_PER_SHARD
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.col("_group"), F.lit(bundles))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"))
    alone = F.col("size") * bundles >= total
    units = groups.groupBy(alone.alias("alone"), F.when(alone, F.col("_group")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size"))
    sizes = [((r["alone"], r["unit"]), r["size"]) for r in units.collect()]
    shard_of = fewest_capacity(sizes, shards)
    tables = {
        kind: docs.sparkSession.createDataFrame([(u, s) for (alone, u), s in shard_of.items() if alone is kind], f"{key} long, {shard} int")
        for kind, key, shard in ((True, "_group", "_own"), (False, "_bundle", "_shared"))
    }
    placed = (
        rows.withColumn("_bundle", bundle)
        .join(F.broadcast(tables[True]), "_group", "left")
        .join(F.broadcast(tables[False]), "_bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    )
    numbered = group_row_number(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
