"""Groups of near-duplicate documents: ProbMinHash, banding and exact verification.

Texts are compared as weighted sets of five-word shingles. Signatures are cut
into bands; texts that agree in a whole band meet in a bucket, where they are
compared exactly. Buckets only report the links that join their members, so a
large group of copies yields as many rows as it has members, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.components import connected_components
from pickwise.llm.minhash import shingles, signatures, similarity
from pickwise.llm.words import mix, text_chunks
from pickwise.session import work_area

BANDS, ROWS = 24, 5
BLOCK = 4096
Set = tuple[np.ndarray, np.ndarray]


def text_key() -> F.Column:
    """64-bit key of a text; a null counts as an empty text."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def band_keys(docs: DataFrame) -> DataFrame:
    """node (the text's key) and one key for each band of its signature; no keys for a text without words."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_chunks(texts):
                owner, element, count = shingles(texts[part])
                winners = signatures(owner, element, count.astype(float), part.stop - part.start, BANDS * ROWS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(winners), 1))
                for row in range(ROWS):
                    keys = mix(keys * np.uint64(0xD1342543DE82EF95) + winners[:, row::ROWS])
                filled = np.bincount(owner, minlength=len(winners)) > 0
                bands = [k if some else k[:0] for k, some in zip(keys.view(np.int64), filled)]
                yield pd.DataFrame({"node": batch["node"].to_numpy()[part], "bands": bands})

    return docs.select(text_key().alias("node"), "text").mapInPandas(sign, "node long, bands array<long>")


def crowded_buckets(signed: DataFrame) -> DataFrame:
    """(bucket, members, node) of all buckets with several nodes, leaving out buckets with the same nodes as another."""
    rows = signed.select("node", F.explode("bands").alias("bucket"))
    buckets = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")
    )
    kept = buckets.where("members > 1").groupBy("members", "who").agg(F.min("bucket").alias("bucket"))
    return rows.join(kept.select("bucket", "members"), "bucket")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """node and its distinct shingles with their counts, as little-endian 64-bit and 32-bit numbers."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_chunks(texts):
                owner, element, count = shingles(texts[part])
                bounds = np.searchsorted(owner, np.arange(part.stop - part.start + 1))
                own = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
                elements = [element[s].astype("<u8").tobytes() for s in own]
                counts = [count[s].astype("<u4").tobytes() for s in own]
                yield pd.DataFrame({"node": batch["node"].to_numpy()[part], "elements": elements, "counts": counts})

    return docs.select("node", "text").mapInPandas(collect, "node long, elements binary, counts binary")


def joining_links(sets: list[Set], threshold: float) -> list[tuple[int, int]]:
    """Links of at least ``threshold`` that join the sets into their connected groups.

    Every pair is compared unless links found before already join it. One
    set's share in all others comes from a single pass over their elements;
    only pairs that share enough weight for the threshold are compared exactly.
    """
    sizes = np.array([len(e) for e, _ in sets])
    starts = np.cumsum(sizes) - sizes
    _, local = np.unique(np.concatenate([e for e, _ in sets]), return_inverse=True)
    weights = np.concatenate([w for _, w in sets])
    totals = np.add.reduceat(weights, starts)
    mark = np.zeros(local.max() + 1)
    group, links = np.arange(len(sets)), []
    for a in range(len(sets) - 1):
        others = a + 1 + np.flatnonzero(group[a + 1 :] != group[a])
        if not len(others):
            continue
        own = slice(starts[a], starts[a] + sizes[a])
        mark[local[own]] = weights[own]
        ends = np.cumsum(sizes[others])
        at = np.repeat(starts[others] - ends + sizes[others], sizes[others]) + np.arange(ends[-1])
        shared = mark[local[at]]
        firsts = ends - sizes[others]
        here = np.add.reduceat(shared, firsts) / totals[a]
        there = np.add.reduceat(weights[at] * (shared > 0), firsts) / totals[others]
        mark[local[own]] = 0
        for b in others[np.minimum(here, there) >= threshold - 1e-9]:
            if group[b] != group[a] and similarity(*sets[a], *sets[b]) >= threshold - 1e-9:
                group[group == group[b]] = group[a]
                links.append((a, int(b)))
    return links


def near_duplicate_links(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Verified links (a, b) between text keys that join all near-duplicate texts into their groups.

    A bucket of over ``BLOCK`` members is compared block by block in tasks of
    their own, so no task holds more than two blocks.
    """
    work_area(docs.sparkSession)
    signed = band_keys(docs).dropDuplicates(["node"]).checkpoint()
    rows = crowded_buckets(signed).checkpoint()
    wanted = rows.select("node").distinct()
    texts = docs.select(text_key().alias("node"), "text").join(wanted, "node", "left_semi")
    sets = shingle_sets(texts).dropDuplicates(["node"])

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    met = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    placed = rows.select("bucket", "node", own.alias("own"), met).select(
        "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node"
    )
    keys = ["bucket", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, group in groupby(members, itemgetter(0, 1, 2)):
            nodes, sets = [], []
            for *_, node, elements, counts in group:
                nodes.append(node)
                sets.append((np.frombuffer(elements, "<u8"), np.frombuffer(counts, "<u4").astype(float)))
            links = joining_links(sets, threshold)
            if links:
                yield pd.DataFrame([(nodes[a], nodes[b]) for a, b in links], columns=["a", "b"])

    together = placed.join(sets, "node").select(*keys, "node", "elements", "counts")
    return together.repartition(*keys).sortWithinPartitions(*keys, "node").mapInPandas(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and class_id of every row: rows with equal or near-duplicate texts share a class.

    Links of at least ``threshold`` join texts, directly or through others. The
    class_id is the smallest doc_id in the class (null if none has one). Null
    and empty texts are equal to each other; texts without words are only
    joined if equal.
    """
    groups = connected_components(near_duplicate_links(docs, threshold))
    rows = docs.select("doc_id", text_key().alias("node")).join(groups, "node", "left")
    rooted = rows.select("doc_id", F.coalesce("root", "node").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id")).checkpoint()  # lets Spark split a large class in the join
    return rooted.join(smallest, "root").select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class of near-duplicate texts, with all its columns.

    Of equal rows, and of rows with equal texts, the one with the smallest doc_id stays.
    """
    groups = connected_components(near_duplicate_links(docs, threshold))
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("node"))
    first = rows.groupBy("node").agg(F.min_by("row", F.struct("row.doc_id")).alias("row"))  # copies are dropped before rows move
    return first.join(groups.where("node != root"), "node", "left_anti").select("row.*")
