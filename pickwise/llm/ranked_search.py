"""Ranks all documents for a set of items by the words they share, with a search in two trees.

Documents and items are both grouped, groups of four are grouped again, and so
on. Each group knows the largest value that each term has in it. The product of
two groups' values is at least the score of every pair in them, so if it is below
the weakest of the scores that the items still keep, all these pairs are done with.
A pair of one document and one item is bounded by its very score.

Items are a stated set of queries: they go to the workers in blocks of bounded
size, and each block is held against all documents where these lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappushpop
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.frames import union_all
from pickwise.llm.words import split_words, text_chunks

FANOUT = 4
BLOCK_BYTES = 1 << 24
NOWHERE = (1 << 63) - 1  # stands for a null doc_id, which comes last among equals


@dataclass(frozen=True)
class Groups:
    """One level of a tree: per group its terms, in order, and the largest value of each."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(group: np.ndarray, terms: np.ndarray, values: np.ndarray, groups: int, width: int) -> Groups:
        key = group.astype(np.int64) * width + terms
        order = np.argsort(key, kind="stable")
        key, values = key[order], values[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        largest = np.maximum.reduceat(values, first) if len(first) else values
        return Groups(np.searchsorted(key[first], np.arange(groups + 1) * width), key[first] % width, largest)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def products(self, chosen: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each chosen group the sum over its terms of its value times ``other``'s."""
        sizes = self.starts[chosen + 1] - self.starts[chosen]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[chosen] - ends + sizes, sizes) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(self.values[at] * other[self.terms[at]])])
        return sums[ends] - sums[ends - sizes]


def build_levels(owner: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int, width: int, worth: np.ndarray) -> tuple[list[Groups], np.ndarray]:
    """The levels of a tree from single members up to one group, and which member each place holds.

    Members stand next to others with the same most valuable term, so groups have much in common.
    """
    best = np.zeros(size, np.int64)
    order = np.argsort(values * worth[terms], kind="stable")
    best[owner[order]] = terms[order]  # the last and largest stays
    members = np.argsort(best, kind="stable")
    place = np.empty(size, np.int64)
    place[members] = np.arange(size)
    levels = [Groups.of(place[owner], terms, values, size, width)]
    while len(levels[-1]) > 1:
        below = levels[-1]
        group = np.repeat(np.arange(len(below)) // FANOUT, np.diff(below.starts))
        levels.append(Groups.of(group, below.terms, below.values, -(-len(below) // FANOUT), width))
    return levels, members


class Items:
    """The words of a block of items, numbered, with how often each item has each."""

    def __init__(self, texts: Sequence[str | None]):
        self.vocabulary: dict[bytes, int] = {}
        numbered = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in split_words(t)] for t in texts]
        self.size, self.width = len(numbered), len(self.vocabulary) + 1  # the last number is for other words
        self.owner, self.terms, self.counts = count_terms([np.array(x, np.int64) for x in numbered], self.width)

    def numbers(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The words of documents as numbers, ``width`` - 1 for words that no item has."""
        find, other = self.vocabulary.get, self.width - 1
        return [np.fromiter((find(w, other) for w in words), np.int64, len(words)) for words in map(split_words, texts)]


def count_terms(numbered: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, term and count of every distinct term of each member."""
    sizes = np.fromiter(map(len, numbered), np.int64, len(numbered))
    key = np.repeat(np.arange(len(numbered)), sizes) * width + np.concatenate([np.empty(0, np.int64), *numbered])
    key, counts = np.unique(key, return_counts=True)
    return key // width, key % width, counts


class Best:
    """The ``k`` best documents that each item has found so far."""

    def __init__(self, items: int, k: int):
        self.kept = [[(0, 0)] * k for _ in range(items)]
        for own in self.kept:
            heapify(own)
        self.weakest = np.ones(items, np.int64)  # a score has to be above 0

    def add(self, item: int, score: int, doc_id: int) -> None:
        """Of equal scores the smaller doc_id is better."""
        heappushpop(self.kept[item], (score, -doc_id))
        self.weakest[item] = max(1, self.kept[item][0][0])


class Search:
    """All documents of a task against one block of items; what is found carries over from batch to batch."""

    def __init__(self, items: Items, n_docs: int, n_terms: int, frequency: np.ndarray, k: int):
        self.items, self.n_docs, self.n_terms = items, n_docs, n_terms
        weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
        self.levels, self.members = build_levels(items.owner, items.terms, items.counts * weight[items.terms], items.size, items.width, np.ones(items.width))
        self.weight, self.best = weight, Best(items.size, k)
        self.visited = 0

    def add(self, doc_ids: Sequence[int], texts: Sequence[str | None]) -> None:
        numbered = self.items.numbers(texts)
        length = np.fromiter(map(len, numbered), np.int64, len(numbered))
        owner, terms, counts = count_terms(numbered, self.items.width)
        known = terms < self.items.width - 1
        owner, terms, counts = owner[known], terms[known], counts[known]
        if not len(owner) or not self.items.size:
            return
        share = 25 + 75 * length * self.n_docs // self.n_terms
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * share[owner])
        levels, members = build_levels(owner, terms, impact, len(texts), self.items.width, self.weight)
        ids = np.array(doc_ids, np.int64)[members]
        self._descend(levels, ids)

    def _weakest(self) -> list[np.ndarray]:
        """Per item group of each level the weakest score that one of its items still keeps."""
        found = [self.best.weakest[self.members]]
        for _ in self.levels[1:]:
            found.append(np.minimum.reduceat(found[-1], np.arange(0, len(found[-1]), FANOUT)))
        return found

    def _descend(self, docs: list[Groups], ids: np.ndarray) -> None:
        """Goes down both trees from the groups of everything: items first, as far as a group of documents can matter to them."""
        top = len(self.levels) - 1
        values = np.zeros(self.items.width, np.int64)
        weakest = self._weakest()
        stack = [(len(docs) - 1, 0, top, np.zeros(1, np.int64))]
        while stack:
            depth, node, level, groups = stack.pop()
            own = slice(docs[depth].starts[node], docs[depth].starts[node + 1])
            values[docs[depth].terms[own]] = docs[depth].values[own]
            while True:
                self.visited += len(groups)
                bounds = self.levels[level].products(groups, values)
                left = bounds >= weakest[level][groups]
                groups, bounds = groups[left], bounds[left]
                if not len(groups) or level == 0:
                    break
                level -= 1
                groups = self._below(groups, level)
            values[docs[depth].terms[own]] = 0
            if not len(groups):
                continue
            if depth:
                children = range(node * FANOUT, min((node + 1) * FANOUT, len(docs[depth - 1])))
                stack += [(depth - 1, child, level, groups) for child in children]
                continue
            for item, score in zip(self.members[groups].tolist(), bounds.tolist()):
                self.best.add(item, score, int(ids[node]))
            weakest = self._weakest()

    def _below(self, groups: np.ndarray, level: int) -> np.ndarray:
        children = (groups[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return children[children < len(self.levels[level])]

    def found(self) -> list[tuple[int, int, int]]:
        return [(item, -minus, score) for item, own in enumerate(self.best.kept) for score, minus in own if score > 0]


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """item (its number), doc_id and score of each task's best documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many documents hold each term; -1 stands for documents with any, -2 for all their words."""
        frequency, some, words = np.zeros(items.width, np.int64), 0, 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_chunks(texts):
                numbered = items.numbers(texts[part])
                frequency += np.bincount(count_terms(numbered, items.width)[1], minlength=items.width)
                some, words = some + sum(len(x) > 0 for x in numbered), words + sum(map(len, numbered))
        yield pd.DataFrame({"term": np.arange(-2, items.width - 1), "n": [words, some, *frequency[:-1]]})

    counted = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r["term"]: r["n"] for r in counted.where("n > 0").collect()}
    frequency = np.array([totals.get(t, 0) for t in range(items.width)], np.int64)
    n_docs, n_terms = totals.get(-1, 0), totals.get(-2, 0)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Search(items, n_docs, n_terms, frequency, k)
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for part in text_chunks(texts):
                own.add(ids[part], texts[part])
        yield pd.DataFrame(own.found(), columns=["item", "doc_id", "score"])

    named = docs.select(F.coalesce("doc_id", F.lit(NOWHERE)).alias("doc_id"), "text")
    return named.mapInPandas(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents of each item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    A rare word counts more, a further occurrence less, and a long document has to
    have more of them. Documents that share no word with an item are not listed; of
    equal scores the smaller doc_id is first, a null one last. Equal documents are
    listed each by itself, equal items once. Null and empty texts have no words.
    """
    distinct = items.select("item_id", "text").distinct()
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = []
    for block in range(blocks):
        own = distinct.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        own.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["text"] or ""))
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = _search_block(docs, Items([r["text"] for r in own]), k).withColumn("rank", F.row_number().over(best))
        names = F.array(*[F.lit(r["item_id"]) for r in own]).cast(f"array<{items.schema['item_id'].dataType.simpleString()}>")
        found.append(ranked.where(F.col("rank") <= k).select(F.get(names, F.col("item").cast("int")).alias("item_id"), "rank", "doc_id", "score"))
    return union_all(found).withColumn("doc_id", F.when(F.col("doc_id") != NOWHERE, F.col("doc_id")))
