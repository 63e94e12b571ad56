"""Finds and cuts passages of benchmark items in training documents.

A benchmark item is searched as windows of ten consecutive words. Documents
are indexed shard by shard: their words are numbered by the benchmark's
vocabulary, runs of known words too short for any window are left out, and an
FM-index over the rest answers all windows together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.fm_index import FMIndex
from pickwise.llm.words import split_words, text_chunks

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
FOUND = "n_words long, n_hit long, items array<long>, spans array<struct<start: long, end: long>>"


# Windows that are searched together; a task holds the words of one such block at a time.
BLOCK = 1 << 16


@dataclass(frozen=True)
class Phrases:
    """Distinct windows over the numbered words of all items, and the items each window is from.

    A window is kept as its first place in ``words`` and its length, and the ids of
    its items lie in ``owners`` up to ``owner_ends``, so most of the memory goes to
    three numbers per window.
    """

    size: int
    vocabulary: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owner_ends: np.ndarray

    @staticmethod
    def of(items: Sequence[tuple[int | None, str | None]], size: int = 10) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        numbered = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)], np.int32) for _, text in items]
        words, n_words = np.concatenate([np.empty(0, np.int32), *numbered]), np.array([len(w) for w in numbered], np.int64)
        n_windows = np.where(n_words > 0, np.maximum(1, n_words - size + 1), 0)
        item = np.repeat(np.arange(len(items)), n_windows)
        starts = np.arange(len(item)) + np.repeat(np.cumsum(n_words) - n_words - np.cumsum(n_windows) + n_windows, n_windows)
        lengths = np.minimum(n_words, size)[item]
        same = np.zeros(len(item), np.int64)  # windows with equal words so far have equal numbers
        for k in range(size):
            word = np.where(k < lengths, words[np.minimum(starts + k, len(words) - 1)], 0)
            same = np.unique(same * (len(vocabulary) + 1) + word, return_inverse=True)[1]
        first = np.unique(same, return_index=True)[1]
        named = np.array([i is not None for i, _ in items], bool)[item]
        ids = np.array([i or 0 for i, _ in items], np.int64)[item[named]]
        owned = same[named]
        order = np.lexsort((ids, owned))
        owned, ids = owned[order], ids[order]
        new = np.append(True, (owned[1:] != owned[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
        ends = np.searchsorted(owned[new], np.arange(len(first) + 1))
        return Phrases(size, vocabulary, words, starts[first].astype(np.int32), lengths[first].astype(np.int16), ids[new], ends.astype(np.int32))

    def rows(self, first: int, end: int) -> np.ndarray:
        """The word numbers of windows ``first`` to ``end``, one row each, with -1 in front of short ones."""
        starts = self.starts[first:end, None]
        at = starts + self.lengths[first:end, None] - self.size + np.arange(self.size)
        return np.where(at >= starts, self.words[np.maximum(at, 0)], -1)

    def items_of(self, windows: np.ndarray) -> list[int]:
        """The ids of all items that have one of the windows, in order."""
        own = [self.owners[self.owner_ends[w] : self.owner_ends[w + 1]] for w in np.unique(windows)]
        return np.unique(np.concatenate(own)).tolist()

    def find(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, list[int], list[dict]]]:
        """For each text: how many words it has, how many are in a window, the items, and the characters to cut."""
        numbered = [np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.int64, len(words)) for words in map(split_words, texts)]
        sizes = np.fromiter(map(len, numbered), np.int64, len(numbered))
        starts = np.cumsum([0, *sizes + 1])
        shard = np.zeros(starts[-1], np.int64)
        for start, words in zip(starts, numbered):
            shard[start : start + len(words)] = words
        hits, windows = self._search(shard)
        owner = np.searchsorted(starts, hits[:, 0], "right") - 1
        bounds = np.searchsorted(owner, np.arange(len(numbered) + 1))
        for k, size in enumerate(sizes):
            own = slice(bounds[k], bounds[k + 1])
            if own.start == own.stop:
                yield int(size), 0, [], []
                continue
            inside = hits[own] - starts[k]
            change = np.bincount(inside[:, 0], minlength=size + 1) - np.bincount(inside[:, 1], minlength=size + 1)
            hit = np.concatenate([[0], np.cumsum(change)[:size] > 0, [0]]).astype(np.int8)
            edges = np.flatnonzero(np.diff(hit))
            places = [m.span() for m in WORD.finditer(texts[k])]
            spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
            yield int(size), int(hit.sum()), self.items_of(windows[own]), spans

    def _search(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word range of every occurrence, by position, and its window's number."""
        nothing = np.empty((0, 2), np.int64), np.empty(0, np.int64)
        if not len(self.starts):
            return nothing
        edges = np.flatnonzero(np.diff(np.concatenate([[0], shard > 0, [0]]).astype(np.int8)))
        first, end = edges[::2], edges[1::2]
        long_enough = end - first >= self.lengths.min()
        first, end = first[long_enough], end[long_enough]
        if not len(first):
            return nothing
        sizes = end - first + 1  # the word behind a run is unknown and keeps runs apart
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        index = FMIndex(shard[at], len(self.vocabulary) + 1)
        starts, windows = [], []
        for block in range(0, len(self.starts), BLOCK):
            low, high = index.search(self.rows(block, block + BLOCK))
            window = np.repeat(np.arange(len(low)), high - low)
            rows = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(window))
            starts.append(at[index.locate(rows)])
            windows.append(window + block)
        start, window = np.concatenate(starts), np.concatenate(windows)
        order = np.argsort(start, kind="stable")
        return np.column_stack([start, start + self.lengths[window]])[order], window[order]


def load_phrases(benchmark: DataFrame, most_bytes: int = 1 << 26) -> Phrases:
    """The windows of all benchmark items, which every executor will hold.

    They take about 4 bytes for each byte of text, and 20 while they are built.

    Raises a ValueError for benchmarks of over ``most_bytes``; these can be
    searched in parts, one after the other.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of at most {most_bytes}")
    return Phrases.of([(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").collect()])


def find_passages(text: Column, phrases: Phrases) -> Column:
    """A struct as in ``FOUND`` for each text: word counts, item ids and the character ranges to cut.

    A null or empty text has no words. Items without an id count for hits but
    can't be listed.
    """

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        values, rows = texts.tolist(), []
        for part in text_chunks(values):
            rows += phrases.find(values[part])
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return find.asNondeterministic()(text)  # so that filters on the result don't repeat the search


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given character ranges, which are in order and apart."""
    length = F.char_length(text)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(length.cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.array_join(kept, "")


def cut_passages(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """The documents without the benchmark passages in their texts; n_chars follows if there is such a column.

    A document that holds nothing but such passages is left out.
    """
    found = docs.select(F.struct("*").alias("row"), find_passages(F.col("text"), phrases).alias("found"))
    left = found.where("found.n_hit = 0 or found.n_hit < found.n_words")
    text = F.when(F.col("found.n_hit") > 0, without_spans(F.col("row.text"), F.col("found.spans"))).otherwise(F.col("row.text"))
    cut = left.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut
