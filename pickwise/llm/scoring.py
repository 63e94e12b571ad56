"""Scores whole texts with a byte model learned from the corpus itself.

Neither the model nor the word counts ever have to fit in one place. Documents
are dealt to blocks. Each block lists the distinct words and byte runs of its
texts; the lists are cut into slices by term, and all slices of a kind meet in one
task, which adds them up, works out the values of its terms and sends every
block the values it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm import context_tree
from pickwise.llm.words import hash_words, mix, text_chunks
from pickwise.session import work_area

BLOCK_BYTES = 1 << 25
MOST_SLICES = 4096
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_TOKENS = bytes(32 if 9 <= c <= 13 else c for c in _LOWER)
_PAD = b"\0" * context_tree.DEPTH


def tokens_and_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with each text's first one, and grams likewise; every text ends with a zero byte."""
    tokens, starts = hash_words(texts, _TOKENS)
    encoded = [t.encode("utf-8", "replace").translate(_LOWER) + b"\0" for t in texts]
    data = np.frombuffer(_PAD + _PAD.join(encoded), np.uint8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    grams = context_tree.text_grams(data)
    ends = np.cumsum(sizes + len(_PAD))
    inside = np.ones(len(grams) + len(_PAD), bool)
    for k in range(len(_PAD)):
        inside[ends - 1 - k] = False
    return tokens, starts, grams[inside[: len(grams)]], np.concatenate([[0], np.cumsum(sizes)])


class Lookup:
    """An open-addressing table from distinct 64-bit keys to values; looking up is array arithmetic."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.keys, self.values = keys, values
        waiting, at = np.arange(len(keys), dtype=np.int32), self._home(keys)
        while len(waiting):
            free = self.slots[at] < 0
            self.slots[at[free]] = waiting[free]
            lost = self.slots[at] != waiting
            waiting, at = waiting[lost], (at[lost] + 1) & ((1 << self.bits) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Values of keys that are all in the table."""
        at = self._home(keys)
        found = self.slots[at]
        missed = np.flatnonzero(self.keys[found] != keys)
        while len(missed):
            at[missed] = (at[missed] + 1) & ((1 << self.bits) - 1)
            found[missed] = self.slots[at[missed]]
            missed = missed[self.keys[found[missed]] != keys[missed]]
        return self.values[found]


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    once, of = np.unique(np.concatenate(keys), return_inverse=True)
    return once, np.bincount(of, np.concatenate(counts), len(once))


def _distinct(terms: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms with their counts among the ``known`` ones, which may be none."""
    once, counts = np.unique(terms[known], return_counts=True)
    others = np.setdiff1d(terms[~known], once)
    return np.concatenate([once, others]), np.concatenate([counts, np.zeros(len(others), np.int64)])


def _terms(column: pd.Series, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(b, kind) for b in column]


def _each_slice(work: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work`` on the rows of each slice, for partitions that hold whole slices."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            for _, here in pd.concat(held).groupby("slice"):
                yield work(here)

    return run


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Scores all texts with a model and word counts from the rows where ``learned`` holds.

    Returns doc_id, learned, n_tokens, n_known (tokens that the learned rows
    have), train_tokens, base_score (log10 probability by smoothed token
    frequencies) and score (by context-tree weighting). Letters A-Z are
    lower-cased; tokens are what white space separates, then one end per text.
    A null text is empty.
    """
    work_area(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    n_blocks = int(size // BLOCK_BYTES) + 1
    slices = min(MOST_SLICES, 4 * n_blocks + 12)
    block = F.pmod(F.xxhash64("doc_id", text), F.lit(n_blocks)).cast("int")
    rows = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), text.alias("text"), block.alias("block"))

    def list_terms(block: pd.DataFrame) -> pd.DataFrame:
        texts, known = block["text"].tolist(), block["learned"].to_numpy(bool)
        parts: dict[str, list] = {"words": [], "grams": []}
        for part in text_chunks(texts):
            words, word_starts, grams, gram_starts = tokens_and_grams(texts[part])
            parts["words"].append(_distinct(words, np.repeat(known[part], np.diff(word_starts))))
            parts["grams"].append(_distinct(grams, np.repeat(known[part], np.diff(gram_starts))))
        columns: dict[str, object] = {"block": block["block"].iloc[0], "slice": np.arange(slices)}
        for kind, found in parts.items():
            terms, counts = _add_up(*zip(*found)) if len(found) else (np.empty(0, np.uint64), np.empty(0))
            near = terms >> np.uint64(8 * (context_tree.DEPTH - context_tree.UPPER + 1)) if kind == "grams" else terms
            slot = (mix(near) % np.uint64(slices)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            cuts = np.searchsorted(slot[order], np.arange(1, slices))
            columns[kind] = [x.astype("<u8").tobytes() for x in np.split(terms[order], cuts)]
            columns[f"{kind}_seen"] = [x.astype("<u4").tobytes() for x in np.split(counts[order], cuts)]
        return pd.DataFrame(columns)

    listed = rows.groupBy("block").applyInPandas(
        list_terms, "block int, slice int, words binary, words_seen binary, grams binary, grams_seen binary"
    )
    listed = listed.repartition("slice").checkpoint()

    def sum_slice(here: pd.DataFrame) -> pd.DataFrame:
        _, seen = _add_up(_terms(here["words"], "<u8"), _terms(here["words_seen"], "<u4"))
        levels, weighted, _ = context_tree.lower_levels(*_add_up(_terms(here["grams"], "<u8"), _terms(here["grams_seen"], "<u4")))
        top = levels[0]
        node, of = np.unique(top.keys >> np.uint64(16) << np.uint64(8) | top.keys & np.uint64(255), return_inverse=True)
        sums = [np.bincount(of, x, len(node)) for x in (top.zeros, top.ones, weighted[0])]
        tokens = pd.DataFrame({"node": [-1], "zeros": [seen.sum()], "ones": [float((seen > 0).sum())], "deeper": [0.0]})
        nodes = pd.DataFrame({"node": node.astype(np.int64), **dict(zip(("zeros", "ones", "deeper"), sums))})
        return pd.concat([tokens, nodes])

    sums = listed.mapInPandas(_each_slice(sum_slice), "node long, zeros double, ones double, deeper double")
    sums = sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "deeper"))).toPandas()
    tokens, nodes = sums[sums["node"] == -1], sums[sums["node"] >= 0]
    upper = context_tree.Upper(nodes["node"].to_numpy(np.uint64), *(nodes[c].to_numpy() for c in ("zeros", "ones", "deeper")))
    ends = rows.where("learned").count()
    n, distinct = int(tokens["zeros"].sum()) + ends, int(tokens["ones"].sum()) + (ends > 0)

    def value_slice(here: pd.DataFrame) -> pd.DataFrame:
        out = {"block": here["block"], "words": here["words"], "grams": here["grams"]}
        for kind, kept in (("words", "<u4"), ("grams", "<f4")):
            own = _terms(here[kind], "<u8")
            once, of = np.unique(np.concatenate(own), return_inverse=True)
            seen = np.bincount(of, np.concatenate(_terms(here[f"{kind}_seen"], "<u4")), len(once))
            values = seen if kind == "words" else context_tree.gram_scores(once, seen, upper)
            out[f"{kind}_value"] = [v.astype(kept).tobytes() for v in np.split(values[of], np.cumsum([len(x) for x in own])[:-1])]
        return pd.DataFrame(out)

    valued = listed.mapInPandas(
        _each_slice(value_slice), "block int, words binary, grams binary, words_value binary, grams_value binary"
    )

    def score_block(block: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        texts = block["text"].tolist()
        tables = [
            Lookup(np.concatenate(_terms(values[kind], "<u8")), np.concatenate(_terms(values[f"{kind}_value"], f)))
            for kind, f in (("words", "<u4"), ("grams", "<f4"))
        ]
        floor = np.log10(n + 0.5 * (distinct + 1))
        found = []
        for part in text_chunks(texts):
            words, word_starts, grams, gram_starts = tokens_and_grams(texts[part])
            seen = tables[0][words].astype(float)
            base, known = (np.concatenate([[0], np.cumsum(x)])[word_starts] for x in (np.log10(seen + 0.5), seen > 0))
            scores = np.add.reduceat(tables[1][grams].astype(float), gram_starts[:-1])
            n_tokens = np.diff(word_starts) + 1
            end = np.log10(ends + 0.5)
            found.append((n_tokens, np.diff(known) + (ends > 0), np.diff(base) + end - n_tokens * floor, scores))
        n_tokens, n_known, base, score = map(np.concatenate, zip(*found))
        return pd.DataFrame(
            {"doc_id": block["doc_id"], "learned": block["learned"], "n_tokens": n_tokens, "n_known": n_known, "train_tokens": n, "base_score": base, "score": score}
        )

    return rows.groupBy("block").cogroup(valued.groupBy("block")).applyInPandas(
        score_block, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
