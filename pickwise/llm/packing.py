"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents become pieces of at most ``capacity`` tokens. How many pieces have
each length is all that packing depends on, so only that table (``capacity``
rows at any corpus size) reaches the packer. It completes one sequence at a
time around the longest piece left and repeats each filling as often as its
lengths last; the pieces are then matched to their places by length and rank.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators.ranks import group_row_number
from pickwise.session import work_area

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_IDS = {"<|endoftext|>": 50256}
Filling = tuple[int, ...]


def load_encoder(path: str):
    """The tokenizer of a rank file (one base64 token and its id per line) with the special strings of ``SPECIAL_IDS``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_IDS)


class TextEncoder:
    """Token ids of texts by a rank file. Its splitting rule gives up on very long white space.

    Such texts go to the slower tokenizer in the .json file of the same name beside it, whose ids are the same.
    """

    def __init__(self, rank_file: str):
        self.quick, self.whole_file, self.whole = load_encoder(rank_file), os.path.splitext(rank_file)[0] + ".json", None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            self.whole = self.whole or Tokenizer.from_file(self.whole_file)
            return np.array(self.whole.encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the token ids as little-endian 32-bit numbers.

    Every document ends with ``end_id``; a null text is empty. A special string
    inside a text becomes its one id, as in the vocabulary's own tokenizer. Documents over
    ``capacity`` tokens are cut from their end, so only the first piece can be shorter.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TextEncoder(rank_file)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start, end = end, end + capacity
                held += len(ids)
                if held > 1 << 22:
                    yield _piece_frame(rows)
                    rows, held = [], 0
            yield _piece_frame(rows)

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def _piece_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
    return frame.astype({"doc_id": "Int64"})


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing over lengths: (filling, how often), not optimal but never far off."""
    open_bins: dict[int, list[tuple[Filling, int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            filling, times = open_bins[room].pop() if room is not None else ((), left)
            fit = (capacity if room is None else room) // length
            each = min(fit, left)
            used = min(times, left // each)
            if used < times and room is not None:
                open_bins[room].append((filling, times - used))
            filled = filling + (length,) * each
            open_bins.setdefault(capacity - sum(filled), []).append((filled, used))
            left -= used * each
    return [x for bins in open_bins.values() for x in bins]


def undominated_fillings(lengths: list[int], counts: dict[int, int], room: int, most_waste: int, effort: int = 3000) -> list[Filling]:
    """Fillings of ``room`` by the lengths left, least waste first.

    A filling is dominated, and left out, if a longer length still fits in place
    of one of its own or another length fits beside it. One exact length
    dominates all else. ``effort`` bounds the steps of a single enumeration.
    """
    if room == 0 or counts.get(room):
        return [(room,)] if room else [()]
    usable = [x for x in lengths if x <= room and counts[x]]
    found: list[tuple[int, Filling]] = []
    least, steps = most_waste + 1, 0
    stack: list[tuple[int, int, Filling]] = [(0, room, ())]
    while stack and steps < effort and least:
        at, left, filling = stack.pop()
        steps += 1
        while at < len(usable) and (usable[at] > left or filling.count(usable[at]) >= counts[usable[at]]):
            at += 1
        if at == len(usable):
            if left < least or left <= most_waste and len(found) < 8:
                longer = (y for x in set(filling) for y in usable if x < y <= x + left and filling.count(y) < counts[y])
                if next(longer, None) is None:
                    found.append((left, filling))
                    least = min(least, left)
            continue
        stack.append((at + 1, left, filling))
        stack.append((at, left - usable[at], (*filling, usable[at])))
    return [filling for _, filling in sorted(found, key=lambda x: (x[0], len(x[1])))]


def pack_lengths(counts: dict[int, int], capacity: int, max_nodes: int = 20_000) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, in as few sequences as the search finds.

    Branch and bound: the longest length left is completed by undominated
    fillings, a branch ends when its waste rules out fewer sequences than the
    best known packing, and the search ends at the lower bound or after
    ``max_nodes`` steps. The best-fit packing is the first incumbent.
    """
    left = {x: int(n) for x, n in counts.items() if n}
    total = sum(x * n for x, n in left.items())
    bound = max(-(-total // capacity), sum(n for x, n in left.items() if 2 * x > capacity))
    best = best_fit(left, capacity)
    fewest = sum(n for _, n in best)
    lengths = sorted(left, reverse=True)
    path: list[tuple[Filling, int]] = []
    used = waste = nodes = 0

    def branches() -> Iterator[Filling]:
        longest = next(x for x in lengths if left[x])
        left[longest] -= 1
        spare = (fewest - 1) * capacity - total - waste
        fillings = undominated_fillings(lengths, left, capacity - longest, spare) if spare >= 0 else []
        left[longest] += 1
        return iter([(longest, *filling) for filling in fillings])

    open_branches = [branches()] if left else []
    while open_branches and fewest > bound and nodes < max_nodes:
        filling = next(open_branches[-1], None)
        nodes += 1
        if filling is None:
            open_branches.pop()
            if path:
                done, times = path.pop()
                used, waste = used - times, waste - times * (capacity - sum(done))
                for x in done:
                    left[x] += times
            continue
        times = min(left[x] // filling.count(x) for x in set(filling))
        gap = capacity - sum(filling)
        if gap:
            times = max(1, min(times, ((fewest - 1) * capacity - total - waste) // gap))
        path.append((filling, times))
        used, waste = used + times, waste + times * gap
        for x in filling:
            left[x] -= times
        if any(left.values()):
            open_branches.append(branches())
        else:
            if used < fewest:
                best, fewest = list(path), used
            open_branches.append(iter(()))
    return best


def places(packing: list[tuple[Filling, int]]) -> pd.DataFrame:
    """For each length, runs of ranks: the first rank of a run, its first sequence and the offset in each."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in packing:
        offset = 0
        for length in filling:
            rows.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence_id", "offset"]).sort_values(["length", "rank"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds sequence_id and offset to pieces that have a doc_id, a piece number and a length of 1 to ``capacity``.

    Other columns stay as they are. Equal rows get places of their own. The
    pieces are written to the checkpoint folder once, so a lost executor can't
    renumber them.
    """
    work_area(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = places(pack_lengths(counts, capacity))
    keys = runs["length"].to_numpy(np.int64) << 40 | runs["rank"].to_numpy(np.int64)
    first, sequence, offset = (runs[c].to_numpy(np.int64) for c in ("rank", "sequence_id", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() << 40 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + rank.to_numpy() - first[run], "offset": offset[run]})

    ranked = group_row_number(pieces, ["length"], ["doc_id", "piece"], "_rank")
    placed = ranked.withColumn("_place", place("length", F.col("_rank") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
