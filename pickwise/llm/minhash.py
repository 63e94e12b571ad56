"""ProbMinHash signatures: two weighted sets agree in a register with the probability of their similarity.

The similarity is the probability Jaccard index: of each shared element the
share that it has where the two sets are scaled to make it weigh the same. For
sets without weights this is the Jaccard index itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pickwise.llm.words import hash_runs, hash_words, mix

ELEMENT_BITS = 40
_ELEMENT = (1 << ELEMENT_BITS) - 1


def shingles(texts: Sequence[str | None], size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text, as (text number, element, how often), in this order.

    A text with fewer words has one element of all its words; one without words has none.
    """
    words, starts = hash_words(texts)
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(texts)), counts)
    runs = hash_runs(words, size)
    whole = owner[: len(runs)] == owner[size - 1 :]
    keys = [_keys(owner[: len(runs)][whole], runs[whole])]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        keys.append(_keys(short, hash_runs(words, n)[starts[short]]))
    once, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (once >> np.uint64(ELEMENT_BITS)).astype(np.int64), once & np.uint64(_ELEMENT), counts


def _keys(owner: np.ndarray, element: np.ndarray) -> np.ndarray:
    return owner.astype(np.uint64) << np.uint64(ELEMENT_BITS) | element >> np.uint64(64 - ELEMENT_BITS)


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, registers: int) -> np.ndarray:
    """The winning element of every register, one row per set; rows of empty sets are zero.

    Each element sends points to random registers at times of a Poisson
    process whose rate is its weight, and the earliest point wins. An element
    stops once its time is past the latest winner of its set.
    """
    best = np.full(sets * registers, np.inf)
    winner = np.zeros(sets * registers, np.uint64)
    time, rate, seed = np.zeros(len(owner)), 1.0 / weight, 0
    while len(owner):
        seed = (seed + 0x9E3779B97F4A7C15) % (1 << 64)
        bits = mix(element + np.uint64(seed))
        time = time - np.log(((bits >> np.uint64(24)) + np.uint64(1)) * 2.0**-40) * rate
        register = owner * registers + (bits & np.uint64(0xFFFFFF)).astype(np.int64) % registers
        np.minimum.at(best, register, time)
        won = best[register] == time
        winner[register[won]] = element[won]
        latest = best.reshape(sets, registers).max(axis=1)
        going = time < latest[owner]
        owner, element, time, rate = owner[going], element[going], time[going], rate[going]
    return winner.reshape(sets, registers)


def similarity(a: np.ndarray, a_weight: np.ndarray, b: np.ndarray, b_weight: np.ndarray) -> float:
    """Exact probability Jaccard index of two sets given as sorted elements with weights."""
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(at_a):
        return 0.0
    ratio = a_weight[at_a] / b_weight[at_b]
    only_a, only_b = a_weight.sum() - a_weight[at_a].sum(), b_weight.sum() - b_weight[at_b].sum()
    order = np.argsort(ratio)
    x, y, ratio = a_weight[at_a][order], b_weight[at_b][order], ratio[order]
    above = only_a + x.sum() - np.concatenate([[0], np.cumsum(x)[:-1]])
    below = only_b + np.concatenate([[0], np.cumsum(y)[:-1]])
    return float(np.sum(1 / (above / x + below / y)))
