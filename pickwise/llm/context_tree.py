"""Context-tree weighting of bytes, worked out from counts.

A byte is eight binary choices, each made at a node (the bits before it). Every
node has a tree of contexts: the last byte, the last two, and so on. At each
depth a Krichevsky-Trofimov estimate of the bit is mixed with the deeper ones,
weighted by how well each has described the training text. All of this depends
on the text only through how often each run of ``DEPTH`` + 1 bytes occurs.

A gram is such a run as a number: the context's bytes, nearest first, then the
byte that follows.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
UPPER = 2


def text_grams(data: np.ndarray) -> np.ndarray:
    """The gram that ends at each byte of ``data`` from position ``DEPTH`` on."""
    n = len(data) - DEPTH
    grams = np.zeros(n, np.uint64)
    for back in range(1, DEPTH + 1):
        grams = grams << np.uint64(8) | data[DEPTH - back : DEPTH - back + n]
    return grams << np.uint64(8) | data[DEPTH:]


def log_factorials(n: np.ndarray) -> np.ndarray:
    """log of Gamma(n + 1/2) / Gamma(1/2) for counts from 0, by Stirling's series above a short table."""
    table = np.concatenate([[0.0], np.cumsum(np.log(np.arange(16) + 0.5))])
    x = np.maximum(n, 16) + 0.5
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n <= 16, table[np.minimum(n, 16).astype(np.int64)], series - 0.5 * np.log(np.pi))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of any sequence with these counts."""
    total = zeros + ones
    x = np.maximum(total, 16) + 1.0
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    table = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 17)))])
    factorial = np.where(total <= 16, table[np.minimum(total, 16).astype(np.int64)], series)
    return log_factorials(zeros) + log_factorials(ones) - factorial


class Level:
    """The nodes of all contexts of one depth: counts, and where each lies among its parents."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int):
        context, byte = grams >> np.uint64(8 * (DEPTH - depth + 1)), grams & np.uint64(255)
        keys, ones, totals = [], [], []
        for bit in range(8):
            prefix = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
            keys.append(context << np.uint64(8) | prefix)
            ones.append(counts * (byte >> np.uint64(7 - bit) & np.uint64(1)))
            totals.append(counts)
        self.keys, self.of = np.unique(np.concatenate(keys), return_inverse=True)
        self.ones = np.bincount(self.of, np.concatenate(ones), len(self.keys))
        self.zeros = np.bincount(self.of, np.concatenate(totals), len(self.keys)) - self.ones

    def parents(self, above: Level) -> np.ndarray:
        parent = self.keys >> np.uint64(16) << np.uint64(8) | self.keys & np.uint64(255)
        return np.searchsorted(above.keys, parent)


def mix_down(zeros: np.ndarray, ones: np.ndarray, log_weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At each node the estimate that the next bit is 1, and the weight of this estimate against deeper ones."""
    weight = 0.5 * np.exp(np.minimum(0.0, log_estimate(zeros, ones) - log_weighted))
    return (ones + 0.5) / (zeros + ones + 1), weight


def weigh(estimate: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """log of the even mixture of a node's own probability and that of its children."""
    return np.logaddexp(estimate, deeper) - np.log(2)


def lower_levels(grams: np.ndarray, counts: np.ndarray) -> tuple[list[Level], list[np.ndarray], list[np.ndarray]]:
    """Nodes, log weighted probabilities and parents of the depths from ``UPPER`` on.

    ``grams`` must hold every gram of the ``UPPER`` nearest bytes that occur in it.
    """
    levels = [Level(grams, counts, depth) for depth in range(UPPER, DEPTH + 1)]
    weighted, parents = [log_estimate(levels[-1].zeros, levels[-1].ones)], []
    for above, below in zip(levels[-2::-1], levels[:0:-1]):
        parents.insert(0, below.parents(above))
        deeper = np.bincount(parents[0], weighted[0], len(above.keys))
        weighted.insert(0, weigh(log_estimate(above.zeros, above.ones), deeper))
    return levels, weighted, parents


class Upper:
    """The depths above ``UPPER``, from sums over the nodes of depth ``UPPER``: at most 65,536 contexts and bits.

    ``nodes`` are keys of depth ``UPPER`` - 1 with the counts of their next bit and
    the summed log weighted probability of their children.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray):
        order = np.argsort(nodes)
        self.nodes, zeros, ones = nodes[order], zeros[order], ones[order]
        weighted = weigh(log_estimate(zeros, ones), deeper[order])
        root, of = np.unique(self.nodes & np.uint64(255), return_inverse=True)
        root_zeros, root_ones = (np.bincount(of, x, len(root)) for x in (zeros, ones))
        root_weighted = weigh(log_estimate(root_zeros, root_ones), np.bincount(of, weighted, len(root)))
        mixed = Mixed.start(len(root)).add(root_zeros, root_ones, root_weighted)
        self.mixed = mixed.below(of).add(zeros, ones, weighted)

    def over(self, level: Level) -> Mixed:
        parent = level.keys >> np.uint64(16) << np.uint64(8) | level.keys & np.uint64(255)
        return self.mixed.below(np.searchsorted(self.nodes, parent))


class Mixed:
    """On the way down a tree: probability of a 1 mixed so far, weight left for deeper contexts, and the total if it ends here."""

    def __init__(self, so_far: np.ndarray, rest: np.ndarray, total: np.ndarray):
        self.so_far, self.rest, self.total = so_far, rest, total

    @staticmethod
    def start(n: int) -> Mixed:
        return Mixed(np.zeros(n), np.ones(n), np.full(n, 0.5))

    def below(self, parents: np.ndarray) -> Mixed:
        return Mixed(self.so_far[parents], self.rest[parents], self.total[parents])

    def add(self, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray) -> Mixed:
        """Mixes in one depth; a context that was never seen leaves the total as it is."""
        one, weight = mix_down(zeros, ones, weighted)
        total = np.where(zeros + ones > 0, self.so_far + self.rest * one, self.total)
        return Mixed(self.so_far + self.rest * weight * one, self.rest * (1 - weight), total)


def gram_scores(grams: np.ndarray, counts: np.ndarray, upper: Upper) -> np.ndarray:
    """log10 of the probability of each gram's last byte after its context. A count of 0 is predicted, not learned from."""
    levels, weighted, parents = lower_levels(grams, counts)
    mixed = upper.over(levels[0])
    for k, level in enumerate(levels):
        mixed = (mixed.below(parents[k - 1]) if k else mixed).add(level.zeros, level.ones, weighted[k])
    one = mixed.total[levels[-1].of].reshape(8, -1)
    bits = grams >> np.arange(7, -1, -1, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=0)
