"""Byte-pair encodings of many words at once, in a trie that shares their beginnings.

The encoding of a beginning of a word follows from its last token: before that
token stands the encoding of a shorter beginning. Only one token can come last,
the one that no merge would join with, or break up against, what stands before it.
So a trie of the distinct words is walked depth first with the last token of each
beginning, and a beginning that many words share is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import inf


class Merges:
    """A vocabulary and its ranked merges. The last character of a word carries ``word_end``."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.joined: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.joined[pair] = rank
            self.made.setdefault(vocabulary[left + right], (rank, *pair))
        self.known: dict[int, bool] = {}
        single = {i for t, i in vocabulary.items() if i not in self.made}
        reached: dict[int, bool] = dict.fromkeys(single, True)
        for token, (rank, left, right) in self.made.items():  # halves come before what they make
            reached[token] = reached.get(left, False) and reached.get(right, False) and self._stay(left, right, rank)
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for text, token in vocabulary.items():
            if reached[token]:
                ends = text.endswith(word_end) and len(text) > len(word_end)
                (self.final if ends else self.inner)[text.removesuffix(word_end) if ends else text] = token
        self.beginnings = {text[:k] for tokens in (self.inner, self.final) for text in tokens for k in range(len(text) + 1)}
        self.start = Reader(self, "")
        self.readers = {"": self.start}

    def _stay(self, left: int, right: int, until: float) -> bool:
        """Whether merges of a rank below ``until`` leave the border between two tokens alone.

        Goes back in time: the token made last is split into its halves, and the
        two tokens then at the border must not have been joined earlier. Of equal
        merges the one further left comes first.
        """
        made, joined = self.made, self.joined
        while True:
            if joined.get((left, right), inf) < until:
                return False
            left_rank, right_rank = made.get(left, (-1,))[0], made.get(right, (-1,))[0]
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                until, left = left_rank, made[left][2]
            else:
                until, right = right_rank + 0.5, made[right][1]

    def apart(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' text is these two tokens. The answers are kept in ``known``."""
        if len(self.known) > 2_000_000:
            self.known.clear()
        found = self.known[left << 32 | right] = self._stay(left, right, inf)
        return found


class Reader:
    """What matters of the text read so far: its longest end with which a token can begin.

    ``tokens`` are the tokens that end here as (length, token), longest first. The
    next reader for each character is worked out when it is first needed.
    """

    def __init__(self, merges: Merges, end: str):
        self.merges, self.end = merges, end
        self.tokens = self._ending(merges.inner, end)
        self.next: dict[str, Reader] = {}
        self.last: dict[str, list[tuple[int, int]]] = {}

    @staticmethod
    def _ending(tokens: dict[str, int], text: str) -> list[tuple[int, int]]:
        return [(len(text) - k, tokens[text[k:]]) for k in range(len(text)) if text[k:] in tokens]

    def read(self, character: str) -> Reader:
        end, merges = self.end + character, self.merges
        while end not in merges.beginnings:
            end = end[1:]
        reader = merges.readers.get(end)
        if reader is None:
            reader = merges.readers[end] = Reader(merges, end)
        self.next[character] = reader
        return reader

    def finish(self, character: str) -> list[tuple[int, int]]:
        """The tokens that can end a word whose last character this is."""
        found = self.last[character] = self._ending(self.merges.final, self.end + character)
        return found


class WordTrie:
    """Distinct words by their beginnings. An edge holds a run of characters, so long words need few nodes."""

    def __init__(self) -> None:
        self.root: dict[str, list] = {}

    def insert(self, word: str) -> None:
        """An edge is [characters, edges below, whether a word ends here]."""
        edges, at = self.root, 0
        while True:
            edge = edges.get(word[at])
            if edge is None:
                edges[word[at]] = [word[at:], {}, True]
                return
            run = edge[0]
            if len(run) > 1 and not word.startswith(run, at):
                same = _shared(run, word, at)
                below = [run[same:], edge[1], edge[2]]
                edge[0], edge[1], edge[2] = run[:same], {run[same]: below}, False
                run = edge[0]
            at += len(run)
            if at == len(word):
                edge[2] = True
                return
            edges = edge[1]

    def encode(self, merges: Merges) -> Iterator[tuple[str, list[int]]]:
        """Every word with its tokens, in one walk. ``path`` has the last token, its length and the reader of each beginning."""
        known, apart = merges.known, merges.apart
        path: list[tuple[int, int, Reader]] = [(-1, 0, merges.start)]
        stack = [("", edge, 1) for edge in self.root.values()]
        while stack:
            before, (run, below, ends), depth = stack.pop()
            del path[depth:]
            reader = path[-1][2]
            for character in run:
                reader = reader.next.get(character) or reader.read(character)
                for size, token in reader.tokens:
                    left = path[-size][0]
                    if left < 0 or (known[pair] if (pair := left << 32 | token) in known else apart(left, token)):
                        break
                path.append((token, size, reader))
            text = before + run
            if ends:  # the last character of a word is another one than inside a word
                reader = path[-2][2]
                for size, token in reader.last.get(character) or reader.finish(character):
                    left = path[-size - 1][0]
                    if left < 0 or (known[pair] if (pair := left << 32 | token) in known else apart(left, token)):
                        break
                tokens, at = [token], len(text) - size
                while at:
                    token, size, _ = path[at]
                    tokens.append(token)
                    at -= size
                yield text, tokens[::-1]
            for edge in below.values():
                stack.append((text, edge, len(path)))


def _shared(run: str, word: str, at: int) -> int:
    """How many characters ``run`` and the rest of ``word`` have in common, by halving."""
    low, high = 1, min(len(run), len(word) - at)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if word.startswith(run[:middle], at) else (low, middle - 1)
    return low
