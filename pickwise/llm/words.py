"""Words of many texts as arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes: letters A-Z are lower-cased, ASCII characters
that are neither letters nor digits separate words, everything else belongs to
a word. All hashing is array arithmetic over a bounded window of bytes, so
memory follows the number of words, not of Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _word_byte(c: int) -> int:
    if 65 <= c <= 90:
        return c + 32
    return c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32


WORD_BYTES = bytes(map(_word_byte, range(256)))


def split_words(text: str | None) -> list[bytes]:
    """The words of one text as lower-cased UTF-8 bytes; none for a null."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _window_powers() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        ups, downs = (np.full(WINDOW + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        ups[0] = downs[0] = 1
        _powers[0] = np.multiply.accumulate(ups), np.multiply.accumulate(downs)
    return _powers[0]


def hash_words(texts: Sequence[str | None], table: bytes = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts).

    ``table`` says what each byte becomes; words are what spaces then separate.
    The parts of a word that fills whole windows are put together at its end.
    """
    encoded = [(t or "").encode("utf-8", "replace").translate(table) for t in texts]
    text_starts = np.cumsum([0] + [len(e) + 1 for e in encoded])
    joined = b" ".join(encoded) + b" "
    del encoded
    ups, downs = _window_powers()
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    begun: tuple[int, int, int] | None = None  # hash, length and start of a word that goes on in the next window
    while at < len(joined):
        end = min(at + WINDOW, len(joined))
        cut = joined.rfind(b" ", at, end) + 1
        end = cut if cut > at else end
        window = np.frombuffer(joined, np.uint8, end - at, at)
        inside = np.zeros(len(window) + 2, np.int8)
        inside[1:-1] = window != 32
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(window) + 1, np.uint64)
        np.cumsum(window * ups[: len(window)], out=sums[1:])
        found, places = (sums[last] - sums[first]) * downs[first], first + at
        if begun:
            value, length, start = begun
            if window[0] == 32:
                found, places = np.append(np.uint64(value), found), np.append(start, places)
            else:
                found[0] = (value + pow(_BASE, length, 1 << 64) * int(found[0])) & _MASK
                places[0] = start
            begun = None
        if cut <= at:
            begun = int(found[0]), end - int(places[0]), int(places[0])
            found, places = found[1:], places[1:]
        hashes.append(mix(found))
        starts.append(places)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that begin at each position."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD1342543DE82EF95) + words[k : k + n]
    return mix(out)


def text_chunks(texts: Sequence[str | None], most_chars: int = 1 << 22) -> Iterator[slice]:
    """Slices of consecutive texts with about ``most_chars`` characters each; a longer text comes alone."""
    start = held = 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= most_chars:
            yield slice(start, k + 1)
            start, held = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
