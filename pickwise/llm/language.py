"""Language identification with unigram models over word pieces.

Each language gives every piece of a fixed public vocabulary a probability. A
word's probability is the sum over all ways to build it from pieces, worked out
by a forward pass; no single segmentation is chosen, neither to learn nor to score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.samples import sample_labels
from pickwise.llm.words import text_chunks

UNDETERMINED = "und"
WORD_START = "▁"
LONGEST_WORD = 32
UNKNOWN = 1e-7
_LETTER = regex.compile(r"\p{L}")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _code_points(words: Sequence[str], length: int) -> np.ndarray:
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)


class Pieces:
    """A vocabulary in which the piece that a run of characters forms is found by hash."""

    def __init__(self, pieces: Sequence[str]):
        self.count, self.longest = len(pieces), max(map(len, pieces))
        keys = np.empty(len(pieces), np.uint64)
        for some, codes in _by_length(np.array(pieces, object)):
            keys[some] = self.hash(codes)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def load(path: str) -> Pieces:
        """The ordinary pieces of a sentencepiece model; control and byte pieces are left out."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        kept = (k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)))
        return Pieces([model.id_to_piece(k).lower() for k in kept])

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces, and to which. A table of slots rules most others out before the search."""
        some = np.flatnonzero(self.maybe[self._slot(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[some]), len(self.keys) - 1)
        known = self.keys[at] == keys[some]
        return some[known], self.order[at[known]]

    @staticmethod
    def hash(codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes), np.uint64)
        for k in range(codes.shape[1]):
            out = out * _BASE + codes[:, k] + np.uint64(1)
        return out

    def runs(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray | slice, np.ndarray]]:
        """Every (start, end), the words in which it is a piece and which piece; ``count`` stands for an unknown character."""
        for start in range(codes.shape[1]):
            key = np.zeros(len(codes), np.uint64)
            for end in range(start + 1, min(start + self.longest, codes.shape[1]) + 1):
                key = key * _BASE + codes[:, end - 1] + np.uint64(1)
                words, piece = self.find(key)
                if end == start + 1:
                    single = np.full(len(codes), self.count)
                    single[words] = piece
                    yield start, end, slice(None), single
                elif len(words):
                    yield start, end, words, piece


def _by_length(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for some in np.array_split(at, -(-len(at) // 50_000)):
            yield some, _code_points(words[some].tolist(), int(length))


def split_text(text: str | None) -> list[str]:
    """Lower-case words with a mark at their start."""
    return [WORD_START + w for w in (text or "").lower().split()]


def sample_words(text: str | None) -> list[str]:
    """The words of a text to learn from; of longer ones each part of ``LONGEST_WORD`` characters is an example of its own."""
    words = split_text(text)
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[k : k + LONGEST_WORD] for w in words for k in range(0, len(w), LONGEST_WORD)]
    return words


def _forward(pieces: Pieces, codes: np.ndarray, probability: np.ndarray) -> tuple[np.ndarray, list]:
    """Summed probability of every beginning of each word, per language, and the runs used."""
    sums = np.zeros((codes.shape[1] + 1, len(codes), probability.shape[1]))
    sums[0] = 1
    runs = list(pieces.runs(codes))
    for start, end, words, piece in runs:
        sums[end, words] += sums[start, words] * probability[piece]
    return sums, runs


@dataclass(frozen=True)
class LanguageModel:
    """``probability`` has a row for each piece and one for an unknown character, a column for each language."""

    languages: list[str]
    probability: np.ndarray

    def word_scores(self, pieces: Pieces, words: np.ndarray) -> np.ndarray:
        """log probability of each word in each language, summed over all its segmentations."""
        scores = np.empty((len(words), len(self.languages)))
        long = np.fromiter((len(w) > LONGEST_WORD for w in words), bool, len(words))
        short = np.flatnonzero(~long)
        for some, codes in _by_length(words[short]):
            scores[short[some]] = np.log(_forward(pieces, codes, self.probability)[0][-1])
        for k in np.flatnonzero(long):
            scores[k] = self.long_word_score(pieces, words[k])
        return scores

    def long_word_score(self, pieces: Pieces, word: str, block: int = 4096) -> np.ndarray:
        """The same for a word of any length: one character after the other, scaled so that nothing becomes too small.

        ``near`` are the sums of the last beginnings, as many as a piece can have characters.
        """
        longest, codes = pieces.longest, _code_points([word], len(word))[0]
        near = np.zeros((longest, len(self.languages)))
        near[-1] = 1
        scale = np.zeros(len(self.languages))
        for start in range(0, len(codes), block):
            before = min(start, longest - 1)
            own = codes[start - before : start + block]
            through = np.zeros((len(own), longest, len(self.languages)))
            through[:, -1] = self.probability[-1]
            keys = np.zeros(len(own), np.uint64)
            for size in range(1, min(longest, len(own)) + 1):  # keys of the runs of ``size`` characters that end at each place
                keys[size - 1 :] = np.concatenate([np.zeros(1, np.uint64), keys])[size - 1 : -1] * _BASE + own[size - 1 :] + np.uint64(1)
                ends, piece = pieces.find(keys[size - 1 :])
                through[ends + size - 1, -size] = self.probability[piece]
            for weights in through[before:]:
                total = (near * weights).sum(axis=0)
                near[:-1] = near[1:]
                near[-1] = 1
                near[:-1] /= total
                scale += np.log(total)
        return scale

    def predict(self, pieces: Pieces, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and its posterior probability under equal priors; undetermined with 0 for texts without letters."""
        languages, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        for part in text_chunks(texts):
            words = [split_text(t) for t in texts[part]]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            codes, distinct = pd.factorize(np.array([w for some in words for w in some], object))
            if not len(distinct) or not self.languages:
                continue
            sums = np.zeros((len(codes) + 1, len(self.languages)))
            np.cumsum(self.word_scores(pieces, distinct)[codes], axis=0, out=sums[1:])
            ends = np.cumsum(lengths)
            total = sums[ends] - sums[ends - lengths]
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            for k, text in enumerate(texts[part]):
                if text and _LETTER.search(text):
                    languages[part.start + k] = self.languages[best[k]]
                    scores[part.start + k] = odds[k, best[k]] / odds[k].sum()
        return languages, scores


def fit_pieces(pieces: Pieces, words: np.ndarray, counts: np.ndarray, languages: list[str], rounds: int = 4) -> LanguageModel:
    """Expectation maximisation over all segmentations. ``counts`` has a row for each word, a column for each language."""
    probability = np.full((pieces.count + 1, len(languages)), 1 / pieces.count)
    probability[-1] = UNKNOWN
    for _ in range(rounds):
        expected = np.full(probability.shape, 0.01)
        for some, codes in _by_length(words):
            forward, runs = _forward(pieces, codes, probability)
            backward = np.zeros_like(forward)
            backward[-1] = counts[some] / forward[-1]
            for start, end, at, piece in reversed(runs):
                through = probability[piece] * backward[end, at]
                backward[start, at] += through
                through *= forward[start, at]
                for k in range(len(languages)):
                    expected[:, k] += np.bincount(piece, through[:, k], len(expected))
        probability = expected / expected[:-1].sum(axis=0)
        probability[-1] = UNKNOWN
    return LanguageModel(languages, probability)


def fit_languages(docs: DataFrame, vocabulary: str, most_per_language: int = 1000) -> LanguageModel:
    """Learns a model for each value of ``lang`` from documents that have one.

    At most about ``most_per_language`` documents of each language are used;
    this bounds the fit, which runs in one task.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], int] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["label"]):
                for word in sample_words(text):
                    seen[word, language] = seen.get((word, language), 0) + 1
        if not seen:
            return
        row, words = pd.factorize(np.array([w for w, _ in seen], object))
        column, languages = pd.factorize(np.array([x for _, x in seen], object), sort=True)
        counts = np.zeros((len(words), len(languages)))
        counts[row, column] = list(seen.values())
        model = fit_pieces(Pieces.load(vocabulary), words, counts, list(languages))
        yield pd.DataFrame({"lang": model.languages, "probability": list(model.probability.T.astype(np.float64))})

    sample = docs.select("doc_id", "text").join(F.broadcast(sample_labels(docs, "lang", most_per_language)), "doc_id")
    rows = sample.select("text", "label").repartition(1).mapInPandas(fit, "lang string, probability array<double>").collect()
    return LanguageModel([r["lang"] for r in rows], np.array([r["probability"] for r in rows]).T)


def language(text: Column, model: LanguageModel, vocabulary: str) -> Column:
    """A struct of ``lang`` and ``score`` for each text, with ``und`` and 0 for a null or a text without letters."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = Pieces.load(vocabulary)
        for texts in batches:
            languages, scores = model.predict(pieces, texts.tolist())
            yield pd.DataFrame({"lang": languages, "score": scores})

    return predict.asNondeterministic()(text)  # so that filters on the result don't predict again


def has_letter(text: Column) -> Column:
    """Whether each text has a letter, and so a language; a null has none."""

    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(text and _LETTER.search(text)) for text in texts], dtype=bool)

    return search(text)
