"""Encodes texts with a byte-pair vocabulary of words, and decodes them.

A text is cut at white space first. Each distinct piece is normalised and split
into words by the rules in the vocabulary's file; words not met before go into a
trie, which encodes them together. What a worker remembers is bounded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pickwise.llm.word_trie import Merges, WordTrie
from pickwise.llm.words import text_chunks

MOST_KEPT = 1 << 26
PLAIN = re.compile(rb"([A-Za-z]+)([.,;:!?]*)")


class WordEncoder:
    """A vocabulary file's tokenizer. Ids are little-endian 32-bit numbers in a row."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = Merges(model["vocab"], pairs, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.packed = {i: i.to_bytes(4, "little") for i in (*model["vocab"].values(), *self.special.values())}
        self.known: dict[bytes, bytes] = {}
        self.kept = 0

    def _words(self, piece: bytes) -> list[str | int]:
        """The words of a piece without white space; a special string is its id.

        Plain letters with marks behind them, the most frequent kind, need no rules: they are a word and another one.
        """
        plain = PLAIN.fullmatch(piece)
        if plain:
            return [group.decode().lower() for group in plain.groups() if group]
        text = piece.decode()
        parts = self.cut.split(text) if self.cut else [text]
        words: list[str | int] = []
        for part in parts:
            if part in self.special:
                words.append(self.special[part])
            elif part:
                words += [word for word, _ in self.split(self.normalize(part))]
        return words

    def _learn(self, pieces: set[bytes]) -> None:
        split = {piece: self._words(piece) for piece in pieces}
        trie = WordTrie()
        for word in {w for words in split.values() for w in words if isinstance(w, str)}:
            trie.insert(word)
        packed = self.packed.__getitem__
        ids = {word: b"".join(map(packed, tokens)) for word, tokens in trie.encode(self.merges)}
        for piece, words in split.items():
            found = b"".join([packed(w) if isinstance(w, int) else ids[w] for w in words])
            self.known[piece] = found
            self.kept += len(piece) + len(found) + 200

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text is empty."""
        return [ids for part in self.encode_parts(texts) for ids in part]

    def encode_parts(self, texts: Sequence[str | None]) -> Iterator[list[bytes]]:
        """The same, some texts at a time."""
        for part in text_chunks(texts):
            pieces = [(text or "").encode().split() for text in texts[part]]  # bytes are split at ASCII white space only
            if self.kept > MOST_KEPT:
                self.known.clear()
                self.kept = 0
            self._learn({piece for own in pieces for piece in own}.difference(self.known))
            yield [b"".join(map(self.known.__getitem__, own)) for own in pieces]


class WordDecoder:
    """The tokens of a vocabulary file by their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        names = {i: token for token, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
        self.table = np.empty(max(names) + 1, object)
        self.table[list(names)] = list(names.values())

    def decode(self, ids: bytes | None) -> str:
        return " ".join(self.table[np.frombuffer(ids or b"", "<u4")].tolist())


def encode(text: Column, vocabulary: str) -> Column:
    """The token ids of each text as little-endian 32-bit numbers, by the vocabulary file at ``vocabulary``.

    A null text is empty and has no ids. A special string inside a text is its one id.
    """

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(vocabulary)
        for texts in batches:
            for ids in encoder.encode_parts(texts.tolist()):
                yield pd.Series(ids, dtype=object)

    return run(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The tokens of ids as ``encode`` gives them, special ones too, with a space between tokens.

    The vocabulary has no rule to join tokens, so they are given as they stand in it. A null has no tokens.
    """

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = WordDecoder(vocabulary)
        for batch in batches:
            yield pd.Series(list(map(decoder.decode, batch)), dtype=object)

    return run(ids)


def encode_and_decode(text: Column, vocabulary: str) -> Column:
    """Both ``ids`` as by ``encode`` and what ``decode`` makes of them, ``decoded``, in a struct.

    One worker does both and passes on a few megabytes at a time, so a core needs the memory of one worker, not two.
    """

    @F.pandas_udf("ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = WordEncoder(vocabulary), WordDecoder(vocabulary)
        for texts in batches:
            for ids in encoder.encode_parts(texts.tolist()):
                yield pd.DataFrame({"ids": ids, "decoded": list(map(decoder.decode, ids))}, dtype=object)

    return run(text)
