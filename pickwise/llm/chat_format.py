"""Conversations as training text, with the spans that a model learns to write.

A template lays out the turns; the control strings that mark them can't occur
inside a text, because the ``escape`` filter breaks them reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame

from pickwise.llm.chat_template import compile_template

CONTROL_STRINGS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)
_BREAK = "\\."
_CONTROL_OR_SLASH = re.compile("|".join([*(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS), r"\\"]))
SEGMENT_CHARS = 1 << 20


def escape(text: object) -> str:
    """Puts a backslash and a dot behind the first character of each control string and doubles backslashes."""
    return _CONTROL_OR_SLASH.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + _BREAK, "" if text is None else str(text))


def unescape(text: str) -> str:
    return re.sub(r"\\([.\\])", lambda m: "" if m[1] == "." else "\\", text)


def read_turns(text: str) -> tuple[list[tuple[str, str]], str]:
    """The (role, text) turns of text that ``TEMPLATE`` made, and what follows the last whole turn."""
    turns, end = [], 0
    for turn in _TURN.finditer(text):
        turns.append((unescape(turn[1]), unescape(turn[2])))
        end = turn.end()
    return turns, text[end:]


def _messages(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[object, dict]]:
    for batch in batches:
        for conv_id, role, text in zip(batch["conv_id"].astype(object), batch["role"], batch["text"]):
            yield None if pd.isna(conv_id) else int(conv_id), {"role": role or "", "text": text or ""}


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """conv_id, segment, formatted text and learned spans [start, end) of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's rows are put in order by turn, then role and text; repeated
    rows stay and a null role or text is empty. Rows without a conv_id make one
    conversation. Text is emitted while it is rendered: a conversation of over
    ``SEGMENT_CHARS`` characters continues in further segments of the same
    partition, in order, so its length never has to fit in memory.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write, rows, held = compile_template(template, {"escape": escape}), [], 0
        for conv_id, messages in groupby(_messages(batches), itemgetter(0)):
            segment, texts, spans, at = 0, [], [], 0
            for text, learned in write({"messages": (m for _, m in messages)}):
                if at and at + len(text) > SEGMENT_CHARS:
                    yield _segments([*rows, (conv_id, segment, "".join(texts), spans)])
                    rows, segment, texts, spans, at = [], segment + 1, [], [], 0
                if learned:
                    spans.append({"start": at, "end": at + len(text)})
                texts.append(text)
                at += len(text)
            rows.append((conv_id, segment, "".join(texts), spans))
            held += at
            if held > SEGMENT_CHARS or segment:
                yield _segments(rows)
                rows, held = [], 0
        yield _segments(rows)

    in_order = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.mapInPandas(render, "conv_id long, segment int, formatted string, learned array<struct<start: long, end: long>>")


def _segments(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "segment", "formatted", "learned"]).astype({"conv_id": "Int64"})
