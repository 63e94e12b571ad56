"""Allow and block rules for URLs, looked up in a memory-mapped array of digests.

A rule is a host and the beginning of a path (``example.org/en/``); it holds
for the host and all its subdomains. The rules are written once as a sorted
array of 64-bit xxhash keys beside their full strings. Every executor gets the
file from Spark and maps it, so a table of any length costs disk, not memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.session import new_run_dir

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


class DigestArray:
    """Strings with a verdict each, found by the 64-bit digest of the string.

    File layout, all numbers little-endian 64-bit: how many entries, their
    digests in order, where each entry's text begins (one more than entries),
    then the texts, each with its verdict's first letter in front.
    """

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view("<u8")[0])
        self.digests = data[8 : 8 + 8 * n].view("<u8")
        self.starts = data[8 + 8 * n : 16 + 16 * n].view("<u8")
        self.texts = data[16 + 16 * n :]

    @staticmethod
    def pack(verdicts: dict[str, str]) -> bytes:
        entries = sorted((xxhash.xxh64_intdigest(text), text, verdict) for text, verdict in verdicts.items())
        texts = [(verdict[0] + text).encode() for _, text, verdict in entries]
        numbers = [len(entries), *(digest for digest, _, _ in entries), *np.cumsum([0, *map(len, texts)]).tolist()]
        return np.array(numbers, "<u8").tobytes() + b"".join(texts)

    def find(self, texts: np.ndarray) -> np.ndarray:
        """The verdict's first letter for each text, or an empty string. Full strings settle equal digests."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), np.uint64, len(texts))
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(texts), "", object)
        open_ = np.flatnonzero(at < len(self.digests))
        while len(open_ := open_[self.digests[at[open_]] == wanted[open_]]):
            for k in open_:
                stored = self.texts[self.starts[at[k]] : self.starts[at[k] + 1]].tobytes().decode()
                if stored[1:] == texts[k]:
                    found[k] = stored[0]
            at[open_] += 1
            open_ = open_[(found[open_] == "") & (at[open_] < len(self.digests))]
        return found


def publish_rules(spark: SparkSession, verdicts: dict[str, str]) -> str:
    """Writes the digest array to the shared folder and has Spark hand it to the executors; returns its name."""
    name = f"rules-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(new_run_dir(spark, "url-rules"), name))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(DigestArray.pack(verdicts)))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", unlisted: str = ALLOW) -> DataFrame:
    """Adds ``judged``, a struct of host, path, rule and verdict, to every row.

    ``rules`` are (verdict, host and path) pairs; the longest rule that fits
    wins and the last of equal ones. A URL that no rule fits has no rule and
    the verdict ``unlisted``, as has a null URL. A column named ``judged`` is replaced.
    """
    verdicts = {rule: verdict for verdict, rule in rules}
    split = [rule.partition("/") for rule in verdicts]
    depths = sorted({host.count(".") + 1 for host, _, _ in split})
    lengths = sorted({len(slash + rest) for _, slash, rest in split})
    name = publish_rules(pages.sparkSession, verdicts)

    @F.pandas_udf("rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rows, candidates = [], []
        for k, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".")
            for depth in depths:
                if depth <= len(labels):
                    suffix = ".".join(labels[-depth:])
                    reach = [suffix + path[:n] for n in lengths if n <= len(path)]
                    candidates += reach
                    rows += [k] * len(reach)
        codes, texts = pd.factorize(np.array(candidates, object))
        found = DigestArray(SparkFiles.get(name)).find(texts)
        rule, verdict = np.full(len(hosts), None, object), np.full(len(hosts), unlisted, object)
        for k, code in zip(rows, codes):
            if found[code] and (rule[k] is None or len(texts[code]) >= len(rule[k])):
                rule[k], verdict[k] = texts[code], ALLOW if found[code] == ALLOW[0] else BLOCK
        return pd.DataFrame({"rule": rule, "verdict": verdict})

    host, path = host_and_path(F.col(url))
    found = look_up(host, path)
    judged = F.struct(host.alias("host"), path.alias("path"), found["rule"].alias("rule"), found["verdict"].alias("verdict"))
    return pages.withColumn("judged", judged)
