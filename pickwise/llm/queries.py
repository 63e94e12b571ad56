"""Each operator applied to the whole table it is meant for: ``query(spark, tables_dir)``."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import chat_format, decontamination, language, packing, sharding, toxicity, url_filter, word_tokens
from pickwise.llm.near_duplicates import near_duplicate_classes
from pickwise.llm.ranked_search import rank_documents
from pickwise.llm.samples import in_fold
from pickwise.llm.scoring import score_texts
from pickwise.llm.vector_search import nearest_vectors
from pickwise.llm.whitening import whitened_vectors
from pickwise.sources.tables import read_table

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def rank_file() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_file() -> str:
    """The vocabulary of 32,000 word pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_file() -> str:
    """The vocabulary of 49,408 word pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what can be read back from the formatted text.

    Per conversation: how many turns, a digest of all roles and texts, length
    and digest of the text under the loss mask, and the formatted length.
    """

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segments = (row for batch in batches for row in zip(batch["conv_id"].astype(object), batch["formatted"], batch["learned"]))
        rows = []
        for conv_id, parts in groupby(segments, lambda row: None if pd.isna(row[0]) else int(row[0])):
            turns_seen = loss_chars = chars = 0
            all_turns, loss, rest = sha256(), sha256(), ""
            for _, text, spans in parts:
                found, rest = chat_format.read_turns(rest + text)
                turns_seen, chars = turns_seen + len(found), chars + len(text)
                for role, said in found:
                    all_turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                for span in spans:
                    learned = chat_format.unescape(text[span["start"] : span["end"]])
                    loss_chars += len(learned)
                    loss.update(learned.encode("utf-8", "replace"))
            rows.append((conv_id, turns_seen, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(rows) == 10_000:
                yield frame(rows)
                rows = []
        yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat_format.format_conversations(turns).mapInPandas(read_back, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), rank_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(digests)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size; copies of a text share a shard."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 16)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict by the rules of ``URL_RULES``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document by a model that never saw the held-out fifth."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 0)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by models that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 0)
    model = language.fit_languages(docs.where(~held_out), piece_file())
    found = language.language(F.col("text"), model, piece_file())
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_passages(F.col("text"), decontamination.load_phrases(benchmark))
    item_ids = F.array_sort(F.transform("found.items", lambda item: item.cast("string")))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document is in."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, ~in_fold(F.col("doc_id"), 1))
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading components of all of them, each with variance 1."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many word pieces every document has, with digests of their ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", word_tokens.encode_and_decode(F.col("text"), word_file()).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
