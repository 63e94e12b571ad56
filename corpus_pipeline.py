"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, tables_dir) and works on every document that the
one before has kept. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import decontamination, packing
from pickwise.llm.language import UNDETERMINED, fit_languages, has_letter, language
from pickwise.llm.near_duplicates import without_near_duplicates
from pickwise.llm.queries import piece_file, rank_file
from pickwise.llm.toxicity import fit_toxicity, toxicity
from pickwise.session import new_run_dir
from pickwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the model fitted to the labels finds toxic (a score of 0.5 or more)."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5) if len(model.feature) else docs


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Identifies the language of every document and drops those in none, which have no text or no letter.

    The models learn from the documents that have a ``lang``; the others get the
    language found. If no document has one, there is nothing to learn, and only
    the documents without a letter go.
    """
    model = fit_languages(docs, piece_file())
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    found = docs.select(F.struct("*").alias("row"), language(F.col("text"), model, piece_file()).alias("found"))
    kept = found.where(F.col("found.lang") != UNDETERMINED)
    named = F.coalesce(F.col("row.lang"), F.col("found.lang"))
    return kept.select(F.col("row").withField("lang", named).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts."""
    return decontamination.cut_passages(docs, decontamination.load_phrases(read_table(spark, tables_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, rank_file())
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's table.

    Each stage's result is written to the session's shared folder and read
    again, so a lost executor never repeats an earlier stage.
    """
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
