"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FINE = 1 << 30


def in_fold(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether a document is in ``fold`` by the CRC-32 of its id as text; a null id is in none."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _labelled(labels: DataFrame, label: str) -> DataFrame:
    """One row of doc_id and label for each labelled document. Of several labels of one document the largest counts."""
    return labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))


def _chosen(share: float) -> Column:
    """Whether a hash of the id is within the first ``share`` of all hashes."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(_FINE)) < F.lit(int(_FINE * min(1.0, share)))


def sample_labels(labels: DataFrame, label: str, most_per_label: int) -> DataFrame:
    """At most about ``most_per_label`` doc_ids of each label, chosen by a hash of the id, with their label.

    Labels are thinned at different rates: this suits models that give every label the same prior.
    """
    rows = _labelled(labels, label)
    kept = F.lit(False)
    for value, n in rows.groupBy("label").count().collect():
        kept = F.when(F.col("label") == F.lit(value), _chosen(most_per_label / n)).otherwise(kept)
    return rows.where(kept)


def sample_documents(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most about ``most`` labelled doc_ids in all, chosen by a hash of the id, with their label.

    One rate holds for all labels, so each keeps its share of the documents.
    """
    rows = _labelled(labels, label)
    return rows.where(_chosen(most / max(1, rows.count())))
