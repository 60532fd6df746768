"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def bounded_sample(rows: DataFrame, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each value of ``group``, or all if it has fewer.

    Rows are chosen by a hash of ``doc_id``, at a rate set from the group's
    size, so the choice depends neither on row order nor on partitions. Groups are
    languages or grades: their sizes are few enough to send to every task, and no
    row is shuffled.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("group_rows"))
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return rows.join(F.broadcast(sizes), group).filter(chance * F.col("group_rows") < per_group).drop("group_rows")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """doc_id, text and label of about ``per_label`` documents of each label.

    They are drawn from ``labels`` (doc_id and a column ``label``) before any text is read;
    that list is bounded, so it goes to every task and texts stay where they are.
    """
    drawn = bounded_sample(labels.filter(F.col(label).isNotNull()).select("doc_id", label), label, per_label)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fold(doc_id, folds: int):
    """Fold of a document: CRC-32 of its identifier as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
