"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents.

    The sample is the ``rows`` smallest hashes of doc_id, so it is the same on
    every run and does not favour any part of the table.  Only ids are sorted;
    the picked ids are few enough to broadcast.  Rows without a label, and ids
    that carry both labels, are left out.
    """
    known = (labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("most"))
             .filter(F.col("label") == F.col("most")))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label")
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
