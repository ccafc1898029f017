"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Sample:
    """Texts with their label and the weight that restores the labels' true shares."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, size: int) -> Sample:
    """Up to ``size`` labelled documents.

    ``labels`` has a ``doc_id`` and a 0/1 column ``label``; only rows where
    ``usable`` holds are learned from. Rows are chosen by a hash of their id, so
    the sample does not depend on how the tables are stored.
    """
    known = labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    shares = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))  # at most ``size`` ids
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    table = rows.orderBy(F.xxhash64("doc_id"), "text").select("text", "label").toArrow().combine_chunks()
    values = table["label"].to_numpy().astype(int)
    taken = np.bincount(values, minlength=2)
    weights = np.array([shares.get(v, 0) / max(1, taken[v]) for v in (0, 1)])[values]
    texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
    return Sample(texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks), values, weights / max(weights.mean(), 1e-9) if len(weights) else weights)
