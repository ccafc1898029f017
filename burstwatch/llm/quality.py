"""Score texts for quality with a convolutional network over their bytes.

The text's bytes are embedded and cut into chunks of 16 that overlap by half, to
the end of the text. Learned filters respond to every chunk; the largest
response of each filter over the document feeds one logistic output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.convnet import MaxPoolNet
from burstwatch.llm.training_sample import labelled_sample
from burstwatch.llm.words import CHUNK_BYTES, binary_column

SAMPLE_DOCUMENTS = 3000
CHUNK, STEP = 16, 8


def fit_quality(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None, size: int = SAMPLE_DOCUMENTS, steps: int = 600
) -> MaxPoolNet | float:
    """Fit on at most ``size`` documents that ``labels.quality`` marks and ``usable`` allows.

    ``steps`` is the number of batches of 32 to learn from. Without labels of both
    kinds the result is their mean.
    """
    sample = labelled_sample(documents, labels, "quality", F.lit(True) if usable is None else usable, size)
    if len(set(sample.labels)) < 2:
        return float(sample.labels.mean()) if len(sample) else 0.5
    data, offsets = binary_column(sample.texts)
    texts = [data[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
    net = MaxPoolNet(256, 4, (CHUNK,), 24, stride=STEP)
    epochs = max(2, round(steps * 32 / len(texts)))
    return net.fit(texts, sample.labels, sample.weights, epochs)


def score_quality(documents: DataFrame, model: MaxPoolNet | float) -> DataFrame:
    """``documents`` with a ``quality`` from 0 to 1 for each whole ``text``.

    Null and empty texts get the score of an empty chunk. A column ``quality`` of
    the input is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            data, offsets = binary_column(batch["text"]) if len(batch) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
            scores, first = [np.zeros(0)], 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
                own = offsets[first : last + 1]
                scores.append(np.full(last - first, net) if isinstance(net, float) else net.score(data[own[0] : own[-1]], own - own[0]))
                first = last
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(np.concatenate(scores))], [*kept, "quality"])

    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c != "quality"]
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept)
    return documents.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(score, f"{kinds}, quality double")
