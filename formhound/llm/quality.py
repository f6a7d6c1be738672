"""Document quality from a small convolutional network over bytes, written in numpy.

Learned filters slide over a text's UTF-8 bytes. The text is covered by overlapping chunks; each chunk keeps
every filter's strongest response, and a document is described by the mean and the maximum of these over
its chunks. A logistic layer turns that into one probability. Scoring reads whole texts, however long.

The network is fitted on the driver on a class-balanced sample of whole labelled texts, at most ``per_label`` of each class.

Rows and columns: a NULL text scores like the empty text. Repeated rows and NULL ids pass through. Only the
id and text columns are inputs of a score. An empty table gives an empty result; with no labelled text, or
only one class, every score is the share of class 1 seen, or a half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formhound.llm.batches import slices, texts
from formhound.llm.sampling import id_remainder, labelled_texts

WIDTH, CHUNK = 4, 512  # bytes under a filter; bytes in a chunk, which overlaps the next by half
HALF = CHUNK // 2


@dataclass
class ByteNetwork:
    filters: np.ndarray  # WIDTH x 256 x filters: what each byte adds at each place under a filter
    bias: np.ndarray
    weights: np.ndarray  # for the means, then for the maxima
    offset: float

    def responses(self, text: bytes) -> np.ndarray:
        """Every filter at every place of the text, filled up with spaces to the width of a filter."""
        data = np.frombuffer(text.ljust(WIDTH), np.uint8)
        places = len(data) - WIDTH + 1
        out = self.filters[0].take(data[:places], axis=0)
        for i in range(1, WIDTH):
            out += self.filters[i].take(data[i:i + places], axis=0)
        return out

    def pooled(self, text: bytes) -> np.ndarray:
        """Strongest response of each filter in each chunk."""
        blocks = []
        for start in range(0, max(len(text), 1), 1 << 20):  # long texts piece by piece, to bound memory
            out = self.responses(text[start:start + (1 << 20) + WIDTH - 1])[:1 << 20]
            blocks.append(np.maximum.reduceat(out, np.arange(0, len(out), HALF), axis=0))
        halves = np.concatenate(blocks)
        chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        return np.maximum(chunks + self.bias, 0)

    def score(self, text: bytes) -> float:
        chunks = self.pooled(text)
        z = float(np.concatenate([chunks.mean(0), chunks.max(0)]) @ self.weights + self.offset)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(sample: list[tuple[bytes, int]], filters: int = 16, epochs: int = 12, rate: float = 0.02, batch: int = 32, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the logistic loss; gradients flow only through the places that won the pooling."""
    random = np.random.default_rng(seed)
    net = ByteNetwork(random.normal(0, 0.1, (WIDTH, 256, filters)).astype("f4"), np.zeros(filters, "f4"),
                      random.normal(0, 0.1, 2 * filters).astype("f4"), 0.0)
    classes = {y for _, y in sample}
    if len(classes) < 2:
        share = np.clip(float(next(iter(classes))) if classes else 0.5, 0.01, 0.99)
        net.weights[:], net.offset = 0, float(np.log(share / (1 - share)))
        return net
    values = [net.filters, net.bias, net.weights, np.zeros(1, "f4")]
    first, second, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = random.permutation(len(sample))
        for at in range(0, len(order), batch):
            slopes = [np.zeros_like(v) for v in values]
            for i in order[at:at + batch]:
                text, label = sample[i]
                data, out = np.frombuffer(text.ljust(WIDTH), np.uint8), net.responses(text)
                starts = range(0, max(1, len(out) - HALF), HALF)
                won = np.array([s + out[s:s + CHUNK].argmax(0) for s in starts])  # chunks x filters
                chunks = np.maximum(np.take_along_axis(out, won, 0) + net.bias, 0)
                top, features = chunks.argmax(0), np.concatenate([chunks.mean(0), chunks.max(0)])
                error = 1 / (1 + np.exp(-np.clip(features @ net.weights + values[3][0], -30, 30))) - label
                slopes[2] += error * features
                slopes[3] += error
                back = np.repeat((error * net.weights[:filters] / len(chunks))[None], len(chunks), 0)
                back[top, np.arange(filters)] += error * net.weights[filters:]
                back *= chunks > 0
                slopes[1] += back.sum(0)
                for j in range(WIDTH):
                    np.add.at(slopes[0][j], (data[won + j], np.arange(filters)), back)
            steps += 1
            for v, g, m, s in zip(values, slopes, first, second):
                g /= batch
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-8)
    net.offset = float(values[3][0])
    return net


def score(documents: DataFrame, net: ByteNetwork, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The input with the probability that each text is of good quality."""
    shared = documents.sparkSession.sparkContext.broadcast(net)
    columns = [c for c in documents.columns if c != score_col]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            scores = pa.array([shared.value.score(t.encode()) for t in texts(batch, text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    kept = documents.select(*columns)
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(score_col, T.DoubleType())]))


def fit_on_labels(documents: DataFrame, labels: DataFrame, per_label: int = 1000) -> ByteNetwork:
    """Fit on whole labelled documents outside the held-out quarter of ids, at most ``per_label`` of each class."""
    learn = labels.where(id_remainder(F.col("doc_id"), 4) != 2)
    return fit([(t.encode(), int(y)) for t, y in labelled_texts(documents, learn, "quality", per_label=per_label)])


def document_quality(spark: SparkSession, data_dir: str, per_label: int = 1000) -> DataFrame:
    """Quality score of every document, from a network fitted on three quarters of the labels, at most ``per_label`` texts of each class."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    net = fit_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"), per_label)
    return score(documents.select("doc_id", "text"), net).select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
