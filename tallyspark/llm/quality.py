"""Text quality from a small convolutional network over bytes, in numpy.

A text is covered by overlapping chunks. Learned filters of a few bytes slide over every
chunk, and each keeps its strongest answer there. A text's features are the strongest and
the mean answer of each filter over its chunks; one linear layer turns them into the
probability that the text is of good quality. Odd symbols and shouting wake filters, and
text that repeats itself leaves most of them asleep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import slices

THRESHOLD = 0.7
FILTERS = 16
WIDTH = 5
CHUNK = 256
#: Labelled texts of each class that the network is trained on, and chunks taken of each.
TRAINING_TEXTS = 1000
TRAINING_CHUNKS = 8
EPOCHS = 20
#: Texts whose windows are computed at a time; bounds the working memory.
SLICE_BYTES = 32 << 10


@dataclass
class Network:
    filters: np.ndarray  # WIDTH x 256 x FILTERS: the answer of each filter to each byte
    layer: np.ndarray  # 2 * FILTERS weights and a bias
    base: np.ndarray  # FILTERS thresholds

    def answers(self, data: np.ndarray, windows: int) -> np.ndarray:
        """Answers of all filters to the windows that start at the first ``windows`` bytes."""
        total = np.take(self.filters[0], data[..., :windows], axis=0)
        for k in range(1, WIDTH):
            total += np.take(self.filters[k], data[..., k:k + windows], axis=0)
        return total

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        encoded = [(text or "").encode() for text in texts]
        sizes = np.array([len(text) for text in encoded])
        data = np.frombuffer((b"\0" * WIDTH).join(encoded) + b"\0" * WIDTH, dtype=np.uint8)
        start = np.concatenate(([0], np.cumsum(sizes + WIDTH)[:-1]))
        chunks = -(-sizes // CHUNK)
        owner = np.repeat(np.arange(len(texts)), chunks)
        low = start[owner] + CHUNK * (np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks))
        # the last chunk reaches back over the one before it, so that all are full
        size = np.minimum(sizes[owner], CHUNK)
        low = np.minimum(low, start[owner] + sizes[owner] - size)
        pooled = np.zeros((len(owner), FILTERS), dtype=np.float32)
        for k in range(0, len(owner), SLICE_BYTES // CHUNK):
            a, n = low[k:k + SLICE_BYTES // CHUNK], size[k:k + SLICE_BYTES // CHUNK]
            bytes_of = data[np.minimum(a[:, None] + np.arange(CHUNK + WIDTH - 1), len(data) - 1)]
            answers = self.answers(bytes_of, CHUNK)
            answers[np.arange(CHUNK)[None, :] >= n[:, None]] = -np.inf
            pooled[k:k + len(a)] = np.maximum(answers.max(axis=1) + self.base, 0)
        features = np.zeros((len(texts), 2 * FILTERS), dtype=np.float32)
        some = np.flatnonzero(chunks)
        if len(some):
            first = (np.cumsum(chunks) - chunks)[some]
            features[some, :FILTERS] = np.maximum.reduceat(pooled, first)
            features[some, FILTERS:] = np.add.reduceat(pooled, first) / chunks[some, None]
        return 1 / (1 + np.exp(-(features @ self.layer[:-1] + self.layer[-1]).astype(np.float64)))


def _spread_chunks(text: str) -> np.ndarray:
    """Evenly spread chunks of a text, each with the bytes its last windows need."""
    data = np.frombuffer(text.encode() + b"\0" * (CHUNK + WIDTH), dtype=np.uint8)
    last = max(len(data) - 2 * CHUNK - WIDTH, 0)
    starts = np.linspace(0, last, TRAINING_CHUNKS).astype(int)
    return data[starts[:, None] + np.arange(CHUNK + WIDTH - 1)]


def train_network(texts: list[str], good: np.ndarray, seed: int = 7) -> Network:
    """Fit the network to texts and their 0/1 labels by gradient descent."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                  np.append(rng.normal(0, 0.1, 2 * FILTERS), 0).astype(np.float32), np.zeros(FILTERS, dtype=np.float32))
    if not len(texts):
        return net
    data = np.stack([_spread_chunks(text) for text in texts])
    weight = np.where(good == 1, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3))
    values = [net.filters, net.layer, net.base]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step, column = 0, np.arange(FILTERS)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), 64):
            rows = order[k:k + 64]
            chunks = data[rows].reshape(-1, CHUNK + WIDTH - 1)
            answers = net.answers(chunks, CHUNK)
            at = answers.argmax(axis=1)
            pooled = np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + net.base
            active = np.maximum(pooled, 0).reshape(len(rows), TRAINING_CHUNKS, FILTERS)
            best = active.argmax(axis=1)
            features = np.concatenate([active.max(axis=1), active.mean(axis=1)], axis=1)
            p = 1 / (1 + np.exp(-(features @ net.layer[:-1] + net.layer[-1])))
            error = ((p - good[rows]) * weight[rows] / len(rows)).astype(np.float32)
            back = np.repeat((error[:, None] * net.layer[FILTERS:-1] / TRAINING_CHUNKS)[:, None], TRAINING_CHUNKS, axis=1)
            back[np.arange(len(rows))[:, None], best, column] += error[:, None] * net.layer[:FILTERS]
            back = back.reshape(-1, FILTERS) * (pooled > 0)
            by_filter = np.stack([
                np.bincount((np.take_along_axis(chunks, at + w, axis=1).astype(np.int64) * FILTERS + column).ravel(),
                            weights=back.ravel(), minlength=256 * FILTERS).reshape(256, FILTERS) for w in range(WIDTH)])
            step += 1
            slopes = [by_filter + 1e-4 * net.filters, np.append(error @ features, error.sum()) + 1e-4 * net.layer, back.sum(axis=0)]
            for value, slope, m, s in zip(values, slopes, mean, square):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope ** 2 - s)
                value -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Network:
    """Train on at most ``most`` labelled texts of each class, picked by hash.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 not). Copies of a text count once.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for q in (0, 1)]
    chosen = F.broadcast(picked[0].unionAll(picked[1]))
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "quality").collect()
    texts = dict(sorted((row["text"], row["quality"]) for row in rows))
    return train_network(list(texts), np.array(list(texts.values()), dtype=np.float32))


def score_quality(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each row's whole text.

    Null and empty texts have no answers and get the network's base score. Repeated rows and
    null ids are kept; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.record_batch([rows["doc_id"], pa.array(net.score(rows["text"].to_pylist()), pa.float64())],
                                      ["doc_id", "score"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing, by its id's checksum."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; the network is trained on labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
