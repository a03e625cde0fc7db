"""Text quality by a small convolutional network over bytes.

Learned filters of eight bytes slide over overlapping chunks that cover the
whole text.  Each filter's largest response in a chunk goes into the chunk's
log-odds, and the mean over the chunks gives the text's probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.words import joined_bytes, row_slices

CHUNK, STEP = 256, 224
FILTERS, WIDTH = 16, 8
PLACES = CHUNK - WIDTH + 1
SAMPLE_TEXTS = 2048  # the network learns from every chunk of at most this many labelled texts
PASSES, BATCH, RATE = 8, 128, 0.01


def chunk_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts, padded with zeros, and each one's text; an empty text has one empty chunk."""
    data, offsets = joined_bytes(texts)
    lengths = np.diff(offsets)
    counts = 1 + np.maximum(0, -(-(lengths - CHUNK) // STEP))
    text = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    at = start[:, None] + np.arange(CHUNK)
    inside = at < lengths[text][:, None]
    chunks = np.zeros(at.shape, np.uint8)
    chunks[inside] = data[(at + offsets[text][:, None])[inside]]
    return chunks, text


class ByteFilters:
    """The network: ``filters`` (byte place, byte value, filter), ``weights`` of the pooled responses, ``bias``."""

    def __init__(self):
        random = np.random.default_rng(0)
        self.filters = random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = np.zeros(FILTERS, np.float32)
        self.bias = np.zeros(1, np.float32)

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        """The log-odds of each chunk, from every filter's largest response at any byte."""
        # Two neighbouring bytes are looked up at once.
        tables = [(self.filters[j][None, :, :] + self.filters[j + 1][:, None, :]).reshape(65536, FILTERS) for j in range(0, WIDTH, 2)]
        out = np.empty(len(chunks), np.float32)
        for i in range(0, len(chunks), 128):
            some = chunks[i : i + 128]
            pairs = some[:, :-1] | some[:, 1:].astype(np.uint16) << 8
            total = tables[0][pairs[:, :PLACES]]
            for j, table in enumerate(tables[1:], 1):
                total += table[pairs[:, 2 * j : 2 * j + PLACES]]
            out[i : i + 128] = np.maximum(total.max(axis=1), 0) @ self.weights
        return out + self.bias

    def fit(self, chunks: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the log loss; only the place of each filter's largest response gets a gradient."""
        random = np.random.default_rng(1)
        self.weights = random.normal(0, 0.1, FILTERS).astype(np.float32)
        state = [(x, np.zeros_like(x), np.zeros_like(x)) for x in (self.filters, self.weights, self.bias)]
        step = 0
        for _ in range(PASSES):
            order = random.permutation(len(chunks))
            for i in range(0, len(order), BATCH):
                some = chunks[order[i : i + BATCH]]
                responses = self.train_responses(some)
                best = responses.argmax(axis=1)
                pooled = np.maximum(np.take_along_axis(responses, best[:, None, :], 1)[:, 0], 0)
                error = (1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - labels[order[i : i + BATCH]]) / len(some)
                back = error[:, None] * self.weights * (pooled > 0)
                slopes = np.zeros_like(self.filters)
                for j in range(WIDTH):
                    values = np.take_along_axis(some, best + j, 1)
                    np.add.at(slopes[j], (values, np.arange(FILTERS)), back)
                step += 1
                for (value, mean, square), slope in zip(state, (slopes, error @ pooled, error.sum(keepdims=True))):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def train_responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter at every byte, by single bytes, for filters that change with every batch."""
        total = self.filters[0][chunks[:, :PLACES]]
        for j in range(1, WIDTH):
            total += self.filters[j][chunks[:, j : j + PLACES]]
        return total


def sampled_chunks(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """All chunks of a bounded number of the texts whose doc_id has a quality label, with that label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch["text"], 1 << 18):
                chunks, text = chunk_bytes(texts)
                yield pa.record_batch([pa.array([x.tobytes() for x in chunks], pa.binary()), batch["quality"].slice(first, len(texts)).take(pa.array(text))], ["chunk", "quality"])

    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInArrow(run, "chunk binary, quality int").toPandas()


def is_held_out() -> Column:
    """Rows that the network never learns from: a third, by a checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> ByteFilters:
    """A network that learned from ``labels`` (doc_id, quality 0 or 1) of texts that are not held out.

    Without any such label every text scores one half.
    """
    model = ByteFilters()
    sample = sampled_chunks(docs, labels.where(~is_held_out()))
    if len(sample):
        sample = sample.sort_values(["chunk", "quality"])
        model.fit(np.frombuffer(b"".join(sample["chunk"]), np.uint8).reshape(-1, CHUNK), sample["quality"].to_numpy(np.float32))
    return model


def quality_score(spark: SparkSession, text: Column, model: ByteFilters) -> Column:
    """Probability from 0 to 1 that a text has quality 1; null counts as empty."""
    network = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for _, some in row_slices(texts, 1 << 18):
            chunks, text = chunk_bytes(some)
            scores.append(1 / (1 + np.exp(-np.bincount(text, network.value.log_odds(chunks)) / np.bincount(text))))
        return pa.array(np.concatenate(scores), pa.float64())

    return score(text)


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted.

    Only the text enters the score.  Repeated rows each give a row; rows
    without a doc_id are scored too.
    """
    score = quality_score(docs.sparkSession, F.col("text"), quality_model(docs, labels))
    return docs.select("doc_id", is_held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of the documents table, learned from the labels table."""
    return scored(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
