"""Log-likelihood of whole texts, by word frequencies and by a recurrent language model.

Word counts come from all training texts.  The most frequent words are sent to
the executors, up to a fixed number; counts of all other words are joined.  The
recurrent model learns from all training texts too: partitions train copies of
it, whose weighted mean is the next round's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.recurrent_model import HEAD, TAIL, RecurrentModel
from fincairn.llm.tables import stored
from fincairn.llm.words import SPACED, row_slices, seeds, words_of

END = seeds(1, salt=99)  # stands after every text and counts as a word
SENT_WORDS = 1 << 17  # two megabytes of counts
ROUNDS = 2


def is_held_out() -> Column:
    """Texts that nothing is learned from: a seventh, by a checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def marked_texts(texts: pa.Array) -> list[np.ndarray]:
    """Hashed words of each text and the end mark."""
    words = words_of(texts, SPACED)
    return [np.concatenate((words.hash[a:b], END)) for a, b in zip(words.bounds, words.bounds[1:])]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each hashed word stands in the texts: word, count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in row_slices(batch["text"], 1 << 23):
                words, counts = np.unique(np.concatenate(marked_texts(texts)), return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return docs.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


class KnownWords:
    """The most frequent words: sorted hashes with each one's rank and count."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        words = words.view(np.uint64)
        order = np.argsort(words)
        self.words = np.append(words[order], np.uint64(0))
        self.ranks = np.append(order, TAIL)  # of every word that is not among them
        self.counts = np.append(counts[order], 0)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Where each word stands, or the place after the last one."""
        at = np.searchsorted(self.words[:-1], words)
        return np.where((self.words[at] == words) & (at < len(self.words) - 1), at, len(self.words) - 1)


def trained(docs: DataFrame, model: RecurrentModel, known) -> RecurrentModel:
    """The model after it learned from all texts of ``docs``: each partition trains a copy, the copies are averaged."""
    start = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = start.value
        weights = own.packed()  # a worker may serve several tasks
        squares = [np.full_like(x, 0.1) for x in own.weights()]
        learned = 0
        for batch in batches:
            for _, texts in row_slices(batch["text"], 1 << 23):
                ids = [np.minimum(known.value.ranks[known.value.find(x)], TAIL) for x in marked_texts(texts)]
                learned += sum(len(x) for x in ids)
                for _ in own.run(ids, squares):
                    pass
        mean = own.packed() * np.float64(learned)
        own.unpack(weights)
        if learned:
            yield pa.record_batch([[learned], [mean.tobytes()]], ["learned", "weights"])

    copies = docs.select("text").mapInArrow(run, "learned long, weights binary").rdd.map(lambda x: (x[0], np.frombuffer(x[1])))
    # So deep that a handful of sums reaches the driver, however many partitions there are.
    total, weights = copies.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=4)
    model.unpack(weights / total)
    return model


def text_likelihood(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words and one end mark.  ``base_score`` is the log10
    probability by add-one word frequencies, ``score`` the recurrent model's.
    Null and empty texts are one end mark.  Repeated rows each count and each
    give a row; rows without a doc_id are learned from.
    """
    context = docs.sparkSession.sparkContext
    training = docs.where(~is_held_out())
    counts = stored(word_counts(training))
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("count"), "word").limit(SENT_WORDS).toArrow()
    known = context.broadcast(KnownWords(frequent["word"].to_numpy(), frequent["count"].to_numpy()))
    head = frequent["count"].to_numpy()[:HEAD]
    tail_total, tail_kinds = total - int(head.sum()), kinds - len(head)
    model = RecurrentModel(head, tail_total)
    for part in range(ROUNDS if total else 0):
        some = training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part)
        if not some.isEmpty():
            model = trained(some, model, known)
    final = context.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch["text"], 1 << 24):
                rows, ids, rare_words, rare_times = [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for words in marked_texts(texts):
                    at = known.value.find(words)
                    found = at < len(known.value.words) - 1
                    ranks = np.minimum(known.value.ranks[at], TAIL)
                    ids.append(ranks)
                    logs = np.log10(known.value.counts[at] + 1.0)
                    others, times = np.unique(words[~found], return_counts=True)
                    rare_words.append(others)
                    rare_times.append(times)
                    rows.append((len(words), int(found.sum()), logs.sum(), logs[ranks == TAIL].sum(), int((ranks == TAIL).sum())))
                scores = np.zeros(len(rows))
                for some, totals in final.value.run(ids):
                    scores[some] = totals / np.log(10)
                columns = [pa.array(x) for x in zip(*rows)]
                pairs = pa.StructArray.from_arrays([np.concatenate(rare_words).view(np.int64), np.concatenate(rare_times)], ["word", "times"])
                rare = pa.ListArray.from_arrays(np.cumsum([len(x) for x in rare_words]).astype(np.int32), pairs)
                yield pa.record_batch([*(batch[x].slice(first, len(texts)) for x in ("row", "doc_id")), *columns, pa.array(scores), rare],
                                      ["row", "doc_id", "n_tokens", "n_sent", "logs", "tail_logs", "n_tail", "model", "rare"])

    schema = "row long, doc_id long, n_tokens long, n_sent long, logs double, tail_logs double, n_tail long, model double, rare array<struct<word: long, times: long>>"
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    others = rows.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(counts, "word")
    others = others.groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_logs"))
    joined = rows.drop("rare").join(others, "row", "left").fillna(0, ["n_rare", "rare_logs"])
    return joined.select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", (F.col("n_sent") + F.col("n_rare")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("model") + F.col("tail_logs") + F.col("rare_logs") - F.col("n_tail") * float(np.log10(tail_total + tail_kinds + 1))).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every text of the documents table."""
    return text_likelihood(spark.read.parquet(f"{folder}/documents.parquet"))
