"""Removal of passages that an earlier document holds, by content-defined chunks.

A gear hash rolls over the bytes of each text and cuts it where the hash of the
last 32 bytes is small.  Cuts depend only on the bytes around them, so an
insertion moves no cut behind it, and a passage copied into another text falls
into the same chunks there.  Texts are compared by runs of neighbouring chunks,
so phrases that stand apart in earlier texts do not add up to a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.tables import stored
from fincairn.llm.words import joined_bytes, row_slices, seeds, span_hashes

MEAN_CHUNK = 24
LEAST_CHUNK = 8
LARGEST_CHUNK = 1024
LEAST_PASSAGE = 80  # bytes of neighbouring chunks that are compared as one

GEAR = (seeds(256, salt=7) >> np.uint64(32)).astype(np.uint32)
CHUNK_VALUES = seeds(256, salt=8)
BLOCK = 1 << 17


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks of a text begin and end, from 0 to its length; never inside a character."""
    found = []
    for at in range(0, len(data), BLOCK):
        low = max(0, at - 32)
        rolled = GEAR[data[low : at + BLOCK]]
        for shift in (1, 2, 4, 8, 16):
            rolled[shift:] += rolled[:-shift] << np.uint32(shift)
        small = np.flatnonzero(rolled[at - low :] < (1 << 32) // MEAN_CHUNK) + at + 1
        found.append(small)
    found = np.concatenate(found) if found else np.zeros(0, np.int64)
    found = found[found < len(data)]
    found = found[data[found] & 0xC0 != 0x80]
    found = found[np.diff(found, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    edges = np.concatenate(([0], found[found > 0], [len(data)] if len(data) else [])).astype(np.int64)
    long = np.flatnonzero(np.diff(edges) > LARGEST_CHUNK)
    if len(long):
        more = np.concatenate([np.arange(edges[i] + LARGEST_CHUNK, edges[i + 1], LARGEST_CHUNK) for i in long])
        edges = np.sort(np.concatenate((edges, more[data[more] & 0xC0 != 0x80])))
    return edges


def chunks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cuts of a text and the digest of each chunk between them."""
    edges = cuts(data)
    digests = []
    i = 0
    while i < len(edges) - 1:
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + BLOCK, "right")) - 1)
        part = edges[i : j + 1] - edges[i]
        digests.append(span_hashes(CHUNK_VALUES[data[edges[i] : edges[j]]], part[:-1], part[1:]))
        i = j
    return edges, np.concatenate(digests).view(np.int64) if digests else np.zeros(0, np.int64)


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cuts of a text and its shortest runs of chunks with ``LEAST_PASSAGE`` bytes: first chunk, chunk behind the last, digest.

    There is one run from each chunk on and one up to each chunk, so that the
    runs inside a longer shared passage cover all its chunks.
    """
    edges, digests = chunks(data)
    n = len(digests)
    until = np.searchsorted(edges, edges[:-1] + LEAST_PASSAGE)
    since = np.searchsorted(edges, edges[1:] - LEAST_PASSAGE, "right") - 1
    onward = np.flatnonzero(until <= n)
    back = np.flatnonzero(since >= 0)
    back = back[until[since[back]] != back + 1]
    first, behind = np.concatenate((onward, since[back])), np.concatenate((until[onward], back + 1))
    return edges, first, behind, span_hashes(digests.view(np.uint64), first, behind).view(np.int64)


def texts_as_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, some in row_slices(texts):
        data, offsets = joined_bytes(some)
        for a, b in zip(offsets, offsets[1:]):
            yield data[a:b]


def repeated_spans(data: np.ndarray, earlier: np.ndarray) -> list[tuple[int, int]]:
    """Spans covered by runs of chunks that are among ``earlier`` or stand earlier in the text."""
    edges, first, behind, digests = runs(data)
    seen = np.ones(len(digests), bool)
    seen[np.unique(digests, return_index=True)[1]] = False
    seen |= np.isin(digests, earlier)
    covered = np.bincount(first[seen], minlength=len(edges)) - np.bincount(behind[seen], minlength=len(edges))
    turns = np.flatnonzero(np.diff((np.cumsum(covered) > 0).astype(np.int8), prepend=0))
    return [(a, b) for a, b in edges[turns].reshape(-1, 2).tolist()]


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``text`` cut and two more columns, ``n_removed`` bytes and ``n_spans``.

    A run of neighbouring chunks with ``LEAST_PASSAGE`` bytes or more stays in
    the document with the smallest doc_id that holds it, at its first place
    there; elsewhere it goes.  Other columns pass through, but
    for ones called n_removed or n_spans, which are replaced.  Null and empty
    texts stay.  Rows that share a doc_id count as one document and do not cut
    each other; rows without a doc_id lose only what they repeat themselves.
    """

    @F.arrow_udf("array<long>")
    def digests(texts: pa.Array) -> pa.Array:
        found = [np.unique(runs(data)[3]) for data in texts_as_bytes(texts)]
        return pa.array(found, pa.list_(pa.int64()))

    @F.arrow_udf("struct<text string, n_removed long, n_spans long>")
    def cut(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        kept, removed, counts = [], [], []
        for text, data, known in zip(texts, texts_as_bytes(texts), earlier, strict=True):
            spans = repeated_spans(data, known.values.to_numpy() if known.is_valid else np.zeros(0, np.int64))
            removed.append(sum(b - a for a, b in spans))
            counts.append(len(spans))
            if spans:
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode())
            else:
                kept.append(text.as_py())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())], ["text", "n_removed", "n_spans"])

    held = stored(docs.where("doc_id is not null").select("doc_id", digests("text").alias("digests")))
    held = held.select("doc_id", F.explode("digests").alias("digest"))
    firsts = held.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("digest", "first")
    earlier = held.join(firsts, "digest").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("digest").alias("earlier"))
    rest = [docs[x] for x in docs.columns if x not in ("text", "n_removed", "n_spans")]
    joined = docs.join(earlier.withColumnRenamed("doc_id", "earlier_doc_id"), F.col("doc_id") == F.col("earlier_doc_id"), "left")
    return joined.select(*rest, cut("text", "earlier").alias("cut")).select(*(x for x in docs.columns if x not in ("text", "n_removed", "n_spans")), "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without passages that an earlier document holds: doc_id, text, n_removed, n_spans."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
