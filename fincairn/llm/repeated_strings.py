"""Exact removal of long strings that stand earlier in the corpus.

Every string of 100 bytes has an anchor, the 32-byte part with the least hash.
Equal strings have equal anchors at the same place, so the strings around each
occurrence of an anchor form a piece, and only pieces that share their anchor are
compared: the anchors are the first buckets.  A bucket too large for one task, such
as the edge of a passage that many texts quote, is refined: each piece is halved,
and the halves get new buckets by their old one and by the bytes further on that all
strings of the half contain.  Equal halves become one and unlike ones part, until
every bucket is small; a half of one string has nothing left to be compared with.
Small buckets are compared in blocks by suffix sorting, refined in the same manner:
positions are put into buckets by their first bytes, and each bucket is refined by
the buckets that its positions point to further on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.tables import stored
from fincairn.llm.words import joined_bytes, mix, row_slices, seeds

LENGTH = 100
ANCHOR = 32
WITHIN = LENGTH - ANCHOR + 1  # anchors to choose from in each string
BLOCK = 1 << 18
SORTED_AT_ONCE = 1 << 21  # bytes
LARGE_BUCKET = 1 << 18  # bytes of different pieces; larger buckets are refined
VALUES = seeds(256, salt=5)
PLACE = np.uint64((1 << 20) - 1)


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces, which are neighbouring strings with one anchor.

    For each: hash of the anchor, start, number of strings, how far behind the start
    the anchor lies, and whether all its strings stand right before in the same text,
    as in rows of one character; neighbours of that kind are one piece.
    """
    for low in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[low : low + BLOCK + LENGTH - 1]
        hashes, factor = VALUES[part], 0x2545F4914F6CDD1D
        for width in (1, 2, 4, 8, 16):
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            factor = factor * factor % (1 << 64)
        hashes = mix(hashes)
        # The least hash and, among equals, the first place.
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        for width in (1, 2, 4, 8, 16, 32):
            least = np.minimum(least[:-width], least[width:])
        least = np.minimum(least[: -(WITHIN - 64)], least[WITHIN - 64 :])
        place = (least & PLACE).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        n = np.diff(start, append=len(place))
        place = place[start]
        anchor, behind = hashes[place], place - start
        repeats = np.zeros(len(start), bool)
        within = np.flatnonzero((anchor[1:] == anchor[:-1]) & (behind[1:] <= behind[:-1]) & (behind[1:] - n[1:] >= behind[:-1] - n[:-1])) + 1
        steps = place[within] - place[within - 1]
        for step in np.unique(steps):
            equal = np.concatenate((np.zeros(step + 1, np.int64), np.cumsum(part[step:] == part[:-step])))
            some = within[steps == step]
            length = n[some] + LENGTH - 1
            repeats[some] = equal[start[some] + length] - equal[start[some]] == length
        first = np.flatnonzero(~(repeats & np.concatenate(([False], repeats[:-1]))))
        yield anchor[first], start[first] + low, np.add.reduceat(n, first), behind[first], repeats[first]


def equal_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined texts where a whole string starts, and a number for each that equal strings share."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    n = len(data) - LENGTH
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | data[i : i + n]
    bucket = np.unique(first, return_inverse=True)[1].astype(np.int64)
    depth, used = 8, n
    while depth < LENGTH:
        shift = min(depth, LENGTH - depth)
        # Positions alone in their bucket are told apart already.
        shared = np.flatnonzero((np.bincount(bucket) > 1)[bucket])
        further = np.where(shared + shift < n, bucket[np.minimum(shared + shift, n - 1)] + 1, 0)
        refined = np.unique(bucket[shared] * (used + 1) + further, return_inverse=True)[1]
        bucket[shared] = refined + used
        depth, used = depth + shift, used + len(refined)
    lengths = np.array([len(x) for x in texts])
    ends = np.cumsum(lengths)
    at = np.arange(n)
    whole = at + LENGTH <= np.repeat(ends, lengths)
    return at[whole], bucket[whole]


def later_strings(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (doc_id, start, number) of strings in the texts that also start earlier, by doc_id and then by start."""
    at, bucket = equal_strings(texts)
    lengths = np.array([len(x) for x in texts])
    begins = np.cumsum(lengths) - lengths
    text = np.searchsorted(begins, at, "right") - 1
    doc, start = docs[text], starts[text] + at - begins[text]
    order = np.lexsort((start, doc, bucket))
    later = order[1:][bucket[order][1:] == bucket[order][:-1]]
    later = later[np.lexsort((start[later], doc[later]))]
    doc, start = doc[later], start[later]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(doc)), bool), (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))))
    return doc[first], start[first], np.diff(first, append=len(doc))


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of later strings in pieces that come sorted by bucket; a block ends where a bucket does."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["bucket"].to_numpy()
        same = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
        rows = rows.filter(pa.array(same[1:] | same[:-1]))
        found = later_strings(rows["bytes"].to_pylist(), rows["doc_id"].to_numpy(), rows["start"].to_numpy()) if len(rows) else ([], [], [])
        return pa.record_batch([pa.array(found[0], pa.int64()), *(pa.array(x, pa.int64()).cast(pa.int32()) for x in found[1:])], ["doc_id", "start", "n"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["bytes"].nbytes
        if size >= SORTED_AT_ONCE:
            rows = pa.Table.from_batches(held)
            keys = rows["bucket"].to_numpy()
            complete = int(np.searchsorted(keys, keys[-1]))
            if complete:
                yield block(rows.slice(0, complete))
                held = rows.slice(complete).combine_chunks().to_batches()
                size = sum(x["bytes"].nbytes for x in held)
    if held:
        yield block(pa.Table.from_batches(held))


def halves(pieces: DataFrame, width: int) -> DataFrame:
    """Each piece cut in two where the anchor lies ``width`` bytes further behind than ``low``, under new buckets."""
    cut = pieces.withColumn("low", F.explode(F.array("low", F.col("low") + width)))
    # The anchor lies `top` bytes behind the first string of the half and `bottom` behind the last.
    top = F.least("behind", F.col("low") + (width - 1))
    bottom = F.greatest(F.col("behind") - F.octet_length("bytes") + LENGTH, "low")
    cut = cut.withColumns({"top": top, "bottom": bottom}).where("top >= bottom")
    cut = cut.withColumns({"start": F.expr("start + behind - top"), "bytes": F.expr(f"substring(bytes, behind - top + 1, top - bottom + {LENGTH})")})
    shared = F.expr(f"substring(bytes, top - low + 1, {LENGTH - width + 1})")
    return cut.select(F.xxhash64("bucket", "low", shared).alias("bucket"), "low", F.col("top").alias("behind"), "bytes", "doc_id", "start")


def first_pieces(pieces: DataFrame) -> DataFrame:
    """Of equal pieces in a bucket the one that starts first."""
    firsts = pieces.groupBy("bucket", "low", "behind", "bytes").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return stored(firsts.select("bucket", "low", "behind", "bytes", "first.*"))


def later_runs(pieces: DataFrame) -> DataFrame:
    """doc_id, start and n for every run of strings in different pieces that also start earlier."""
    found, width = [], WITHIN
    while True:
        large = stored(pieces.groupBy("bucket").agg(F.count("*").alias("pieces"), F.sum(F.octet_length("bytes")).alias("size")).where(f"pieces > 1 and size > {LARGE_BUCKET}").select("bucket"))
        small = pieces.join(large, "bucket", "left_anti").select("bucket", "bytes", "doc_id", "start")
        found.append(small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compared, "doc_id long, start int, n int"))
        if large.isEmpty():
            return reduce(DataFrame.union, found)
        width = (width + 1) // 2
        cut = stored(halves(pieces.join(large, "bucket", "left_semi"), width))
        pieces = first_pieces(cut)
        found.append(cut.join(pieces, ["doc_id", "start"], "left_anti").select("doc_id", "start", (F.octet_length("bytes") - (LENGTH - 1)).alias("n")))


def all_pieces(docs: DataFrame) -> DataFrame:
    """doc_id, anchor, start, n, behind and repeats for every piece of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, texts in row_slices(batch["text"], 1 << 21):
                data, offsets = joined_bytes(texts)
                found = [(np.full(len(x[0]), i), *x) for i, (a, b) in enumerate(zip(offsets, offsets[1:])) for x in anchors(data[a:b])]
                if found:
                    row, anchor, start, n, behind, repeats = map(np.concatenate, zip(*found))
                    yield pa.record_batch([pa.array(ids[first + row]), pa.array(anchor.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(behind.astype(np.int32)), pa.array(repeats)],
                                          ["doc_id", "anchor", "start", "n", "behind", "repeats"])

    return docs.mapInArrow(run, "doc_id long, anchor long, start int, n int, behind int, repeats boolean")


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte covered by a 100-byte string that also starts earlier (in a
    smaller doc_id, or before in the same text) is removed.  Null counts as
    empty.  Rows that share a doc_id count as one document whose texts lie on
    top of each other; rows without a doc_id stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id is not null")
    every = all_pieces(named)
    again = every.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    found = stored(every.join(again, "anchor", "left_semi").select("doc_id", "start", "n", "anchor", "behind", "repeats"))
    by_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor", "behind", "repeats")).alias("found"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"doc_id": pa.int64(), "bucket": pa.int64(), "bytes": pa.binary(), "start": pa.int32(), "behind": pa.int32()}
        for batch in batches:
            for first, some in row_slices(batch["text"], 1 << 20):
                data, offsets = joined_bytes(some)
                raw = data.tobytes()
                rows = [(doc.as_py(), x["anchor"], raw[a + x["start"] : min(b, a + x["start"] + x["n"] + LENGTH - 1)], x["start"], x["behind"])
                        for doc, a, b, found in zip(batch["doc_id"].slice(first, len(some)), offsets.tolist(), offsets[1:].tolist(), batch["found"].slice(first, len(some)))
                        for x in found.as_py() if not x["repeats"] and a + x["start"] + LENGTH <= b]
                for i in range(0, len(rows), 20000):
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[i : i + 20000]), types.values())], list(types))

    cut = named.join(by_doc, "doc_id").mapInArrow(cut_out, "doc_id long, bucket long, bytes binary, start int, behind int")
    # Equal pieces are one: the first stays for comparison, the others go whole.
    firsts = first_pieces(cut.withColumn("low", F.lit(0)))
    later = later_runs(firsts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("later"))
    kept = firsts.groupBy("doc_id").agg(F.collect_set("start").alias("firsts"))

    @F.arrow_udf("struct<n_removed long, n_spans long, kept_sha256 string>")
    def remove(texts: pa.Array, found: pa.Array, firsts: pa.Array, later: pa.Array) -> pa.Array:
        rows = []
        for low, some in row_slices(texts):
            data, offsets = joined_bytes(some)
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                edges = np.zeros(b - a + 1, np.int64)
                runs = []
                if found[low + i].is_valid:
                    values = found[low + i].values
                    start, n = values.field("start").to_numpy(), values.field("n").to_numpy()
                    whole = ~np.isin(start, firsts[low + i].values.to_numpy()) if firsts[low + i].is_valid else np.ones(len(start), bool)
                    runs.append((start[whole], n[whole]))
                if later[low + i].is_valid:
                    runs.append([later[low + i].values.field(x).to_numpy() for x in ("start", "n")])
                for start, n in runs:
                    np.add.at(edges, np.minimum(start, b - a), 1)
                    np.add.at(edges, np.minimum(start + n + LENGTH - 1, b - a), -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((int(gone.sum()), spans, hashlib.sha256(data[a:b][~gone].tobytes()).hexdigest()))
        removed, spans, digests = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())], ["n_removed", "n_spans", "kept_sha256"])

    joined = texts.join(by_doc, "doc_id", "left").join(kept, "doc_id", "left").join(later, "doc_id", "left")
    removed = joined.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), remove("text", "found", "firsts", "later").alias("removed"))
    return removed.select("doc_id", "n_bytes", "removed.*")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without 100-byte strings that stand earlier in it."""
    return without_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
