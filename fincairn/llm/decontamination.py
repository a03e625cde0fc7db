"""Benchmark items inside documents, by a prefix-filtered join on rare words.

A document holds a window of ten item words only where it holds the window's
rarest word, so only such places are joined with the items.  The words around
each place then decide, exactly and for whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.llm.tables import stored
from fincairn.llm.words import ALPHANUMERIC, row_slices, words_of

WINDOW = 10
REACH = WINDOW - 1
FILTER_BITS = 1 << 23  # one megabyte, however many words the benchmark has
# What stands beyond the first and last word; differs between texts and items.
BEYOND_TEXT, BEYOND_ITEM = 0, 1


def word_filter(words: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each ``word``; other words may share a bit, none is missed."""
    parts = words.groupBy(F.expr(f"(word & {FILTER_BITS - 1}) div 64").alias("part")).agg(F.expr("bit_or(shiftleft(1L, int(word & 63)))").alias("bits"))
    found = np.array(parts.collect(), np.int64).reshape(-1, 2)  # at most 131,072 pairs of numbers
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[found[:, 0]] = found[:, 1].astype(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, words: np.ndarray) -> np.ndarray:
    bits = words & np.uint64(FILTER_BITS - 1)
    return (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def item_words(items: DataFrame) -> DataFrame:
    """item_id, n and the hashed words of every item that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch["text"]):
                words = words_of(texts, ALPHANUMERIC)
                lists = pa.ListArray.from_arrays(words.bounds.astype(np.int32), pa.array(words.hash.view(np.int64)))
                yield pa.record_batch([batch["item_id"].slice(first, len(texts)), lists], ["item_id", "words"])

    texts = items.select(F.col("item_id").cast("string"), "text")
    return texts.mapInArrow(run, "item_id string, words array<long>").where("size(words) > 0").distinct()


def count_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """How often each ``word`` stands in all texts: word, count (no row for absent words)."""
    bitmap = docs.sparkSession.sparkContext.broadcast(word_filter(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in row_slices(batch["text"]):
                found = words_of(texts, ALPHANUMERIC).hash
                found, counts = np.unique(found[may_hold(bitmap.value, found)], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "count"])

    counted = docs.select("text").mapInArrow(run, "word long, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def anchors(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Places in the items where a window's rarest word stands, with the words around each.

    Columns: word, item_id, least (words that a match needs), item_around.
    """
    placed = items.select("item_id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    counts = count_words(docs, placed.select("word").distinct())
    window = Window.partitionBy("item_id").orderBy("at").rowsBetween(0, REACH)
    rarest = placed.join(counts, "word", "left").withColumn("rarest", F.min(F.struct(F.coalesce("count", F.lit(0)), "word", "at")).over(window))
    needed = rarest.where(f"at = 0 or at + {WINDOW} <= n").select("item_id", "rarest.word", "rarest.at").distinct()
    beyond = F.array_repeat(F.lit(BEYOND_ITEM).cast("long"), REACH)
    around = F.slice(F.concat(beyond, "words", beyond), F.col("at") + 1, 2 * REACH + 1)
    return needed.join(items, "item_id").select("word", "item_id", F.least(F.size("words"), F.lit(WINDOW)).alias("least"), around.alias("item_around"))


def places(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Per row: doc_id, a key of the text, n_words, and the places (at, word, around) that may hold one of ``words``."""
    bitmap = docs.sparkSession.sparkContext.broadcast(word_filter(words))
    place = pa.struct([("at", pa.int64()), ("word", pa.int64()), ("around", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch["text"], 1 << 20):
                words = words_of(texts, ALPHANUMERIC)
                at = np.flatnonzero(may_hold(bitmap.value, words.hash))
                text = np.searchsorted(words.bounds, at, "right") - 1
                around = at[:, None] + np.arange(-REACH, REACH + 1)
                inside = (around >= words.bounds[text][:, None]) & (around < words.bounds[text + 1][:, None])
                around = np.where(inside, words.hash[np.where(inside, around, 0)] if len(at) else around, BEYOND_TEXT)
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * (2 * REACH + 1), pa.array(around.ravel().astype(np.uint64).view(np.int64)))
                found = pa.StructArray.from_arrays([pa.array(at - words.bounds[text]), pa.array(words.hash[at].view(np.int64)), lists], fields=list(place))
                by_text = pa.ListArray.from_arrays(np.searchsorted(at, words.bounds).astype(np.int32), found)
                ids = [batch[x].slice(first, len(texts)) for x in ("doc_id", "text_key")]
                yield pa.record_batch([*ids, pa.array(np.diff(words.bounds)), by_text], ["doc_id", "text_key", "n_words", "places"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(run, "doc_id long, text_key long, n_words long, places array<struct<at: long, word: long, around: array<long>>>")


def reach(step: int) -> Column:
    """How many words on one side of the place (``step`` -1 or 1) equal the item's words."""
    matched = F.lit(REACH)
    for i in range(REACH, 0, -1):
        at = REACH + step * i
        matched = F.when(F.col("around")[at] != F.col("item_around")[at], i - 1).otherwise(matched)
    return matched


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): which ``items`` (item_id, text) it holds and how much of it they cover.

    A window is ten consecutive words of an item, or all words of a shorter
    one.  Columns: doc_id, n_words, n_hit (words inside any occurrence of a
    window), n_items, items_sha256 (of the sorted, comma-joined item_ids),
    contaminated, item_ids.  Null or empty texts and items have no words and no
    hits.  Rows that repeat a doc_id each get the result of their own text.
    """
    items = stored(item_words(items))
    wanted = stored(anchors(items, docs))
    rows = stored(places(docs, wanted.select("word").distinct()))
    found = rows.select("doc_id", "text_key", F.explode("places").alias("place")).select("doc_id", "text_key", "place.*")
    matches = (
        found.join(wanted, "word").withColumns({"left": reach(-1), "right": reach(1)}).where("left + right + 1 >= least")
        .select("doc_id", "text_key", "item_id", F.sequence(F.expr("at - left"), F.expr("at + right")).alias("hit"))
    )
    hits = matches.groupBy("doc_id", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    ).withColumnsRenamed({"doc_id": "hit_doc_id", "text_key": "hit_key"})
    joined = rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc_id")) & F.col("text_key").eqNullSafe(F.col("hit_key")), "left")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"), ids.alias("item_ids"),
    )


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table inside the texts of the documents table."""
    return benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
