"""Near-duplicate groups of texts by the overlap of their word shingles.

Every text gets MinHash samples.  Bands of samples propose candidates.  The
samples are also folded into an odd sketch, a bitmap in which every sample
flips one bit: the number of bits in which two sketches differ tells how many
samples differ, most precisely where texts are nearly equal.  Candidates whose
sketches agree enough are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.llm.tables import components, stored
from fincairn.llm.words import SPACED, mix, row_slices, run_hashes, seeds, words_of

SKETCH_WORDS = 8  # 64-bit words of an odd sketch
BAND_SAMPLES = 4


@dataclass(frozen=True)
class Similarity:
    """Texts are linked when ``100 * intersection >= percent * union`` of their shingle sets."""

    shingle_words: int = 5
    percent: int = 80

    @property
    def bands(self) -> int:
        """So many that a pair right at the threshold shares none with a chance below one in ten million."""
        return math.ceil(math.log(1e-7) / math.log(1 - (self.percent / 100) ** BAND_SAMPLES))

    @property
    def differing_bits(self) -> int:
        """Most bits in which the sketches of a linked pair differ: two for each differing sample,
        whose number stays within six standard deviations of its mean."""
        samples, differ = self.bands * BAND_SAMPLES, 1 - self.percent / 100
        return 2 * math.ceil(samples * differ + 6 * math.sqrt(samples * differ * (1 - differ)))


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``length`` words.

    A text of fewer words has one shingle, all of its words; one without words has none.
    """
    words = words_of(texts, SPACED)
    sets = []
    for a, b in zip(words.bounds, words.bounds[1:]):
        sets.append(np.unique(run_hashes(words.hash[a:b], min(length, b - a))) if b > a else words.hash[:0])
    return sets


SKETCH_SCHEMA = "doc_id long, n_shingles long, set_sum long, set_mixed long, bands array<long>, sketch array<long>"


def sketches(docs: DataFrame, like: Similarity) -> DataFrame:
    """Per row: size and digest of the shingle set, its band keys and its odd sketch (none for an empty set)."""
    schema = pa.schema([("doc_id", pa.int64()), *((x, pa.int64()) for x in ("n_shingles", "set_sum", "set_mixed")),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])
    samples = like.bands * BAND_SAMPLES
    factors = (seeds(samples) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = seeds(samples, salt=1).astype(np.uint32)

    def sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Digests, band keys and odd sketches of nonempty sets."""
        every = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        short = (every >> np.uint64(32)).astype(np.uint32)
        bands = np.zeros((len(sets), like.bands), np.uint64)
        odd = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
        rows = np.arange(len(sets))
        for i in range(samples):
            least = np.minimum.reduceat(short * factors[i] + shifts[i], starts).astype(np.uint64)
            key = mix(least + (np.uint64(i + 1) << np.uint64(32)))
            bands[:, i // BAND_SAMPLES] = mix(bands[:, i // BAND_SAMPLES] + key)
            odd[rows, (key >> np.uint64(6)) % np.uint64(SKETCH_WORDS)] ^= np.uint64(1) << (key & np.uint64(63))
        return np.add.reduceat(every, starts), np.add.reduceat(mix(every), starts), bands, odd

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch["text"], 1 << 20):
                sets = shingle_sets(texts, like.shingle_words)
                sizes = np.array([len(x) for x in sets], np.int64)
                full = np.flatnonzero(sizes)
                digests = np.zeros((2, len(sets)), np.int64)
                lists = [np.full(len(sets), None, object) for _ in range(2)]
                if len(full):
                    total, mixed, bands, odd = sketch([sets[i] for i in full])
                    digests[:, full] = total.view(np.int64), mixed.view(np.int64)
                    for column, values in zip(lists, (bands, odd)):
                        column[full] = list(values.view(np.int64))
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), sizes, *digests, *(pa.array(x, pa.list_(pa.int64())) for x in lists)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH_SCHEMA)


def confirmed(pairs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for first, texts in row_slices(left):
            for x, y in zip(shingle_sets(texts, like.shingle_words), shingle_sets(right.slice(first, len(texts)), like.shingle_words)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= like.percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    texts = docs.select("doc_id", "text")
    left = texts.toDF("a", "text_a")
    right = texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def sketches_agree(a: str, b: str, like: Similarity) -> Column:
    differ = " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(SKETCH_WORDS))
    return F.expr(f"{differ} <= {like.differing_bits}")


def pairs_between_parts(open_docs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Candidate pairs (a, b) among ``open_docs`` (doc_id, part) that lie in different parts; no similar pair is missed.

    Similar sets share a shingle among the first ones of each when all are
    ordered from rare to common, and at the first such shingle enough of both
    sets is still to come.  Texts that differ from all others have rare
    shingles of their own in front, so they meet nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch["text"], 1 << 20):
                sets = [pa.array(x.view(np.int64)) for x in shingle_sets(texts, like.shingle_words)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), pa.concat_arrays(sets))
                yield pa.record_batch([*(batch[x].slice(first, len(texts)) for x in ("doc_id", "part")), lists], ["doc_id", "part", "shingles"])

    texts = docs.select("doc_id", "text").join(open_docs, "doc_id").select("doc_id", "part", "text")
    sets = texts.mapInArrow(run, "doc_id long, part long, shingles array<long>")
    entries = stored(sets.select("doc_id", "part", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    by_part = entries.groupBy("shingle", "part").count().groupBy("shingle")
    common = by_part.agg(F.sum("count").alias("common"), F.max_by("part", F.struct("count", "part")).alias("main_part")).where("common > 1")
    ordered = entries.join(common, "shingle", "left").withColumn(
        "at", F.row_number().over(Window.partitionBy("doc_id", "n").orderBy(F.coalesce("common", F.lit(1)), "shingle")) - 1
    )
    front = stored(ordered.where(f"common > 1 and 100 * at <= {100 - like.percent} * n"))
    # Similar sets have so few shingles apart that one of them has at most half: its first
    # shared shingle stands among the nearest ones.  Texts that merely follow one template
    # have more of their own in front of what they share, so they never meet.
    near = f"{2 * like.percent} * at <= {100 - like.percent} * n"
    columns = "doc_id", "part", "n", "at"
    left = front.select("shingle", "main_part", *(F.col(x).alias(f"{x}_a") for x in columns)).where("part_a <> main_part")
    right = front.select("shingle", *(F.col(x).alias(f"{x}_b") for x in columns))
    shared = "least(n_a - at_a, n_b - at_b)"
    able = f"part_a <> part_b AND 100 * {shared} >= {like.percent} * (n_a + n_b - {shared})"
    # Every pair between parts has a side outside the shingle's main part, and one with the shingle near its front.
    near_a, near_b = (near.replace("at", f"at_{x}").replace("* n", f"* n_{x}") for x in "ab")
    met = [left.where(near_a).join(right, "shingle"), left.where(f"NOT ({near_a})").join(right.where(near_b), "shingle")]
    pairs = [x.where(able).select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")) for x in met]
    return pairs[0].union(pairs[1]).distinct()


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks
    the document that has it.  Texts without words are linked with nothing, and
    so are rows without a doc_id, which are kept with a null component.  Rows
    that share a doc_id count as one document: each gives a row, with the
    links of all of them.

    Equal sets are collapsed first.  Within a bucket every set is compared with
    the bucket's first one, so a large group costs one comparison for each
    member.  Buckets that this leaves in several components are then searched
    for links between components by their rarest shingles.
    """
    rows = stored(sketches(docs, like))
    digest = ["n_shingles", "set_sum", "set_mixed"]
    named = rows.where("doc_id is not null and n_shingles > 0")
    sets = stored(named.groupBy(*digest).agg(F.min("doc_id").alias("set_id")))
    members = named.select("doc_id", *digest).join(sets, digest).select("doc_id", "set_id").distinct()
    nodes = stored(rows.join(sets.withColumn("doc_id", F.col("set_id")), ["doc_id", *digest], "left_semi").select("doc_id", "bands", "sketch"))

    keys = nodes.select("doc_id", F.explode("bands").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(keys.join(firsts, "key"))
    sketch = nodes.select("doc_id", "sketch")
    pairs = (
        buckets.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
        .join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
        .where(sketches_agree("sketch_a", "sketch_b", like)).select("a", "b")
    )
    links = stored(confirmed(stored(pairs), docs, like))

    parts = components(links).toDF("doc_id", "part")
    placed = (
        buckets.where("n > 2").join(parts, "doc_id", "left").join(parts.toDF("first", "first_part"), "first", "left")
        .select("key", "doc_id", F.coalesce("part", "doc_id").alias("part"), F.coalesce("first_part", "first").alias("first_part"))
    )
    mixed = placed.where("part <> first_part").select("key").distinct()
    open_docs = stored(placed.join(mixed, "key", "left_semi").select("doc_id", "part").distinct())
    links = links.union(confirmed(stored(pairs_between_parts(open_docs, docs, like)), docs, like))

    same_doc = members.where("doc_id <> set_id").toDF("a", "b")
    whole = components(links.union(same_doc)).toDF("doc_id", "component")
    return (
        rows.select("doc_id", "n_shingles").join(whole, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(3, 85))
