"""Text fingerprints that are sensitive to edits, by Order MinHash.

A text's k-mers are pairs of neighbouring words, each numbered by its
occurrence.  Their hashes fall into slots; the least one of each slot is
selected.  The selected k-mers of two slots keep their text order and are
hashed together, so a part of the fingerprint changes with the k-mers as well
as with their order.  Everything is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.llm.tables import stored

PARTS = 32  # of a fingerprint; a power of two
SLOTS = 2 * PARTS
LONGEST_WORD = 64  # characters


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def order_minhash(text: Column) -> Column:
    """The parts of a text's fingerprint, sorted; each holds its number in the low bits.

    A text with few words has fewer parts, one without words has none.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda x: x != "")
    # Text without spaces, as in Chinese or packed code, counts by characters.
    words = let(words, lambda w: F.when(F.exists(w, lambda x: F.length(x) > LONGEST_WORD), F.flatten(
        F.transform(w, lambda x: F.when(F.length(x) > LONGEST_WORD, F.split(x, "")).otherwise(F.array(x)))
    )).otherwise(w))
    kmers = let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1)).alias("h"), i.alias("at")))))

    def numbered(s: Column) -> Column:
        """Each k-mer hashed with the number of equal ones before it."""
        places = F.when(F.size(s) > 0, F.sequence(F.lit(0), F.size(s) - 1)).otherwise(F.array().cast("array<int>"))
        firsts = F.filter(places, lambda j: (j == 0) | (s[j]["h"] != F.get(s, j - 1)["h"]))
        return let(firsts, lambda f: F.flatten(F.transform(f, lambda a, r: F.transform(
            F.sequence(a, F.coalesce(F.get(f, r + 1), F.size(s)) - 1), lambda j: F.struct(F.xxhash64(s[j]["h"], j - a).alias("h"), s[j]["at"].alias("at"))
        ))))

    def slot(x: Column) -> Column:
        return F.shiftrightunsigned(x["h"], 64 - (SLOTS.bit_length() - 1))

    def parts(v: Column) -> Column:
        """``v`` has the selected k-mers by slot; two slots make a part."""
        def tuple_hash(x: Column, i: Column) -> Column:
            other = F.get(v, i + 1)
            paired = F.coalesce(F.shiftright(slot(other), 1) == F.shiftright(slot(x), 1), F.lit(False))
            hashed = F.when(~paired, F.xxhash64(x["h"])).when(x["at"] < other["at"], F.xxhash64(x["h"], other["h"])).otherwise(F.xxhash64(other["h"], x["h"]))
            return hashed.bitwiseAND(F.lit(-PARTS)).bitwiseOR(F.shiftright(slot(x), 1))

        leading = F.transform(v, lambda x, i: F.when((i == 0) | (F.shiftright(slot(x), 1) != F.shiftright(slot(F.get(v, i - 1)), 1)), tuple_hash(x, i)))
        return F.filter(leading, lambda x: x.isNotNull())

    def selected(v: Column) -> Column:
        """The least k-mer of each slot, from sorted k-mers."""
        return F.filter(v, lambda x, i: (i == 0) | (slot(x) != slot(F.get(v, i - 1))))

    chosen = let(let(kmers, numbered), lambda v: let(F.sort_array(v), selected))
    return let(let(chosen, lambda v: F.sort_array(F.transform(v, lambda x: F.struct(slot(x).alias("slot"), x["h"].alias("h"), x["at"].alias("at"))))), parts)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts, from 0 to 1, among those that either fingerprint has; 1 for two empty ones."""
    numbers = [F.transform(x, lambda p: p.bitwiseAND(F.lit(PARTS - 1))) for x in (a, b)]
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)).cast("double"), F.size(F.array_union(*numbers))), F.lit(1.0))


def spelled(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def followers(docs: DataFrame) -> DataFrame:
    """For each ``row_key`` the next one by descending doc_id, after the last the first, and the text's length.

    Rows are sorted in ranges; only the first row of each range is compared across ranges.
    """
    by_id = [F.col("doc_id").desc_nulls_last(), F.col("row_key")]
    ranges = docs.select("doc_id", "row_key", "n_chars").distinct().repartitionByRange(*by_id)
    ranges = stored(ranges.withColumn("range", F.spark_partition_id()))
    placed = ranges.withColumns({"next_key": F.lead("row_key").over(Window.partitionBy("range").orderBy(*by_id)), "place": F.row_number().over(Window.partitionBy("range").orderBy(*by_id))})
    heads = placed.where("place = 1").select("range", F.col("row_key").alias("head"))
    every = Window.partitionBy(F.lit(0)).orderBy("range")
    after = F.coalesce(F.lead("head").over(every), F.first("head").over(every))
    return placed.join(heads.select("range", after.alias("next_head")), "range").select("row_key", "doc_id", "n_chars", F.coalesce("next_key", "next_head").alias("next_key"), F.expr("n_chars div 2").alias("half"))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of the texts of ``docs`` (doc_id, text), of half-replaced copies, and their likeness.

    The copy has the text's last half replaced by as much of the beginning of
    the next document by descending doc_id.  Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Null counts as empty.  Rows equal in doc_id and text give one row; other
    rows that share a doc_id, or have none, each count as a document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    order = stored(followers(texts.select("doc_id", "row_key", F.length("text").cast("long").alias("n_chars"))))
    # Both joins read the same two columns, under the same names, by the same key: whole texts are shuffled once.
    texts = texts.select("row_key", "text")
    tails = order.select(F.col("row_key").alias("edited_key"), "next_key", "half").join(texts, F.col("next_key") == F.col("row_key"))
    tails = tails.select(F.col("edited_key").alias("row_key"), F.expr("substring(text, 1, int(half))").alias("tail"))
    edited = texts.join(order, "row_key").join(tails, "row_key").withColumn("edited", F.expr("concat(substring(text, 1, int(n_chars - half)), tail)"))
    prints = stored(edited.select(
        "row_key", "next_key", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash(F.col("text")).alias("parts"), order_minhash(F.col("edited")).alias("edited_parts"),
    ).distinct())
    following = prints.select(F.col("row_key").alias("next_key"), F.col("parts").alias("next_parts"))
    return prints.join(following, "next_key").select(
        "doc_id", "n_chars", "edited_sha256", spelled(F.col("parts")).alias("fingerprint"), spelled(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"), likeness(F.col("parts"), F.col("next_parts")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of the documents table."""
    return edit_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
