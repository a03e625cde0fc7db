"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Cuts are given in characters, texts are stored as UTF-8.  A rolling hash cuts
each text into chunks whose edges depend only on the bytes around them, so
texts that share passages share chunks.  A worker keeps, by the bytes of a
chunk, how many characters it has and whether it holds or may open a marker.
The counts of a text's chunks tell which chunk a cut falls into, and only that
one is read character by character.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.words import seeds

PREFIX, SUFFIX, MIDDLE = MARKERS = (b"<P>", b"<S>", b"<M>")
GEAR = (seeds(256, salt=13) >> np.uint64(32)).astype(np.uint32)
MEAN_CHUNK = 512
LEAST_CHUNK = 64
BLOCK = 1 << 17
# A worker keeps summaries of chunks of up to this size, and of so many bytes together.
LARGEST_KEPT = 1 << 12
KEPT_BYTES = 1 << 26


@dataclass(frozen=True)
class Mix:
    """Percentages: texts left as they are, and rearranged ones that begin with the suffix."""

    plain: int = 10
    suffix_first: int = 20


class Summary(NamedTuple):
    characters: int
    marked: bool  # holds a marker
    opens: bool  # ends like the beginning of a marker


def edges(data: bytes) -> list[int]:
    """Where the chunks of a text begin and end, from 0 to its length; never inside a character."""
    values = np.frombuffer(data, np.uint8)
    found = [0]
    for at in range(0, len(values) if len(values) > LEAST_CHUNK else 0, BLOCK):
        low = max(0, at - 32)
        rolled = GEAR[values[low : at + BLOCK]]
        for shift in (1, 2, 4, 8, 16):
            rolled[shift:] += rolled[:-shift] << np.uint32(shift)
        for edge in (np.flatnonzero(rolled[at - low :] < (1 << 32) // MEAN_CHUNK) + at + 1).tolist():
            if edge - found[-1] >= LEAST_CHUNK and edge < len(data) and data[edge] & 0xC0 != 0x80:
                found.append(edge)
    return [*found, len(data)]


class Summaries:
    """Summaries of chunks, kept by their content up to a bound."""

    def __init__(self) -> None:
        self.known: dict[bytes, Summary] = {}
        self.held = 0

    def of(self, chunk: bytes) -> Summary:
        if (summary := self.known.get(chunk)) is None:
            summary = Summary(len(chunk.decode()), any(x in chunk for x in MARKERS), b"<" in chunk[-2:])
            if len(chunk) <= LARGEST_KEPT:
                if self.held > KEPT_BYTES:
                    self.known.clear()
                    self.held = 0
                self.known[chunk] = summary
                self.held += len(chunk)
        return summary


SUMMARIES = Summaries()


class MeasuredText:
    """A text by the summaries of its chunks."""

    def __init__(self, data: bytes):
        self.data = data
        self.edges = edges(data)
        summaries = [SUMMARIES.of(data[a:b]) for a, b in zip(self.edges, self.edges[1:])]
        self.before = np.cumsum([0, *(x.characters for x in summaries)])
        self.characters = int(self.before[-1])
        self.marked = any(x.marked or x.opens and any(y in data[b - 2 : b + 2] for y in MARKERS) for x, b in zip(summaries, self.edges[1:]))

    def place(self, character: int) -> int:
        """The byte at which a character begins."""
        chunk = int(np.searchsorted(self.before, character, "right")) - 1
        start = self.edges[chunk]
        if character == self.before[chunk]:
            return start
        return start + len(self.data[start : self.edges[chunk + 1]].decode()[: character - int(self.before[chunk])].encode())


def rearranged(data: bytes, draws: tuple[int, int, int, int], mix: Mix) -> tuple[int, str, int | None, int | None, bytes]:
    """Characters, form, characters of prefix and middle, and the output for one text."""
    text = MeasuredText(data)
    n = text.characters
    if not data or text.marked or draws[2] % 100 >= 100 - mix.plain:
        return n, "plain", None, None, data
    first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    a, b = text.place(first), text.place(second)
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if draws[3] % 100 < mix.suffix_first:
        return n, "spm", first, second - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, second - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, mix: Mix = Mix(), seed: int = 1) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n, form, prefix_chars, middle_chars, output.

    Cuts and form are drawn from a hash of ``seed`` and the doc_id, so a text
    gets the same ones in every run; rows without a doc_id share one draw.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, the text as it is: a share of all texts, empty ones,
    and those that hold a marker already.  A null text counts as empty.  Every
    row gives a row; other columns are not read.
    """
    kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    @F.arrow_udf("struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    def arranged(text: pa.Array, *draws: pa.Array) -> pa.Array:
        numbers = zip(*(x.to_pylist() for x in draws))
        rows = [rearranged((x.as_py() or "").encode(), y, mix) for x, y in zip(text, numbers)]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.StructArray.from_arrays([pa.array(x, field.type) for x, field in zip(columns, kind)], fields=list(kind))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25)]
    return docs.select("doc_id", arranged("text", *draws).alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of the documents table, as digests of each output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
