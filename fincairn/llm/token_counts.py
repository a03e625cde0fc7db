"""Token counts of whole texts by a tokenizer file of the ``tokenizers`` library.

The vocabulary drops white space, so a text's tokens are those of the
stretches between white space.  An Arrow function splits texts there, encodes
the stretches it has not met yet in batches of equal size and returns only
the summed lengths.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.vocabularies import vocabulary

WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# A long text is handled in pieces of this many characters, and the tokenizer
# gets batches of this many bytes, so memory does not depend on text lengths.
PIECE_CHARS = 1 << 18
BATCH_BYTES = 1 << 18
# Lengths of this many stretches are remembered by a Python worker (about 50 MB).
REMEMBERED = 1 << 19

# No token, special string or composed character spans ASCII white space.
SAFE_CUT = re.compile(r"[ \t\r\n]")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at white space into pieces of ``size`` characters or slightly more.

    A stretch without white space stays whole, as its tokens may depend on all of it.
    """
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(stretches: Iterable[bytes], size: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The stretches in batches of about ``size`` bytes."""
    batch, held = [], 0
    for stretch in stretches:
        batch.append(stretch)
        held += len(stretch)
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class StretchLengths:
    """Token counts of white-space-free stretches, remembered up to a bound."""

    def __init__(self, content: bytes):
        # Spark runs as many workers as there are cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def total(self, text: str) -> int:
        """Number of tokens of a whole text."""
        return sum(map(self.of_piece, pieces(text)))

    def of_piece(self, piece: str) -> int:
        stretches = piece.encode().split()
        new = set(stretches).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(stretches)
        for batch in balanced(new):
            encoded = self.tokenizer.encode_batch_fast([x.decode() for x in batch], add_special_tokens=False)
            self.known.update(zip(batch, map(len, encoded), strict=True))
        return sum(map(self.known.__getitem__, stretches))


@lru_cache(maxsize=1)
def stretch_lengths(content: bytes) -> StretchLengths:
    """One per Python worker, so that what a task has learned serves the next one."""
    return StretchLengths(content)


def token_count(spark: SparkSession, text: Column, name: str = WORD_VOCABULARY, folder: str | None = None) -> Column:
    """Number of tokens of a text column; null and empty texts have none.

    No begin, end or padding tokens are added and nothing is truncated.
    Special strings inside a text are handled as the tokenizer file says.  The
    file's vocabulary must drop white space.
    """
    content = vocabulary(spark, name, folder)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = stretch_lengths(content.value)
        for column in columns:
            yield pa.array([lengths.total(text.as_py() or "") for text in column], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, limit: int = CONTEXT_TOKENS, name: str = WORD_VOCABULARY, folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Every row gives a row, repeated ones too; other columns are not read.  A
    null text counts as empty.
    """
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), name, folder).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table, with the texts that exceed a 2,048-token context marked."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
