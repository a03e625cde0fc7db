"""Byte-level BPE: texts to token ids by a file of ranks, and ids back to bytes.

The merges of a piece of text are found with a segment tree over its byte
positions.  A leaf holds the rank of the pair that begins at its position, the
root the lowest rank and, among equals, the leftmost position.  A merge changes
three leaves (the pair itself, the one before and the one merged away) and the
nodes above them.  Trees of many pieces are worked on together, one merge of
each at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.vocabularies import vocabulary
from fincairn.llm.words import row_slices

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

# The vocabulary's split pattern, with white space as Unicode defines it.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A text may be cut before any white space that follows other characters.
UNIT = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
INNER_SPACE = regex.compile(r"\p{White_Space} \p{White_Space}|\0")

# Units whose ids a Python worker remembers (about 50 MB).
REMEMBERED = 1 << 18
NONE = np.int32((1 << 31) - 1)
LONGEST_TREE = 1 << 14  # a longer piece gets wider numbers


def units(text: str) -> list[str]:
    """The text in parts that the split pattern handles independently."""
    if INNER_SPACE.search(text):
        return UNIT.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def pieces_of(unit: str) -> list[str]:
    """The matches of the split pattern in a unit."""
    return [unit] if unit.removeprefix(" ").isalpha() else SPLIT.findall(unit)


class Spelling:
    """Bytes for each id, joined for many ids at once."""

    def __init__(self, spelled: dict[int, bytes]):
        self.lengths, self.starts = np.zeros((2, max(spelled) + 1), np.int64)
        ids = np.array(list(spelled))
        self.lengths[ids] = [len(x) for x in spelled.values()]
        self.starts[ids] = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        self.data = np.frombuffer(b"".join(spelled.values()), np.uint8)

    def of(self, ids: np.ndarray, size: int = 1 << 16) -> bytes:
        parts = []
        for i in range(0, len(ids), size):
            lengths = self.lengths[ids[i : i + size]]
            shift = self.starts[ids[i : i + size]] - (np.cumsum(lengths) - lengths)
            parts.append(self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(parts)


class ByteBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array([*sorted(pairs), -1], np.int64)
        self.pair_ranks = np.array([*(pairs[x] for x in self.pairs[:-1].tolist()), NONE], np.int32)
        self.bytes_of = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.bytes = Spelling({rank: token for token, rank in self.ranks.items()})
        self.decimals = Spelling({rank: b" %d" % rank for rank in self.ranks.values()})
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; NONE for pairs that never merge."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NONE)

    def merged(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Ids of pieces of at most ``width`` bytes, a power of two.

        All arrays are flat: piece i has the places from ``i * (width + 2)`` on,
        the last two for what lies beyond its ends, and a tree of ``2 * width``
        nodes whose root is node 1 and whose leaves begin at ``width``.
        """
        n, room = len(pieces), width + 2
        number = np.int32 if width <= LONGEST_TREE else np.int64
        none = np.iinfo(number).max
        lengths = np.array([len(x) for x in pieces])
        ids = np.full((n, room), -1, np.int32)
        filled = np.arange(room) < lengths[:, None]
        ids[filled] = self.bytes_of[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.tile(np.arange(1, room + 1), (n, 1))
        following[np.arange(n), lengths - 1] = width
        before = np.tile(np.arange(-1, room - 1), (n, 1))
        before[:, 0] = width + 1
        tree = np.full((n, 2 * width), none, number)
        # A node is rank * width + position, so the least one is the leftmost of the lowest rank.
        row, at = np.nonzero(filled[:, 1:])
        ranks = self.rank(ids[row, at], ids[row, at + 1])
        merges = ranks < NONE
        tree[row[merges], width + at[merges]] = ranks[merges].astype(number) * width + at[merges]
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

        ids, following, before, tree = (x.ravel() for x in (ids, following, before, tree))
        row = np.arange(n)
        while len(row := row[(least := tree[row * 2 * width + 1]) < none]):
            least = least[least < none]
            first, root = row * room, row * 2 * width
            rank, at = np.divmod(least, number(width))
            gone = following[first + at]
            after, previous = following[first + gone], before[first + at]
            ids[first + at], ids[first + gone] = rank, -1
            following[first + at], before[first + after] = after, at
            # New ranks of the pair before and of the merged one; the place merged away has none.
            left = np.concatenate((ids[first + previous], rank))
            ranks = self.rank(left, np.concatenate((rank, ids[first + after])))
            leaf = np.concatenate((previous, at))
            values = np.where(ranks < NONE, ranks.astype(number) * number(width) + leaf.astype(number), none)
            inner = leaf < width
            roots = np.concatenate((root, root))[inner]
            node = np.concatenate((leaf[inner] + width, gone + width))
            roots = np.concatenate((roots, root))
            tree[roots + node] = np.concatenate((values[inner], np.full(len(gone), none, number)))
            for _ in range(width.bit_length() - 1):
                node >>= 1
                lower = roots + 2 * node
                tree[roots + node] = np.minimum(tree[lower], tree[lower + 1])
        return [x[x >= 0] for x in ids.reshape(n, room)]

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Packed ids of distinct pieces; a piece that is a token is that token."""
        found, by_width = {}, {}
        for piece in pieces:
            if (rank := self.ranks.get(piece)) is not None:
                found[piece] = rank.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, some in by_width.items():
            rows = max(1, (1 << 16) // width)
            for i in range(0, len(some), rows):
                found.update(zip(some[i : i + rows], [x.tobytes() for x in self.merged(some[i : i + rows], width)]))
        return found

    def learn(self, new: set[str]) -> None:
        """Remember the ids of new units."""
        split = [[x.encode() for x in pieces_of(unit)] for unit in new]
        ids = self.encode_pieces({piece for pieces in split for piece in pieces})
        for unit, pieces in zip(new, split):
            self.known[unit] = b"".join([ids[x] for x in pieces])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = [units(text or "") for text in texts]
        new = {unit for parts in split for unit in parts if unit not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = {unit for parts in split for unit in parts}
        self.learn(new)
        for parts in split:
            yield np.frombuffer(b"".join([self.known[x] for x in parts]), np.int32)


@lru_cache(maxsize=1)
def byte_bpe(content: bytes) -> ByteBpe:
    """One per Python worker, so that what a task has learned serves the next one."""
    return ByteBpe(content)


CODED = "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>"


def coded(docs: DataFrame, name: str = BYTE_VOCABULARY, folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, ids_sha256, decoded_sha256.

    The first digest is over the decimal ids joined by one space, the second
    over the bytes that the ids decode to.  Null counts as empty and gives no
    tokens; repeated rows each give a row; other columns are not read.
    """
    content = vocabulary(docs.sparkSession, name, folder)

    @F.arrow_udf(CODED)
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = byte_bpe(content.value)
        for column in columns:
            rows = []
            for _, texts in row_slices(column, 1 << 20):
                for ids in bpe.encode(texts.to_pylist()):
                    rows.append((len(ids), *(hashlib.sha256(x).hexdigest() for x in (bpe.decimals.of(ids)[1:], bpe.bytes.of(ids)))))
            counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", code("text").alias("coded")).select("doc_id", "coded.*")


def encoded(docs: DataFrame, name: str = BYTE_VOCABULARY, folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, ids and ``exact``, whether the ids decode to the text.

    Null counts as empty and has no ids.
    """
    content = vocabulary(docs.sparkSession, name, folder)

    @F.arrow_udf("struct<ids array<int>, exact boolean>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = byte_bpe(content.value)
        for column in columns:
            found, exact = [np.zeros(0, np.int32)], []
            for _, some in row_slices(column, 1 << 20):
                texts = some.to_pylist()
                for text, ids in zip(texts, bpe.encode(texts), strict=True):
                    found.append(ids)
                    exact.append(bpe.bytes.of(ids) == (text or "").encode())
            lists = pa.ListArray.from_arrays(np.cumsum([len(x) for x in found]).astype(np.int32), np.concatenate(found))
            yield pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return docs.select("doc_id", encode("text").alias("coded")).select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.*")


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of the documents table encoded and decoded again."""
    return coded(spark.read.parquet(f"{folder}/documents.parquet"))
