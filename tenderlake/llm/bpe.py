"""Byte-level BPE encoding and decoding.

A piece of text is encoded by merging, again and again, the leftmost pair of
neighbouring tokens whose merge has the lowest rank. A segment tree over the
ranks of all neighbouring pairs has that pair at its root; a merge changes two
pairs, each a walk from leaf to root, so a piece of n bytes takes O(n log n).

Most pieces are short words that come again: each worker remembers theirs, and
merges the unseen ones of a batch together, one segment tree per row of an
array. Long pieces get a tree of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.remembered import remember

VOCABULARY = "byte_bpe_50k.json"
#: Words whose tokens a Python worker remembers.
REMEMBERED = 500_000
#: Pieces of up to this many bytes are merged together, many at a time.
SHORT = 32
NEVER = np.int64(2**62)

ENCODED = "struct<n_tokens:bigint,ids:binary>"
DIGESTS = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"

#: How this vocabulary family cuts a text into pieces; merges stay within one.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class Codec:
    """Encoder and decoder for one vocabulary file of byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        self.size = max(self.bytes_of) + 1
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        #: (left, right) -> (rank, merged token)
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            self.merges.setdefault(vocab[a] * self.size + vocab[b], (rank, vocab[a + b]))
        self.keys = np.array(sorted(self.merges), np.int64)
        found = np.array([self.merges[k] for k in self.keys.tolist()], np.int64)
        self.ranks, self.merged = found[:, 0], found[:, 1]
        self.split = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self.known: dict[str, bytes] = {}

    # -- encoding

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers.

        A special token's string in a text becomes that token.
        """
        parts = []
        for text in texts:
            if self.split and any(s in text for s in self.special):
                parts.append([self.special.get(x, x) for x in self.split.split(text) if x])
            else:
                parts.append([text])
        words = [[p if isinstance(p, int) else _words(p) for p in part] for part in parts]
        self._learn({w for part in words for p in part if not isinstance(p, int) for w in p})
        known = self.known.__getitem__
        return [
            b"".join(p.to_bytes(4, "little") if isinstance(p, int) else b"".join(map(known, p)) for p in part)
            for part in words
        ]

    def _learn(self, words: set[str]) -> None:
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        if not new:
            return
        cut = {w: PIECES.findall(w) for w in new}
        pieces = list({p for found in cut.values() for p in found})
        raw = [p.encode() for p in pieces]
        ids = dict(zip(pieces, self._merge_all(raw), strict=True))
        for word, found in cut.items():
            self.known[word] = b"".join([ids[p] for p in found])

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > SHORT:
                out[i] = np.array(self._merge_long(piece), "<u4").tobytes()
            else:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, rows in by_width.items():
            for a in range(0, len(rows), 20_000):
                part = rows[a : a + 20_000]
                for i, ids in zip(part, self._merge_short([pieces[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (or NEVER) and merged token of each pair; -1 stands for no token."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NEVER), self.merged[at]

    def _merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge many pieces of up to ``width`` bytes, a segment tree per row.

        Node k of a tree has the children 2k and 2k+1; the leaf ``width + i``
        holds rank * width + i for the pair that starts at byte i, so the least
        value is the lowest rank, and of equal ranks the leftmost.
        """
        n = len(pieces)
        length = np.array([len(p) for p in pieces])
        token = np.full((n, width + 1), -1, np.int64)
        inside = np.arange(width) < length[:, None]
        token[:, :width][inside] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        place = np.arange(width)
        following = np.broadcast_to(place + 1, (n, width)).copy()
        previous = np.broadcast_to(place - 1, (n, width)).copy()
        tree = np.full((n, 2 * width), NEVER, np.int64)
        rank, _ = self._rank(token[:, :-1], token[:, 1:])
        tree[:, width:] = np.where(rank < NEVER, rank * width + place, NEVER)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        rows = np.flatnonzero(tree[:, 1] < NEVER)
        while len(rows):
            left = tree[rows, 1] % width
            right = following[rows, left]
            after = following[rows, right]
            _, merged = self._rank(token[rows, left], token[rows, right])
            token[rows, left] = merged
            token[rows, right] = -1
            following[rows, left] = after
            inner = after < width
            previous[rows[inner], after[inner]] = left[inner]
            before = previous[rows, left]
            self._set(tree, rows, right, np.full(len(rows), NEVER), width)
            rank, _ = self._rank(merged, token[rows, after])
            self._set(tree, rows, left, np.where(rank < NEVER, rank * width + left, NEVER), width)
            has = before >= 0
            rank, _ = self._rank(token[rows[has], before[has]], merged[has])
            self._set(tree, rows[has], before[has], np.where(rank < NEVER, rank * width + before[has], NEVER), width)
            rows = rows[tree[rows, 1] < NEVER]
        kept = token[:, :width] >= 0
        flat = token[:, :width][kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, width: int) -> None:
        """Point update: one leaf in each of ``rows``, then its ancestors."""
        node = at + width
        tree[rows, node] = value
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece of any length with a segment tree of its own."""
        token = self.first[np.frombuffer(piece, np.uint8)].tolist()
        n = len(token)
        width = 1 << (n - 1).bit_length()
        never, size, merges = int(NEVER), self.size, self.merges

        def leaf(i: int, j: int) -> int:
            found = merges.get(token[i] * size + token[j]) if i >= 0 and j < n else None
            return found[0] * width + i if found else never

        tree = [never] * width + [leaf(i, i + 1) for i in range(n)] + [never] * (width - n)
        for k in range(width - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < never:
            left = tree[1] % width
            right = following[left]
            token[left] = merges[token[left] * size + token[right]][1]
            token[right] = -1
            after = following[left] = following[right]
            if after < n:
                previous[after] = left
            before = previous[left]
            for i, value in ((right, never), (left, leaf(left, after)), (before, leaf(before, left))):
                if i >= 0:
                    k = i + width
                    tree[k] = value
                    while k > 1:
                        k >>= 1
                        a, b = tree[2 * k], tree[2 * k + 1]
                        tree[k] = a if a < b else b
        return [t for t in token if t >= 0]

    def rest(self) -> None:
        """Give back the memory of the words met so far; the worker may wait long for its next task."""
        self.known.clear()
        pa.default_memory_pool().release_unused()

    # -- decoding

    def decode(self, ids: bytes) -> str:
        """The text of token ids. Bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


def _words(text: str) -> list[str]:
    """Cut before spaces where a piece always starts: those before another character that is no white space."""
    words = text.split(" ")
    if "" in words[1:] or any(w[0].isspace() for w in words[1:]):
        return regex.split(r"(?= \S)", text, flags=regex.V1)
    return [words[0], *[" " + w for w in words[1:]]]


def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once per worker."""
    return remember(f"codec {path}", lambda: Codec(path))


def _slices(texts: pa.Array, rows: int = 500) -> Iterator[list[str]]:
    """The texts a few at a time, so that a batch is never held twice."""
    for a in range(0, len(texts), rows):
        yield [x or "" for x in texts[a : a + rows].to_pylist()]


def encode(text: Column, vocabulary: str) -> Column:
    """Struct of n_tokens and ids (little-endian unsigned 32-bit). NULL encodes as an empty text."""

    def run(texts: pa.Array) -> pa.Array:
        ids = [x for part in _slices(texts) for x in codec(vocabulary).encode(part)]
        return pa.StructArray.from_arrays(
            [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["n_tokens", "ids"]
        )

    return F.arrow_udf(run, ENCODED).asNondeterministic()(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of ids as ``encode`` returns them; NULL stays NULL."""

    def run(values: pa.Array) -> pa.Array:
        c = codec(vocabulary)
        return pa.array([None if x is None else c.decode(x) for x in values.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Encode and decode each text, and return only n_tokens and digests of ids and decoded text."""

    def digests(c: Codec, texts: pa.Array) -> pa.Array:
        counts, ids_sha, text_sha = [], [], []
        for part in _slices(texts):
            for ids in c.encode(part):
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(c.decode(ids).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        c = codec(vocabulary)
        for texts in batches:
            yield digests(c, texts)
        c.rest()

    return F.arrow_udf(run, DIGESTS).asNondeterministic()(text)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of ids and decoded text."""
    return docs.select("doc_id", round_trip(F.col("text"), vocabulary).alias("m")).select("doc_id", "m.*")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
