"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string has a useful property: for every prefix there
is exactly one token with which that prefix's own encoding ends. Storing this
last token for each prefix is enough to read off the encoding, from the end to
the start. Bytes appended later leave all stored tokens as they are, and after
an edit only the tokens from the edit on are worked out anew.

Whether a token may follow another one is decided by undoing merges on both
sides of their border: the pair is valid if no merge across the border would
have come before the merges that made the two tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: The split pattern that belongs to the rank files of this kind of vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task remembers in each of two generations.
REMEMBERED_PIECES = 250_000
#: Answers about neighbouring tokens that a worker remembers.
REMEMBERED_PAIRS = 200_000
#: Texts are returned in batches of about this many tokens.
BATCH_TOKENS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, on the machine that starts the job: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Tokens by bytes, the merge that makes each token, and which tokens may be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], int] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) == 1:
                self.halves[rank] = (rank, rank)
                continue
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left in self.halves and right in self.halves and max(left, right) < rank and self.may_follow(left, right):
                    self.halves[rank] = (left, right)
                    self.pairs[left, right] = rank
                    break
        self.reachable = {token: rank for token, rank in ranks.items() if rank in self.halves}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side."""
        halves, pairs = self.halves, self.pairs
        limit = float("inf")  # merges across the border from this rank on come too late
        while True:
            if pairs.get((left, right), limit) < limit:
                return False
            undo_left = left > right
            for _ in range(2):
                if undo_left:
                    inner = halves[left][1]
                    if inner != left:
                        limit, left = left, inner
                        break
                else:
                    inner = halves[right][0]
                    if inner != right:
                        limit, right = right + 1, inner
                        break
                limit = left if undo_left else right + 1
                undo_left = not undo_left
            else:
                return True


class PrefixEncoding:
    """The encoding of one byte string, kept as the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing stored before changes."""
        token_of, longest, known = self.vocabulary.reachable.get, self.vocabulary.longest, self.vocabulary.neighbours
        if len(known) > REMEMBERED_PAIRS:
            known.clear()
        self.data += more
        data, last = self.data, self.last
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):  # most tokens are short
                token = token_of(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start - 1], token
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self.vocabulary.may_follow(*pair)
                    if not fits:
                        continue
                last.append(token)
                break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Exchange ``data[start:end]``; only prefixes that reach the edit are encoded again."""
        rest = new + self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def ids(self) -> list[int]:
        """The tokens of the whole string."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.token_bytes[out[-1]])
        return out[::-1]


class _Pieces(dict):
    """Encodings of split pieces as the bytes of 32-bit integers, worked out when first asked for.

    When there are too many, those not asked for since the last time are dropped.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = array("i", PrefixEncoding(self.vocabulary, data).ids() if whole is None else (whole,)).tobytes()
        self[piece] = ids
        return ids

    def trim(self) -> None:
        if len(self) > REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def _encoder(shared: Broadcast, pattern: str) -> BatchFunction:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = regex.compile(pattern).findall, _Pieces(shared.value)
        for batch in batches:
            first, size, parts = 0, 0, []
            for i, text in enumerate(value.as_py() for value in batch["text"]):
                pieces.trim()
                parts.append(np.frombuffer(b"".join(map(pieces.__getitem__, split(text or ""))), np.int32))
                size += len(parts[-1])
                if size > BATCH_TOKENS:
                    yield pa.RecordBatch.from_arrays([batch["doc_id"][first:i + 1], _lists(parts)], ["doc_id", "ids"])
                    first, size, parts = i + 1, 0, []
            yield pa.RecordBatch.from_arrays([batch["doc_id"][first:], _lists(parts)], ["doc_id", "ids"])
    return encoded


def _decoder(token_bytes: Callable[[], dict[int, bytes]]) -> BatchFunction:
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes().__getitem__
        for batch in batches:
            out = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(out, pa.binary())], ["doc_id", "ids", "decoded"])
    return decoded


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode whole texts; returns ``(doc_id, ids)``.

    Each match of ``pattern`` is encoded by itself and text that looks like a
    special token is ordinary text. Null texts have no tokens. The vocabulary
    goes to every executor; its size is that of the rank file, not of the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    return docs.select("doc_id", "text").mapInArrow(_encoder(shared, pattern), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Turn ``(doc_id, ids)`` back into bytes; adds ``decoded``. Null ids give empty bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(lambda: shared.value), f"doc_id {kind}, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """What ``decode`` returns for the result of ``encode``, in one pass: one worker per task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    encoded, decoded = _encoder(shared, pattern), _decoder(lambda: shared.value.token_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: decoded(encoded(batches)), f"doc_id {kind}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text; returns counts and digests instead of the tokens.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: the digests are of the
    decimal ids joined by commas and of the decoded bytes.
    """
    return encode_and_decode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
