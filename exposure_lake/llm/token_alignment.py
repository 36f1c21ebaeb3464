"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text's bytes into intervals. All intervals of both, sorted by where
they start, fall into groups: a new one begins where a start reaches the furthest end so
far. Within a group, tokens that share a byte are linked.

Neither tokenizer joins a space to what stands before it, so a text falls into pieces,
each with one leading space, that can be aligned on their own. Pieces repeat a lot; each
is aligned once per block of documents, or taken from the block before.

How many documents link a pair of tokens is counted in each block, then summed. The sums
go back to the blocks that hold the pair, so neither the links of all documents nor one
table of all pairs has to be in one place.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from exposure_lake.llm.word_bpe import byte_alphabet
from exposure_lake.llm.workspace import stored

#: A block of documents ends when its different pieces have this many characters, or its texts this many pieces.
BLOCK_CHARACTERS, BLOCK_PIECES = 2_000_000, 8_000_000
#: Texts are handled in runs of about this many characters.
RUN_CHARACTERS = 2_000_000
#: Pieces that are encoded in one call.
CALL_PIECES = 10_000
#: Pieces that are joined to one text for a tokenizer, which costs less than a text for each.
ROW_PIECES = 2_000
#: Bits for an id of the second tokenizer and for one of the first in the number of a pair.
B_BITS, A_BITS = 21, 22

_UNEVEN_SPACE = re.compile(r"\s | $")
_PIECE_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)


def pieces_of(text: str) -> list[str]:
    """Cut a text, with a space put before it, where a space follows another character."""
    text = " " + text
    if _UNEVEN_SPACE.search(text):
        return _PIECE_START.split(text)
    return [" " + word for word in text[1:].split(" ")]


def _rows(pieces: list[str]) -> Iterator[list[str]]:
    """Runs of pieces that can be encoded as one text: only the last may end in white space, which would join the next one's."""
    first = 0
    for i, piece in enumerate(pieces, 1):
        if i - first == ROW_PIECES or piece[-1].isspace():
            yield pieces[first:i]
            first = i
    if first < len(pieces):
        yield pieces[first:]


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a sentencepiece one (B) with the bytes of all their tokens."""

    def __init__(self, a_source: str, b_source: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.a, self.b = Tokenizer.from_str(a_source), SentencePieceProcessor(model_proto=b_source)
        self.a.encode_special_tokens = True
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(byte_of.__getitem__, token))
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(names))) for mark in ",|;"]  # an id and what stands behind it in a group
        self.written_lengths = np.array([len(t) for t in self.written])

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both for all pieces in a row, and how many each piece has; none where the tokens' bytes aren't the piece."""
        found = [self._encode_joined(row) or self._encode_each(row) for row in _rows(pieces)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else self._encode_each([])

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """The same from one text that holds all pieces; nothing if the tokens' bytes aren't the pieces."""
        text = "".join(pieces)
        data = text.encode()
        ends = np.cumsum([len(p) for p in pieces] if len(data) == len(text) else [len(p.encode()) for p in pieces])
        flat, sizes = [], []
        for ids, token_bytes, lengths in ((self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.a_bytes, self.a_lengths),
                                          (self.b.encode(text[1:], num_threads=1), self.b_bytes, self.b_lengths)):
            flat.append(np.array(ids, np.int64))
            stops = np.append(0, np.cumsum(lengths[flat[-1]]))
            last = np.searchsorted(stops, ends)
            if b"".join(map(token_bytes.__getitem__, ids)) != data or not np.array_equal(stops[last], ends):
                return None
            sizes.append(np.diff(last, prepend=0))
        return *flat, *sizes

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same with every piece as a text of its own."""
        a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        b = self.b.encode([p[1:] for p in pieces], num_threads=1)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(pieces)) for x in (a, b))
        a_ids, b_ids = (list(chain.from_iterable(x)) for x in (a, b))
        data = "".join(pieces).encode()
        a_flat, b_flat = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        if not (self._cover(data, pieces, self.a_bytes, a_ids, self.a_lengths[a_flat], n_a) and self._cover(data, pieces, self.b_bytes, b_ids, self.b_lengths[b_flat], n_b)):
            whole = np.array([b"".join(map(self.a_bytes.__getitem__, x)) == p.encode() == b"".join(map(self.b_bytes.__getitem__, y)) for p, x, y in zip(pieces, a, b)], bool)
            a_flat, b_flat = a_flat[np.repeat(whole, n_a)], b_flat[np.repeat(whole, n_b)]
            n_a, n_b = n_a * whole, n_b * whole
        return a_flat, b_flat, n_a, n_b

    @staticmethod
    def _cover(data: bytes, pieces: list[str], token_bytes: list[bytes], ids: list[int], lengths: np.ndarray, n: np.ndarray) -> bool:
        """Whether tokens have the bytes of the pieces, each piece its own."""
        ends = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in pieces])
        return b"".join(map(token_bytes.__getitem__, ids)) == data and np.array_equal(np.append(0, np.cumsum(lengths))[np.cumsum(n)], ends)


@lru_cache(maxsize=1)
def _tokenizers(a_source: str, b_source: bytes) -> Tokenizers:
    """The tokenizers, kept for the next task of the same process."""
    return Tokenizers(a_source, b_source)


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group and link two sequences of tokens that cover the same bytes.

    Returns how many tokens of each sequence stand before each group's end, and the
    positions in the two sequences of every pair that overlaps.
    """
    a_end, b_end = np.cumsum(a_lengths), np.cumsum(b_lengths)
    a_start, b_start = a_end - a_lengths, b_end - b_lengths
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    last = np.append(start[order][1:] >= reach[:-1], True)[:len(order)]
    cuts = reach[last]
    first = np.searchsorted(b_end, a_start, "right")
    n = np.searchsorted(b_start, a_end, "left") - first
    of_a = np.repeat(np.arange(len(a_end)), n)
    of_b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    return np.searchsorted(a_end, cuts, "right"), np.searchsorted(b_end, cuts, "right"), of_a, of_b


class _Block:
    """The aligned pieces of some documents, each with a number. Pieces that the block before holds are taken from there."""

    def __init__(self, tokenizers: Tokenizers, before: _Block | None = None):
        self.tokenizers, self.before = tokenizers, before
        if before:
            before.before = None
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and of B, groups, links
        self.links = np.zeros(0, np.int64)
        self.characters = self.used = 0

    def add(self, pieces: list[str]) -> None:
        """Align pieces that the block doesn't hold yet."""
        sizes, links = [self.sizes], [self.links]
        if self.before:
            held = [p for p in pieces if p in self.before.number]
            there = np.fromiter(map(self.before.number.__getitem__, held), np.int64, len(held))
            self.groups += map(self.before.groups.__getitem__, there.tolist())
            sizes.append(self.before.sizes[there])
            links.append(self.before.links_of(there)[0])
            self._enter(held)
            pieces = [p for p in pieces if p not in self.before.number]
        for at in range(0, len(pieces), CALL_PIECES):
            some = pieces[at:at + CALL_PIECES]
            a, b, n_a, n_b = self.tokenizers.encode(some)
            a_cuts, b_cuts, of_a, of_b = coalesce(self.tokenizers.a_lengths[a], self.tokenizers.b_lengths[b])
            self.groups += self._written(a, b, a_cuts, b_cuts, np.cumsum(n_a + n_b))
            last = np.cumsum(n_a)
            n_groups, n_links = (np.diff(np.searchsorted(x, last, side), prepend=0) for x, side in ((a_cuts, "right"), (of_a, "left")))
            sizes.append(np.stack([n_a, n_b, n_groups, n_links], axis=1))
            links.append(a[of_a] << B_BITS | b[of_b])
        self._enter(pieces)
        self.sizes, self.links = np.concatenate(sizes), np.concatenate(links)

    def _enter(self, pieces: list[str]) -> None:
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))
        self.characters += sum(map(len, pieces))

    def _written(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, ends: np.ndarray) -> list[str]:
        """The groups of each piece as text; ``ends`` tells how many tokens of both stand before a piece's end."""
        a_places = np.arange(len(a)) + np.repeat(np.append(0, b_cuts)[:-1], np.diff(a_cuts, prepend=0))
        b_places = np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
        tokens = np.zeros(len(a) + len(b), np.int64)
        tokens[a_places], tokens[b_places] = 3 * a, 3 * b
        tokens[a_places[a_cuts - 1]] += 1
        tokens[b_places[b_cuts - 1]] += 2
        text = "".join(map(self.tokenizers.written.__getitem__, tokens.tolist()))
        stops = np.append(0, np.cumsum(self.tokenizers.written_lengths[tokens]))[ends].tolist()
        return [text[i:max(i, j - 1)] for i, j in zip([0, *stops], stops)]

    def links_of(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of the given pieces, and the position in ``pieces`` that each belongs to."""
        n, end = self.sizes[pieces, 3], np.cumsum(self.sizes[:, 3])[pieces]
        of = np.repeat(np.arange(len(pieces)), n)
        return self.links[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(end - n, n)], of


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    first, size, texts = 0, 0, []
    for i, value in enumerate(batch["text"]):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size > RUN_CHARACTERS:
            yield batch["doc_id"][first:i + 1], texts
            first, size, texts = i + 1, 0, []
    yield batch["doc_id"][first:], texts


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers in order; sorts them, which is faster here than numpy's table of them."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[:len(numbers)]]


def _tally(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per pair."""
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def align(docs: DataFrame, a_source: str, b_source: bytes) -> DataFrame:
    """The tokens of both tokenizers for each text and where their groups end.

    ``docs`` needs ``doc_id`` and ``text``. ``a_source`` is the JSON text of a byte-level
    BPE tokenizer, ``b_source`` the bytes of a sentencepiece model that puts a space before
    a text. Returns ``(doc_id, a, b, a_cuts, b_cuts)``: group ``g`` holds the tokens
    from ``a_cuts[g - 1]`` up to ``a_cuts[g]``, and likewise for ``b``. All are empty for null
    and empty texts and for those that one of the tokenizers doesn't keep byte for byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a_source, b_source))
    names = ["doc_id", "a", "b", "a_cuts", "b_cuts"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*shared.value)
        for batch in batches:
            for doc_ids, texts in _runs(batch):
                rows = []
                for text in texts:
                    a, b, n_a, _ = both.encode(pieces_of(text) if text else [])
                    if not n_a.all():
                        a, b = a[:0], b[:0]
                    a_cuts, b_cuts, _, _ = coalesce(both.a_lengths[a], both.b_lengths[b])
                    rows.append((a, b, a_cuts, b_cuts))
                yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array([r[i] for r in rows], pa.list_(pa.int32())) for i in range(4))], names)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, a array<int>, b array<int>, a_cuts array<int>, b_cuts array<int>")


def _align_blocks(docs: DataFrame, a_source: str, b_source: bytes, block_characters: int) -> DataFrame:
    """A row for each document with the pieces it consists of, and one for each block with its pairs of tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((a_source, b_source))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pieces binary, "
              "pairs array<long>, n_docs array<long>, piece_links binary, links binary")
    names = [c.split()[0] for c in schema.split(", ")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = _tokenizers(*shared.value), TaskContext.get().partitionId() << 32
        block, tallies = _Block(both), []

        def summary() -> pa.RecordBatch:
            pairs, counts = _tally([block.links, *(t[0] for t in tallies)], [np.zeros(len(block.links)), *(t[1] for t in tallies)])
            links = np.searchsorted(pairs, block.links).astype(np.int32)
            cells = [number, *[None] * 7, pairs, counts, block.sizes[:, 3].astype(np.int32).tobytes(), links.tobytes()]
            kinds = [pa.int64(), doc_kind, *[pa.int64()] * 4, pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, kinds)], names)
        for batch in batches:
            doc_kind = batch["doc_id"].type
            for doc_ids, texts in _runs(batch):
                cut = [pieces_of(text) if text else [] for text in texts]
                block.add([p for p in dict.fromkeys(chain.from_iterable(cut)) if p not in block.number])
                rows = []
                for pieces in cut:
                    used = np.fromiter(map(block.number.__getitem__, pieces), np.int32)
                    if not len(used) or not block.sizes[used, 0].all():
                        rows.append((0, 0, 0, 0, "", used[:0]))
                        continue
                    digest = hashlib.sha256(";".join(map(block.groups.__getitem__, used.tolist())).encode()).hexdigest()
                    rows.append((*block.sizes[used].sum(axis=0).tolist(), digest, used))
                n_used = np.array([len(r[5]) for r in rows], np.int64)
                seen = _distinct(np.repeat(np.arange(len(rows)), n_used) << 32 | np.concatenate([r[5] for r in rows] or [np.zeros(0, np.int64)]))
                links, of = block.links_of(seen & 0xFFFFFFFF)
                held = _distinct((seen >> 32)[of] << A_BITS + B_BITS | links) & (1 << A_BITS + B_BITS) - 1
                tallies = [_tally([held, *(t[0] for t in tallies)], [np.ones(len(held)), *(t[1] for t in tallies)])]
                columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
                columns += [pa.array([r[4] for r in rows], pa.string()), pa.array([r[5].tobytes() for r in rows], pa.binary())]
                empty = [pa.nulls(len(rows), k) for k in (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(rows), pa.int64()), doc_ids, *columns, *empty], names)
                block.used += int(n_used.sum())
                if block.characters > block_characters or block.used > BLOCK_PIECES:
                    yield summary()
                    number, block, tallies = number + 1, _Block(both, block), []
        if block.number:
            yield summary()
    return docs.select("doc_id", "text").mapInArrow(blocks, schema)


def _with_counts(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of a block's pairs over the links of each of its documents."""
    is_doc = rows["pairs"].is_null()
    docs, own = rows.filter(is_doc), rows.filter(pa.compute.invert(is_doc))
    sums = np.zeros((1, 2), np.int64)
    if own.num_rows:
        order = np.argsort(totals["pair"].to_numpy())
        values = np.stack([totals["is_best"].to_numpy()[order], totals["n"].to_numpy()[order]], axis=1)
        sizes, links = (np.frombuffer(own[c][0].as_py(), np.int32) for c in ("piece_links", "links"))
        running = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(values[links], axis=0)])
        ends = np.cumsum(sizes)
        sums = running[ends] - running[ends - sizes]
    found = np.array([sums[np.frombuffer(p, np.int32)].sum(axis=0) for p in docs["pieces"].to_pylist()], np.int64).reshape(-1, 2)
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", pa.array(found[:, 0])).append_column("count_sum", pa.array(found[:, 1]))
            .append_column("groups_sha256", docs["groups_sha256"]))


def alignment_statistics(docs: DataFrame, a_source: str, b_source: bytes, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """How the tokens of two tokenizers correspond, for each text and against the whole corpus.

    Takes what ``align`` takes and returns for every row ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links. A pair of ids counts once for each row that
    links it: ``count_sum`` adds the counts of all links, and ``n_best`` tells how many links have
    the highest count of their A id. ``groups_sha256`` is the digest of all groups, written
    ``a1,a2|b1;a3|b2,b3``. Texts without tokens have zeros and an empty digest.
    """
    rows = stored(_align_blocks(docs, a_source, b_source, block_characters), "aligned")
    pairs = rows.where("pairs is not null").select(F.col("block").alias("holder"), F.explode(F.arrays_zip("pairs", "n_docs")).alias("x"))
    pairs = pairs.select("holder", F.col("x.pairs").alias("pair"), "x.n_docs")
    totals = pairs.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", B_BITS))  # at most one row for each id of B
    totals = totals.withColumn("is_best", (F.col("n") == F.max("n").over(of_a)).cast("long"))
    counted = pairs.select("holder", "pair").join(totals, "pair")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("block").cogroup(counted.groupBy("holder")).applyInArrow(
        _with_counts, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
