"""Byte-pair encoding of lower-cased words, frequent ones through a lexicon.

The vocabularies meant here mark the end of a word in its last token and drop white
space. Words are counted over the whole corpus; the frequent ones are encoded once and
compiled into a transducer (see ``word_lexicon``) that every worker maps into memory.
All other words are merged when they are met, with the same result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exposure_lake.llm.word_lexicon import LONGEST_WORD, Lexicon, build
from exposure_lake.llm.workspace import shared_folder, write_shared

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: Words in a lexicon. More of them save merging, fewer save work before the job begins.
LEXICON_WORDS = 50_000
#: Characters of distinct pieces of text that a worker remembers before it starts afresh.
REMEMBERED_CHARACTERS = 3_000_000
#: Different pieces of text that a task counts before it passes the counts on.
COUNTED_PIECES = 150_000
#: Texts are handled in runs of about this many characters.
RUN_CHARACTERS = 1_000_000

#: Stands behind the ids of a piece. No id has such bytes, nor do two neighbours where they meet: ids are far below 2 ** 24.
PIECE_END = b"\xff" * 4

#: Below this character all versions of Unicode agree on letters, digits and case.
SETTLED = "԰"
#: Control characters that Python takes for white space and the vocabulary doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(rf"[^\S{_SEPARATORS}]+")


def _settled_pattern() -> str:
    """What this kind of vocabulary takes for a word, for text of settled characters and no white space but line feeds."""
    letters, numbers = ("".join(re.escape(c) for c in map(chr, range(ord(SETTLED))) if unicodedata.category(c)[0] == kind) for kind in "LN")
    return rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\n{letters}{numbers}]+"


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def token_texts(source: str) -> dict[int, str]:
    """Each token as the vocabulary file writes it, by id."""
    config = json.loads(source)
    return {i: token for token, i in config["model"]["vocab"].items()} | {t["id"]: t["content"] for t in config["added_tokens"]}


class WordVocabulary:
    """Merges and special tokens of a vocabulary file, given as its JSON text."""

    def __init__(self, source: str):
        config = json.loads(source)
        model = config["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        alphabet = byte_alphabet()
        self.source = source
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.inner, self.final = np.array([ids[c] for c in alphabet]), np.array([ids[c + end] for c in alphabet])
        self.byte_of = {c: b for b, c in enumerate(alphabet)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        ranked = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(ranked)}
        self.made = np.array([new for *_, new in ranked])
        keys = np.array([a << 32 | b for a, b, _ in ranked])
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place among the merges of each pair of neighbours; one behind all if it has none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], len(self.keys))

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Encode words: in each, join the pair that comes first among the merges, the leftmost of equals, until none is left.

        All words take a step at a time together. Very long ones are merged apart, or the others would wait for them.
        """
        out: list[tuple[int, ...]] = [()] * len(words)
        for i, word in enumerate(words):
            if len(word) > 100:
                out[i] = self._merge_long([*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.final[word[-1]])])
        which = np.array([i for i, word in enumerate(words) if 0 < len(word) <= 100], np.int64)
        sizes = np.array([len(words[i]) for i in which], np.int64)
        data, none = np.frombuffer(b"".join(words[i] for i in which), np.uint8), len(self.keys)
        ids, last = self.inner[data], np.cumsum(sizes) - 1
        ids[last] = self.final[data[last]]
        ranks = self._ranks_of(ids, np.append(ids[1:], 0))
        ranks[last] = none
        while len(which):
            start = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks, start)
            going = best < none
            if going.mean() < 0.7:  # take out the words that are done
                done = np.repeat(~going, sizes)
                values, ends = ids[done].tolist(), np.cumsum(sizes[~going]).tolist()
                for i, a, b in zip(which[~going].tolist(), [0, *ends], ends):
                    out[i] = tuple(values[a:b])
                ids, ranks, which, sizes, best = ids[~done], ranks[~done], which[going], sizes[going], best[going]
                continue
            hits = np.flatnonzero(ranks == np.repeat(np.where(going, best, -1), sizes))
            at = hits[np.searchsorted(hits, start[going])]
            ids[at] = self.made[best[going]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ranks[at] = np.where(at + 1 < start[going] + sizes[going] - 1, 0, none)  # is there a right neighbour?
            ids, ranks, at = ids[kept], ranks[kept], at - np.arange(len(at))
            sizes = sizes - going
            right = at[ranks[at] < none]
            left = at[at > (np.cumsum(sizes) - sizes)[going]] - 1
            changed = np.concatenate([left, right])
            ranks[changed] = self._ranks_of(ids[changed], ids[changed + 1])
        return out

    def _merge_long(self, ids: list[int]) -> tuple[int, ...]:
        """The same for one word with a heap of pairs and linked neighbours, whose time hardly grows faster than the word."""
        before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids)), -1]
        heap = [(self.ranks[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            right = after[i]
            if ids[i] < 0 or right < 0 or self.ranks.get((ids[i], ids[right])) != rank:
                continue  # one of the two has been merged with another neighbour
            ids[i], ids[right], after[i] = int(self.made[rank]), -1, after[right]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                pair = (ids[left], ids[after[left]]) if left >= 0 and after[left] >= 0 else None
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left))
        return tuple(i for i in ids if i >= 0)


class _Splitter:
    """Cuts text into the pieces between white space, and those into words."""

    def __init__(self, vocabulary: WordVocabulary):
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.words_in = re.compile("\n|" + _settled_pattern()).findall
        self.vocabulary, self.public = vocabulary, None

    def pieces(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._between_space(part))]
        return self._between_space(text)

    @staticmethod
    def _between_space(text: str) -> list[str]:
        if any(c in text for c in _SEPARATORS):
            return [p for p in _SPACE.split(text) if p]
        return text.split()

    def words(self, pieces: list[str]) -> tuple[list[str], list[str]]:
        """The pieces in another order, and in that order the words of all in lower case, with a line feed behind each piece.

        Pieces with characters that newer versions of Unicode changed come last; they are left to the public library.
        """
        settled, others = [], []
        for piece in pieces:
            (settled if piece.isascii() or max(piece) < SETTLED else others).append(piece)
        lower = unicodedata.normalize("NFC", "\n".join([*settled, ""])).replace("Σ", "σ").lower()  # sigma has one small form here
        words = self.words_in(lower)
        if others:
            self.public = self.public or Tokenizer.from_str(self.vocabulary.source)
        for piece in others:
            split = self.public.pre_tokenizer.pre_tokenize_str(self.public.normalizer.normalize_str(piece))
            words += [bytes(map(self.vocabulary.byte_of.__getitem__, word)).decode() for word, _ in split]
            words.append("\n")
        return settled + others, words


def word_counts(docs: DataFrame, source: str) -> DataFrame:
    """``(word, n)``: how often each word occurs in parts of the corpus; sum ``n`` for the whole."""
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, seen = _Splitter(WordVocabulary(shared.value)), Counter()

        def passed_on() -> list[pa.RecordBatch]:
            for token in splitter.vocabulary.special:
                del seen[token]
            pieces, words = splitter.words(list(seen))
            found = pa.array(words, pa.string())
            ends = np.flatnonzero(pc.equal(found, "\n").to_numpy(zero_copy_only=False))
            n = np.repeat(np.array([seen[p] for p in pieces], np.int64), np.diff(ends, prepend=-1))
            seen.clear()
            counts = pa.table({"word": found, "n": n}).filter(pc.field("word") != "\n").group_by("word", use_threads=False).aggregate([("n", "sum")])
            return pa.table({"word": counts["word"], "n": counts["n_sum"]}).to_batches()
        for batch in batches:
            for text in batch["text"]:
                seen.update(splitter.pieces(text.as_py() or ""))
                if len(seen) > COUNTED_PIECES:
                    yield from passed_on()
        yield from passed_on()
    return docs.select("text").mapInArrow(count, "word string, n long").where(F.octet_length("word") <= LONGEST_WORD)


def frequent_words(docs: DataFrame, source: str, size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents, ``size`` at most. They decide how fast texts are encoded, never the result."""
    top = word_counts(docs, source).groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def share_lexicon(docs: DataFrame, source: str, size: int = LEXICON_WORDS) -> str:
    """Compile the frequent words, send the file to every executor and return its name."""
    spark, vocabulary = docs.sparkSession, WordVocabulary(source)
    words = [word.encode() for word in frequent_words(docs, source, size)]
    compiled = build(dict(zip(words, vocabulary.merge(words))))
    name = f"lexicon-{uuid.uuid4().hex}"
    write_shared(spark, f"{shared_folder(spark)}/{name}", compiled.tobytes())
    spark.sparkContext.addFile(f"{shared_folder(spark)}/{name}")
    return name


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ids and texts of a batch in runs of limited length; a longer text stands alone."""
    first, size, texts = 0, 0, []
    for i, value in enumerate(batch["text"]):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size > RUN_CHARACTERS:
            yield batch["doc_id"][first:i + 1], texts
            first, size, texts = i + 1, 0, []
    yield batch["doc_id"][first:], texts


def _encoder(shared: Broadcast, lexicon: str) -> BatchFunction:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, frequent = WordVocabulary(shared.value), Lexicon(SparkFiles.get(lexicon))
        splitter, known, size = _Splitter(vocabulary), dict[str, bytes](), REMEMBERED_CHARACTERS + 1
        for batch in batches:
            for doc_ids, texts in _runs(batch):
                if size > REMEMBERED_CHARACTERS:
                    known, size = {token: array("i", [i]).tobytes() for token, i in vocabulary.special.items()}, 0
                cut = [splitter.pieces(text) for text in texts]
                fresh, in_order = splitter.words(list(set(chain.from_iterable(cut)).difference(known)))
                words = list(set(in_order) - {"\n"})
                in_bytes = [word.encode() for word in words]
                found = frequent.look_up(in_bytes)
                unseen = iter(vocabulary.merge([word for word, ids in zip(in_bytes, found) if ids is None]))
                ids_of = {word: array("i", next(unseen) if ids is None else ids).tobytes() for word, ids in zip(words, found)}
                ids_of["\n"] = PIECE_END
                known.update(zip(fresh, b"".join(map(ids_of.__getitem__, in_order)).split(PIECE_END)))
                size += sum(map(len, fresh))
                parts = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in cut]
                offsets = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))
                yield pa.RecordBatch.from_arrays([doc_ids, ids], ["doc_id", "ids"])
    return encoded


def _decoder(shared: Broadcast) -> BatchFunction:
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_texts(shared.value).__getitem__
        for batch in batches:
            out = [" ".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else "" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(out, pa.string())], ["doc_id", "ids", "decoded"])
    return decoded


def encode(docs: DataFrame, source: str, lexicon: str | None = None) -> DataFrame:
    """Encode whole texts; returns ``(doc_id, ids)``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``source`` is the
    JSON text of a vocabulary file, ``lexicon`` the name that ``share_lexicon`` returned;
    by default the words of ``docs`` make one. Special tokens in a text keep their own id.
    A null or blank text has no tokens, and a repeated row is encoded again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(shared, lexicon or share_lexicon(docs, source)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, source: str) -> DataFrame:
    """Turn ``(doc_id, ids)`` into text; adds ``decoded``, the tokens as the file writes them, joined by spaces. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(source)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(shared), f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, source: str, lexicon: str | None = None) -> DataFrame:
    """Encode every text and decode its tokens in one pass; returns counts and digests instead of both.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: the digests are of the ids as
    little-endian unsigned 32-bit integers and of the decoded text in UTF-8.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)
    encoded, decoded = _encoder(shared, lexicon or share_lexicon(docs, source)), _decoder(shared)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decoded(encoded(batches)):
            ids = [hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in batch["ids"]]
            texts = [hashlib.sha256(row.as_py().encode()).hexdigest() for row in batch["decoded"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"].value_lengths().cast(pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
