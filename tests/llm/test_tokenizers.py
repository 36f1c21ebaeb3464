"""Encoders and alignment against the public tokenizers; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from exposure_lake.llm import jobs, token_alignment, word_bpe
from exposure_lake.llm.word_lexicon import LONGEST_WORD, Lexicon, build

ALPHABET = "aAsStT'’ \t\n\x0b\x1c\x85\xa0é́ΣςßDž½²٣東京Привет👩‍👩‍👧,.!?-__0189\x00"


def _texts() -> list[tuple]:
    rng = random.Random(5)
    texts = ["".join(rng.choice(ALPHABET + "    ") for _ in range(rng.randrange(50))) for _ in range(300)]
    texts += ["It's the cat's <|endoftext|>, isn't it?<|startoftext|>x", "a" * 700 + "bcd" * 300, "two  spaces   three \n\n end ", " start", "▁ mark", "", None, "the cat", "the cat"]
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3)


def test_words_are_encoded_and_decoded_like_the_public_tokenizer(docs, rows):
    source = jobs.tokenizer_file("word_bpe_49k.json").decode()
    public = Tokenizer.from_str(source)
    found = {r["doc_id"]: r for r in word_bpe.decode(word_bpe.encode(docs, source), source).collect()}
    digests = {r["doc_id"]: r for r in word_bpe.token_digests(docs, source).collect()}
    for i, text, _ in rows:
        ids = public.encode(text or "", add_special_tokens=False).ids
        decoded = public.decode(ids, skip_special_tokens=False)
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, decoded)
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_an_empty_table_has_no_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert word_bpe.token_digests(empty, jobs.tokenizer_file("word_bpe_49k.json").decode()).count() == 0


def test_words_of_all_pieces_come_in_one_list():
    splitter = word_bpe._Splitter(word_bpe.WordVocabulary(jobs.tokenizer_file("word_bpe_49k.json").decode()))
    assert splitter.words(["It's", "東京", "x,"]) == (["It's", "x,", "東京"], ["it", "'s", "\n", "x", ",", "\n", "東京", "\n"])
    assert splitter.words([]) == ([], [])


def test_lexicon_maps_its_words_alone_and_shares_their_ends(tmp_path):
    rng = random.Random(1)
    words = {bytes(rng.choice(b"ab\xff") for _ in range(rng.randrange(1, 9))): tuple(rng.choices(range(4), k=rng.randrange(1, 4))) for _ in range(500)}
    compiled = build(words)
    compiled.tofile(tmp_path / "lexicon")
    others = [w + b"a" for w in words] + [b"", b"c", b"a" * (LONGEST_WORD + 5)]
    for lexicon in (Lexicon(compiled), Lexicon(str(tmp_path / "lexicon"))):
        assert lexicon.look_up([*words, *others]) == [*words.values(), *map(words.get, others)]
    alike = build({w + b"ing": (1, 2) for w in (b"go", b"do", b"see", b"be")})
    assert len(Lexicon(alike).keys) < len(b"godoseebe") + 4
    assert Lexicon(build({})).look_up([b"a"]) == [None]


def test_alignment_equals_a_search_over_all_pairs_of_tokens(docs, rows):
    a_source, b_source = jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.tokenizer_file("piece_bpe_32k.model")
    both = token_alignment.Tokenizers(a_source, b_source)

    def intervals(ids, token_bytes):
        ends = np.cumsum([len(token_bytes[i]) for i in ids]).tolist()
        return list(zip(ids, [0, *ends], ends))
    links, expected = {}, {}
    for i, text, _ in rows:
        data = f" {text}".encode()
        a, b = (both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)) if text else ([], [])
        if any(b"".join(map(t.__getitem__, ids)) != data for ids, t in ((a, both.a_bytes), (b, both.b_bytes))):
            a, b = [], []
        a, b = intervals(a, both.a_bytes), intervals(b, both.b_bytes)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ["|".join(",".join(str(t) for t, start, _ in side if low <= start < high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        links[i] = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        expected[i] = [len(a), len(b), len(groups), len(links[i]), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""]
    count = Counter(pair for some in links.values() for pair in set(some))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    for r in token_alignment.alignment_statistics(docs, a_source, b_source, block_characters=300).collect():
        some = links[r["doc_id"]]
        assert [r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"]] == expected[r["doc_id"]]
        assert (r["n_best"], r["count_sum"]) == (sum(count[p] == best[p[0]] for p in some), sum(count[p] for p in some))
    for r in token_alignment.align(docs, a_source, b_source).collect():
        assert [len(r["a"]), len(r["b"]), len(r["a_cuts"])] == expected[r["doc_id"]][:3] and r["a_cuts"][-1:] == [len(r["a"])][:len(r["a_cuts"])]


def test_a_block_takes_aligned_pieces_from_the_one_before(monkeypatch):
    both = token_alignment.Tokenizers(jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.tokenizer_file("piece_bpe_32k.model"))
    encoded, encode = [], both.encode
    monkeypatch.setattr(both, "encode", lambda pieces: encoded.extend(pieces) or encode(pieces))
    first = token_alignment._Block(both)
    first.add([" the", " internationalisation", " cat"])
    second = token_alignment._Block(both, first)
    second.add([" dog", " internationalisation"])
    assert encoded == [" the", " internationalisation", " cat", " dog"]
    old, new = (block.number[" internationalisation"] for block in (first, second))
    assert first.groups[old] == second.groups[new] and first.sizes[old].tolist() == second.sizes[new].tolist()
    assert first.links_of(np.array([old]))[0].tolist() == second.links_of(np.array([new]))[0].tolist()


def test_a_long_text_may_be_the_last_of_its_batch(spark):
    words = token_alignment.RUN_CHARACTERS // 4 + 1
    docs = spark.createDataFrame([(1, "cat"), (2, " ".join(["cat"] * words))], "doc_id int, text string").coalesce(1)
    a_source, b_source = jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.tokenizer_file("piece_bpe_32k.model")
    one, many = token_alignment.alignment_statistics(docs, a_source, b_source).orderBy("doc_id").collect()
    assert one["n_a"] > 0 and [many[c] for c in ("n_a", "n_b", "n_links")] == [words * one[c] for c in ("n_a", "n_b", "n_links")]


def test_pieces_are_encoded_together_as_if_alone():
    both = token_alignment.Tokenizers(jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.tokenizer_file("piece_bpe_32k.model"))
    pieces = [" the", " cat's", " 東京é", "  two", " end\n", " \n", " a\n b", " x"]
    encode_batch, texts = both.a.encode_batch_fast, []

    class Recorder:
        def encode_batch_fast(self, some, **options):
            texts.extend(some)
            return encode_batch(some, **options)
    both.a = Recorder()
    for some in (pieces, [*pieces, " ▁", " dog"]):  # the second tokenizer doesn't keep this mark
        together, alone = both.encode(some), [both._encode_each([p]) for p in some]
        assert [x.tolist() for x in together] == [np.concatenate(x).tolist() for x in zip(*alone, strict=True)]
    texts.clear()
    both.encode([" the", " cat", " sat"])
    assert texts == [" the cat sat"]
