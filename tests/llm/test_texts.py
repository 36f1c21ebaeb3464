"""Operators that read or rewrite single texts; all names, numbers and pages here are made up."""

from __future__ import annotations

import os
import re
import textwrap

import pytest
import tiktoken

from exposure_lake.llm import byte_bpe, decontamination, html_extract, license_scan, surrogates
from exposure_lake.llm.license_texts import KNOWN_LICENSES


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


TEXTS = ["Hello world, it's 2024!", "  two  spaces \n\n end ", "Straße café Привет мир 你好 🙂🙂", "<|endoftext|>", "a" * 3000, "\x00\x7f tab\t", "", None,
         "it'S DON'T won't 12345678901234567890"]


def test_encoding_equals_the_public_tokenizer_and_decodes(spark, ranks):
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(_docs(spark, TEXTS), ranks), ranks).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: public.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: bytes(r["decoded"]) for r in rows} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_one_pass_encodes_and_decodes_like_two(spark, ranks):
    docs = _docs(spark, TEXTS)
    one, two = byte_bpe.encode_and_decode(docs, ranks), byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert sorted(one.collect()) == sorted(two.collect())
    assert one._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_prefix_encoding_follows_appends_and_edits(ranks):
    vocabulary = byte_bpe.Vocabulary(ranks)
    whole = byte_bpe.PrefixEncoding(vocabulary, b"internationalisation")
    grown = byte_bpe.PrefixEncoding(vocabulary, b"inter")
    grown.append(b"nationalisation")
    assert grown.ids() == whole.ids()
    grown.replace(5, 13, b"nal")
    assert grown.ids() == byte_bpe.PrefixEncoding(vocabulary, b"internalisation").ids()


def test_licences_are_found_in_other_spellings(spark):
    name, text = next(x for x in KNOWN_LICENSES if x[0] == "MIT")
    changed = "Copyright (c) 2020 A. Person\n\n" + text.upper().replace("LICENSE", "LICENCE").replace(",", " ,")
    found = license_scan.find_licenses(_docs(spark, [changed, text, text[:-20], "no licence", "", None])).where("scope = 'text'").collect()
    assert sorted((r["doc_id"], r["license_id"]) for r in found) == [(0, name), (1, name)]


COMMON_LICENSES = "/usr/share/common-licenses"


@pytest.mark.skipif(not os.path.isdir(COMMON_LICENSES), reason="the system has no licence texts")
def test_long_licences_are_found_at_any_line_width(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [("MIT", "Copyright (c) 2020 A. Person\n\n" + KNOWN_LICENSES[0][1]), ("BSD-3-Clause", KNOWN_LICENSES[10][1])]
    for name, license_id in files.items():
        with open(os.path.join(COMMON_LICENSES, name), encoding="utf-8") as file:
            texts.append((license_id, file.read()))
    rows, expected = [], set()
    for license_id, text in texts:
        for width in (None, 45, 60, 72, 100, 10_000):
            paragraphs = re.split(r"\n\s*\n", text)
            wrapped = text if width is None else "\n\n".join(textwrap.fill(p, width) for p in paragraphs)
            expected.add((len(rows), license_id))
            rows.append((len(rows), wrapped))
    changed = [(len(rows), rows[12][1].replace("Contributor", "Sponsor", 1))]
    found = license_scan.find_licenses(spark.createDataFrame(rows + changed, "doc_id long, text string")).where("scope = 'text'").collect()
    assert len(found) == len(expected) and {(r.doc_id, r.license_id) for r in found} == expected


def test_benchmark_items_are_found_whole_and_not_by_topic(spark):
    item = "which river flows past the old stone bridge near the northern market town and where does it finally reach the sea"
    items = spark.createDataFrame([("q1", item), ("q2", None), ("q3", "")], "item_id string, text string")
    filler = " ".join(f"word{i}" for i in range(500))
    docs = _docs(spark, [f"{filler} {item.upper()} {filler}", item, "the old bridge near the market town", filler, "", None])
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, "q1"), (1, "q1")]
    assert decontamination.contaminated(docs, items.where("item_id = 'none'")).count() == 0


def test_benchmark_items_are_found_in_capitals_and_between_other_characters(spark):
    item = "Älä unohda että vesi kiehuu korkealla vuorella nopeammin kuin meren rannalla, sanoi vanha opettaja meille, ja me keitimme sitä."
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    texts = [item.upper(), f"%%%{item}%%%", f"abc ({item[:-1]}) def", f"#{item[:-1]}", item.replace(" ", "\u00a0"), "Älä unohda vettä."]
    found = decontamination.contaminated(_docs(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["question_overlap"], r["answer_overlap"]) for r in found) == [(i, 1.0, 1.0) for i in range(5)]


def test_benchmark_items_with_short_parts_are_found(spark):
    pairs = [("which metal is liquid at room temperature", "mercury"), ("who painted the old harbour", "a young sailor"), ("why", "nobody ever found out about it")]
    filler = " ".join(f"word{i}" for i in range(80))
    docs = _docs(spark, [f"{filler} {q}? {a}. {filler}" for q, a in pairs] + [f"{filler} {pairs[0][0]}? {filler}"])
    items = spark.createDataFrame([(i, q, a) for i, (q, a) in enumerate(pairs)], "item_id int, question string, answer string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, items).collect()) == [(0, 0), (1, 1), (2, 2)]
    texts = [" ".join(f"n{n}x{i}" for i in range(n)) for n in range(1, 12)]
    found = decontamination.contaminated(_docs(spark, [f"{filler} {t} {filler}" for t in texts]), spark.createDataFrame(enumerate(texts), "item_id int, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(11)]


def test_surrogates_keep_format_and_identity(spark):
    texts = ["Write to anna.berg@example.org or call +49 170 555 0123.", "ANNA.BERG@example.org again, and bert@example.org",
             "Card 4111 1111 1111 1111, host 10.20.30.40", "Mrs Keller met Mr Keller.", "nothing private", "", None]
    got = {r["doc_id"]: r for r in surrogates.replace_entities(_docs(spark, texts), "key of the test").collect()}
    assert [got[i]["n_entities"] for i in range(7)] == [2, 2, 2, 2, 0, 0, 0]
    assert [got[i]["text"] for i in (4, 5, 6)] == texts[4:]
    first, second = got[0]["text"].split()[2], got[1]["text"].split()[0]
    assert first == second != got[1]["text"].split()[-1] and "anna" not in first and first.endswith(".org")
    assert "+49 " in got[0]["text"] and "0123" not in got[0]["text"]
    card = [int(c) for c in got[2]["text"].split(",")[0] if c.isdigit()]
    assert len(card) == 16 and (sum(card[1::2]) + sum(sum(divmod(2 * d, 10)) for d in card[0::2])) % 10 == 0
    assert "Keller" not in got[3]["text"] and got[3]["text"].startswith("Mrs ") and " Mr " in got[3]["text"]


def test_phone_numbers_and_later_mentions_of_a_person(spark):
    phones = ["+49 30 901820", "+49 170 5550123", "+33 1 23 45 67 89", "+14155550123", "+49 (0)30 901820", "01 23 45 67 89", "030 901820", "0170/5550123",
              "612 34 56 78", "8 (495) 123-45-67", "(415) 555-0123"]
    plain = ["In 2024-05-06 it cost 1 234 567 in 10 20 30 towns.", "Keller said nothing."]
    texts = [f"Call {p}, now." for p in phones] + plain + ["Anna Keller called. Keller said Anna was late; Kellers didn't."]
    found = [r["text"] for r in surrogates.replace_entities(_docs(spark, texts), "key").orderBy("doc_id").collect()]
    for phone, text in zip(phones, found):
        new = text.removeprefix("Call ").removesuffix(", now.")
        assert new != phone and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", phone)
        assert phone[0] not in "+0(" or new[0] == phone[0]
    assert [t[5:8] for t in found[:3]] == ["+49", "+49", "+33"] and found[3].startswith("Call +1")
    assert found[len(phones):-1] == plain
    given, family = re.match(r"(\w+) (\w+) called", found[-1]).groups()
    assert found[-1] == f"{given} {family} called. {family} said {given} was late; Kellers didn't." and "Anna" != given and "Keller" != family


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    words = "The harvest was late this year, the farmers said, because the rain had not stopped since early spring."
    page = f"""<html><head><title>t</title><style>p {{}}</style></head><body><nav><a href=a>Home</a> <a href=b>News</a></nav>
      <div class="content"><h1>Late &amp; wet</h1><p>{words}<p>{words} <b>Very</b>\n  late.</div>
      <div class="sidebar"><p>{words}</p></div><div id="comments"><p>{words}</p></div><footer>Imprint</footer><script>x()</script></body></html>"""
    rows = [(i, "u", h, 1) for i, h in enumerate([page, None, "", "<p>", "<div>" * 5000 + "deep"])]
    got = {r["page_id"]: r["text"] for r in html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[0] == f"Late & wet\n\n{words}\n\n{words} Very late."
    assert [got[i] for i in range(1, 5)] == ["", "", "", "deep"]


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><body><p>{0}</p><p>{0}</p></body></html>",
    "<html><head><title>t</title><meta charset=utf-8><div><p>{0}</p><p>{0}</p></div></html>",
    "<head><title>t</title></head><body><form id=aspnetForm><input name=q><label>Search</label><div><p>{0}</p><p>{0}</p></div><button>Go</button></form></body>",
    "<body><div><p>{0}</p><p>{0}</p></div><form><p>Write to us, we will answer soon.</p><textarea></textarea></form></body>"])
def test_main_text_survives_an_open_head_and_a_form_around_the_page(page):
    words = "The harvest was late this year, the farmers said, because the rain had not stopped since early spring."
    assert html_extract.main_text(page.format(words)) == f"{words}\n\n{words}"


def test_links_inside_the_article_stay():
    words = "The harvest was late this year, the farmers said, because the rain had not stopped since early spring."
    page = f"<article><p>{words}</p><p><a href=r>See the full report</a></p><ul><li><a href=a>Source A</a><li><a href=b>Source B</a></ul><nav><a href=n>Next</a></nav></article>"
    assert html_extract.main_text(page) == f"{words}\n\nSee the full report\n\nSource A\n\nSource B"


def test_empty_tables_give_empty_results(spark, ranks):
    none = _docs(spark, ["a"]).where("doc_id < 0")
    assert byte_bpe.token_digests(none, ranks).count() == 0
    assert license_scan.find_licenses(none).count() == 0
    assert surrogates.replace_entities(none, "k").count() == 0


def test_comments_menus_and_open_comments_are_left_out():
    words = "the harbour opened early, the boats left, and the market filled with people who came for fish " * 3
    words = words.strip()
    page = ('<body><div class="main-navigation"><p>Home, news, sport, weather, travel and more of our pages for you</p></div><p>{0}</p><p>{0} <math><mi>x</mi></math></p>'
            '<div class="article-comments"><p>{0} I do not agree, not at all, with any of this.</p></div></body>')
    assert html_extract.main_text(page.format(words)) == f"{words}\n\n{words} x"
    assert html_extract.main_text(f"<body><p>{words}</p><!-- <p>{words}</p></body>") == f"{words}\n\n{words}"
