"""Language, personal data, main text, licences, URLs, benchmark items and packing."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageledger.llm import jobs
from pageledger.llm.decontamination import best_match, find_items
from pageledger.llm.language import ORDER, code_lengths, identify, train
from pageledger.llm.licences import KNOWN_TEXTS, known_digests, scan_licences, standard_texts
from pageledger.llm.main_text import extract_main_text, main_text
from pageledger.llm.packing import SEQUENCE_TOKENS, WordCache, pack, plan_packing
from pageledger.llm.personal_data import find_spans, luhn
from pageledger.llm.url_filter import judge_urls


def test_held_out_languages(spark, sf001):
    rows = jobs.document_languages(spark, sf001).join(jobs.documents(spark, sf001).select("doc_id", "lang"), "doc_id")
    right, count = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 200 and right > 0.97


def test_languages_of_odd_texts(make_docs, odd_docs):
    labelled = make_docs(["the cat and the dog", "der Hund und die Katze"]).withColumn("lang", F.when(F.col("doc_id") == 1, "en").otherwise("de"))
    found = odd_docs.withColumn("found", identify(train(labelled), odd_docs)("text")).orderBy("doc_id").select("found.*").collect()
    assert [r["lang"] for r in found[:3]] == ["und"] * 3 and all(0 <= r["score"] <= 1 for r in found)
    none = identify(train(labelled.where("false")), odd_docs)
    assert {r[0] for r in odd_docs.select(none("text")["lang"]).collect()} == {"und"}


def plain_bits(known, text):
    """Bits of a text after the known ones, by the definition of partial matching."""
    seen = Counter()
    for data in (bytes(ORDER) + t.lower().encode() for t in known):
        for end in range(ORDER + 1, len(data) + 1):
            seen.update((data[start : end - 1], data[end - 1]) for start in range(end - ORDER - 1, end))
    after = {}
    for (context, byte), n in seen.items():
        after.setdefault(context, {})[byte] = n
    bits, data = 0, bytes(ORDER) + text.lower().encode()
    for end in range(ORDER, len(data)):
        for start in range(end - ORDER, end + 1):
            counts = after.get(data[start:end], {})
            room = sum(counts.values()) + len(counts)
            if data[end] in counts:
                bits += math.log2(room / counts[data[end]])
                break
            bits += math.log2(room / len(counts)) if counts else 0
        else:
            bits += 8
    return bits


def test_code_lengths_follow_the_definition(make_docs):
    known = {"el": ["η γάτα και ο σκύλος", "καλημέρα"], "en": ["The cat and the dog", "a cat", ""], "ru": ["кошка и собака"]}
    pairs = [(lang, text) for lang, texts in known.items() for text in texts]
    labelled = make_docs([text for _, text in pairs]).withColumn("lang", F.element_at(F.array(*(F.lit(lang) for lang, _ in pairs)), F.col("doc_id").cast("int")))
    texts = ["the dog", "", "και", None, "собака и cat", "xyz 123", "the cat and " * 9000]
    found = code_lengths(train(labelled), pa.array(texts))
    assert found == pytest.approx(np.array([[plain_bits(known[lang], text or "") for lang in sorted(known)] for text in texts]), rel=1e-4)


def test_languages_of_other_scripts(make_docs):
    """Made-up sentences in scripts whose letters all take two bytes."""
    known = {"ar": "القطة والكلب في البيت الكبير", "bg": "котката и кучето са в голямата къща", "el": "η γάτα και ο σκύλος στο σπίτι", "ru": "кошка и собака живут в большом доме"}
    labelled = make_docs(list(known.values())).withColumn("lang", F.element_at(F.array(*map(F.lit, known)), F.col("doc_id").cast("int")))
    docs = make_docs(["الكلب في البيت", "кучето е в къщата", "ο σκύλος και η γάτα", "собака в доме"])
    assert [r[0] for r in docs.orderBy("doc_id").select(identify(train(labelled), docs)("text")["lang"]).collect()] == list(known)


RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, rule in RULES.items():
        for match in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": True,
                "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                yield kind, *match.span()


def test_base_spans_equal_their_rules():
    """The parts are made up; they join to near misses of addresses and numbers."""
    pick = random.Random(2)
    parts = ["1", "22", "255", "256", ".", "@", "a", "b.c", "-", " ", "+", "4111 1111 1111 1111", "(", "_"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        base, every = find_spans(text)
        assert [tuple(s) for s in base] == list(plain_spans(text)) and set(base) <= set(every)


def test_modelled_spans():
    """Invented personal data and harmless numbers."""
    def kinds(text):
        return [s.kind for s in find_spans(text)[1]]

    assert kinds('token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"') == ["secret"]
    assert kinds("call 030-555-0199 now") == ["phone"]
    assert kinds("meet us (at) noon or [at] home") == []
    assert kinds("version 3.10.2 of 2024-01-31, 4.0 and 12,500") == []


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "anna (at) example.com"),
        ("email", "anna42 (at) example.com"),
        ("email", "anna[at]example.org"),
        ("email", "john.smith (at) mail.example.com"),
        ("iban", "FR14 2004 1010 0505 0001 3M02 606"),
        ("iban", "IT60 X054 2811 1010 0000 0123 456"),
        ("iban", "PL61 1090 1014 0000 0712 1981 2874"),
        ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
        ("iban", "GB29 NWBK 6016 1331 9268 19"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
    ],
)
def test_modelled_spans_are_whole(kind, value):
    """Addresses are invented; account numbers are the published examples of their format."""
    for before, after in (("write to ", " today"), ("Contact: ", "."), ("", "")):
        assert find_spans(before + value + after)[1] == [(kind, len(before), len(before) + len(value))]


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, really.</div><article><h1>Head &amp; tail</h1><p>One,  two
three.<p>Second <b>block</b>.<aside>Side</aside></article><div id="comments"><p>Nice, very nice post!</p></div>
<form><p>Name</p></form><footer>&copy; all</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Head & tail\n\nOne, two three.\n\nSecond block."
    assert main_text("plain <i>text</i> &lt;3") == "plain text <3"
    odd = [None, "", "<", "<p", "<script>x", "<div>" * 3000 + "deep", "</p></div>", PAGE[:300]]
    pages = spark.createDataFrame([(k, None, page) for k, page in enumerate(odd)], "page_id long, url string, html string")
    rows = extract_main_text(pages).orderBy("page_id").collect()
    assert [r["text"] for r in rows[:2]] == ["", ""] and rows[5]["text"] == "deep"
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_short_sections_of_a_page_without_article():
    """Also if the long section's text lies deeper, or the short text is in no paragraph."""
    long = "<p>" + "One, two, three, and many more words of the long section. " * 5 + "</p>"
    menu = "<div><a href=/a>Home</a> <a href=/b>About</a></div>"
    page = f"<body>{menu}<div><section><p>Short start.</p></section><section><div>{long * 5}</div></section>Loose text.<div>Short end.</div></div></body>"
    blocks = main_text(page).split("\n\n")
    assert [blocks[0], *blocks[-2:]] == ["Short start.", "Loose text.", "Short end."] and len(blocks) == 8


def test_licences(spark, make_docs, odd_docs):
    mit = next(text for name, text in KNOWN_TEXTS if name == "MIT" and "WARRANTY" in text)
    docs = make_docs([f"Copyright (c) 2020 A. Body\n{mit.upper()}", "intro\nreleased under the mit licence\nend", "MIT, not a licence"])
    found = {(r["doc_id"], r["licence"], r["whole_text"], tuple(r["lines"])) for r in scan_licences(docs, known_digests(spark)).collect()}
    assert found == {(1, "MIT", True, ()), (2, "MIT", False, (1,))}
    assert scan_licences(odd_docs, known_digests(spark)).count() == 0


def test_whole_licence_texts(spark, make_docs):
    """Every standard text, the Apache licence without its title and advice, and the MIT licence without its title."""
    known = dict(standard_texts())
    apache = known["Apache-2.0"]
    apache = apache[apache.index("TERMS AND CONDITIONS FOR USE") : apache.index("END OF TERMS")]
    mit = next(text for name, text in KNOWN_TEXTS if name == "MIT" and "WARRANTY" in text).removeprefix("MIT License")
    found = scan_licences(make_docs([*known.values(), apache, mit]), known_digests(spark)).where("whole_text").orderBy("doc_id").collect()
    assert [r["licence"] for r in found] == [*known, "Apache-2.0", "MIT"]
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"} <= set(known)


def test_url_verdicts(spark):
    pick = random.Random(4)
    hosts = ["example.net", "a.example.net", "example.org", "B.Example.COM", "net", "badexample.com", ""]
    paths = ["/en/1", "/en", "/fr/x", "/de/?q", "/de/a#b", "", "?x=/en/"]
    urls = [None, "no scheme", *(f"{pick.choice(['http', 'x://https'])}://{h}{p}" for h in hosts for p in paths)]
    rules = dict(jobs.URL_RULES)
    listed = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in judge_urls(pages, listed).collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row["page_id"]] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [r for r in rules if f".{host}".endswith(f".{r.partition('/')[0]}") and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, rules.get(rule, "allow"))
    assert judge_urls(pages, listed.where("false")).where("verdict = 'block'").count() == 0


def test_benchmark_items(spark, make_docs, odd_docs):
    item = "what is the boiling point of water at sea level in degrees celsius and why"
    edited = item.replace("boiling", "boilng").replace("level", "levels")
    docs = make_docs([f"so: {item.upper()}?", f"x {edited} y", item[:40], "clean text", None])
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in find_items(docs, items).collect()} == {(1, 7, 0), (2, 7, 2)}
    assert find_items(odd_docs, items).count() == find_items(docs, items.where("false")).count() == 0


def test_edit_distance():
    pick = random.Random(6)
    for _ in range(200):
        item, text = ("".join(pick.choices("abc", k=n)) for n in (pick.randint(1, 9), pick.randint(0, 14)))
        row = [0] * (len(text) + 1)
        for k, char in enumerate(item, 1):
            last, row = row, [k]
            for j, other in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (char != other)))
        assert best_match(item, text)[0] == min(row)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_cached_words_give_the_tokenizers_ids(vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    cache, pick = WordCache(vocabulary), random.Random(5)
    parts = ["a", "b'", "'s", "don't", " ", "  ", "\n", "\n\n", "\t", "x1", "²", "é", " 12", ".", "_", "--", "日本", "<|endoftext|>", "\xa0"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert np.frombuffer(cache.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plan_uses_every_piece_and_few_sequences():
    random_ = np.random.default_rng(1)
    for lengths in (random_.integers(1, 2049, 30_000), np.minimum(2048, random_.lognormal(6, 1, 30_000).astype(int) + 1), np.full(100, 700)):
        counts = np.bincount(lengths, minlength=SEQUENCE_TOKENS + 1)
        groups, used = plan_packing(counts), np.zeros(SEQUENCE_TOKENS + 1, int)
        for pattern, times in groups:
            assert times > 0 and sum(x * k for x, k in pattern) <= SEQUENCE_TOKENS
            for x, k in pattern:
                used[x] += k * times
        assert (used == counts).all()
        fewest = 50 if lengths[0] == 700 else max(lengths.sum() / SEQUENCE_TOKENS, (lengths > SEQUENCE_TOKENS // 2).sum())
        assert sum(times for _, times in groups) <= 1.02 * fewest + 1


def test_added_tokens_count_as_one(vocabulary):
    assert len(WordCache(vocabulary).encode("a <|endoftext|> b")) == 4 * 4


def test_sequences_are_gapless(odd_docs, vocabulary):
    rows = pack(odd_docs, vocabulary).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= SEQUENCE_TOKENS
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["length"][1:] == SEQUENCE_TOKENS).all()
    assert rows["doc_id"].nunique() == 14


STORY = "<p>A long paragraph, with commas, that surely belongs to the story, as anyone can see, and goes on.</p>" * 4

KEPT_PARTS = [
    f"<main><article>{STORY}</article><p>Kept.</p></main>",
    f"<body><article>{STORY}</article><p>Kept.</p></body>",
    f"<body><div><article>{STORY}</article></div><div><article><p>Kept.</p></article></div></body>",
    f'<article>{STORY}<div class="share-price"><p>Kept.</p></div></article>',
    f'<article>{STORY}<div class="ad-hoc"><p>Kept.</p></div></article>',
    f'<article>{STORY}<ul class="menu-of-the-day"><li>Kept.</li></ul></article>',
    f"<article>{STORY}<p><math><mi>Kept</mi><mo>.</mo><annotation>x</annotation></math></p></article>",
    f'<article class="post comments-open">{STORY}<p>Kept.</p></article>',
]
LEFT_PARTS = [
    f'<main><article>{STORY}</article><article class="comment">{STORY.replace("story", "Gone")}</article></main>',
    f'<main>{STORY}<article id="comment-12"><p>Gone</p></article></main>',
    f'<article>{STORY}<div class="cookie-bar"><p>Gone</p></div></article>',
    f'<article>{STORY}<div class="big relatedPosts"><p>Gone</p></div></article>',
]


@pytest.mark.parametrize("page", KEPT_PARTS)
def test_parts_of_articles_are_kept(page):
    assert main_text(page).endswith("\n\nKept.")


@pytest.mark.parametrize("page", LEFT_PARTS)
def test_furniture_and_comments_are_left_out(page):
    assert main_text(page).count("story") == 4 and "Gone" not in main_text(page)
