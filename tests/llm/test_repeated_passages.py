"""Repeated passages against a plain search over all windows, on made-up words."""

from __future__ import annotations

import random

import pytest

from pageledger.llm.repeated_passages import WINDOW, drop_repeated_passages


def plain_search(texts):
    """Kept text, words and removed words of each text; a dictionary of all windows seen so far."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out.append((" ".join(word for k, word in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


def cleaned(docs):
    return [(row.text, row.n_words, row.n_removed) for row in drop_repeated_passages(docs).orderBy("doc_id").collect()]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", None])
def test_equals_plain_search(make_docs, letters):
    rng = random.Random(7)
    words = list(letters or map(str, range(5000)))
    passages = [rng.choices(words, k=rng.randint(15, 400)) for _ in range(12)]
    texts = []
    for _ in range(150):
        text = rng.choices(words, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            text += passage[start:] + rng.choices(words, k=rng.randint(0, 9))
        if rng.random() < 0.2:
            text += [rng.choice(words)] * rng.randint(1, 90) + text[:3] * rng.randint(1, 30)
        texts.append(" ".join(text))
    texts += rng.choices(texts, k=40)
    want = plain_search(texts)
    assert sum(removed for *_, removed in want) > 1000
    assert cleaned(make_docs(texts)) == want


def test_odd_texts(odd_docs):
    texts = [row.text for row in odd_docs.orderBy("doc_id").collect()]
    got = cleaned(odd_docs)
    assert [row[1:] for row in got] == [row[1:] for row in plain_search([text and text.replace("　", "_") for text in texts])]
    assert got[0] == got[1] == got[2] == ("", 0, 0)


def test_null_and_repeated_ids(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    rows = sorted((row.doc_id or 0, row.n_removed) for row in drop_repeated_passages(docs).collect())
    assert rows == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 50)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
