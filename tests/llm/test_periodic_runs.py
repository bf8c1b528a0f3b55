"""Periodic runs against a plain search through all periods, on made-up words."""

from __future__ import annotations

import random

from pageledger.llm.periodic_runs import periodic_runs


def plain_runs(words):
    """All runs as start, length and least period, and the text without their repeats."""
    found, gone = {}, set()
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    runs = sorted(((start, length, p) for (start, length), p in found.items()), key=lambda run: (run[0], run[2]))
    for start, length, p in runs:
        gone.update(range(start + p, start + length))
    return runs, " ".join(word for k, word in enumerate(words) if k not in gone)


def found_in(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = df.select("id", periodic_runs("text").alias("found")).orderBy("id").collect()
    return [([tuple(run) for run in row.found.runs], row.found.text) for row in rows]


def test_equals_plain_search(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        letters = "abcdefgh"[: rng.choice([1, 2, 3, 8])]
        part = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words = rng.choices(letters, k=rng.randint(0, 30)) + (part * rng.randint(2, 9))[: rng.randint(1, 80)]
        texts.append(words + rng.choices(letters, k=rng.randint(0, 5)) if rng.random() < 0.5 else words * 3)
    assert found_in(spark, [" ".join(words) for words in texts]) == [plain_runs(words) for words in texts]


def test_odd_texts(spark):
    long = " ".join(str(k % 30_000) for k in range(130_000))
    got = found_in(spark, [None, "", " \n ", "a a a a a", "\ta  a a a\na a ", "A a A a A a A a", long, "é é " * 7])
    assert got[:3] == [([], "")] * 3
    assert got[3] == ([], "a a a a a")
    assert got[4] == ([(0, 6, 1)], "a")
    assert got[5] == ([(0, 8, 2)], "A a")
    assert got[6] == ([(0, 130_000, 30_000)], " ".join(map(str, range(30_000))))
    assert got[7] == ([(0, 7, 1)], "é é")


def test_no_rows(spark):
    assert found_in(spark, []) == []
